"""Test the Bloom filter that prunes the corpus before matching against a large benchmark."""

import random

from tests.llm.corpora import (
    to_row_multiset,
    numbered,
    generate_words,
    table,
    write_corpus,
)
from tests.plans import get_executed_plan, find_table_scans, watched_plans
from wagebasket.llm.decontamination import find_contamination
from wagebasket.llm.jobs import read_table
from wagebasket.llm.window_filter import prefilter_documents


def test_prefilter_keeps_only_documents_matching_a_window_of_any_width(spark):
    rng = random.Random(1)
    windows = [
        " ".join(generate_words(rng, width))
        for width in range(3, 14)
        for _ in range(50)
    ]
    contaminated_texts = [f"Before: {window.upper()}, after" for window in windows]
    clean_texts = [None, "", *(" ".join(generate_words(rng, 300)) for _ in range(100))]
    windows_df = spark.createDataFrame(windows, "string").toDF("window")
    candidates_df = prefilter_documents(
        numbered(spark, contaminated_texts + clean_texts), windows_df
    )
    assert set(to_row_multiset(candidates_df)) == set(enumerate(contaminated_texts))


def test_sharded_benchmark_requires_only_two_corpus_scans(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    rng = random.Random(2)
    rows = [(n, " ".join(generate_words(rng, 40))) for n in range(30)]
    docs_df = read_table(spark, write_corpus(tmp_path, rows), "documents")
    plans = []
    with watched_plans(lambda df: plans.append(get_executed_plan(df))):
        matches_df = find_contamination(
            docs_df, table(spark, "benchmark", rows[:5]), automaton_bytes=2000
        )
        assert to_row_multiset(matches_df, "doc_id", "n_hit") == {
            (n, 40 * (n < 5)): 1 for n in range(30)
        }
    assert len(find_table_scans("documents", plans)) == 2
