"""Test the five pipeline stages on a synthetic corpus with one test case per stage."""

import random

import corpus_pipeline
from tests.llm.corpora import (
    to_row_multiset,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_toxicity import make_labelled_corpus
from wagebasket.folders import pin
from wagebasket.llm.jobs import read_table
from wagebasket.sources.stored import StoredTable


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(2)
    body, other_body, footer, benchmark_text = (
        " ".join(generate_words(rng, size)) for size in (300, 50, 8, 20)
    )
    texts_by_id = {
        1: f"{body}\n{footer}",
        2: f"{other_body}\n{footer}",
        3: f"{body}\n{footer}",
        4: f"{body} and one more thing",
        5: f"{benchmark_text} with a comment",
        6: "grak vex",
        7: None,
    }
    rows, labels = make_labelled_corpus()
    corpus_dir = write_corpus(
        tmp_path, [*texts_by_id.items(), *rows], [(1, benchmark_text)], labels
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")

    non_toxic_ids = {doc_id for doc_id, is_toxic in labels if not is_toxic}
    expected_ids_by_stage = [
        {1, 2, 3, 4, 5, 7},
        {1, 2, 4, 5, 7},
        {1, 2, 5, 7},
        {1, 2, 7},
    ]
    for (stage_name, _), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage_df = StoredTable(spark, f"{corpus_dir}/out/{stage_name}").read()
        assert stage_df.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(
            expected_ids | non_toxic_ids
        )
    assert set(to_row_multiset(stage_df.filter("doc_id = 2"), "text", "n_chars")) == {
        (other_body, len(other_body))
    }
    assert set(
        to_row_multiset(packed_df.filter("doc_id < 9"), "doc_id", "n_tokens")
    ) == {(1, 309), (2, 51), (7, 1)}


def test_stages_preserve_schema_and_extra_columns_for_edge_case_rows(
    spark, awkward_corpus
):
    input_df = docs_df = with_conflicting_columns(
        read_table(spark, awkward_corpus, "documents")
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = pin(stage(spark, docs_df, awkward_corpus))
        assert docs_df.dtypes == input_df.dtypes
        assert set(to_row_multiset(docs_df, "row", "count")) == {
            ("own row", "own count")
        }
    assert to_row_multiset(
        pack(spark, docs_df, awkward_corpus).filter("first_token = 0"), "doc_id"
    ) == to_row_multiset(docs_df, "doc_id")


def test_empty_corpus_returns_empty_packing_plan(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
