"""Test benchmark contamination detection and license detection."""

import random

import pytest

from tests.llm.corpora import (
    generate_edge_case_benchmark,
    generate_edge_case_rows,
    to_row_multiset,
    documents,
    numbered,
    generate_words,
    table,
    with_conflicting_columns,
)
from wagebasket.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from wagebasket.llm.license_texts import BASE_PHRASES, NOTICES
from wagebasket.llm.licenses import find_licenses, standard_templates
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits


def test_span_offsets_refer_to_original_text(spark):
    # The question and answer are synthetic.
    benchmark_df = spark.createDataFrame(
        [
            (10, "Which café serves the best tea?", "The Blue Door"),
            (9, None, "blue door"),
        ],
        "item_id int, question string, answer string",
    )
    text = "Ünï 😀 WHICH  café,\nserves the best cake? 😀 It is the blue-door! Not the blue doors."
    docs_df = with_conflicting_columns(
        numbered(spark, ["which café", "serves the", text]).coalesce(1)
    )
    rule = ContaminationRule(("question", "answer"), window_words=4)
    matches_df = find_contamination(docs_df.orderBy("doc_id"), benchmark_df, rule)
    (matched_row,) = matches_df.filter("n_hit > 0").collect()
    assert [text[span.start : span.stop] for span in matched_row.spans] == [
        "WHICH  café,\nserves the best",
        "the blue-door",
    ]
    assert (matched_row.n_words, matched_row.n_hit, matched_row.item_ids) == (
        18,
        8,
        ["10", "9"],
    )


def test_drops_documents_at_five_percent_contamination_threshold(spark):
    texts = ["answer" + " filler" * 19, "answer" + " filler" * 20, None, ""]
    docs_df = with_conflicting_columns(numbered(spark, texts))
    filtered_df = drop_contaminated(
        docs_df, table(spark, "benchmark", [(1, "Answer.")])
    )
    assert to_row_multiset(filtered_df) == to_row_multiset(docs_df.filter("doc_id > 0"))
    assert drop_contaminated(docs_df, table(spark, "benchmark", [])).count() == 4


def test_sharded_automata_match_single_automaton(spark):
    rows = generate_edge_case_rows()
    docs_df = documents(spark, rows)
    benchmark_df = table(spark, "benchmark", generate_edge_case_benchmark(rows))
    unsharded, sharded = (
        sorted(
            map(
                str,
                find_contamination(
                    docs_df, benchmark_df, automaton_bytes=size
                ).collect(),
            )
        )
        for size in (10**6, 1500)
    )
    assert sharded == unsharded


def test_detects_every_standard_template_at_correct_offset(spark):
    templates = (*BASE_PHRASES, *NOTICES)
    docs_df = numbered(
        spark, [f"Two words.\n{text.upper()} and more" for _, text in templates]
    )
    matches_df = find_licenses(
        with_conflicting_columns(docs_df), standard_templates(spark)
    )
    actual = set(
        to_row_multiset(matches_df, "doc_id", "label", "first_word", "similarity")
    )
    assert actual >= {(n, label, 2, 1.0) for n, (label, _) in enumerate(templates)}
    assert {row[:2] for row in actual} == {
        (n, label) for n, (label, _) in enumerate(templates)
    }


@pytest.mark.parametrize(
    "limits", [DEFAULT_LIMITS, Limits(group_rows=3, broadcast_bytes=0)]
)
def test_adjacent_alignment_diagonals_are_merged_and_verified(spark, limits):
    # A synthetic 40-word license.
    words = [f"clause{n}" for n in range(40)]
    edited_words = [
        *words[:10],
        "x",
        "y",
        *words[10:20],
        *words[21:30],
        "z",
        *words[31:],
    ]
    texts = [
        ["before", *edited_words, "after"],
        [*words, *words],
        words[8:],
        words[9:],
        [*words[20:], *words[:20]],
        generate_words(random.Random(1), 100),
    ]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    template_rows = [("own", " ".join(words))] * 2 + [
        ("short", "clause1 clause2"),
        ("none", None),
    ]
    templates_df = spark.createDataFrame(template_rows, "label string, text string")
    matches_df = find_licenses(
        documents(spark, [*rows, rows[0]]), templates_df, limits=limits
    )
    assert sorted(
        to_row_multiset(
            matches_df, "doc_id", "first_word", "n_words", "similarity"
        ).elements()
    ) == [
        (0, 1, 41, 0.9),
        (1, 0, 40, 1.0),
        (1, 40, 40, 1.0),
        (2, 0, 32, 0.8),
    ]
