"""Tests for line, exact and substring deduplication."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, sha2, when

from tests.llm.corpora import (
    generate_edge_case_rows,
    to_row_multiset,
    documents,
    apply_random_edits,
    numbered,
    generate_words,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.plans import watched_plans
from wagebasket.llm import exact_dedup, line_dedup, substring_dedup
from wagebasket.llm.substring_dedup import ShardSizes, remove_repeated_spans
from wagebasket.llm.suffix_automaton import RepeatAutomaton
from wagebasket.llm.words import VERBATIM, Words
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits

TINY_LIMITS = Limits(group_rows=3, broadcast_bytes=100)


def test_duplicate_line_is_kept_only_in_first_document(spark):
    rows = [
        (1, "a shared line\na shared line\ntoo short"),
        (2, "own first line\n  A SHARED LINE\r\ntoo short\n\na shared line"),
        (None, "a shared line"),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    bitmaps = line_dedup.build_keep_bitmaps(docs)
    runs = {row.doc_id: row.keep_runs for row in bitmaps.collect()}
    assert runs == {2: [(0, 1), (2, 2)], None: []}

    expected_text = "own first line\ntoo short\n"
    for limits in (DEFAULT_LIMITS, TINY_LIMITS):
        cleaned = line_dedup.apply_keep_bitmaps(docs, bitmaps, limits)
        assert set(
            to_row_multiset(cleaned, "doc_id", "text", "n_lines", "n_dropped", "lines")
        ) == {
            (1, rows[0][1], 3, 0, "own lines"),
            (2, expected_text, 5, 2, "own lines"),
            (None, "", 1, 1, "own lines"),
            (3, None, 1, 0, "own lines"),
        }
    deduplicated = line_dedup.drop_shared_lines(docs)
    assert deduplicated.columns == docs.columns
    assert set(to_row_multiset(deduplicated, "doc_id", "text")) == {
        rows[0],
        (2, expected_text),
        (3, None),
    }


def test_frequent_line_is_deduplicated_across_partitions_and_batches(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    texts = [
        "the same footer\n" * 100,
        *(f"own line {n:03}\nthe same footer" for n in range(150)),
    ]
    docs = numbered(spark, texts)
    cleaned = line_dedup.apply_keep_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    assert dict(to_row_multiset(cleaned, "doc_id", "n_dropped").keys()) == {
        n: min(n, 1) for n in range(151)
    }


@pytest.mark.parametrize("limits", [DEFAULT_LIMITS, TINY_LIMITS])
def test_exact_dedup_keeps_one_row_per_text_regardless_of_filter_size(spark, limits):
    rows = generate_edge_case_rows() + [(7, "a hot text")] * 50
    max_id_by_text = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        max_id_by_text[text or ""] = doc_id
    group_sizes = Counter(text or "" for _, text in rows)

    docs = with_conflicting_columns(documents(spark, rows))
    marked = exact_dedup.mark_exact_duplicates(docs, limits)
    assert to_row_multiset(marked, "doc_id", "keep_id", "group_size") == Counter(
        (doc_id, max_id_by_text[text or ""], group_sizes[text or ""])
        for doc_id, text in rows
    )
    assert to_row_multiset(marked.filter("kept"), "doc_id") == Counter(
        zip(max_id_by_text.values())
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs, limits)
    assert deduplicated.columns == docs.columns
    assert to_row_multiset(
        deduplicated, coalesce("text", lit("")), "doc_id"
    ) == Counter(max_id_by_text.items())


def test_duplicate_filter_has_few_false_positives(spark):
    text = when(col("id") < 200, col("id") % 100).otherwise(col("id")).cast("string")
    hashed = spark.range(20_000).select("id", sha2(text, 256).alias("text_sha256"))
    _, candidates = exact_dedup.split_duplicate_candidates(hashed)
    assert candidates.filter("id < 200").count() == 200
    assert candidates.count() < 240


def find_duplicate_word_positions(
    texts: list[list[str]], ngram_size: int
) -> list[set[int]]:
    def get_ngrams(words):
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    counts = Counter(ngram for words in texts for ngram in get_ngrams(words))
    return [
        {
            i + j
            for i, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for j in range(ngram_size)
        }
        for words in texts
    ]


@pytest.mark.parametrize(
    ("min_words", "sizes"),
    [
        (35, ShardSizes(shard_words=2000)),
        (9, ShardSizes(shard_words=300)),
        (35, ShardSizes(broadcast_words=0)),
        (35, ShardSizes(shard_words=200, broadcast_words=0, block_bytes=3000)),
        (9, ShardSizes(shard_words=600, broadcast_words=0, block_bytes=3000)),
        (2, ShardSizes(shard_words=600, broadcast_words=0, block_bytes=9000)),
    ],
)
def test_repeated_spans_match_brute_force_in_every_plan(spark, min_words, sizes):
    rng = random.Random(2)
    base_words = generate_words(rng, 120, vocabulary=2)
    rows = generate_edge_case_rows() + [
        (n, " ".join(apply_random_edits(rng, base_words, 4, 2))) for n in range(20)
    ]
    texts = [split_on_whitespace(text) for _, text in rows]
    expected = Counter(
        (
            doc_id,
            len(words),
            frozenset(removed),
            *(w for i, w in enumerate(words) if i not in removed),
        )
        for (doc_id, _), words, removed in zip(
            rows, texts, find_duplicate_word_positions(texts, min_words)
        )
    )

    actual = Counter()
    docs = with_conflicting_columns(documents(spark, rows))
    for row in remove_repeated_spans(docs, min_words, sizes).collect():
        removed = frozenset(
            start + i for start, length in row.removed for i in range(length)
        )
        assert len(removed) == row.n_removed
        assert not any(start - 1 in removed for start, _ in row.removed)
        actual[row.doc_id, row.n_words, removed, *split_on_whitespace(row.text)] += 1
    assert actual == expected


def test_passage_common_to_all_blocks_is_not_shuffled_as_text(spark):
    footer = " ".join(generate_words(random.Random(3), 60))
    docs = numbered(spark, [f"{footer} own{n}" for n in range(120)])
    passage_bytes = []

    def record_passage_bytes(df):
        if "passage" in df.columns:
            passage_bytes.append(df.selectExpr("sum(length(passage))").first()[0] or 0)

    with watched_plans(record_passage_bytes):
        cleaned = remove_repeated_spans(docs, 35, ShardSizes(3500, 0, block_bytes=500))
    assert to_row_multiset(cleaned, "text") == Counter(
        (f" own{n}",) for n in range(120)
    )
    assert passage_bytes == [0]


def assert_shard_matches_brute_force(texts: list[str], min_words: int) -> None:
    words = Words(pa.array(texts), VERBATIM)
    spans = zip(*substring_dedup._find_repeated_spans(words, min_words))
    expected_positions = find_duplicate_word_positions(
        [text.split() for text in texts], min_words
    )
    assert {pos for span in spans for pos in range(*span)} == {
        offset + pos
        for offset, positions in zip(words.bounds, expected_positions)
        for pos in positions
    }


def test_near_duplicates_are_added_to_automaton_only_once(monkeypatch):
    base_words = generate_words(random.Random(4), 400)
    texts = [
        " ".join([*base_words[:n], f"edit{n}", *base_words[n:]])
        for n in range(0, 400, 10)
    ]
    indexed_words = []

    def automaton_spy(passages):
        indexed_words.extend(word for passage in passages for word in passage.split())
        return RepeatAutomaton(passages)

    monkeypatch.setattr(substring_dedup, "RepeatAutomaton", automaton_spy)
    assert_shard_matches_brute_force(texts, 35)
    assert len(indexed_words) == len(base_words)


@pytest.mark.parametrize("colliding", [False, True])
@given(
    st.sets(
        st.text("abc", min_size=3, max_size=14).map(" ".join), min_size=1, max_size=5
    )
)
def test_shard_finds_repeated_spans_despite_hash_collisions(colliding, texts):
    with pytest.MonkeyPatch.context() as patch:
        if colliding:
            patch.setattr(
                Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
            )
        assert_shard_matches_brute_force(sorted(texts), 3)


def test_span_removal_preserves_surrounding_whitespace(spark):
    docs = numbered(spark, ["Tïtle\n\na b\tc\nend", "a  b c", None])
    cleaned = remove_repeated_spans(docs, min_words=3)
    assert set(to_row_multiset(cleaned, "doc_id", "text")) == {
        (0, "Tïtle\n\n\nend"),
        (1, ""),
        (2, ""),
    }


runs = st.lists(st.sampled_from("abc"), max_size=12).map("".join)


@given(st.dictionaries(runs, st.integers(1, 2), max_size=4), runs)
def test_matching_statistics_equal_longest_repeated_suffix_lengths(passages, text):
    counts = Counter()
    for passage, frequency in passages.items():
        for stop in range(len(passage) + 1):
            counts.update([passage[start:stop] for start in range(stop)] * frequency)
    expected = [
        max(
            (stop - start for start in range(stop) if counts[text[start:stop]] > 1),
            default=0,
        )
        for stop in range(1, len(text) + 1)
    ]
    automaton = RepeatAutomaton(
        {" ".join(passage).encode(): n for passage, n in passages.items()}
    )
    assert automaton.matching_statistics(" ".join(text).encode()) == expected
