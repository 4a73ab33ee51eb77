"""Test the n-gram backoff automaton against a recursive reference implementation."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    lowercase_ascii,
    numbered,
    generate_words,
    split_on_whitespace,
    with_conflicting_columns,
)
from wagebasket.llm import jobs
from wagebasket.llm.language_model import score_documents

START, END = 0, 1


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter()
        self.history_counts = Counter()
        for history, word in (ngram for text in texts for ngram in self.steps(text)):
            for offset in range(order):
                self.counts[history[offset:], word] += 1
                self.history_counts[history[offset:]] += 1
        self.words = {word for _, word in self.counts}

    def steps(self, text: str | None) -> list[tuple]:
        tokens = (
            *[START] * (self.order - 1),
            *split_on_whitespace(lowercase_ascii(text)),
            END,
        )
        starts = range(len(tokens) - self.order + 1)
        return [
            (tokens[i : i + self.order - 1], tokens[i + self.order - 1]) for i in starts
        ]

    def probability(self, history: tuple, word) -> float:
        count = self.counts[history, word]
        total = self.history_counts[history]
        if not history:
            return (count + 0.1) / (total + 0.1 * (len(self.words) + 1))
        prior = 30 * max(total, 1) ** 0.6
        return (count + prior * self.probability(history[1:], word)) / (total + prior)

    def figures(self, text: str | None) -> tuple:
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(word in self.words for _, word in ngrams),
            self.history_counts[()],
            sum(math.log10(self.probability((), word)) for _, word in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: (str(row[:4]), round(row[-1], 6)))


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 2**20), (2, 9000), (3, 3000), (5, 2**20)]
)
def test_scores_match_reference_model_for_any_block_size(spark, order, block_bytes):
    rows = generate_edge_case_rows()
    held_out = {doc_id: doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows}
    model = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], order
    )
    expected = [
        (doc_id, held_out[doc_id], *model.figures(text)) for doc_id, text in rows
    ]

    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_df = score_documents(
        docs_df, col("doc_id") % 3 == 0, order, block_bytes=block_bytes
    )
    assert sort_rows(scored_df.collect()) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_reference_probabilities_sum_to_one_for_each_history():
    rng = random.Random(1)
    model = ReferenceModel(
        [" ".join(generate_words(rng, 30, vocabulary=6)) for _ in range(20)], order=3
    )
    for history in [
        (START, START),
        (START, "w1"),
        ("w1", "w2"),
        ("new", "w3"),
        ("w3", "new"),
    ]:
        total = sum(
            model.probability(history, word) for word in (*model.words, "unknown")
        )
        assert total == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_documents(numbered(spark, ["a b", None]), lit(True))
    assert sort_rows(scored_df.collect()) == [
        (0, True, 3, 0, 0, 0, 0),
        (1, True, 1, 0, 0, 0, 0),
    ]


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scored_rows = jobs.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0)
        for row in scored_rows
    )
    gains = [row.score - row.base_score for row in scored_rows if row.held_out]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)
