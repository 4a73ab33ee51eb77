"""Test nearest-neighbour toxicity scoring. The insults in these texts are made-up words."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import (
    generate_edge_case_rows,
    to_row_multiset,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)
from wagebasket.llm import jobs
from wagebasket.llm.block_max import BlockMaxIndex
from wagebasket.llm.toxicity import ToxicitySettings, drop_toxic, score_toxicity

INSULTS = ("grak", "snorp", "blug", "vex")


def make_labelled_corpus(n_docs: int = 600) -> tuple[list[tuple], list[tuple]]:
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(1000, 1000 + n_docs):
        insults = (
            rng.choices(INSULTS, k=rng.randint(2, 6)) if rng.random() < 0.2 else []
        )
        rows.append(
            (doc_id, " ".join(generate_words(rng, rng.randint(5, 200), 900) + insults))
        )
        labels.append((doc_id, int(bool(insults))))
    return rows, labels


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_block_max_index_matches_brute_force_search(block_size):
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 4, (1500, 30)) * (
        rng.random((1500, 30)) < 0.5 / np.arange(1, 31)
    )
    vectors = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    examples, queries = vectors[:1200], vectors[1200:]
    index = BlockMaxIndex(*examples.nonzero(), examples[examples > 0], 30, block_size)
    for query in queries:
        cosines = (examples @ query).round(9)
        expected = [
            n for n in np.argsort(-cosines, kind="stable")[:10] if cosines[n] > 0
        ]
        neighbours, similarities = index.nearest(
            query.nonzero()[0], query[query > 0], 10
        )
        assert neighbours.tolist() == expected
        assert similarities == pytest.approx(cosines[expected])


def test_evidence_lists_nearest_neighbours_by_tf_idf_cosine_similarity(spark):
    rows, labels = make_labelled_corpus()
    term_counts = {
        doc_id: Counter(w for w in text.split() if w in INSULTS)
        for doc_id, text in rows
    }
    doc_frequencies = Counter(
        word for doc_terms in term_counts.values() for word in doc_terms
    )

    def vectorise(doc_id: int) -> np.ndarray:
        weights = [
            (
                (1 + math.log(n)) * (1 + math.log(601 / (1 + doc_frequencies[word])))
                if n
                else 0
            )
            for word, n in ((word, term_counts[doc_id][word]) for word in INSULTS)
        ]
        return np.array(weights) / (np.linalg.norm(weights) or 1)

    examples = np.array([vectorise(doc_id) for doc_id, _ in labels[:400]])
    scored_df = score_toxicity(
        documents(spark, rows), table(spark, "labels", labels[:400])
    )
    for row in scored_df.collect():
        cosines = sorted(examples @ vectorise(row.doc_id), reverse=True)[:15]
        assert [e.similarity for e in row.evidence] == pytest.approx(
            [c for c in cosines if c]
        )
        for neighbour in row.evidence:
            assert neighbour.similarity == pytest.approx(
                vectorise(neighbour.doc_id) @ vectorise(row.doc_id)
            )
        assert row.score == pytest.approx(dict(labels)[row.doc_id], abs=0.1)


def test_drops_only_toxic_rows_from_edge_case_input(spark):
    rows, labels = make_labelled_corpus()
    non_toxic_rows = generate_edge_case_rows() + [
        row for row, (_, is_toxic) in zip(rows, labels) if not is_toxic
    ]
    toxic_rows = [(None, "GRAK, vex!"), (5, "w1 " * 50_000 + "blug snorp")] * 2
    docs_df = with_conflicting_columns(
        documents(spark, generate_edge_case_rows() + rows + toxic_rows)
    )
    edge_case_labels = [(None, 1), (1000, None), (99_999, 1), labels[0]]
    labels_df = table(spark, "labels", labels[:500] + edge_case_labels)
    filtered_df = drop_toxic(
        docs_df, labels_df, settings=ToxicitySettings(max_examples=400)
    )
    assert filtered_df.columns == docs_df.columns
    assert to_row_multiset(filtered_df, "doc_id", "text") == Counter(non_toxic_rows)


@pytest.mark.parametrize(("label", "expected"), [(None, 0), (0, 0), (1, 1)])
def test_single_class_or_null_labels_produce_constant_score(spark, label, expected):
    rows, _ = make_labelled_corpus(200)
    labels_df = table(spark, "labels", [(doc_id, label) for doc_id, _ in rows])
    ((score,),) = to_row_multiset(
        score_toxicity(documents(spark, rows), labels_df), "score"
    )
    assert score == pytest.approx(expected, abs=0.1)


def test_held_out_recall_and_false_positives_meet_thresholds(spark, sample_dir):
    corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels_df = jobs.read_table(spark, corpus_dir, "labels")
    predictions_df = (
        jobs.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_row_multiset(predictions_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
