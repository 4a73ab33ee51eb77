"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

A few words can make a long text toxic, but would not affect its neighbours if every word were a
feature. The vocabulary is therefore limited to terms associated with toxic labels. Each document is
a TF-IDF vector over those terms, with document frequencies from the whole corpus. Exact nearest
neighbours by cosine similarity come from a broadcast block-max index, and Platt scaling converts
their similarity-weighted vote into a probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    log,
    try_divide,
    zeroifnull,
)

from wagebasket.llm.block_max import BlockMaxIndex
from wagebasket.llm.documents import KEY, key_columns, select_keyed_texts
from wagebasket.llm.tasks import (
    Columns,
    apply_text_model,
    map_chunks,
    checkpoint_and_free_shuffles,
    count_values,
)
from wagebasket.llm.words import ALPHANUMERIC, Words
from wagebasket.operators.joins import join_null_safe, join_skewed

_EXAMPLES_SCHEMA = (
    "doc_id bigint, text_key bigint, toxic double, calibrates boolean, "
    "terms array<int>, counts array<int>"
)
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: bigint, similarity: double, toxic: double>>"

# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.3

_STEM_BYTES = 5
# One in this many examples is held out of vocabulary selection and used for calibration.
_CALIBRATION_INTERVAL = 5
# Initial (intercept, slope) for Platt scaling, and the L2 penalty for deviating from them.
_DEFAULT_CURVE, _CURVE_PENALTY = (-4.0, 8.0), 0.2


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity classifier.

    `max_examples` caps the labelled sample and, together with `max_terms`, the index size. A term
    is selected if its likelihood-ratio statistic is at least `min_evidence` and it multiplies the
    odds of toxicity by at least `min_odds_ratio`.
    """

    neighbours: int = 15
    max_examples: int = 40_000
    max_terms: int = 1024
    min_evidence: float = 20.0
    min_odds_ratio: float = 20.0


DEFAULT_SETTINGS = ToxicitySettings()


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and its nearest examples as `evidence`.

    `labels` has `doc_id` and `toxic` (0 or 1) for a subset of the documents. A score depends only
    on the text. Texts with no vocabulary terms, including null and empty texts, have no neighbours
    and get the baseline score for a zero vote.

    Null labels and labels for null or unknown ids are ignored. Identical texts are deduplicated
    into one example with the mean of their labels. Ties between neighbours are broken
    deterministically by text. Duplicate rows each get an output row. Other columns are ignored.
    """
    classifier = _fit_classifier(docs, labels, settings)
    return apply_text_model(
        docs, classifier.judge, _PREDICTION_SCHEMA, with_rows=False
    ).drop("text_key")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    settings: ToxicitySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, keeping all columns."""
    scored = apply_text_model(
        docs,
        _fit_classifier(docs, labels, settings).judge,
        _PREDICTION_SCHEMA,
        with_rows=True,
    )
    return scored.where(col("score") < threshold).select("row.*")


def _fit_classifier(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> "_Voters":
    texts = select_keyed_texts(docs)
    sample = checkpoint_and_free_shuffles(
        _sample_labelled_texts(docs, labels, settings.max_examples)
    )
    labelled = join_null_safe(texts, broadcast(sample), KEY, "inner")
    examples = checkpoint_and_free_shuffles(labelled.dropDuplicates(["text_key"]))

    vocabulary = _select_terms(examples.where("NOT calibrates"), settings)
    idf = _inverse_document_frequencies(texts, vocabulary)
    vectors = map_chunks(
        examples, partial(_vectorise_examples, vocabulary), _EXAMPLES_SCHEMA
    ).toArrow()
    return _Voters(vectors, vocabulary, idf, settings.neighbours)


def _sample_labelled_texts(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` labelled texts deterministically by taking the smallest hashes."""
    by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        col("doc_id").cast("long")
    )
    mean_labels = checkpoint_and_free_shuffles(
        by_id.agg(avg(col("toxic").cast("double"))).toDF("doc_id", "toxic")
    )
    return (
        join_skewed(
            checkpoint_and_free_shuffles(docs.select(key_columns())),
            mean_labels,
            ["doc_id"],
        )
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), avg("toxic").alias("toxic"))
        .orderBy("text_key")
        .limit(size)
        .withColumn("calibrates", col("text_key") % _CALIBRATION_INTERVAL == 0)
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and of the stem of every longer word."""
    words = Words(texts, ALPHANUMERIC)
    text_indices = words.owners()
    has_stem = words.ends - words.starts > _STEM_BYTES
    stem_hashes = ~words.hashes(_STEM_BYTES)[has_stem]
    return np.append(text_indices, text_indices[has_stem]), np.append(
        words.hashes(), stem_hashes
    )


def _count_term_labels(rows: pa.RecordBatch) -> Columns:
    text_indices, hashes = _extract_terms(rows["text"])
    codes, terms = pd.factorize(hashes)
    codes, text_indices = np.divmod(
        count_values(codes * len(rows) + text_indices)[0], len(rows)
    )
    return {
        "term": terms.view(np.int64),
        "texts": np.bincount(codes),
        "toxic": np.bincount(codes, rows["toxic"].to_numpy()[text_indices]),
    }


def _select_terms(examples: DataFrame, settings: ToxicitySettings) -> pd.Index:
    """Return hashes of the terms associated with toxicity by Dunning's likelihood-ratio test."""
    total_texts, total_toxic = examples.agg(count("*"), F.sum("toxic")).first()
    schema = "term bigint, texts bigint, toxic double"
    terms = (
        map_chunks(examples, _count_term_labels, schema)
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )

    n_texts, n_toxic = col("texts"), col("toxic")
    n_other_texts = total_texts - n_texts
    n_other_toxic = (total_toxic or 0) - n_toxic
    llr = 2 * (
        _log_likelihood(n_toxic, n_texts)
        + _log_likelihood(n_other_toxic, n_other_texts)
        - _log_likelihood(n_toxic + n_other_toxic, n_texts + n_other_texts)
    )
    odds_ratio = _odds(n_toxic, n_texts) / _odds(
        n_toxic + n_other_toxic, n_texts + n_other_texts
    )
    selected = (
        terms.where(
            (llr >= settings.min_evidence) & (odds_ratio >= settings.min_odds_ratio)
        )
        .orderBy(llr.desc(), "term")
        .limit(settings.max_terms)
    )
    return pd.Index(
        np.array([row.term for row in selected.collect()], np.int64).view(np.uint64)
    )


def _log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
    by_class = [
        zeroifnull(n * log(try_divide(n, n_texts)))
        for n in (n_toxic, n_texts - n_toxic)
    ]
    return by_class[0] + by_class[1]


def _odds(n_toxic: Column, n_texts: Column) -> Column:
    return (n_toxic + 0.5) / (n_texts - n_toxic + 0.5)


def _count_terms(vocabulary: pd.Index, texts: pa.Array) -> Columns:
    """Return each text's vocabulary indices (`terms`) and term frequencies (`counts`)."""
    text_indices, hashes = _extract_terms(texts)
    terms = vocabulary.get_indexer(hashes)
    pair_keys, counts = count_values(
        text_indices[terms >= 0] * len(vocabulary) + terms[terms >= 0]
    )
    text_indices, terms = np.divmod(pair_keys, len(vocabulary))
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return {
        "terms": pa.ListArray.from_arrays(offsets, terms),
        "counts": pa.ListArray.from_arrays(offsets, counts),
    }


def _vectorise_examples(vocabulary: pd.Index, rows: pa.RecordBatch) -> Columns:
    return dict(zip(rows.column_names, rows.columns)) | _count_terms(
        vocabulary, rows["text"]
    )


def _inverse_document_frequencies(texts: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    def count_docs(rows: pa.RecordBatch) -> Columns:
        terms, n_texts = count_values(
            _count_terms(vocabulary, rows["text"])["terms"].values.to_numpy()
        )
        return {"term": terms, "n_texts": n_texts}

    doc_frequencies = np.zeros(len(vocabulary))
    counts = (
        map_chunks(texts, count_docs, "term bigint, n_texts bigint")
        .groupBy("term")
        .sum("n_texts")
    )
    for term, n_texts in counts.collect():
        doc_frequencies[term] = n_texts
    return 1 + np.log((1 + texts.count()) / (1 + doc_frequencies))


class _Voters:
    """A k-NN classifier over indexed, labelled examples, calibrated with Platt scaling."""

    def __init__(
        self,
        examples: pa.Table,
        vocabulary: pd.Index,
        idf: np.ndarray,
        n_neighbours: int,
    ):
        self._vocabulary = vocabulary
        self._rarities = idf
        self._neighbours = n_neighbours
        # Sort so that examples with the same terms share blocks, keeping block-max bounds tight.
        sort_keys = list(
            zip(examples["terms"].to_pylist(), examples["text_key"].to_pylist())
        )
        order = sorted(range(len(examples)), key=sort_keys.__getitem__)
        examples = examples.take(np.array(order, np.int64))
        self._ids = examples["doc_id"].to_numpy()
        self._labels = examples["toxic"].to_numpy()

        vectors = self._unit_vectors(examples)
        sizes = [len(terms) for terms, _ in vectors]
        terms, weights = map(np.concatenate, zip(self._unit_vector([], []), *vectors))
        example_indices = np.repeat(np.arange(len(examples)), sizes)
        self._index = BlockMaxIndex(example_indices, terms, weights, len(idf))

        calibration_indices = np.flatnonzero(examples["calibrates"].to_numpy())
        votes = [self._vote_without(i, *vectors[i]) for i in calibration_indices]
        self._curve = _fit_platt_scaling(
            np.array(votes), self._labels[calibration_indices]
        )

    def judge(self, texts: pa.Array) -> Columns:
        votes, evidence = [], []
        for terms, weights in self._unit_vectors(_count_terms(self._vocabulary, texts)):
            indices, similarities = self._index.nearest(
                terms, weights, self._neighbours
            )
            votes.append(self._vote(indices, similarities))
            neighbour_columns = (
                self._ids[indices],
                similarities,
                self._labels[indices],
            )
            evidence.append(
                list(zip(*(column.tolist() for column in neighbour_columns)))
            )
        scores = _logistic(self._curve[0] + self._curve[1] * np.array(votes))
        return {"score": scores, "evidence": evidence}

    def _unit_vectors(
        self, rows: pa.Table | Columns
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        columns = (
            rows[name].to_numpy(zero_copy_only=False) for name in ("terms", "counts")
        )
        return list(map(self._unit_vector, *columns))

    def _unit_vector(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        terms = np.asarray(terms, np.int64)
        weights = (1 + np.log(counts)) * self._rarities[terms]
        return terms, weights / np.sqrt(weights @ weights)

    def _vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the similarity-weighted fraction of toxic neighbours.

        Smoothing with one non-toxic pseudo-count limits the influence of distant neighbours.
        """
        weights = similarities**2
        return weights @ self._labels[indices] / (1 + weights.sum())

    def _vote_without(
        self, excluded_index: int, terms: np.ndarray, weights: np.ndarray
    ) -> float:
        indices, similarities = self._index.nearest(
            terms, weights, self._neighbours + 1
        )
        remaining = np.flatnonzero(indices != excluded_index)[: self._neighbours]
        return self._vote(indices[remaining], similarities[remaining])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling intercept and slope, damping Newton steps to prevent overshooting."""
    features = np.column_stack([np.ones(len(votes)), votes])
    coefs, step = np.array(_DEFAULT_CURVE), np.ones(2)
    while np.abs(step).sum() > 1e-9:
        probs = _logistic(features @ coefs)
        gradient = features.T @ (probs - labels) + _CURVE_PENALTY * (
            coefs - _DEFAULT_CURVE
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _CURVE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / (1 + np.abs(step).sum())
    return coefs
