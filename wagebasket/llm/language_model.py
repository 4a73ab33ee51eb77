"""Score documents with a smoothed n-gram model represented as a weighted backoff automaton.

A state is a history seen in training, an arc is an n-gram, and a failure arc backs off to the
history without its oldest word. The model is not pruned, so it grows with the corpus and is never
fully materialized: each block of documents receives only the counts for the states and arcs that
its texts can reach, and scores its tokens in a single left-to-right pass.

With `h'` as the backoff history, probabilities are interpolated as

    P(w | h) = (count(h w) + prior(h) * P(w | h')) / (count(h) + prior(h)).

This is Witten-Bell smoothing, with the number of distinct words after `h` estimated from
`count(h)` by Heaps' law. Unigrams use additive smoothing, with one extra entry for unknown words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wagebasket.llm.blocks import Blocks, compute_grand_totals
from wagebasket.llm.documents import text_or_empty
from wagebasket.llm.tasks import CHUNK_BYTES, Columns, count_values
from wagebasket.llm.words import LOWER_CASE, Words, chain

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)

# Sentinel hashes for the start-of-text padding and the end-of-text token.
_START, _END = 1, 2
_EMPTY_HISTORY = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters, where `prior(h)` is `heaps_factor * count(h) ** heaps_exponent`."""

    added_count: float = 0.1
    heaps_factor: float = 30.0
    heaps_exponent: float = 0.6

    def prior(self, counts: np.ndarray) -> np.ndarray:
        return self.heaps_factor * np.maximum(counts, 1) ** self.heaps_exponent


DEFAULT_SMOOTHING = Smoothing()


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on the rows that are not `held_out`, and score every row.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the
    text's log10 probability under the unigram (`base_score`) and n-gram (`score`) models.

    A null or empty text has only the end token. A null `held_out` is treated as true. Duplicate
    rows are each used for training and scored. Without training rows every score is 0. Other
    columns are ignored.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(True)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    blocks = Blocks.of(texts, block_bytes)
    # Count the highest-order n-grams first, while disk usage is lowest: they need the most space.
    counts = [
        blocks.totals(partial(_count_training_ngrams, n)) for n in range(order, 0, -1)
    ][::-1]
    score_fn = partial(_score_block, smoothing, *compute_grand_totals(counts[0]))
    return blocks.apply(counts, score_fn, _SCORES_SCHEMA)


class _TokenStream:
    """The texts of a block, concatenated into one stream of token hashes."""

    def __init__(self, rows: pa.RecordBatch):
        words = Words(rows["text"], LOWER_CASE)
        self.hashes = np.insert(words.hashes(), words.bounds[1:], _END)
        self.lengths = words.counts() + 1
        self.firsts = np.cumsum(self.lengths) - self.lengths

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n from 1 to `order`."""
        hashes = self.hashes
        yield hashes
        for _ in range(order - 1):
            hashes = chain(self.preceding(hashes, _START), self.hashes)
            yield hashes

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.firsts)


def _count_training_ngrams(
    n: int, _block: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-grams of a block, with their counts in its training texts."""
    tokens = _TokenStream(rows)
    *_, ngrams = tokens.ngrams(n)
    is_held_out = np.repeat(
        rows["held_out"].to_numpy(zero_copy_only=False), tokens.lengths
    )
    keys, counts = count_values(ngrams)
    held_out_keys, held_out_counts = count_values(ngrams[is_held_out])
    counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
    return keys, counts


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with arcs keyed by `state * n_symbols + symbol` and a failure arc per state."""

    order: int
    n_symbols: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def read(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol in a stream of end-token-terminated texts.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        `order - 1` symbols, so each lane is warmed up on that many symbols before its start.
        """
        lane_starts = np.arange(0, len(symbols), _LANE_TOKENS)
        states = np.full(len(lane_starts), _EMPTY_HISTORY)
        weights = [
            self._advance(states, symbols.take(lane_starts + step, mode="wrap"))
            for step in range(1 - self.order, _LANE_TOKENS)
        ]
        return np.column_stack(weights[self.order - 1 :]).ravel()[: len(symbols)]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance `states` in place, backing off until an arc matches, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_symbols + symbols[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights


def _build_automaton(
    tokens: _TokenStream,
    ngram_ids: list[np.ndarray],
    counts: list[np.ndarray],
    unigram_probabilities: np.ndarray,
    smoothing: Smoothing,
) -> BackoffAutomaton:
    """Build the part of the automaton that is reachable from one block.

    For each n, `ngram_ids` holds the id of the n-gram ending at each token, and `counts` holds the
    training count per id. Each history length has one state per n-gram plus a padded start state.
    """
    symbols, n_symbols = ngram_ids[0], len(counts[0])
    end_symbol = symbols[-1]
    state_offsets = np.cumsum([1, *(len(level) + 1 for level in counts[:-1])])
    start_states = state_offsets - 1

    # The empty history has an arc for every word. Arcs for unknown words are self-loops.
    probabilities = unigram_probabilities
    arc_keys = np.arange(n_symbols)
    targets = np.where(
        (counts[0] > 0) & (len(counts) > 1), 1 + arc_keys, _EMPTY_HISTORY
    )
    arcs = [(arc_keys, targets, probabilities)]
    failure_arcs = [([_EMPTY_HISTORY], [1.0])]
    backoff_states = np.full(n_symbols, _EMPTY_HISTORY)

    for length in range(1, len(counts)):
        history_counts = np.append(counts[length - 1], counts[0][end_symbol])
        priors = smoothing.prior(history_counts)
        totals = history_counts + priors
        failure_arcs.append(
            (np.append(backoff_states, start_states[length - 1]), priors / totals)
        )

        positions = np.empty(len(counts[length]), np.int64)
        positions[ngram_ids[length]] = np.arange(len(symbols))
        histories = tokens.preceding(ngram_ids[length - 1], len(history_counts) - 1)[
            positions
        ]
        suffixes = ngram_ids[length - 1][positions]
        pseudocounts = priors[histories] * probabilities[suffixes]
        probabilities = (counts[length] + pseudocounts) / totals[histories]

        arc_keys = (state_offsets[length - 1] + histories) * n_symbols + symbols[
            positions
        ]
        targets = backoff_states = state_offsets[length - 1] + suffixes
        if length + 1 < len(counts):
            targets = state_offsets[length] + np.arange(len(positions))
        seen = counts[length] > 0
        arcs.append((arc_keys[seen], targets[seen], probabilities[seen]))

    arc_keys, targets, probabilities = map(np.concatenate, zip(*arcs))
    targets[arc_keys % n_symbols == end_symbol] = start_states[-1]
    failure_targets, backoff_factors = map(np.concatenate, zip(*failure_arcs))
    return BackoffAutomaton(
        order=len(counts),
        n_symbols=n_symbols,
        arcs=pd.Index(arc_keys),
        arc_targets=targets,
        arc_weights=np.log10(probabilities),
        failure_targets=failure_targets,
        failure_weights=np.log10(backoff_factors),
    )


def _score_block(
    smoothing: Smoothing,
    vocabulary: int,
    train_tokens: int,
    _block: int,
    rows: pa.RecordBatch,
    counts: list[np.ndarray],
) -> Columns:
    tokens = _TokenStream(rows)
    ngram_ids = [
        np.unique(keys, return_inverse=True)[1] for keys in tokens.ngrams(len(counts))
    ]
    symbols = ngram_ids[0]
    alpha = smoothing.added_count
    unigram_probabilities = (counts[0] + alpha) / (
        train_tokens + alpha * (vocabulary + 1)
    )
    automaton = _build_automaton(
        tokens, ngram_ids, counts, unigram_probabilities, smoothing
    )
    return {
        "doc_id": rows["doc_id"],
        "held_out": rows["held_out"],
        "n_tokens": tokens.lengths,
        "n_known": tokens.sum_by_text(np.sign(counts[0])[symbols]),
        "train_tokens": np.full(len(rows), train_tokens),
        "base_score": tokens.sum_by_text(np.log10(unigram_probabilities)[symbols]),
        "score": tokens.sum_by_text(automaton.read(symbols)),
    }
