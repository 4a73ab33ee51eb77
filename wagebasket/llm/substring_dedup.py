"""Substring deduplication: remove long repeated word sequences using suffix automata.

Automata built over the whole corpus would have to be matched against every document, so the
reference text is first filtered to passages that may contain a duplicate. Each window of
`min_words` words has an *anchor* (minimizer), the minimum hash of its shorter n-grams. Identical
windows share an anchor, so a window with a unique anchor is itself unique, and the rest can be
sharded by anchor.

A suffix automaton is built for each shard. Text is streamed through it to compute matching
statistics, and the maximal spans of matches with at least `min_words` words are removed. If the
automata are small enough in total, they are broadcast and documents are matched without a shuffle.
Otherwise, each automaton stays in its task and scans its own shard's passages, the only ones that
can match it. Building is far more expensive than matching, so in that case the automaton indexes
only the first occurrence of each potential duplicate, and a match removes both occurrences.

An anchor that is too frequent for one shard is a *hot key*. Its windows are counted by 64-bit hash
instead, so boilerplate neither overloads a task nor gets shuffled as text.
"""

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, shiftright

from wagebasket.llm.blocks import Blocks, compress
from wagebasket.llm.documents import select_keyed_texts
from wagebasket.llm.suffix_automaton import RepeatAutomaton
from wagebasket.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    arrow_schema,
    run_bounds,
    checkpoint_and_free_shuffles,
    broadcast_value,
    count_values,
)
from wagebasket.llm.words import (
    VERBATIM,
    Words,
    chain,
    merge_spans,
    mix_hashes,
    sliding_reduce,
)

_SPANS = "block bigint, start bigint, stop bigint"
# Each row holds a passage, a known duplicate span, or all of a block's hot-key windows.
_CANDIDATES = f"{_SPANS}, route bigint, passage binary, copies bigint, rows binary, n_bytes bigint"
_RESULT = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: bigint, n_words: bigint>>"
)
_NOWHERE = 0


@dataclass(frozen=True)
class ShardSizes:
    """Size limits that affect the execution plan, never the result. A word uses about 500 bytes."""

    shard_words: int = 2**16
    broadcast_words: int = 2**18
    block_bytes: int = CHUNK_BYTES


DEFAULT_SIZES = ShardSizes()


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, sizes: ShardSizes = DEFAULT_SIZES
) -> DataFrame:
    """Remove every occurrence of any repeated sequence of at least `min_words` words.

    Words are split on ASCII whitespace and compared exactly. Occurrences may be in the same
    document and may overlap. For each row, returns `doc_id`, the remaining `text` with its original
    formatting, `n_words`, `n_removed` and the `removed` spans, using zero-based word offsets.

    Null text is returned as an empty string. Duplicate rows count as repeats of each other. IDs are
    only passed through, so they may be null or non-unique. Other columns are ignored.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    blocks = Blocks.of(
        select_keyed_texts(docs).select("doc_id", "text"), sizes.block_bytes
    )
    # Each block emits one row per shard, and anchors need far fewer shards than words would.
    anchors_per_word = 2 / (_count_anchor_choices(min_words) + 1)
    anchor_blocks = replace(blocks, shards=math.ceil(blocks.shards * anchors_per_word))
    anchor_stats = [
        anchor_blocks.totals(partial(_count_anchors, min_words)),
        anchor_blocks.totals(partial(_locate_anchors, min_words), np.minimum),
    ]
    find_candidates = partial(_find_candidates, min_words, sizes.shard_words)
    candidates_df = checkpoint_and_free_shuffles(
        blocks.apply(anchor_stats, find_candidates, _CANDIDATES)
    )

    known_spans_df = candidates_df.filter("passage IS NULL AND rows IS NULL").select(
        "block", "start", "stop"
    )
    passages_df = candidates_df.filter("passage IS NOT NULL").drop("rows", "n_bytes")
    hot_windows_df = candidates_df.filter("rows IS NOT NULL").select(
        "block", "rows", "n_bytes"
    )
    spans_df = known_spans_df.union(
        _find_spans_by_automaton(blocks, passages_df, min_words, sizes)
    )
    if not hot_windows_df.isEmpty():
        window_blocks = Blocks.from_stored(hot_windows_df, sizes.block_bytes)
        spans_df = spans_df.union(_find_spans_by_count(window_blocks, min_words))
    return blocks.meet(
        checkpoint_and_free_shuffles(spans_df), _remove_block_spans, _RESULT
    )


def _count_anchor_choices(min_words: int) -> int:
    """Return the number of n-grams from which a window's anchor is selected."""
    return min_words // 3 + 1


class _WindowAnchors:
    """The anchor of each sliding window in a block, and the positions of those anchors."""

    def __init__(self, rows: pa.RecordBatch, min_words: int):
        self.words = Words(rows["text"], VERBATIM)
        self.word_hashes = self.words.hashes()
        n_choices = _count_anchor_choices(min_words)
        ngram_hashes = sliding_reduce(self.word_hashes, min_words - n_choices + 1) | 1
        self.anchors = sliding_reduce(ngram_hashes, n_choices, np.minimum).copy()
        doc_indices = self.words.owners()
        self.anchors[
            doc_indices[: len(self.anchors)] != doc_indices[min_words - 1 :]
        ] = _NOWHERE

        # An anchor never exceeds an n-gram hash in its window, so an n-gram is an anchor
        # if and only if its hash equals the largest anchor of the windows containing it.
        max_anchors = sliding_reduce(
            np.pad(self.anchors, n_choices - 1), n_choices, np.maximum
        )
        self.places = np.flatnonzero(ngram_hashes[: len(max_anchors)] == max_anchors)
        # Rehash the minima, which would otherwise be skewed towards the lowest key range.
        self.placed_keys = mix_hashes(ngram_hashes[self.places])


def _count_anchors(min_words: int, _block: int, rows: pa.RecordBatch):
    return count_values(_WindowAnchors(rows, min_words).placed_keys)


def _locate_anchors(min_words: int, block: int, rows: pa.RecordBatch):
    """Return the distinct anchors and their first positions, offset by a hash of the block ID."""
    windows = _WindowAnchors(rows, min_words)
    anchors, first_indices = np.unique(windows.placed_keys, return_index=True)
    block_start = int(mix_hashes(np.array([block], np.uint64))[0] >> 2)
    return anchors, block_start + windows.places[first_indices]


def _route_windows(
    windows: _WindowAnchors,
    counts: np.ndarray,
    first_positions: np.ndarray,
    min_words: int,
    shard_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's routing key and the start positions of hot-key windows.

    Identical windows share a routing key. So do anchors whose first occurrences are close together,
    which keeps a duplicated page in one passage. More frequent anchors use narrower position
    buckets, bounding the number of words per key. Unique and hot anchors map to `_NOWHERE`.
    """
    frequency_tiers = np.ceil(np.log2(counts) / 3).astype(np.int64)
    bucket_widths = np.maximum(shard_words >> 3 * frequency_tiers, 1)
    anchor_routes = (
        chain(
            (first_positions // bucket_widths).astype(np.uint64),
            mix_hashes(frequency_tiers.astype(np.uint64)),
        )
        | 1
    )
    is_hot = counts > max(1, shard_words // min_words)
    anchor_routes[(counts < 2) | is_hot] = _NOWHERE

    valid_starts = np.flatnonzero(windows.anchors != _NOWHERE)
    anchor_indices = np.searchsorted(
        count_values(windows.placed_keys)[0], mix_hashes(windows.anchors[valid_starts])
    )
    routes = np.full(len(windows.anchors), _NOWHERE, np.uint64)
    routes[valid_starts] = anchor_routes[anchor_indices]
    return routes.view(np.int64), valid_starts[is_hot[anchor_indices]]


def _find_candidates(
    min_words: int,
    shard_words: int,
    block: int,
    rows: pa.RecordBatch,
    totals: list[np.ndarray],
) -> Columns:
    windows = _WindowAnchors(rows, min_words)
    routes, hot_starts = _route_windows(windows, *totals, min_words, shard_words)
    tables = [
        *_build_passages(windows.words, routes, min_words),
        _hash_windows(windows, hot_starts, min_words),
    ]
    candidates = pa.concat_tables(tables, promote_options="default")
    return {
        "block": np.full(len(candidates), block),
        **dict(zip(candidates.column_names, candidates.columns)),
    }


def _build_passages(
    words: Words, routes: np.ndarray, min_words: int
) -> tuple[pa.Table, pa.Table]:
    """Merge consecutive windows with the same routing key into passages, deduplicated per block.

    The second table holds the spans of passages duplicated within the block, which need no
    further verification.
    """
    bounds = run_bounds(routes)
    is_routed = routes[bounds[:-1]] != _NOWHERE
    starts = bounds[:-1][is_routed]
    stops = bounds[1:][is_routed] + min_words - 1

    text_to_id: dict[bytes, int] = {}
    texts = _extract_span_texts(words, starts, stops)
    passage_ids = np.array(
        [text_to_id.setdefault(text, len(text_to_id)) for text in texts], int
    )
    _, first_indices, counts = np.unique(
        passage_ids, return_index=True, return_counts=True
    )
    passages = {
        "route": routes[starts[first_indices]],
        "passage": pa.array(list(text_to_id), pa.binary()),
        "copies": counts,
        "start": starts[first_indices],
        "stop": stops[first_indices],
    }
    is_repeated = counts[passage_ids] > 1
    known_spans = merge_spans(starts[is_repeated], stops[is_repeated])
    return pa.table(passages), pa.table(list(known_spans), ["start", "stop"])


def _extract_span_texts(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    """Extract the text of each word span."""
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[stops - 1].tolist())
    return (words.data[start:end] for start, end in byte_ranges)


def _hash_windows(
    windows: _WindowAnchors, starts: np.ndarray, min_words: int
) -> pa.Table:
    """Pack the hashes of the windows at `starts` into one stored block, or no rows if empty."""
    if not len(starts):
        return pa.schema({"rows": pa.binary(), "n_bytes": pa.int64()}).empty_table()
    keys = sliding_reduce(windows.word_hashes, min_words)[starts]
    rows = compress(pa.record_batch({"key": keys, "start": starts}))
    return pa.table({"rows": [rows], "n_bytes": [keys.nbytes]})


def _find_spans_by_count(window_blocks: Blocks, min_words: int) -> DataFrame:
    """Return the spans of windows whose hash occurs more than once."""

    def find_duplicate_spans(
        block: int, rows: pa.RecordBatch, totals: list[np.ndarray]
    ) -> Columns:
        _, key_indices = np.unique(rows["key"].to_numpy(), return_inverse=True)
        starts = rows["start"].to_numpy()[totals[0][key_indices] > 1]
        return _span_columns(block, *merge_spans(starts, starts + min_words))

    counts = window_blocks.totals(lambda _, rows: count_values(rows["key"].to_numpy()))
    return window_blocks.apply([counts], find_duplicate_spans, _SPANS)


def _find_spans_by_automaton(
    blocks: Blocks, passages_df: DataFrame, min_words: int, sizes: ShardSizes
) -> DataFrame:
    """Find duplicate spans with automata built from the passages, as word offsets per block."""
    n_words = passages_df.selectExpr("sum(stop - start)").first()[0] or 0
    n_shards = max(1, math.ceil(n_words / sizes.shard_words))
    # Drop the low bit: routing keys are odd, so an even shard count would leave half empty.
    shard = pmod(shiftright("route", 1), lit(n_shards))
    shards = passages_df.withColumn("shard", shard).groupBy("shard")
    if n_words <= sizes.broadcast_words:
        return _match_documents_broadcast(blocks, shards, min_words)
    return _match_passages_by_shard(shards, min_words)


def _match_documents_broadcast(
    blocks: Blocks, shards: GroupedData, min_words: int
) -> DataFrame:
    """Build automata on the executors, broadcast them, and match every document against each."""

    def build_automaton(shard):
        passage_counts = Counter()
        for row in shard.to_pylist():
            passage_counts[row["passage"]] += row["copies"]
        return pa.table(
            {"automaton": [cloudpickle.dumps(RepeatAutomaton(passage_counts))]}
        )

    automata_df = shards.applyInArrow(build_automaton, "automaton binary")
    load_automata = broadcast_value(
        automata_df.sparkSession, [row.automaton for row in automata_df.collect()]
    )

    def match_partition(partition_blocks):
        automata = [pickle.loads(automaton) for automaton in load_automata()]
        for block, rows in partition_blocks:
            texts = rows["text"].cast(pa.large_binary()).to_pylist()
            for automaton in automata:
                match_lengths = [
                    n for text in texts for n in automaton.matching_statistics(text)
                ]
                yield _span_columns(
                    block, *_maximal_spans(np.array(match_lengths, int), min_words)
                )

    return blocks.scan(match_partition, _SPANS)


def _match_passages_by_shard(shards: GroupedData, min_words: int) -> DataFrame:
    """Build each shard's automaton and match the shard's passages in the same task."""
    output_schema = arrow_schema(_SPANS)

    def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer only the first occurrence of a passage. Emit later ones immediately as duplicates.
        passage_counts, first_rows = Counter(), {}
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                passage_counts[row["passage"]] += row["copies"]
            duplicate_rows = [
                row
                for row in rows
                if first_rows.setdefault(row["passage"], row) is not row
            ]
            yield pa.RecordBatch.from_pylist(duplicate_rows, output_schema)

        # Spans of passages duplicated within their own block have already been recorded.
        repeated_first_rows = [
            row
            for text, row in first_rows.items()
            if passage_counts[text] > row["copies"]
        ]
        yield pa.RecordBatch.from_pylist(repeated_first_rows, output_schema)

        words = Words(pa.array(list(passage_counts), pa.large_binary()), VERBATIM)
        starts, stops = _find_repeated_spans(words, min_words)
        passage_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        locations = np.array(
            [(row["block"], row["start"]) for row in first_rows.values()]
        )[passage_indices]
        offsets = locations[:, 1] - words.bounds[passage_indices]
        spans = {
            "block": locations[:, 0],
            "start": starts + offsets,
            "stop": stops + offsets,
        }
        yield pa.RecordBatch.from_pydict(spans, output_schema)

    return shards.applyInArrow(match_shard, _SPANS)


def _find_repeated_spans(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the spans that occur more than once among the distinct passages in `words`.

    For windows with the same hash, the first is indexed in the automaton and the rest are matched
    against it. Text is therefore indexed only once, however many near-duplicates it has.
    """
    passage_indices = words.owners()
    window_starts = np.flatnonzero(
        passage_indices[: 1 - min_words] == passage_indices[min_words - 1 :]
    )
    keys = sliding_reduce(words.hashes(), min_words)[window_starts]
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    reference_texts, reference_positions = _extract_window_runs(
        words, window_starts[np.sort(first_indices[counts > 1])], min_words, gap=1
    )
    query_texts, query_positions = _extract_window_runs(
        words, np.delete(window_starts, first_indices), min_words, gap=0
    )

    automaton = RepeatAutomaton(dict.fromkeys(reference_texts, 1))
    ends = np.array(automaton.match_ends(query_texts, min_words), np.int64)
    matches = np.flatnonzero(ends)
    if len(matches) < len(window_starts) - len(first_indices):
        # Hash collision: the reference may be missing a repeated window, so index all passages.
        automaton = RepeatAutomaton(dict.fromkeys(words.originals, 1))
        match_lengths = [
            n for text in words.originals for n in automaton.matching_statistics(text)
        ]
        return _maximal_spans(np.array(match_lengths), min_words)
    stops = (
        np.concatenate(
            [query_positions[matches], reference_positions[ends[matches] - 1]]
        )
        + 1
    )
    return merge_spans(stops - min_words, stops)


def _extract_window_runs(
    words: Words, window_starts: np.ndarray, min_words: int, gap: int
) -> tuple[Iterator[bytes], np.ndarray]:
    """Return the texts and word positions of runs of consecutive windows.

    Each run is followed by `gap` extra positions.
    """
    bounds = run_bounds(window_starts - np.arange(len(window_starts)))
    starts = window_starts[bounds[:-1]]
    stops = window_starts[bounds[1:] - 1] + min_words
    sizes = stops - starts + gap
    positions = np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )
    return _extract_span_texts(words, starts, stops), positions


def _span_columns(block: int, starts: np.ndarray, stops: np.ndarray) -> Columns:
    return {"block": np.full(len(starts), block), "start": starts, "stop": stops}


def _maximal_spans(
    match_lengths: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert matching statistics to merged spans covering matches of at least `min_words`."""
    stops = np.flatnonzero(match_lengths >= min_words) + 1
    return merge_spans(stops - match_lengths[stops - 1], stops)


def _remove_block_spans(_block: int, rows: pa.RecordBatch, spans: pa.Table) -> Columns:
    """Remove the given word spans, which may overlap, from a block's documents."""
    words = Words(rows["text"], VERBATIM)
    starts, stops = merge_spans(spans["start"].to_numpy(), spans["stop"].to_numpy())
    spans_by_doc = [[] for _ in words.originals]
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    for doc_index, start, stop in zip(
        doc_indices.tolist(), starts.tolist(), stops.tolist()
    ):
        if spans_by_doc[doc_index] and spans_by_doc[doc_index][-1][1] == start:
            start, _ = spans_by_doc[doc_index].pop()
        spans_by_doc[doc_index].append((start, stop))

    texts = []
    for text, offset, spans in zip(words.originals, words.text_starts, spans_by_doc):
        keep_starts = [0, *(words.ends[stop - 1] - offset for _, stop in spans)]
        keep_stops = [*(words.starts[start] - offset for start, _ in spans), len(text)]
        texts.append(b"".join(text[lo:hi] for lo, hi in zip(keep_starts, keep_stops)))
    return {
        "doc_id": rows["doc_id"],
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts(),
        "n_removed": [
            sum(stop - start for start, stop in spans) for spans in spans_by_doc
        ],
        "removed": [
            [(start - doc_start, stop - start) for start, stop in spans]
            for doc_start, spans in zip(words.bounds.tolist(), spans_by_doc)
        ],
    }
