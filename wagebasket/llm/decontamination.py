"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

Both sides are normalised to lowercase words separated by single spaces. The automaton contains
every sliding word window (n-gram) of the benchmark and is broadcast, so each text is scanned once
without a shuffle. Matches are then mapped back to character offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from wagebasket.llm.documents import KEY, join_results
from wagebasket.llm.expressions import alphanumeric_words
from wagebasket.llm.tasks import Columns, apply_text_model, checkpoint_and_free_shuffles
from wagebasket.llm.window_filter import prefilter_documents
from wagebasket.llm.words import ALPHANUMERIC, SPACE, Words, merge_spans

_SPANS_TYPE = (
    "array<struct<first_word: bigint, stop_word: bigint, start: bigint, stop: bigint>>"
)
_MATCHES_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"
_AUTOMATON_BYTES = 2**22


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching windows cover at least `min_percent` of its words.

    `fields` are the text columns of the benchmark, such as a question and its answer.
    """

    fields: Sequence[str] = ("text",)
    window_words: int = 13
    min_percent: int = 5


DEFAULT_RULE = ContaminationRule()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Return each row's key, `n_words`, `item_ids`, `spans`, `n_hit` and `contaminated`.

    `item_ids` are sorted as strings. Each span gives a matched range as word offsets and as
    character offsets (`start`, `stop`) into the original text, zero-based and end-exclusive. A
    benchmark field shorter than the window size is treated as a single window.

    An automaton uses about 60 times the memory of its windows. If the windows exceed
    `automaton_bytes`, the benchmark is sharded, which does not affect the result. The corpus is
    then read twice: the first shard scans all of it, and the others scan only the texts that pass
    a Bloom filter. If their matches are too large to broadcast, skew detection takes a third pass.

    Null and empty texts have no words and never match. An item with a null `item_id` counts towards
    coverage but is not listed. Duplicate items count once; duplicate documents each get a row.
    Other columns are ignored.
    """
    return _flag_contamination(docs, benchmark, rule, automaton_bytes, with_rows=False)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    flagged = _flag_contamination(
        docs, benchmark, rule, automaton_bytes, with_rows=True
    )
    return flagged.filter("NOT contaminated").select("row.*")


def _flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    automaton_bytes: int,
    with_rows: bool,
) -> DataFrame:
    windows = checkpoint_and_free_shuffles(_extract_benchmark_windows(benchmark, rule))
    total_bytes = windows.agg(
        F.sum(octet_length(concat_ws(" ", "window", "item_id")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / automaton_bytes)

    def match_shard(texts: DataFrame, shard: int, with_rows: bool = False) -> DataFrame:
        shard_windows = windows.filter(
            pmod(xxhash64("window", "item_id"), lit(num_shards)) == shard
        )
        return apply_text_model(
            texts,
            _WindowMatcher(shard_windows.collect()).match,
            _MATCHES_SCHEMA,
            with_rows,
        )

    matches = match_shard(docs, 0, with_rows)
    if num_shards > 1:
        candidates = checkpoint_and_free_shuffles(
            prefilter_documents(docs, windows).distinct()
        )
        shard_matches = [
            match_shard(candidates, shard) for shard in range(1, num_shards)
        ]
        matches = _merge_matches(matches, reduce(DataFrame.union, shard_matches))

    zero = lit(0).cast("long")
    matched_word_count = aggregate(
        "spans", zero, lambda acc, span: acc + span.stop_word - span.first_word
    )
    n_hit = col("n_hit")
    contaminated = (n_hit > 0) & (100 * n_hit >= rule.min_percent * col("n_words"))
    return matches.withColumn("n_hit", matched_word_count).withColumn(
        "contaminated", contaminated
    )


def _extract_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    fields = benchmark.select(
        col("item_id").cast("string"), explode(array(*rule.fields)).alias("field")
    )
    items = fields.select("item_id", alphanumeric_words(col("field")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - rule.window_words + 1, lit(1)))
    windows = transform(
        starts,
        lambda start: array_join(F.slice("words", start, rule.window_words), " "),
    )
    exploded = items.select(explode(windows).alias("window"), "item_id")
    return exploded.filter(col("window") != "").distinct()


class _WindowMatcher:
    """Byte-level Aho-Corasick matcher. Windows are space-padded so only whole words match."""

    def __init__(self, windows: Iterable[tuple[str, str | None]]):
        items_by_window = defaultdict(set)
        for window, item_id in windows:
            items_by_window[window] |= {item_id} - {None}
        self._items = list(items_by_window.values())
        self._widths = np.array(
            [window.count(" ") + 1 for window in items_by_window], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(items_by_window):
            self._automaton.add_word(
                f" {window} ".encode().decode("latin-1"), window_id
            )
        self._automaton.make_automaton()

    def match(self, texts: pa.Array) -> Columns:
        words = Words(texts, ALPHANUMERIC)
        word_to_text = words.owners()
        stops, window_ids = self._occurrences(words)
        starts = stops - self._widths[window_ids]
        in_same_text = word_to_text[starts] == word_to_text[stops - 1]
        starts = starts[in_same_text]
        stops = stops[in_same_text]
        window_ids = window_ids[in_same_text]

        item_ids = [set() for _ in range(len(texts))]
        for text_index, window_id in set(
            zip(word_to_text[starts].tolist(), window_ids.tolist())
        ):
            item_ids[text_index] |= self._items[window_id]
        return {
            "n_words": words.counts(),
            "item_ids": [sorted(ids) for ids in item_ids],
            "spans": _group_spans_by_text(
                words, word_to_text, *merge_spans(starts, stops)
            ),
        }

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end word index and the window id of each match."""
        data = np.frombuffer(words.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[0] = keep_mask[words.ends] = True
        normalised = data[keep_mask].tobytes().decode("latin-1")
        matches = self._automaton.iter(normalised) if self._items else ()
        end_offsets, window_ids = np.fromiter(matches, (np.int64, 2)).T
        trailing_space_offsets = np.cumsum(words.ends - words.starts + 1)
        return np.searchsorted(trailing_space_offsets, end_offsets) + 1, window_ids


def _group_spans_by_text(
    words: Words, word_to_text: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[list[tuple]]:
    text_indices = word_to_text[starts]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )
    byte_offsets = np.stack(
        [words.text_starts[text_indices], words.starts[starts], words.ends[stops - 1]]
    )
    char_offsets = byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    word_offsets = np.stack([starts, stops]) - words.bounds[text_indices]

    spans = [[] for _ in words.originals]
    for text_index, *span in np.vstack(
        [text_indices, word_offsets, char_offsets[1:] - char_offsets[0]]
    ).T.tolist():
        spans[text_index].append(tuple(span))
    return spans


def _merge_matches(matches: DataFrame, shard_matches: DataFrame) -> DataFrame:
    """Merge in the other benchmark shards' matches, given as one row per document and shard."""
    by_document = shard_matches.filter(size("spans") > 0).groupBy(*KEY)
    extra_matches = checkpoint_and_free_shuffles(
        by_document.agg(
            flatten(collect_list("item_ids")).alias("more_ids"),
            flatten(collect_list("spans")).alias("more_spans"),
        )
    )
    item_ids = sort_array(array_union("item_ids", "more_ids"))
    spans = aggregate(
        sort_array(concat("spans", "more_spans")),
        array().cast(_SPANS_TYPE),
        _merge_span,
    )
    return (
        join_results(matches, extra_matches, "left")
        .withColumn("item_ids", coalesce(item_ids, "item_ids"))
        .withColumn("spans", coalesce(spans, "spans"))
        .select(matches.columns)
    )


def _merge_span(merged: Column, span: Column) -> Column:
    last = try_element_at(merged, lit(-1))
    extended = last.withField("stop_word", span.stop_word).withField("stop", span.stop)
    preceding = F.slice(merged, 1, size(merged) - 1)
    return (
        when(span.stop_word <= last.stop_word, merged)
        .when(span.first_word < last.stop_word, array_append(preceding, extended))
        .otherwise(array_append(merged, span))
    )
