"""Deduplicate lines across documents, keeping each line only in the first document that has it.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and
position, so each run of equal hashes starts with the line's first occurrence and a single pass
finds all duplicates. The run of a very frequent line can span several partitions.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from wagebasket.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_results,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from wagebasket.llm.expressions import let
from wagebasket.llm.tasks import Columns, map_chunks, checkpoint_and_free_shuffles
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits

_PLACE = (*KEY, "n_lines", "position")
_PLACE_SCHEMA = f"{KEY_SCHEMA}, n_lines int, position int"
_LARGEST_ID = 2**63 - 1

LineHash = tuple[int, int]


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return the key and a bitmap of lines to keep for each document with lines to drop.

    The bitmap `keep_runs` is run-length encoded, as the `start` (0-based) and `length` of each run
    of kept lines. Lines are split on line feeds and compared by a 128-bit hash, after trimming
    ASCII whitespace and lowercasing A to Z. A line of at least `min_length` characters is kept
    only in the smallest `doc_id` that contains it, including any repeats within that document.

    Rows with the same id count as one document, and null ids sort last. A null or empty text
    is one empty line. Other columns are ignored.
    """
    schema = f"high bigint, low bigint, {_PLACE_SCHEMA}"
    line_hashes = map_chunks(
        select_keyed_texts(docs), partial(_hash_lines, min_length), schema
    )
    # Checkpoint so that the sampling pass of range partitioning does not rescan the texts.
    lines = checkpoint_and_free_shuffles(line_hashes).withColumn(
        "rank", coalesce("doc_id", lit(_LARGEST_ID))
    )
    # Break ties on `text_key`, so that rows with equal or null ids can be split across partitions.
    sort_keys = ("high", "low", "rank", "position", "text_key")
    ranges = checkpoint_and_free_shuffles(
        lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )

    duplicates = ranges.mapInArrow(
        partial(_find_duplicate_lines, _open_runs(ranges)), _PLACE_SCHEMA
    )
    dropped_by_doc = duplicates.groupBy(*KEY, "n_lines").agg(
        sort_array(collect_set("position")).alias("positions")
    )
    keep_runs = _encode_keep_runs(col("positions"), col("n_lines"))
    return checkpoint_and_free_shuffles(
        dropped_by_doc.select(*KEY, keep_runs.alias("keep_runs"))
    )


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return every row of `docs` with only its kept lines as `text`, plus `n_lines` and `n_dropped`.

    The two counts overwrite columns of the same names. A text without a bitmap is unchanged, even
    if it is null. A text whose lines are all dropped becomes empty.
    """
    row = col("row")
    for name in ("n_lines", "n_dropped"):
        row = row.withField(name, col(name).cast("long"))
    return _filter_lines(docs, bitmaps, limits).select(row.alias("row")).select("row.*")


def drop_shared_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Deduplicate lines across `docs` and drop rows with no lines left, preserving the columns."""
    deduplicated = _filter_lines(
        docs, build_keep_bitmaps(docs, min_length), DEFAULT_LIMITS
    )
    return deduplicated.filter(~size("keep_runs").eqNullSafe(0)).select("row.*")


def _filter_lines(docs: DataFrame, bitmaps: DataFrame, limits: Limits) -> DataFrame:
    def select_kept_lines(lines: Column) -> Column:
        return flatten(
            transform("keep_runs", lambda r: F.slice(lines, r.start + 1, r.length))
        )

    lines = split(text_or_empty("row.text"), "\n")
    text = coalesce(array_join("kept", "\n"), "row.text")
    return (
        join_results(select_keyed_rows(docs), bitmaps, "left", limits)
        .withColumn("lines", lines)
        .withColumn("kept", let(col("lines"), select_kept_lines))
        .withColumn("n_lines", size("lines"))
        .withColumn("n_dropped", zeroifnull(size("lines") - array_size("kept")))
        .withColumn("row", col("row").withField("text", text))
    )


def _hash_lines(min_length: int, rows: pa.RecordBatch) -> Columns:
    """Deduplicate `rows` and return the hash and location of each line meeting `min_length`."""
    doc_keys = zip(*(rows[name].to_pylist() for name in KEY))
    rows = rows.take(
        list({doc_key: index for index, doc_key in enumerate(doc_keys)}.values())
    )
    lines = pc.split_pattern(pc.ascii_lower(rows["text"]), "\n")
    normalized = pc.ascii_trim_whitespace(lines.flatten())
    line_indices = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_length)
    digests = map(
        xxhash.xxh3_128_digest,
        normalized.take(line_indices).cast(pa.binary()).to_pylist(),
    )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T

    offsets = lines.offsets.to_numpy()
    row_indices = np.searchsorted(offsets, line_indices, side="right") - 1
    return {
        "high": high,
        "low": low,
        **{name: rows[name].take(row_indices) for name in KEY},
        "n_lines": np.diff(offsets)[row_indices],
        "position": line_indices - offsets[row_indices],
    }


def _open_runs(ranges: DataFrame) -> dict[LineHash, int]:
    """Map each partition's last line hash to its first document: at most one entry per partition."""
    last_run = F.max(struct("high", "low", bitwise_not("rank").alias("inverted_rank")))
    boundary_runs = (
        ranges.withColumn("part", spark_partition_id())
        .groupBy("part")
        .agg(last_run.alias("tail"))
        .groupBy("tail.high", "tail.low")
        .agg(F.min(bitwise_not("tail.inverted_rank")))
    )
    return {(high, low): rank for high, low, rank in boundary_runs.collect()}


def _find_duplicate_lines(
    open_runs: dict[LineHash, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition and yield the lines that also occur in an earlier document."""
    for batch in batches:
        high, low, ranks = (batch[name].to_numpy() for name in ("high", "low", "rank"))
        is_run_start = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        first_ranks = ranks[is_run_start]
        first_ranks[0] = open_runs.get((high[0], low[0]), ranks[0])
        open_runs = {(high[-1], low[-1]): first_ranks[-1]}
        yield batch.select(_PLACE).filter(
            ranks != first_ranks[np.cumsum(is_run_start) - 1]
        )


def _encode_keep_runs(dropped_positions: Column, n_lines: Column) -> Column:
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
