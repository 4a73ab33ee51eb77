"""Pack documents into training sequences by best fit, with per-source and duplicate constraints.

Only documents longer than a sequence are split. The pieces are hash-partitioned into pools of
bounded size, so that every source and cluster, however large, is spread evenly across pools.

A pool's bins are sorted by remaining capacity and track two bitmaps: the sources that have reached
their limit, and the duplicate clusters present. The search starts at the fullest bin that fits the
piece and scans forward until one satisfies both constraints.

Pieces are packed longest first, in two passes. The first places those that may need their own
bins: long pieces, duplicates, and those from a source with more pieces than the pool will have
bins. The second fills the gaps with the rest.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wagebasket.llm.documents import text_or_empty
from wagebasket.llm.expressions import count_whitespace_words
from wagebasket.llm.tasks import arrow_schema, checkpoint_and_free_shuffles

_DOCUMENT_COLUMNS = ("doc_id", "source", "cluster", "doc_tokens")
_PLACEMENTS_SCHEMA = (
    "doc_id bigint, source string, cluster bigint, doc_tokens bigint, first_token bigint, "
    "n_tokens bigint, bin_id bigint, bin_offset bigint, bin_tokens bigint"
)
_BINS_PER_POOL = 2**24


@dataclass(frozen=True)
class BinConstraints:
    """Per-bin limits: `capacity` tokens, `per_source` pieces per source and one per cluster."""

    capacity: int = 2048
    per_source: int = 4

    def __post_init__(self):
        if min(self.capacity, self.per_source) < 1:
            raise ValueError("capacity and per_source must be at least 1")


DEFAULT_CONSTRAINTS = BinConstraints()


def pack_documents(
    docs: DataFrame,
    constraints: BinConstraints = DEFAULT_CONSTRAINTS,
    length: Column | None = None,
    cluster: Column | None = None,
    pool_pieces: int = 8192,
) -> DataFrame:
    """Return one row per document piece, with its bin assignment.

    `length` is a document's token count, by default its words plus one end token. `cluster` is
    an integer id shared by duplicates, by default a hash of the text. Each row has the document's
    `doc_id`, `source`, `cluster` and `doc_tokens`, the piece's `first_token` and `n_tokens`, and
    `bin_id`, `bin_offset` and `bin_tokens` (the total tokens in the bin).

    A null or empty text has only the end token. A null or non-positive `length` yields no pieces.
    A null source or cluster is unconstrained. Duplicate rows are each packed. Ties between bins go
    to the oldest, so the result does not depend on row order. Other columns are ignored.
    """
    length = count_whitespace_words(text_or_empty()) + 1 if length is None else length
    cluster = xxhash64(text_or_empty()) if cluster is None else cluster
    doc_metadata = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        cluster.cast("long").alias("cluster"),
        length.cast("long").alias("doc_tokens"),
    )
    doc_counts = checkpoint_and_free_shuffles(
        doc_metadata.groupBy(*_DOCUMENT_COLUMNS).agg(count("*").alias("copies"))
    )

    doc_tokens = col("doc_tokens")
    capacity = lit(constraints.capacity)
    pieces = (
        doc_counts.filter(doc_tokens > 0)
        .withColumn("first_token", explode(sequence(lit(0), doc_tokens - 1, capacity)))
        .withColumn("n_tokens", least(doc_tokens - col("first_token"), capacity))
    )
    n_pools = math.ceil((pieces.agg(F.sum("copies")).first()[0] or 1) / pool_pieces)

    # Distribute the copies of a duplicate row round-robin across consecutive pools.
    pool_offsets = sequence(lit(0), least("copies", lit(n_pools)) - 1)
    base_pool = pmod(xxhash64(*_DOCUMENT_COLUMNS, "first_token"), lit(n_pools))
    pooled_pieces = pieces.withColumn("turn", explode(pool_offsets)).withColumns(
        {
            "pool": (base_pool + col("turn")) % n_pools,
            "copies": ceil((col("copies") - col("turn")) / n_pools),
        }
    )
    output_schema = arrow_schema(_PLACEMENTS_SCHEMA)
    return pooled_pieces.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, constraints)
        .select(output_schema.names)
        .cast(output_schema),
        _PLACEMENTS_SCHEMA,
    )


@dataclass(slots=True)
class _Bin:
    room: int
    number: int
    full_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


_BIN_SORT_KEY = attrgetter("room", "number")


def _pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], constraints: BinConstraints
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each (length, source bit, cluster bit) piece."""
    open_bins: list[_Bin] = []
    n_bins = 0
    for length, source_bit, cluster_bit in pieces:
        for index in range(
            bisect_left(open_bins, (length, 0), key=_BIN_SORT_KEY), len(open_bins)
        ):
            target_bin = open_bins[index]
            if not (
                target_bin.full_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                del open_bins[index]
                break
        else:
            target_bin = _Bin(constraints.capacity, n_bins)
            n_bins += 1
        yield target_bin.number, constraints.capacity - target_bin.room

        target_bin.room -= length
        target_bin.clusters |= cluster_bit
        target_bin.pieces_by_source[source_bit] += 1
        if target_bin.pieces_by_source[source_bit] == constraints.per_source:
            target_bin.full_sources |= source_bit
        if target_bin.room:
            insort(open_bins, target_bin, key=_BIN_SORT_KEY)


def _build_constraint_masks(values: pa.ChunkedArray, max_count: int) -> np.ndarray:
    """Map each non-null value occurring more than `max_count` times to a unique bit, others to 0."""
    values = values.to_pylist()
    frequent = [
        value
        for value, n in Counter(values).items()
        if n > max_count and value is not None
    ]
    masks = {value: 1 << index for index, value in enumerate(frequent)}
    return np.array([masks.get(value, 0) for value in values], object)


def _pack_pool(pool: pa.Table, constraints: BinConstraints) -> pa.Table:
    # Break length ties by cluster, which interleaves the sources.
    tiebreakers = [
        (name, "ascending") for name in ("cluster", "first_token", *_DOCUMENT_COLUMNS)
    ]
    pool = pool.sort_by([("n_tokens", "descending"), *tiebreakers])
    pool = pool.take(np.repeat(np.arange(len(pool)), pool["copies"].to_numpy()))

    lengths = pool["n_tokens"].to_numpy()
    source_bits = _build_constraint_masks(pool["source"], constraints.per_source)
    cluster_bits = _build_constraint_masks(pool["cluster"], 1)
    hot_source_bits = _build_constraint_masks(
        pool["source"],
        max(constraints.per_source, lengths.sum() // constraints.capacity),
    )
    is_second_pass = (
        (2 * lengths <= constraints.capacity)
        & (cluster_bits == 0)
        & (hot_source_bits == 0)
    )
    order = np.argsort(is_second_pass, kind="stable")
    pool, lengths = pool.take(order), lengths[order]

    pieces = zip(lengths.tolist(), source_bits[order], cluster_bits[order])
    bins, offsets = np.fromiter(_pack_best_fit(pieces, constraints), (np.int64, 2)).T
    return (
        pool.append_column(
            "bin_id", pc.add(pc.multiply(pool["pool"], _BINS_PER_POOL), bins)
        )
        .append_column("bin_offset", pa.array(offsets))
        .append_column("bin_tokens", pa.array(np.bincount(bins, lengths)[bins]))
    )
