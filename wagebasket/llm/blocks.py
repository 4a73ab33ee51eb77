"""Distributed lookup of corpus-wide counts for each document's words, n-grams or shingles.

The count table is about as large as the corpus, so it cannot be broadcast, and shuffling one row
per word would cost many times the input size. Instead, documents are stored in compressed blocks.
Each block sends its distinct keys, batched by key range, to the shards that own those ranges. A
shard aggregates the counts and responds in request order, so responses can omit the keys.

Keys are hashed and deduplicated within each block, so frequent words do not cause shard skew.

With millions of blocks and shards, each request would hold only a single key. Large corpora
therefore use two-level aggregation. A *relay* pre-aggregates one wide key range for a subset of
the blocks and partitions it across the shards in that range. Each task's fan-out is then about the
square root of the number of blocks (roughly 6,000 at 100 TB), so rows still hold many keys each.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from wagebasket.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    arrow_schema,
    map_chunks,
    run_bounds,
    checkpoint_and_free_shuffles,
)

# Maps a block's ID and rows to its distinct keys in ascending order and one value per key.
KeyCountFn = Callable[[int, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
# Maps a block's ID, its rows and one array of totals per aggregation to output columns.
BlockTransformFn = Callable[[int, pa.RecordBatch, list[np.ndarray]], Columns]
# Maps the (block ID, rows) pairs of a partition to batches of output columns.
BlockScanFn = Callable[[Iterator[tuple[int, pa.RecordBatch]]], Iterator[Columns]]

# Values are encoded in one byte. This sentinel means the actual value is an int64 in `large`.
_OVERFLOW_SENTINEL = 255

# Up to this many blocks (about 50 GB of text), requests go directly to the shards without relays.
_MAX_DIRECT_BLOCKS = 2**14

_REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, small binary, large binary"
_RESPONSE_SCHEMA = "block bigint, shard bigint, small binary, large binary, n_keys bigint, amount bigint"


@dataclass(frozen=True)
class Blocks:
    """A corpus checkpointed to shared storage, with one row per block of whole documents."""

    stored: DataFrame
    shards: int
    relays: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int = CHUNK_BYTES) -> "Blocks":
        """Pack documents into compressed blocks and checkpoint them. `text` must be non-null."""
        packed = map_chunks(
            documents, _pack_texts, "rows binary, n_bytes bigint", block_bytes
        )
        stored = checkpoint_and_free_shuffles(
            packed.withColumn("block", monotonically_increasing_id())
        )
        return cls.from_stored(stored, block_bytes)

    @classmethod
    def from_stored(cls, stored: DataFrame, block_bytes: int) -> "Blocks":
        """Wrap a materialized DataFrame of `block`, compressed `rows` and uncompressed `n_bytes`.

        Each shard is sized to receive as many keys as two full blocks contain.
        """
        n_blocks, n_bytes = stored.agg(count("*"), F.sum("n_bytes")).first()
        n_shards = math.ceil((n_bytes or 1) / (2 * block_bytes))
        return cls(
            stored,
            n_shards,
            relays=1 if n_blocks <= _MAX_DIRECT_BLOCKS else math.isqrt(n_blocks),
        )

    def scan(self, scan_fn: BlockScanFn, schema: str) -> DataFrame:
        """Stream each partition's blocks through `scan_fn` without a shuffle."""
        output_schema = arrow_schema(schema)

        def decompress_blocks(batches):
            for batch in batches:
                yield from zip(
                    batch["block"].to_pylist(), map(_decompress, batch["rows"])
                )

        def process_partition(batches):
            for columns in scan_fn(decompress_blocks(batches)):
                yield pa.RecordBatch.from_pydict(columns, output_schema)

        return self.stored.mapInArrow(process_partition, schema)

    def totals(self, count_fn: KeyCountFn, combine_fn: np.ufunc = np.add) -> DataFrame:
        """Aggregate values by key across all blocks, for use in `apply`."""
        request_schema = arrow_schema(_REQUEST_SCHEMA)
        response_schema = arrow_schema(_RESPONSE_SCHEMA)
        n_ranges = math.ceil(self.shards / self.relays)
        n_shards = n_ranges * self.relays

        def emit_requests(blocks):
            for block_id, rows in blocks:
                yield _build_requests(block_id, *count_fn(block_id, rows), n_ranges)

        def handle_requests(requests):
            return pa.Table.from_pydict(
                _build_responses(requests, combine_fn), response_schema
            )

        def merge_requests(requests):
            keys, totals, _ = _aggregate_requests(requests, combine_fn)
            columns = _build_requests(
                requests["relay"][0].as_py(), keys, totals, n_shards
            )
            return pa.Table.from_pydict(columns, request_schema)

        def forward_responses(requests, shard_responses):
            return pa.Table.from_pydict(
                _build_responses(requests, combine_fn, shard_responses), response_schema
            )

        requests = self.scan(emit_requests, _REQUEST_SCHEMA)
        if self.relays == 1:
            return checkpoint_and_free_shuffles(
                requests.groupBy("shard").applyInArrow(
                    handle_requests, _RESPONSE_SCHEMA
                )
            )
        relay_id = pmod(xxhash64("block"), lit(self.relays))
        requests_by_relay = checkpoint_and_free_shuffles(
            requests.withColumn("relay", relay_id)
        ).groupBy("shard", "relay")
        requests_by_shard = requests_by_relay.applyInArrow(
            merge_requests, _REQUEST_SCHEMA
        ).groupBy("shard")
        responses = checkpoint_and_free_shuffles(
            requests_by_shard.applyInArrow(handle_requests, _RESPONSE_SCHEMA)
        )
        range_id = call_function("div", col("shard"), lit(self.relays))
        responses_by_relay = responses.withColumn("range", range_id).groupBy(
            "range", "block"
        )
        return checkpoint_and_free_shuffles(
            requests_by_relay.cogroup(responses_by_relay).applyInArrow(
                forward_responses, _RESPONSE_SCHEMA
            )
        )

    def apply(
        self, totals: Sequence[DataFrame], transform_fn: BlockTransformFn, schema: str
    ) -> DataFrame:
        """Call `transform_fn` on each block with the totals for its keys, in request order."""
        tagged_totals = [df.withColumn("census", lit(i)) for i, df in enumerate(totals)]
        aggregation_ids = range(len(totals))

        def transform_with_totals(
            block_id: int, rows: pa.RecordBatch, responses: pa.Table
        ) -> Columns:
            responses = responses.sort_by("shard")
            key_totals = [
                _unpack_amounts(responses.filter(pc.field("census") == i))
                for i in aggregation_ids
            ]
            return transform_fn(block_id, rows, key_totals)

        return self.meet(
            reduce(DataFrame.union, tagged_totals), transform_with_totals, schema
        )

    def meet(
        self,
        other: DataFrame,
        transform_fn: Callable[[int, pa.RecordBatch, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with `other` by `block` and call `transform_fn` on each group.

        `other` must already be materialized.
        """
        output_schema = arrow_schema(schema)

        def process_block(stored, matched_rows):
            columns = transform_fn(
                stored["block"][0].as_py(), _decompress(stored["rows"][0]), matched_rows
            )
            return pa.Table.from_pydict(columns, output_schema)

        cogrouped = self.stored.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def compute_grand_totals(totals: DataFrame) -> tuple[int, int]:
    """Return the number of keys with a positive total and the sum over all keys."""
    n_keys, grand_total = totals.agg(F.sum("n_keys"), F.sum("amount")).first()
    return n_keys or 0, grand_total or 0


def compress(rows: pa.RecordBatch) -> bytes:
    """Serialize a block's rows as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _pack_texts(rows: pa.RecordBatch) -> Columns:
    return {
        "rows": [compress(rows)],
        "n_bytes": [pc.sum(pc.binary_length(rows["text"])).as_py()],
    }


def _decompress(rows: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(rows.as_py(), options=options).read_next_batch()


def _build_requests(
    block_id: int, keys: np.ndarray, amounts: np.ndarray, n_shards: int
) -> Columns:
    shard_ids = ((keys >> 32) * n_shards >> 32).astype(np.int64)
    bounds = run_bounds(shard_ids)
    return {
        "block": np.full(len(bounds) - 1, block_id),
        "shard": shard_ids[bounds[:-1]],
        "keys": _pack_array(keys, bounds),
        **_pack_amounts(amounts, bounds),
    }


def _aggregate_requests(
    requests: pa.Table, combine_fn: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their totals and each requested key's index into those arrays."""
    keys = _unpack_array(requests["keys"], np.uint64)
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return (
        keys[order[bounds[:-1]]],
        combine_fn.reduceat(_unpack_amounts(requests)[order], bounds[:-1]),
        inverse_indices,
    )


def _build_responses(
    requests: pa.Table, combine_fn: np.ufunc, shard_responses: pa.Table | None = None
) -> Columns:
    """Build responses by aggregating `requests`, or from the totals in `shard_responses` if given."""
    _, totals, inverse_indices = _aggregate_requests(requests, combine_fn)
    summary = {"n_keys": np.count_nonzero(totals), "amount": totals.sum()}
    if shard_responses is not None:
        totals = _unpack_amounts(shard_responses.sort_by("shard"))
        summary = {name: pc.sum(shard_responses[name]).as_py() for name in summary}

    bounds = np.append(0, np.cumsum(pc.binary_length(requests["small"]).to_numpy()))
    is_first_row = np.arange(len(requests)) == 0
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        **_pack_amounts(totals[inverse_indices], bounds),
        **{name: is_first_row * value for name, value in summary.items()},
    }


def _pack_amounts(amounts: np.ndarray, bounds: np.ndarray) -> Columns:
    overflow_indices = np.flatnonzero(amounts >= _OVERFLOW_SENTINEL)
    return {
        "small": _pack_array(
            np.minimum(amounts, _OVERFLOW_SENTINEL).astype(np.uint8), bounds
        ),
        "large": _pack_array(
            amounts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, bounds),
        ),
    }


def _unpack_amounts(rows: pa.Table) -> np.ndarray:
    amounts = _unpack_array(rows["small"], np.uint8).astype(np.int64)
    amounts[amounts == _OVERFLOW_SENTINEL] = _unpack_array(rows["large"], np.int64)
    return amounts


def _pack_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `bounds` into one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
