"""Helpers for running NumPy code on size-bounded corpus chunks and checkpointing the results."""

import pickle
import threading
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagebasket.folders import pin
from wagebasket.llm.documents import select_keyed_rows

Columns = dict[str, Any]

# About 500,000 words, which need roughly 100 MB of intermediate arrays.
CHUNK_BYTES = 3 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and immediately delete its shuffle files.

    Spark would otherwise keep those files until the next garbage collection, so disk usage would
    accumulate across a job's steps.
    """
    conf = df.sparkSession.conf
    with _conf_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            # A DataFrame captures this setting when it is created.
            auto_cleanup_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return pin(auto_cleanup_df)


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a size-bounded value and return a loader that each task calls once for a copy."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_chunks(
    texts_df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of whole documents. It must return the `schema` columns by name."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk), output_schema)

    return texts_df.mapInArrow(process_partition, schema)


def apply_text_model(
    docs: DataFrame, model: Callable[[pa.Array], Columns], schema: str, with_rows: bool
) -> DataFrame:
    """Broadcast a size-bounded `model` and apply it to each document without a shuffle.

    Returns each row's key, the `row` struct if `with_rows` is set, and the model output columns in
    `schema`. Rows are streamed through Python, since a UDF would buffer them on the executor heap.
    """
    keyed_df = select_keyed_rows(docs if with_rows else docs.select("doc_id", "text"))
    passthrough_schema = keyed_df.schema if with_rows else keyed_df.drop("row").schema
    load_model = broadcast_value(docs.sparkSession, model)
    model_schema = arrow_schema(schema)
    passthrough_cols = passthrough_schema.names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        predict = load_model()
        for batch in batches:
            texts = batch["row"].field("text").fill_null("")
            for chunk in split_batches([batch.append_column("text", texts)]):
                predictions = pa.RecordBatch.from_pydict(
                    predict(chunk["text"]), model_schema
                )
                columns = chunk.select(passthrough_cols).columns + predictions.columns
                yield pa.record_batch(columns, passthrough_cols + model_schema.names)

    return keyed_df.mapInArrow(
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `chunk_bytes` of `text`, excluding the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, stop in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // chunk_bytes)
        ):
            yield batch.slice(start, stop - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)
