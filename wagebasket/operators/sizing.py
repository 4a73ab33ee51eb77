"""Table and group size estimates that keep broadcasts and tasks within executor memory."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wagebasket.folders import pin

# Upper bound on the size of a field in a Spark row, excluding its variable-length data.
_FIELD_BYTES = 24

# Expected number of rows that skew detection samples from a group at the task row limit.
_SAMPLES_PER_TASK = 200


@dataclass(frozen=True)
class Limits:
    """Size thresholds above which an operator switches to its fully distributed plan.

    They affect only the choice of plan, never the result.
    """

    group_rows: int = 250_000
    broadcast_bytes: int = 64 * 2**20
    task_rows: int = 500_000


DEFAULT_LIMITS = Limits()


def fits_broadcast(rows: DataFrame, limits: Limits = DEFAULT_LIMITS) -> bool:
    """Check if a table is small enough to broadcast. Runs an action, so pin expensive inputs."""
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limits.broadcast_bytes


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = lit(_FIELD_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return fixed_bytes + zeroifnull(octet_length(value))
        case StructType():
            return fixed_bytes + sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=element_type):
            total_bytes = aggregate(
                value,
                fixed_bytes,
                lambda acc, x: acc + _estimate_bytes(x, element_type),
            )
            return coalesce(total_bytes, fixed_bytes)
    return fixed_bytes


def apply_join_hint(rows: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Hint a broadcast or sort-merge join based on in-memory size.

    Spark would use the file size, which can be far smaller.
    """
    return broadcast(rows) if fits_broadcast(rows, limits) else rows.hint("merge")


def estimate_task_count(
    rows: DataFrame, row_count: int, limits: Limits = DEFAULT_LIMITS
) -> int:
    """Return the number of tasks needed to process `row_count` rows, at least one per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(row_count / limits.task_rows))


def repartition_for_aggregation(
    rows: DataFrame,
    keys: Sequence[str],
    limits: Limits = DEFAULT_LIMITS,
    row_count: int | None = None,
) -> DataFrame:
    """Repartition for a high-cardinality aggregation whose grouping keys include `keys`.

    Spark would build a hash table for each file split and again for each shuffle partition. It
    sizes both by compressed bytes, which can represent many millions of rows. Shuffling once up
    front gives each task about `limits.task_rows` rows. `row_count` is computed if omitted. If any
    key is too large for one task, the input is left as is so partial aggregation reduces it first.

    The input is read up to three times, so it should be cheap to compute.
    """
    row_count = rows.count() if row_count is None else row_count
    if row_count <= limits.task_rows or has_oversized_group(rows, keys, limits):
        return rows
    return rows.repartition(estimate_task_count(rows, row_count, limits), *keys)


def has_oversized_group(rows: DataFrame, keys: Sequence[str], limits: Limits) -> bool:
    """Check if any key is estimated to exceed the task row limit."""
    return not estimate_oversized_groups(rows, keys, limits).isEmpty()


def estimate_oversized_groups(
    rows: DataFrame, keys: Sequence[str], limits: Limits
) -> DataFrame:
    """Estimate from a sample which keys exceed the task row limit.

    An exact count would hold every key in memory.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / limits.task_rows)
    counts_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    return counts_df.filter(col("_rows") > fraction * limits.task_rows).select(*keys)


def partitions_before_fan_out(rows: DataFrame, limits: Limits = DEFAULT_LIMITS) -> int:
    """Return an explicit partition count for the input of a fan-out join.

    Otherwise Spark would coalesce the partitions to suit the small input and leave cores idle.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // limits.group_rows,
    )


def find_hot_groups(rows: DataFrame, keys: Sequence[str], limits: Limits) -> DataFrame:
    """Return the keys that exceed `limits.group_rows`, with their row counts in `group_rows`."""
    counts_df = rows.groupBy(*keys).agg(count("*").alias("group_rows"))
    return pin(counts_df.filter(col("group_rows") > limits.group_rows))
