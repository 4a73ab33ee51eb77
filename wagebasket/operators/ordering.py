"""Running totals, row numbers and ranks over groups that are too large for a window.

A window sorts each group in one task. These operators instead range-partition the rows about
evenly, process each partition independently, and add the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from wagebasket.folders import pin
from wagebasket.operators.joins import join_null_safe, join_skewed

_SLICE_COLUMN = "_slice"


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Compute a running total per group in ascending `order`, which must be unique in each group.

    Adds `running_total`, the sum of `weight` up to and including the row, and `following`, a struct
    of the `order` columns of the group's next row.
    """
    range_df = df.repartitionByRange(*keys, *order)
    partitioned_df = pin(range_df.withColumn(_SLICE_COLUMN, spark_partition_id()))

    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        partitioned_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(F.sum(weight).alias("_weight"), F.min(struct(*order)).alias("_head"))
        .select(
            *keys,
            _SLICE_COLUMN,
            F.sum("_weight").over(preceding_window).alias("_before"),
            lead("_head").over(group_window).alias("_after"),
        )
        .dropna(how="all", subset=["_before", "_after"])
    )

    partition_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Only a partition's first and last groups can extend beyond it, so it has at most two offsets.
    return join_null_safe(
        partitioned_df, broadcast(offsets_df), [*keys, _SLICE_COLUMN], "left"
    ).select(
        *df.columns,
        (F.sum(weight).over(cumulative_window) + coalesce("_before", lit(0))).alias(
            "running_total"
        ),
        coalesce(lead(struct(*order)).over(partition_window), "_after").alias(
            "following"
        ),
    )


def with_global_rank(df: DataFrame, order_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows with a lower `order_col`; nulls get a null rank."""
    df = pin(df)
    counts_df = df.dropna(subset=[order_col]).groupBy(order_col).count()
    ranks_df = running_total(counts_df, [], [order_col], col("count")).select(
        order_col, (col("running_total") - col("count") + 1).alias(rank_col)
    )
    return join_skewed(df, pin(ranks_df), [order_col], "left")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark limits every group to `n` rows per task before the shuffle, so hot groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
