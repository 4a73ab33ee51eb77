"""Exact decimal medians per group.

Spark's built-in `median` returns a floating-point result and holds a group's values in one task.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, get, shiftright, sort_array, when

from wagebasket.folders import pin
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.ordering import running_total


def _middle_positions(size: Column) -> tuple[Column, Column]:
    return shiftright(size + 1, 1), shiftright(size, 1) + 1


def _midpoint(lower: Column, upper: Column) -> Column:
    return ((lower + upper) * Decimal("0.5")).alias("median")


def array_median(values: Column) -> Column:
    """Return the median of an array of doubles, or null if it is empty."""
    ordered = sort_array(values)
    lower, upper = (
        get(ordered, position - 1) for position in _middle_positions(F.size(values))
    )
    return (lower + upper) / 2


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add each group's `group_size` and the `median` of its non-null `value_col`.

    Each group is processed in a single task. Duplicate rows, which share an `id_col`, count once.
    """
    rank_window = Window.partitionBy(*keys).orderBy(value_col, id_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumn("_position", dense_rank().over(rank_window).cast("long"))
    ranked = ranked.withColumn("group_size", F.max("_position").over(group_window))
    middle_values = [
        F.max(when(col("_position") == position, col(value_col))).over(group_window)
        for position in _middle_positions(col("group_size"))
    ]
    return ranked.select(*df.columns, "group_size", _midpoint(*middle_values))


def with_median_of_hot_groups(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the same columns as `with_median` for groups of any size, using cumulative value counts.

    The input must already be deduplicated.
    """
    df = pin(df)
    counts = pin(df.groupBy(*keys, value_col).count())
    sizes = pin(counts.groupBy(*keys).agg(F.sum("count").alias("group_size")))
    cumulative = join_skewed(
        running_total(counts, keys, [value_col], col("count")), sizes, keys
    )
    middle_values = [
        F.min(when(col("running_total") >= position, col(value_col)))
        for position in _middle_positions(col("group_size"))
    ]
    medians = pin(
        cumulative.groupBy(*keys, "group_size").agg(_midpoint(*middle_values))
    )
    return join_skewed(df, medians, keys)
