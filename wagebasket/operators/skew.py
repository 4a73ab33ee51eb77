"""Per-group computations on tables with arbitrarily skewed keys."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, lit, pandas_udf, xxhash64

from wagebasket.folders import pin
from wagebasket.operators.joins import join_null_safe, join_skewed
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    find_hot_groups,
    apply_join_hint,
    estimate_oversized_groups,
    estimate_task_count,
)

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    limits: Limits = DEFAULT_LIMITS,
    found: DataFrame | None = None,
) -> DataFrame:
    """Apply the `ordinary` or `hot` transform to each group, depending on its size.

    `ordinary` gets the groups of at most `limits.group_rows` rows, already partitioned by `keys`,
    so all its steps that group by those keys share one shuffle. `hot` gets the rows of the larger
    groups, if there are any, and must not shuffle a group into one task. Keys must not be null.
    If the groups have already been counted, pass the hot keys as `found`.
    """
    if found is None:
        found = find_hot_groups(df, keys, limits)
    # Spark would size tasks by compressed bytes, but these steps need many times that in memory.
    num_partitions = estimate_task_count(df, df.count(), limits)
    if found.isEmpty():
        return ordinary(df.repartition(num_partitions, *keys))
    hot_keys_df = found.select(*keys, lit(True).alias("_hot"))
    flagged_df = join_skewed(df, hot_keys_df, keys, "left", limits)
    ordinary_df = (
        flagged_df.where("_hot IS NULL")
        .select(df.columns)
        .repartition(num_partitions, *keys)
    )
    hot_df = flagged_df.where("_hot").select(df.columns)
    return ordinary(ordinary_df).unionByName(hot(hot_df))


def split_oversized_groups(
    df: DataFrame, keys: Sequence[str], limits: Limits = DEFAULT_LIMITS
) -> tuple[DataFrame, DataFrame]:
    """Split a table into groups that are safe to shuffle by `keys` and groups too large for a task.

    No group is split between the two outputs. Key comparison is null-safe.
    """
    oversized_keys_df = pin(estimate_oversized_groups(df, keys, limits))
    if oversized_keys_df.isEmpty():
        return df, df.limit(0)
    hinted_keys_df = apply_join_hint(oversized_keys_df, limits)
    return (
        join_null_safe(df, hinted_keys_df, keys, "left_anti"),
        join_null_safe(df, hinted_keys_df, keys, "left_semi"),
    )


def drop_singleton_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows whose `keys` occur only once (null-safe), in one scan and one shuffle.

    Keys are compared by hash, so a collision may keep a singleton, but no duplicate is dropped.

    A key's first pair of rows in each input batch is enough to detect duplicates. Only those are
    shuffled to the same task; later pairs are salted across tasks and always kept.
    """

    @pandas_udf("int")
    def pair_index_udf(hashes: pd.Series) -> pd.Series:
        return hashes.groupby(hashes, sort=False).cumcount() // 2

    key_hash = xxhash64(*keys)
    # Sort for determinism, so a retried task forms the same pairs and sends them to the same tasks.
    salted_df = df.sortWithinPartitions(df.columns).withColumn(
        "_pair", pair_index_udf(key_hash)
    )
    # Repartition explicitly, as the window's own shuffle would carry the hash as an extra column.
    partitioned_df = salted_df.repartition(key_hash, "_pair")
    match_count = count("*").over(Window.partitionBy(key_hash, "_pair"))
    return (
        partitioned_df.withColumn("_met", match_count)
        .where("_pair > 0 OR _met > 1")
        .select(df.columns)
    )
