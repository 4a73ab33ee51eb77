"""Join helpers for nullable and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    fits_broadcast,
    has_oversized_group,
    find_hot_groups,
    estimate_task_count,
)

# Salt only the hottest keys to bound the broadcast size. Every other key is joined unsalted and
# accounts for at most 1 / _SALTED_KEYS of the rows.
_SALTED_KEYS = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, how: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Perform a semi or anti join on all columns of `keys`, with bounded partition sizes.

    A small `keys` is broadcast. Otherwise a sort-merge join is used, with partitions sized by row
    count: Spark would size them by compressed bytes, which can put many millions of keys in one
    task. Both sides are read more than once, so they should be pinned or stored.
    """
    on = keys.columns
    if fits_broadcast(keys, limits):
        return df.join(broadcast(keys), on, how)
    n_tasks = estimate_task_count(df, df.count() + keys.count(), limits)
    if has_oversized_group(keys, on, limits):
        keys = keys.distinct()
    return df.repartition(n_tasks, *on).join(
        keys.repartition(n_tasks, *on).hint("merge"), on, how
    )


def drop_existing_keys(
    df: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return rows of `df` whose non-null keys are absent from the possibly much larger `existing`.

    Both inputs are read more than once, so they should be pinned or stored.
    """
    incoming_keys = df.select(*keys)
    existing_keys = existing.select(*keys)
    if not fits_broadcast(incoming_keys, limits):
        return filter_by_keys(df, existing_keys, "left_anti", limits)
    # An anti join can only broadcast its right side, so first shrink `existing` with a semi join.
    matched_keys = existing_keys.join(
        broadcast(incoming_keys), list(keys), "left_semi"
    ).distinct()
    return df.join(broadcast(matched_keys), list(keys), "left_anti")


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    limits: Limits = DEFAULT_LIMITS,
    *,
    null_safe: bool = False,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Perform an inner or left join that stays parallel when `left` has few or skewed keys.

    `right` is measured and broadcast if small enough. Otherwise each hot key of `left` is salted
    in proportion to its row count, and only the matching rows of `right` are replicated. Either
    side may be evaluated twice, so pin any input that is expensive to compute.

    With `null_safe`, null keys match each other. The salt is a hash of the partition id and the
    `spread_by` columns (all columns by default). Exclude long text and map columns from it.
    """

    def join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        return (
            join_null_safe(left_df, right_df, on, how)
            if null_safe
            else left_df.join(right_df, on, how)
        )

    if fits_broadcast(right, limits):
        return join(left, broadcast(right), list(keys))

    hot_keys = find_hot_groups(left, keys, limits).orderBy(desc("group_rows"), *keys)
    key_counts = broadcast(hot_keys.limit(_SALTED_KEYS))
    n_salts = coalesce(ceil(col("group_rows") / limits.group_rows), lit(1))
    # A deterministic salt is stable across task retries. The partition id spreads duplicate rows.
    row_hash = xxhash64(
        spark_partition_id(), *(left.columns if spread_by is None else spread_by)
    )
    salt = pmod(row_hash, n_salts).alias("_salt")
    all_salts = explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    salted = join_null_safe(left, key_counts, keys, "left").select(*left.columns, salt)
    replicated = join_null_safe(right, key_counts, keys, "left").select(
        *right.columns, all_salts
    )
    return join(salted, replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")


def join_calendar(
    df: DataFrame, periods: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join `periods`, which stays small because it has one row per year or quarter."""
    return df.join(broadcast(periods), on, how)
