"""Quote revisions and late-arriving data: current state, history and point-in-time snapshots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lead,
    lit,
    rank,
    row_number,
    struct,
    when,
    year,
)

from wagebasket.functions.exact import percent_change, rounded_mean
from wagebasket.functions.periods import month_index
from wagebasket.functions.predicates import not_null
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.ordering import top_n_per_group, running_total
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    repartition_for_aggregation,
    find_hot_groups,
    estimate_task_count,
)
from wagebasket.plans import facts
from wagebasket.sources.schemas import QUOTE_COLUMNS

# Annual prices are first published at the start of this month in the following year.
PUBLICATION_MONTH = 2

# Sort key for a quote's revisions; the greatest takes precedence.
RECENCY_COLUMNS = ("revised_at", "revision_id")

# The original row sorts before its revisions, regardless of its timestamp.
_VERSION_ORDER = ("is_revision", "valid_from", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per quote `id`, using map-side aggregation to reduce hot ids."""
    latest = F.max(struct(*RECENCY_COLUMNS, "withdrawn", *QUOTE_COLUMNS)).alias(
        "latest"
    )
    return (
        revisions.groupBy(col("price_id").alias("id"))
        .agg(latest)
        .select("id", "latest.*")
    )


def filter_newer_revisions(latest: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the rows from `get_latest_revisions` that supersede the `existing` row for their id.

    `existing` has one row per id, with null recency columns for quotes that were never revised. The
    matching row is attached as the `superseded` struct, which is null for a new id.
    """
    existing_structs = existing.select(
        "id", struct(*existing.columns).alias("superseded")
    )
    existing_recency = struct(*[f"superseded.{column}" for column in RECENCY_COLUMNS])
    is_newer = col("superseded.revision_id").isNull() | (
        struct(*RECENCY_COLUMNS) > existing_recency
    )
    return latest.join(existing_structs, "id", "left").filter(is_newer)


def apply_revisions(
    prices: DataFrame, revisions: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Deduplicate quotes, upsert their latest revisions and drop withdrawn quotes."""
    latest = get_latest_revisions(revisions)
    row_count = prices.count()
    quotes = repartition_for_aggregation(
        prices.select("id", *QUOTE_COLUMNS), ["id"], limits, row_count
    ).distinct()
    # Co-partition with the quotes so the join does not reshuffle them. Avoid an anti join, which
    # Spark would push below their repartition, shuffling them twice.
    revised_ids = latest.select("id", lit(True).alias("revised"))
    revised_ids = revised_ids.repartition(
        estimate_task_count(prices, row_count, limits), "id"
    ).hint("merge")
    unrevised = (
        quotes.join(revised_ids, "id", "left").filter("revised IS NULL").drop("revised")
    )
    return unrevised.unionByName(
        latest.filter(~col("withdrawn")).select("id", *QUOTE_COLUMNS)
    )


def apply_revisions_as_of(
    prices: DataFrame,
    revisions: DataFrame,
    as_of: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run `apply_revisions` using only the rows loaded or revised at or before `as_of`."""
    cutoff = lit(as_of.isoformat()).cast("timestamp_ntz")
    return apply_revisions(
        prices.filter(col("loaded_at") <= cutoff),
        revisions.filter(col("revised_at") <= cutoff),
        limits,
    )


def price_versions(
    prices: DataFrame, revisions: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the SCD Type 2 history of each quote, with version numbers and validity intervals.

    The original row is version 1 and each revision adds a version, even if no values change. The
    latest version has a null `valid_to`.
    """
    originals = prices.select(
        "id",
        lit(False).alias("is_revision"),
        col("loaded_at").alias("valid_from"),
        lit(None).cast("long").alias("revision_id"),
        lit(False).alias("withdrawn"),
        *QUOTE_COLUMNS,
    )
    revised = revisions.withColumnsRenamed(
        {"price_id": "id", "revised_at": "valid_from"}
    )
    sources = [
        originals,
        revised.withColumn("is_revision", lit(True)).select(originals.columns),
    ]

    # Original rows are deduplicated, so only revisions can make an id a hot key.
    hot_ids = find_hot_groups(revised, ["id"], limits).select(
        "id", lit(True).alias("is_long")
    )
    if hot_ids.isEmpty():
        return _build_short_histories(*sources)
    flagged = [join_skewed(df, hot_ids, ["id"], "left", limits) for df in sources]
    short_histories = _build_short_histories(
        *(df.filter("is_long IS NULL") for df in flagged)
    )
    return short_histories.unionByName(
        _build_long_histories(DataFrame.union(*flagged).filter("is_long"))
    )


def _build_short_histories(originals: DataFrame, revised: DataFrame) -> DataFrame:
    first_loaded = top_n_per_group(originals, ["id"], ["valid_from"], 1, "copy").drop(
        "copy"
    )
    versions = first_loaded.union(revised.repartition("id"))
    window = Window.partitionBy("id").orderBy(*_VERSION_ORDER)
    # Duplicates are adjacent after sorting, and only the first has a row number equal to its rank.
    is_duplicate = row_number().over(window) > rank().over(window)
    deduplicated = versions.withColumn("is_copy", is_duplicate).filter("NOT is_copy")
    return _select_history_columns(
        deduplicated, row_number().over(window), lead("valid_from").over(window)
    )


def _build_long_histories(versions: DataFrame) -> DataFrame:
    numbered = running_total(versions.distinct(), ["id"], _VERSION_ORDER, lit(1))
    return _select_history_columns(
        numbered, col("running_total").cast("int"), col("following.valid_from")
    )


def _select_history_columns(
    versions: DataFrame, version_no: Column, valid_to: Column
) -> DataFrame:
    return versions.select(
        "id",
        version_no.alias("version_no"),
        "valid_from",
        valid_to.alias("valid_to"),
        "withdrawn",
        *QUOTE_COLUMNS,
    )


def get_quotes_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the quotes in `price_versions` that were valid and not withdrawn at `as_of`."""
    cutoff = lit(as_of.isoformat()).cast("timestamp_ntz")
    is_valid = (col("valid_from") <= cutoff) & (
        col("valid_to").isNull() | (cutoff < col("valid_to"))
    )
    return versions.filter(is_valid & ~col("withdrawn")).select("id", *QUOTE_COLUMNS)


def find_annual_price_restatements(
    prices: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the original and restated annual prices where quotes arrived after publication."""
    publication_month_index = (year("date_from") + 1) * 12 + PUBLICATION_MONTH - 1
    is_late = month_index("loaded_at") >= publication_month_index
    restated = (
        prices.filter(facts.is_national_price() & not_null("date_from", "value"))
        .groupBy(facts.quote_year(), "category_code")
        .agg(
            count_if(is_late).alias("late_count"),
            rounded_mean(when(~is_late, col("value"))).alias("first_price"),
            rounded_mean("value").alias("final_price"),
        )
        .filter(col("late_count") > 0)
    )
    change = percent_change(col("final_price"), col("first_price"))
    return facts.filter_listed_codes(restated, "category_code", categories).select(
        *restated.columns, change.alias("change_pct")
    )
