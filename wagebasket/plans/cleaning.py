"""Fact table cleaning and validation, and the effect of repairs on the published figures."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from wagebasket import codes
from wagebasket.folders import pin
from wagebasket.functions.exact import rounded_mean
from wagebasket.functions.predicates import not_null
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.ordering import top_n_per_group
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    repartition_for_aggregation,
    has_oversized_group,
    estimate_task_count,
)
from wagebasket.plans import facts
from wagebasket.plans.revisions import apply_revisions

UNIT_EXCHANGE = {
    codes.CURRENCY: codes.THOUSAND_PERSONS,
    codes.THOUSAND_PERSONS: codes.CURRENCY,
}


def swap_codes(
    rows: DataFrame,
    column: str,
    mapping: Mapping[int, int],
    where: Column | None = None,
) -> DataFrame:
    """Replace the codes in `column` using `mapping`, optionally only in rows matching `where`.

    Replacements are applied simultaneously. Unmapped codes are unchanged.
    """
    replaced = col(column)
    for old, new in mapping.items():
        replaced = when(col(column) == old, new).otherwise(replaced)
    if where is not None:
        replaced = when(where, replaced).otherwise(col(column))
    return rows.withColumn(column, replaced)


def swap_unit_codes(payroll: DataFrame) -> DataFrame:
    """Swap the two unit codes in source data that has them reversed. A second call undoes it."""
    return swap_codes(payroll, "unit_code", UNIT_EXCHANGE)


def repair_units(payroll: DataFrame) -> DataFrame:
    """Swap the unit code only where it conflicts with the value type. Idempotent."""
    return swap_codes(
        payroll, "unit_code", UNIT_EXCHANGE, where=facts.has_swapped_unit()
    )


def unit_repair_effect(payroll: DataFrame) -> DataFrame:
    """Compare annual wages before and after `repair_units` and count the repaired rows."""
    repaired = repair_units(payroll.withColumn("repaired", facts.has_swapped_unit()))
    is_full_time = col("calculation_code") == codes.FULL_TIME_EQUIVALENT
    return (
        repaired.filter(facts.matches_value_type(codes.GROSS_WAGE) & is_full_time)
        .groupBy(col("payroll_year").alias("year"), "industry_branch_code")
        .agg(
            count_if("repaired").alias("repaired_rows"),
            rounded_mean(when(~col("repaired"), col("value"))).alias("salary_before"),
            rounded_mean("value").alias("salary_after"),
        )
    )


def _flag_unlisted_codes(
    rows: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an `unlisted` flag, true if any non-null code is missing from its lookup table."""
    flagged = rows.withColumn("unlisted", lit(False))
    for column, lookup_table in lookup_tables.items():
        known_codes = lookup_table.select(
            col("code").alias(column), lit(True).alias("_listed")
        )
        is_unlisted = not_null(column) & col("_listed").isNull()
        flagged = (
            join_skewed(flagged, known_codes, [column], "left")
            .withColumn("unlisted", col("unlisted") | is_unlisted)
            .drop("_listed")
        )
    return flagged.select(*rows.columns, "unlisted")


def _has_bad_value() -> Column:
    return col("value").isNull() | (col("value") <= 0)


def validate_prices(
    prices: DataFrame, categories: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add a `reason` column with each price row's first failed check, or null if it is valid.

    The checks are `bad_period` (start date null or after the end date), `unknown_code` (null or
    unknown category, or unknown region) and `bad_value` (null or non-positive value).
    """
    # The category table grows with the data, but few codes are missing from it. Joining on the
    # unmatched codes instead usually avoids shuffling the prices.
    unmatched_codes = pin(
        prices.select("category_code")
        .distinct()
        .join(
            facts.select_code_names(categories, "category"),
            "category_code",
            "left_anti",
        )
        .withColumn("stray", lit(True))
    )
    flagged = join_skewed(prices, unmatched_codes, ["category_code"], "left")
    has_unknown_code = col("category_code").isNull() | col("stray") | col("unlisted")
    reason = (
        when(
            col("date_from").isNull() | (col("date_from") > col("date_to")),
            "bad_period",
        )
        .when(has_unknown_code, "unknown_code")
        .when(_has_bad_value(), "bad_value")
    )
    flagged = _flag_unlisted_codes(flagged, {"region_code": regions})
    return flagged.select(*prices.columns, reason.alias("reason"))


def validate_payroll(
    payroll: DataFrame,
    industries: DataFrame,
    value_types: DataFrame,
    calculations: DataFrame,
    units: DataFrame,
) -> DataFrame:
    """Add a `reason` column with each payroll row's first failed check, or null if it is valid.

    The checks are `bad_period` (missing year or invalid quarter), `unknown_code` (only the industry
    may be null), `wrong_unit` (unit does not match the value type) and `bad_value` (null or
    non-positive value).
    """
    required = {
        "value_type_code": value_types,
        "calculation_code": calculations,
        "unit_code": units,
    }
    flagged = _flag_unlisted_codes(
        payroll, {**required, "industry_branch_code": industries}
    )
    reason = (
        when(~facts.has_valid_quarter(), "bad_period")
        .when(~not_null(*required) | col("unlisted"), "unknown_code")
        .when(~facts.has_valid_unit(), "wrong_unit")
        .when(_has_bad_value(), "bad_value")
    )
    return flagged.select(*payroll.columns, reason.alias("reason"))


def dealt_by_id(
    checked: DataFrame, source: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Repartition by id into bounded partitions for `get_valid_rows` and `get_rejected_rows`.

    Skew is measured on `source`, the input to validation, to avoid running the validation joins.
    If one id would exceed the task size limit, `checked` is returned unchanged so that it is
    deduplicated within its existing partitions first.
    """
    if has_oversized_group(source, ["id"], limits):
        return checked
    return checked.repartition(
        estimate_task_count(source, source.count(), limits), "id"
    )


def get_valid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with exact duplicates removed."""
    valid = checked.filter(col("reason").isNull()).drop("reason")
    # Sort-based deduplication buffers the rows once; `distinct` would hold them in two hash tables.
    return top_n_per_group(valid, valid.columns, ["id"], 1, "_copy").drop("_copy")


def get_rejected_rows(checked: DataFrame) -> DataFrame:
    """Return each distinct rejected row with its `reason` and its occurrence count in `copies`."""
    rejected = checked.filter(not_null("reason"))
    return rejected.groupBy(*checked.columns).agg(count("*").alias("copies"))


def clean_prices(prices: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions and keep the price quotes with a positive value."""
    return apply_revisions(prices, revisions).filter(col("value") > 0)


def clean_payroll(
    payroll: DataFrame, industries: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Repair unit codes, then filter and deduplicate the payroll rows.

    Keeps rows with a positive value for a known industry or the all-industry total.
    """
    flagged = _flag_unlisted_codes(
        repair_units(payroll), {"industry_branch_code": industries}
    )
    valid = flagged.filter((col("value") > 0) & ~col("unlisted")).drop("unlisted")
    return repartition_for_aggregation(valid, ["id"], limits).distinct()
