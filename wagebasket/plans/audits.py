"""Data profiling and consistency checks for the source tables."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    size,
    struct,
    when,
)

from wagebasket import codes
from wagebasket.folders import pin
from wagebasket.functions import periods
from wagebasket.functions.predicates import not_null
from wagebasket.operators.joins import join_null_safe
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    repartition_for_aggregation,
)
from wagebasket.operators.skew import drop_singleton_keys
from wagebasket.plans import facts


class ForeignKey(NamedTuple):
    """A column whose values should all exist in a lookup table."""

    table: str
    column: str
    code_list: str
    code_column: str = "code"


FOREIGN_KEYS = (
    ForeignKey("payroll", "industry_branch_code", "industries"),
    ForeignKey("payroll", "value_type_code", "payroll_value_types"),
    ForeignKey("payroll", "unit_code", "payroll_units"),
    ForeignKey("payroll", "calculation_code", "payroll_calculations"),
    ForeignKey("prices", "category_code", "categories"),
    ForeignKey("prices", "region_code", "price_regions"),
    ForeignKey("economies", "country", "countries", "country"),
)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def audit_code_pairs(
    payroll: DataFrame, value_types: DataFrame, units: DataFrame
) -> DataFrame:
    """Return each value type and unit pair with its names, row count and validation status."""
    pairs_df = payroll.groupBy("value_type_code", "unit_code").agg(
        F.count("*").alias("row_count")
    )
    status = (
        when(facts.has_valid_unit(), "ok")
        .when(facts.has_swapped_unit(), "swapped")
        .otherwise("unknown")
    )
    return facts.with_name(
        facts.with_name(pairs_df, "value_type", value_types), "unit", units
    ).select(
        "value_type_code",
        "unit_code",
        "value_type_name",
        "unit_name",
        "row_count",
        status.alias("status"),
    )


def profile_tables(
    tables: Mapping[str, DataFrame], limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return exact row, null and distinct counts for every column of every table.

    Low-cardinality columns share one aggregation. Each high-cardinality column is projected and
    counted separately, in tasks of bounded size.
    """

    def build_stats_struct(table_name: str, column: str, *counts: Column) -> Column:
        aliases = ("row_count", "null_count", "distinct_count")
        return struct(
            lit(table_name).alias("table_name"),
            lit(column.lower()).alias("column_name"),
            *(count.cast("long").alias(alias) for count, alias in zip(counts, aliases)),
        )

    def aggregate_stats(df: DataFrame, stats: list[Column]) -> DataFrame:
        return df.agg(array(stats).alias("columns")).select(inline("columns"))

    def profile_table(table_name: str, df: DataFrame) -> Iterator[DataFrame]:
        row_count = df.count()
        high_cardinality_cols = (
            _find_high_cardinality_columns(df, limits)
            if row_count > limits.task_rows
            else {}
        )
        low_cardinality_stats = [
            build_stats_struct(
                table_name,
                column,
                lit(row_count),
                row_count - F.count(column),
                count_distinct(column),
            )
            for column in df.columns
            if column not in high_cardinality_cols
        ]
        if low_cardinality_stats:
            yield aggregate_stats(df, low_cardinality_stats)
        for column, non_null_count in high_cardinality_cols.items():
            values_df = df.select(column).filter(not_null(column))
            distinct_df = repartition_for_aggregation(
                values_df, [column], limits, non_null_count
            ).distinct()
            counts = lit(row_count), lit(row_count - non_null_count), F.count("*")
            yield aggregate_stats(
                distinct_df, [build_stats_struct(table_name, column, *counts)]
            )

    return _union_all(
        stats_df for name, df in tables.items() for stats_df in profile_table(name, df)
    )


def _find_high_cardinality_columns(df: DataFrame, limits: Limits) -> dict[str, int]:
    """Return the non-null count of each column with too many distinct values for one task."""
    count_exprs = [
        struct(approx_count_distinct(name), F.count(name)) for name in df.columns
    ]
    stats = zip(df.columns, df.agg(*count_exprs).first())
    return {
        name: non_null_count
        for name, (distinct_count, non_null_count) in stats
        if distinct_count > limits.task_rows
    }


def source_coverage(
    payroll: DataFrame, prices: DataFrame, economies: DataFrame
) -> DataFrame:
    """Summarise the periods (yyyymm) covered by the total and detail rows of each fact table."""

    def count_by_period(
        table_name: str,
        df: DataFrame,
        is_total: Column,
        year: Column,
        month: Column,
        value_col: str,
    ) -> DataFrame:
        period = year.cast("long") * 100 + month
        return df.groupBy(is_total.alias("is_total"), period.alias("period")).agg(
            lit(table_name).alias("table_name"),
            F.count("*").alias("rows"),
            count_if(col(value_col).isNull()).alias("nulls"),
        )

    quarter_start_month = when(
        facts.has_valid_quarter(), col("payroll_quarter") * 3 - 2
    )
    payroll_period = (col("payroll_year"), quarter_start_month)
    price_period = (F.year("date_from"), F.month("date_from"))
    count_dfs = [
        count_by_period(
            "payroll", payroll, facts.is_total_wage(), *payroll_period, "value"
        ),
        count_by_period(
            "prices", prices, facts.is_national_price(), *price_period, "value"
        ),
        count_by_period("economies", economies, lit(False), col("year"), lit(1), "gdp"),
    ]
    level = when(col("is_total"), "total").otherwise("detail")
    undated_count = when(col("period").isNull(), col("rows")).otherwise(0)
    return (
        _union_all(count_dfs)
        .groupBy("table_name", level.alias("level"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_values"),
            F.sum(undated_count).alias("undated_rows"),
            F.count("period").alias("period_count"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Find foreign key values missing from their lookup table, and unreferenced lookup codes."""

    def count_codes(
        fk: ForeignKey, table_name: str, column: str, is_lookup: bool
    ) -> DataFrame:
        return (
            tables[table_name]
            .filter(not_null(column))
            .groupBy(column)
            .count()
            .select(
                lit(fk.table).alias("table_name"),
                lit(fk.column).alias("column_name"),
                col(column).cast("string").alias("code"),
                lit(is_lookup).alias("is_list"),
                "count",
            )
        )

    code_counts_df = _union_all(
        count_codes(fk, fk.table, fk.column, False).unionByName(
            count_codes(fk, fk.code_list, fk.code_column, True)
        )
        for fk in foreign_keys
    )
    reference_count = F.sum(when(col("is_list"), 0).otherwise(col("count")))
    problem = when(~bool_or("is_list"), "unlisted").when(reference_count == 0, "unused")
    return (
        code_counts_df.groupBy("table_name", "column_name", "code")
        .agg(problem.alias("problem"), reference_count.alias("row_count"))
        .filter(not_null("problem"))
    )


def repeated_price_keys(prices: DataFrame) -> DataFrame:
    """Classify duplicate (category, region, period) keys as resent, agreeing or conflicting.

    Rows that share an id are exact duplicates, so each id has one value. Aggregating by id, then by
    value, then by key therefore gives both distinct counts without moving all of a key's rows to
    one task. Most keys have a single row, which is dropped before those three shuffles.
    """
    keys = ("category_code", "region_code", "date_from")
    duplicates_df = drop_singleton_keys(prices.select("id", *keys, "value"), keys)
    by_id_df = duplicates_df.groupBy(*keys, "value", "id").agg(
        F.count("*").alias("rows")
    )
    by_value_df = by_id_df.groupBy(*keys, "value").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("ids")
    )
    by_key_df = by_value_df.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("ids").alias("id_count"),
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    duplicate_kind = (
        when(col("id_count") == 1, "resent")
        .when(col("value_count") > 1, "conflicting")
        .otherwise("agreeing")
    )
    return by_key_df.filter(col("row_count") > 1).withColumn("kind", duplicate_kind)


def payroll_missing_quarters(
    payroll: DataFrame,
    industries: DataFrame,
    value_types: DataFrame,
    calculations: DataFrame,
) -> DataFrame:
    """Find the payroll values that are missing between the first and last reported quarters.

    One is expected per quarter, value type and calculation for each industry and for the total.
    It is `absent` if no row exists, and `null_only` if all its rows have null values.
    """
    code_lists = {
        "industry_branch_code": industries.agg(
            array_append(collect_list("code"), None)
        ),
        "value_type_code": value_types.agg(collect_list("code")),
        "calculation_code": calculations.agg(collect_list("code")),
    }
    quarter = periods.quarter_index(col("payroll_year"), col("payroll_quarter"))
    reported_df = pin(
        payroll.filter(facts.has_valid_quarter())
        .groupBy(quarter.alias("quarter"), *code_lists)
        .agg(F.count("value").alias("value_count"))
    )

    quarters_df = reported_df.agg(
        sequence(F.min("quarter"), F.max("quarter")).alias("quarter")
    )
    expected_df = quarters_df.withColumns(
        {column: codes_df.scalar() for column, codes_df in code_lists.items()}
    )
    for column in expected_df.columns:
        expected_df = expected_df.withColumn(column, explode(column))

    year, quarter_of_year = periods.year_and_quarter(col("quarter"))
    value_count = col("value_count")
    problem = when(value_count.isNull(), "absent").when(value_count == 0, "null_only")
    return (
        join_null_safe(expected_df, reported_df, expected_df.columns, "left")
        .select(
            year.alias("payroll_year"),
            quarter_of_year.alias("payroll_quarter"),
            *code_lists,
            problem.alias("problem"),
        )
        .filter(not_null("problem"))
    )


def mart_row_accounting(
    payroll: DataFrame, prices: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count source rows by year and `fate`: used in the mart, or the first rule that drops them."""

    def is_distinct_from(column: str, code: int) -> Column:
        return ~col(column).eqNullSafe(code)

    year, status = col("year"), col("fate")
    completeness_status = (
        when(year.isNull(), "undated")
        .when(col("value").isNull(), "no_value")
        .otherwise("used")
    )
    payroll_status = (
        when(is_distinct_from("value_type_code", codes.GROSS_WAGE), "not_wage")
        .when(
            is_distinct_from("calculation_code", codes.FULL_TIME_EQUIVALENT),
            "not_full_time",
        )
        .when(is_distinct_from("unit_code", codes.CURRENCY), "wrong_unit")
        .otherwise(completeness_status)
    )
    grouped_payroll = payroll.withColumnRenamed("payroll_year", "year").groupBy(
        lit("payroll").alias("table_name"), year, payroll_status.alias("fate")
    )

    price_status = when(facts.is_national_price(), completeness_status).otherwise(
        "regional"
    )
    grouped_prices = prices.select("*", facts.quote_year()).groupBy(
        lit("prices").alias("table_name"),
        year,
        price_status.alias("fate"),
        "category_code",
    )
    price_counts_df = grouped_prices.count().join(
        categories, col("category_code") == col("code"), "left"
    )
    is_unlisted = col("code").isNull() & (status != "regional")
    price_counts_df = price_counts_df.withColumn(
        "fate", when(is_unlisted, "unlisted_category").otherwise(status)
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("table_name", year, status).agg(F.sum("count").alias("count"))

    # A year is in the mart if both tables have an eligible row in it, even one with a null value.
    is_eligible = status.isin("used", "no_value")
    eligible_tables = collect_set(when(is_eligible, col("table_name"))).over(
        Window.partitionBy(year)
    )
    final_status = when(
        is_eligible & (size(eligible_tables) < 2), "year_not_shared"
    ).otherwise(status)
    combined_df = grouped_payroll.count().unionByName(sum_counts(price_counts_df))
    return sum_counts(combined_df.withColumn("fate", final_status)).withColumnRenamed(
        "count", "row_count"
    )
