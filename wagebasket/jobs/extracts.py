"""Row-level extracts of the study's source data for investigating unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, when, year

from wagebasket import codes
from wagebasket.functions.exact import round_for_report
from wagebasket.functions.predicates import not_null
from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.operators.joins import join_skewed
from wagebasket.plans import annual, cleaning, facts
from wagebasket.sources.tables import Sources

_PAYROLL_LOOKUP_TABLES = {
    "industry_branch": "industries",
    "value_type": "payroll_value_types",
    "calculation": "payroll_calculations",
    "unit": "payroll_units",
}


def checked_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the payroll table with its declared schema, raising an error if it does not conform."""
    return cast_decimals_to_double(Sources(spark, source_dir)["payroll"])


def labelled_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payroll rows with the four code columns replaced by their lookup names."""
    sources = Sources(spark, source_dir)
    payroll = sources["payroll"]
    for prefix, lookup_table in _PAYROLL_LOOKUP_TABLES.items():
        payroll = facts.join_fact_names(payroll, prefix, sources[lookup_table])
    name_columns = [f"{prefix}_name" for prefix in _PAYROLL_LOOKUP_TABLES]
    return cast_decimals_to_double(
        payroll.select("id", "payroll_year", "payroll_quarter", *name_columns, "value")
    )


def wage_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the payroll records used to compute average annual wages."""
    return cast_decimals_to_double(
        annual.select_wage_records(Sources(spark, source_dir)["payroll"])
    )


def named_wage_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add industry names to `wage_returns`; the name is null for totals and unmatched codes."""
    payroll, industries = Sources(spark, source_dir).require("payroll", "industries")
    return cast_decimals_to_double(
        facts.join_fact_names(
            annual.select_wage_records(payroll), "industry_branch", industries
        )
    )


def swapped_unit_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each payroll row with 1 if its unit belongs to the other value type, otherwise 0."""
    flag = when(facts.has_swapped_unit(), 1).otherwise(0).alias("swapped_flag")
    return Sources(spark, source_dir)["payroll"].select(
        "id", "value_type_code", "unit_code", flag
    )


def unit_repair_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the corrected version of each payroll row that has a swapped unit code."""
    swapped_df = Sources(spark, source_dir)["payroll"].filter(facts.has_swapped_unit())
    return cast_decimals_to_double(cleaning.swap_unit_codes(swapped_df))


def national_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List national price quotes, including those with no match in the category lookup."""
    return cast_decimals_to_double(
        annual.select_national_quotes(Sources(spark, source_dir)["prices"])
    )


def named_national_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the quotes used to compute average annual prices, with their category names."""
    prices, categories = Sources(spark, source_dir).require("prices", "categories")
    return _get_named_national_quotes(prices, categories)


def staple_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List national quotes for milk and bread."""
    prices, categories = Sources(spark, source_dir).require("prices", "categories")
    return _get_named_national_quotes(
        prices, categories.filter(col("name").isin(*codes.STAPLE_FOODS))
    )


def regional_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List quotes with a non-null region and value, used to reconcile national quotes."""
    return cast_decimals_to_double(
        Sources(spark, source_dir)["prices"].filter(not_null("region_code", "value"))
    )


def reversed_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the quotes whose period ends before it starts."""
    prices = Sources(spark, source_dir)["prices"]
    return cast_decimals_to_double(prices.filter(col("date_to") < col("date_from")))


def quote_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each quote's reporting year and the year in which its period ends."""
    prices = Sources(spark, source_dir)["prices"]
    return prices.select("id", facts.quote_year(), year("date_to").alias("end_year"))


def quote_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each quote's ingestion delay in days from the end of its period."""
    delay = datediff("loaded_at", "date_to").alias("delay_days")
    return Sources(spark, source_dir)["prices"].select("id", *facts.SERIES_KEY, delay)


def rounded_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round each quote to two and to zero decimal places using the report rounding rule."""
    value = col("value")
    rounded_columns = round_for_report(value).alias("price"), round_for_report(
        value, places=0
    ).alias("whole_price")
    return cast_decimals_to_double(
        Sources(spark, source_dir)["prices"].select("id", "value", *rounded_columns)
    )


def _get_named_national_quotes(prices: DataFrame, categories: DataFrame) -> DataFrame:
    category_names = facts.select_code_names(categories, "category")
    return cast_decimals_to_double(
        join_skewed(
            annual.select_national_quotes(prices), category_names, ["category_code"]
        )
    )
