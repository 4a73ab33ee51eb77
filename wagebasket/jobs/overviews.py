"""Summary jobs that provide context for the study's results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, when

from wagebasket import codes
from wagebasket.folders import pin
from wagebasket.functions.exact import (
    RAW_DECIMAL,
    divide_rounded,
    percent_change,
    rounded_mean,
)
from wagebasket.functions.predicates import not_null
from wagebasket.jobs.common import (
    load_annual_prices,
    load_annual_wages,
    cast_decimals_to_double,
)
from wagebasket.mart_views import open_marts
from wagebasket.operators import series
from wagebasket.operators.joins import join_calendar
from wagebasket.plans import (
    annual,
    audits,
    cleaning,
    facts,
    gdp,
    questions,
    reconciliation,
)
from wagebasket.plans.annual import PRICE_KEY, WAGE_KEY
from wagebasket.plans.facts import PRICE, SALARY, YEAR
from wagebasket.plans.marts import MART_KEY, industry_label
from wagebasket.plans.regional import aggregate_regional_prices
from wagebasket.sources.tables import Sources


def payroll_year_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first and last year with a wage record."""
    return series.year_span(
        annual.select_wage_records(Sources(spark, source_dir)["payroll"])
    )


def annual_headcounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average each industry's full-time headcount per year, in thousands of persons."""
    payroll = Sources(spark, source_dir)["payroll"]
    headcounts = annual.select_wage_records(
        payroll, codes.HEADCOUNT, unit=codes.THOUSAND_PERSONS
    )
    return cast_decimals_to_double(
        headcounts.groupBy(*WAGE_KEY).agg(rounded_mean("value").alias("avg_headcount"))
    )


def industry_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each industry code's mart label, to identify codes labelled as the national total."""
    wages = load_annual_wages(Sources(spark, source_dir))
    return wages.select("industry_branch_code", industry_label()).distinct()


def wage_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return annual wages with the previous values per industry, keeping each one's first year."""
    wages = _load_wages_with_year(Sources(spark, source_dir))
    return cast_decimals_to_double(
        series.with_previous_values(wages, [YEAR, SALARY], ["industry_branch_code"])
    )


def wage_league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return annual wages sorted by year and wage, both descending."""
    sort_order = [
        desc("year"),
        desc("avg_salary"),
        asc_nulls_last("industry_branch_code"),
    ]
    return cast_decimals_to_double(
        _load_wages_with_year(Sources(spark, source_dir)).orderBy(sort_order)
    )


def wage_premiums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each industry's absolute and percentage premium over the national wage."""
    wages = pin(_load_wages_with_year(Sources(spark, source_dir)))
    national_wages = wages.filter(facts.is_total_wage()).select(
        "year", SALARY.value.alias("national")
    )
    premiums = join_calendar(
        wages.filter(~facts.is_total_wage()), national_wages, "year"
    ).select(
        *WAGE_KEY,
        (SALARY.value - col("national")).alias("premium"),
        percent_change(SALARY.value, col("national")).alias("premium_pct"),
    )
    return cast_decimals_to_double(premiums)


def mean_industry_wage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each year's national wage with the unweighted mean of the industry wages."""
    is_total = facts.is_total_wage()
    total_wage = F.max(when(is_total, SALARY.value)).alias("total_wage")
    industry_mean = rounded_mean(when(~is_total, SALARY.value)).alias("industry_mean")
    return cast_decimals_to_double(
        _load_wages_with_year(Sources(spark, source_dir))
        .groupBy("year")
        .agg(total_wage, industry_mean)
    )


def comparable_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the annual wages included in the mart: those for years that also have prices."""
    sources = Sources(spark, source_dir)
    price_years = series.distinct_years(load_annual_prices(sources))
    return cast_decimals_to_double(
        join_calendar(_load_wages_with_year(sources), price_years, "year", "left_semi")
    )


def wage_and_gdp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the national wage to GDP by payroll year, including years without prices."""
    sources = Sources(spark, source_dir)
    indicators = sources["economies"].join(sources["countries"], "country")
    wages = (
        _load_wages_with_year(sources)
        .filter(facts.is_total_wage())
        .drop("industry_branch_code")
    )
    return cast_decimals_to_double(
        questions.attach_gdp(
            wages, indicators.withColumnRenamed("iso3", "country_code")
        )
    )


def code_pairs_after_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the payroll's value type and unit code pairs after repairing the unit codes."""
    payroll, value_types, units = Sources(spark, source_dir).require(
        "payroll", "payroll_value_types", "payroll_units"
    )
    return audits.audit_code_pairs(cleaning.repair_units(payroll), value_types, units)


def price_series_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct (food, region) pairs in the price quotes."""
    return Sources(spark, source_dir)["prices"].select(*facts.SERIES_KEY).distinct()


def non_positive_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count non-null and non-positive prices per food; the latter bias the mean downward."""
    by_category = Sources(spark, source_dir)["prices"].groupBy("category_code")
    return by_category.agg(
        count("value").alias("value_count"),
        count_if(col("value") <= 0).alias("non_positive_count"),
    )


def national_quote_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each food's first and last national quote date; the mart excludes foods with none."""
    national_quote_date = when(facts.is_national_price(), col("date_from"))
    by_category = Sources(spark, source_dir)["prices"].groupBy("category_code")
    return by_category.agg(
        F.min(national_quote_date).alias("first_quote"),
        F.max(national_quote_date).alias("last_quote"),
    )


def pack_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count foods by exact quantity and unit; the mean food price mixes all these pack sizes."""
    quantity = col("price_value").try_cast(RAW_DECIMAL).alias("quantity")
    by_pack_size = Sources(spark, source_dir)["categories"].groupBy(
        quantity, "price_unit"
    )
    return cast_decimals_to_double(by_pack_size.agg(count("*").alias("category_count")))


def price_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return annual prices sorted by food name, code and year, with nulls last."""
    sort_order = [
        asc_nulls_last(column) for column in ("category_name", "category_code", "year")
    ]
    return cast_decimals_to_double(
        load_annual_prices(Sources(spark, source_dir)).orderBy(sort_order)
    )


def regional_annual_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average each food's price per region and year."""
    tables = Sources(spark, source_dir).require("prices", "categories", "price_regions")
    return cast_decimals_to_double(aggregate_regional_prices(*tables))


def reconcile_annual_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each annual national price with the mean of that year's regional quotes."""
    prices = Sources(spark, source_dir)["prices"].select("*", facts.quote_year())
    totals = reconciliation.aggregate_price_period_totals(prices, PRICE_KEY)
    return reconciliation.reconcile_price_totals(totals, PRICE_KEY)


def end_year_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return annual prices for the first and last year with price data."""
    prices = pin(_load_prices_with_year(Sources(spark, source_dir)))
    first_year, last_year = (
        prices.agg(agg_func("year")).scalar() for agg_func in (F.min, F.max)
    )
    return cast_decimals_to_double(
        prices.filter(col("year").isin(first_year, last_year))
    )


def prices_against_last_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each food's annual price index, with the latest year across all foods as base 100."""
    prices = pin(_load_prices_with_year(Sources(spark, source_dir)))
    latest_year = series.boundary_years(prices).filter("is_last")
    latest_prices = join_calendar(prices, latest_year, "year")
    base_prices = latest_prices.select("category_code", PRICE.value.alias("base"))
    price_index = divide_rounded(PRICE.value * 100, col("base")).alias("price_index")
    return cast_decimals_to_double(
        prices.join(base_prices, "category_code").select(*PRICE_KEY, price_index)
    )


def consecutive_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute price growth for consecutive years only; the study's rates also span missing years."""
    prices = pin(_load_prices_with_year(Sources(spark, source_dir)))
    prev_year_prices = prices.select(
        (col("year") + 1).alias("year"),
        "category_code",
        PRICE.value.alias(PRICE.previous_column),
    )
    joined = prices.join(prev_year_prices, list(PRICE_KEY))
    return cast_decimals_to_double(joined.withColumn(PRICE.growth_column, PRICE.growth))


def ten_slowest_growing_foods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten foods with the lowest mean price growth, to show how close the ranking is."""
    mart = open_marts(spark, source_dir).national()
    return cast_decimals_to_double(questions.slowest_price_growth(mart, k=10))


def units_per_national_wage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divide the national wage by each food's annual price, returning null for a zero price."""
    units = divide_rounded(SALARY.value, PRICE.value, places=0).alias(
        "purchasable_units"
    )
    mart = open_marts(spark, source_dir).national()
    return cast_decimals_to_double(
        mart.filter(facts.is_total_wage()).select(*PRICE_KEY, units)
    )


def food_cost_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each food's unit price as a per-mille share of each industry's monthly wage."""
    share = divide_rounded(PRICE.value * 1000, SALARY.value).alias("wage_per_mille")
    return cast_decimals_to_double(
        open_marts(spark, source_dir).whole().select(*MART_KEY, share)
    )


def food_ratio_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each food's annual price growth versus GDP as faster, equal, slower or opposite."""
    ratios = gdp.category_gdp_ratios(*open_marts(spark, source_dir).gdp_inputs())
    ratio_columns = ("price_vs_gdp_growth", "price_vs_gdp_growth_lag")
    return cast_decimals_to_double(
        questions.classify_growth_ratio(ratios, ratio_columns)
    )


def mart_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values in each column of the wage-price mart."""
    return audits.profile_tables(
        {"wage_price_mart": open_marts(spark, source_dir).whole()}
    )


def _load_wages_with_year(sources: Sources) -> DataFrame:
    return (
        load_annual_wages(sources)
        .filter(not_null("year"))
        .select(*WAGE_KEY, "avg_salary")
    )


def _load_prices_with_year(sources: Sources) -> DataFrame:
    return (
        load_annual_prices(sources)
        .filter(not_null("year"))
        .select(*PRICE_KEY, "avg_price")
    )
