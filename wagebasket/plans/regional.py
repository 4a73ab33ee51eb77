"""Annual prices by region: growth, declines and relative price levels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    desc,
    exp,
    log,
    rank,
    size,
    struct,
)

from wagebasket.folders import pin
from wagebasket.functions.exact import divide_rounded, rounded_mean
from wagebasket.functions.predicates import not_null
from wagebasket.operators import series
from wagebasket.operators.fixed_effects import fit_place_effects
from wagebasket.operators.joins import join_calendar, join_skewed
from wagebasket.operators.ordering import top_n_per_group
from wagebasket.operators.sizing import apply_join_hint
from wagebasket.plans.annual import select_wage_records
from wagebasket.plans.facts import (
    PRICE,
    SALARY,
    SERIES_KEY,
    YEAR,
    is_total_wage,
    filter_listed_codes,
    quote_year,
    with_name,
)


def aggregate_regional_prices(
    prices: DataFrame, categories: DataFrame, regions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute the mean price and `extra_aggs` per food, region and year, dropping unknown codes."""
    means = (
        prices.filter(not_null(*SERIES_KEY, "date_from", "value"))
        .groupBy(*SERIES_KEY, quote_year())
        .agg(rounded_mean("value").alias("avg_price"), *extra_aggs)
    )
    known_region_means = filter_listed_codes(
        means, "region_code", apply_join_hint(regions.select("code"))
    )
    return filter_listed_codes(known_region_means, "category_code", categories)


def compute_regional_price_growth(regional: DataFrame) -> DataFrame:
    """Add the previous year, previous price and percentage growth for each food and region."""
    history = series.with_previous_values(regional, [YEAR, PRICE], SERIES_KEY)
    return history.withColumn("growth_pct", PRICE.growth)


def summarise_regional_price_declines(regional: DataFrame) -> DataFrame:
    """Summarise price declines and their longest run per food and region with two or more years."""
    flagged = series.with_change_flags(
        series.with_previous_values(regional, [PRICE], SERIES_KEY), PRICE
    )
    is_decline = col("price_decline_flag") == 1
    run_sort_key = struct(-col("run_length"), "run_start")
    return series.summarise_declines(
        series.with_runs(flagged, is_decline, SERIES_KEY),
        SERIES_KEY,
        is_decline,
        F.max("run_length").alias("longest_run"),
        F.min(run_sort_key)["run_start"].alias("run_start_year"),
    )


def slowest_growth_by_region(
    regional: DataFrame, categories: DataFrame, regions: DataFrame, k: int = 3
) -> DataFrame:
    """Return the `k` foods with the lowest mean yearly price growth in each region.

    Ties go to the lower category code.
    """
    rates = series.growth_pct(
        series.with_previous_values(regional, [PRICE], SERIES_KEY), [PRICE]
    )
    growth = series.mean_growth(rates, SERIES_KEY, PRICE).filter(col("rate_count") > 0)
    slowest = top_n_per_group(
        growth, ["region_code"], ["avg_yoy_growth", "category_code"], k, "place"
    )
    return with_name(
        with_name(slowest, "region", regions), "category", categories
    ).select(
        "region_code",
        "place",
        "region_name",
        "category_code",
        "category_name",
        "avg_yoy_growth",
        "rate_count",
    )


def compute_regional_purchasing_power(
    regional: DataFrame, payroll: DataFrame
) -> DataFrame:
    """Rank regions per food and year by how many units the national wage buys, highest first."""
    national_wages = (
        select_wage_records(payroll)
        .filter(is_total_wage() & not_null("value"))
        .groupBy("year")
        .agg(rounded_mean("value").alias("avg_salary"))
    )
    units = join_calendar(
        regional.filter(PRICE.value > 0), national_wages, "year"
    ).select(
        "category_code",
        "year",
        "region_code",
        "avg_price",
        "avg_salary",
        divide_rounded(SALARY.value, PRICE.value, places=0).alias("purchasable_units"),
    )
    rank_window = Window.partitionBy("category_code", "year").orderBy(
        desc("purchasable_units")
    )
    return units.withColumn("region_rank", rank().over(rank_window))


def _compute_log_prices(regional: DataFrame) -> DataFrame:
    log_price = log(PRICE.value.cast("double")).alias("log_price")
    return regional.filter(PRICE.value > 0).select(*SERIES_KEY, "year", log_price)


def _estimate_region_effects(log_prices: DataFrame) -> DataFrame:
    return fit_place_effects(
        log_prices, "year", "category_code", "region_code", "log_price"
    )


def compute_regional_price_levels(regional: DataFrame) -> DataFrame:
    """Compute each region's yearly price level; comparable regions have a geometric mean of 100.

    Log prices are decomposed into food and region fixed effects, so a region does not appear
    expensive just because the foods quoted there are expensive ones.
    """
    return _estimate_region_effects(_compute_log_prices(regional)).select(
        "year",
        "region_code",
        col("item_count").alias("category_count"),
        (100 * exp("effect")).alias("price_level"),
    )


def impute_regional_prices(regional: DataFrame) -> DataFrame:
    """Impute missing food prices in comparable regions from each region's price level."""
    log_prices = pin(_compute_log_prices(regional))
    region_effects = pin(_estimate_region_effects(log_prices).drop("item_count"))
    food_effects = (
        join_skewed(log_prices, region_effects, ["year", "region_code"])
        .groupBy("year", "component", "category_code")
        .agg(
            avg(col("log_price") - col("effect")).alias("food_effect"),
            collect_list("region_code").alias("priced_in"),
        )
    )
    return (
        join_skewed(food_effects, region_effects, ["year", "component"])
        .filter(~array_contains("priced_in", col("region_code")))
        .select(
            "year",
            "category_code",
            "region_code",
            size("priced_in").cast("long").alias("source_regions"),
            exp(col("food_effect") + col("effect")).alias("estimated_price"),
        )
    )
