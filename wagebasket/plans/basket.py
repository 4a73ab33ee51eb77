"""Per-food analysis of the wage-price mart: price growth, affordability and contributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    avg,
    bool_or,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expm1,
    get,
    lag,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from wagebasket.folders import pin
from wagebasket.functions.exact import (
    divide_rounded,
    percent_change,
    to_unscaled_integer,
)
from wagebasket.functions.predicates import not_null
from wagebasket.operators import series
from wagebasket.operators.clustering import k_means
from wagebasket.operators.joins import join_calendar
from wagebasket.operators.ordering import with_global_rank
from wagebasket.plans.facts import PRICE, SALARY, YEAR, is_total_wage, select_code_names
from wagebasket.plans.questions import SIGNIFICANT_GAP, food_price_history

_FOOD_COLUMN = "category_code"
_FOOD_AND_INDUSTRY = (_FOOD_COLUMN, "industry_branch_code")


def _food_prices(mart: DataFrame) -> DataFrame:
    return mart.filter(is_total_wage()).select(_FOOD_COLUMN, "year", "avg_price")


def _log_ratio(price: Column, base_price: Column) -> Column:
    """Return the natural log of `price / base_price`.

    Prices are scaled to integer hundredths, which are exact as doubles, so equal ratios produce
    identical results.
    """
    current, base = (
        to_unscaled_integer(col, 2).cast("double") for col in (price, base_price)
    )
    return log(try_divide(current, base))


def price_growth_ranking(mart: DataFrame) -> DataFrame:
    """Rank foods by ascending mean year-over-year growth and add the compound annual growth rate.

    Ties share a rank. The compound rate uses the first and last positive prices, so unlike the
    mean it is not inflated by price volatility.
    """
    observation = when(PRICE.value > 0, struct("year", "avg_price"))
    growth_stats = series.mean_growth(
        food_price_history(mart).withColumn(PRICE.growth_column, PRICE.growth),
        [_FOOD_COLUMN, "category_name"],
        PRICE,
        count(PRICE.previous).alias("steps"),
        F.min(observation).alias("first"),
        F.max(observation).alias("last"),
    )
    yearly_log_growth = try_divide(
        _log_ratio(F.col("last.avg_price"), F.col("first.avg_price")),
        F.col("last.year") - F.col("first.year"),
    )
    output_columns = [_FOOD_COLUMN, "category_name", "avg_yoy_growth", "rate_count"]
    eligible_foods = growth_stats.filter(F.col("steps") > 0).select(
        *output_columns, (100 * expm1(yearly_log_growth)).alias("compound_growth_pct")
    )
    ranked = with_global_rank(eligible_foods, "avg_yoy_growth", "growth_rank")
    return ranked.select(*output_columns, "growth_rank", "compound_growth_pct")


def industry_purchasing_power(mart: DataFrame, years: DataFrame) -> DataFrame:
    """Compute the units of each food that each industry's wage buys in the `boundary_years`."""
    units = divide_rounded(SALARY.value, PRICE.value, places=0)
    boundary_units = (
        join_calendar(mart, years, "year")
        .groupBy(*_FOOD_AND_INDUSTRY)
        .agg(
            F.max(when(F.col("is_first"), units)).alias("first_units"),
            F.max(when(F.col("is_last"), units)).alias("last_units"),
            (bool_or("is_first") & bool_or("is_last")).alias("in_both"),
        )
    )
    change = percent_change(F.col("last_units"), F.col("first_units"))
    return (
        boundary_units.filter("in_both")
        .drop("in_both")
        .withColumn("change_pct", change)
    )


def category_industry_gaps(
    mart: DataFrame, threshold: int = SIGNIFICANT_GAP
) -> DataFrame:
    """Summarize the gap between price growth and wage growth per food and industry.

    Reports the maximum gap and the number of years in which price growth exceeds wage growth by
    more than `threshold`.
    """
    history = series.with_previous_values(mart, [PRICE, SALARY], _FOOD_AND_INDUSTRY)
    gap = F.col("diff_growth_pct")
    # Select the maximum gap. Negating the year breaks ties by earliest year.
    max_gap = F.max(struct(gap.alias("gap"), (-F.col("year")).alias("negated_year")))
    return (
        series.with_growth_gap(history, PRICE, SALARY)
        .groupBy(*_FOOD_AND_INDUSTRY)
        .agg(
            count(gap).alias("years_compared"),
            count_if(gap > threshold).alias("significant_years"),
            max_gap["gap"].alias("max_gap"),
            (-max_gap["negated_year"]).alias("max_gap_year"),
        )
        .filter(F.col("years_compared") > 0)
    )


def basket_gaps(mart: DataFrame, categories: DataFrame) -> DataFrame:
    """Find the mart years in which a food in `categories` has no price.

    `gap_kind` classifies each missing year relative to the food's price history. `mart` only needs
    one row per food and year.
    """
    mart_years = mart.agg(collect_set("year")).scalar()
    priced_years = (
        mart.filter(not_null("avg_price"))
        .select(_FOOD_COLUMN, "year")
        .distinct()
        .groupBy(_FOOD_COLUMN)
        .agg(collect_list("year").alias("priced_years"))
    )
    gap_kind = (
        when(F.col("priced_years").isNull(), "never")
        .when(F.col("year") < array_min("priced_years"), "before_first")
        .when(F.col("year") > array_max("priced_years"), "after_last")
        .otherwise("inside")
    )
    return (
        select_code_names(categories, "category")
        .join(priced_years, _FOOD_COLUMN, "left")
        .withColumn("gaps", array_except(mart_years, coalesce("priced_years", array())))
        .withColumn("year", explode("gaps"))
        .select(_FOOD_COLUMN, "year", "category_name", gap_kind.alias("gap_kind"))
    )


def chained_food_index(mart: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index with base 100.

    Each link is the geometric mean price ratio of the foods priced in two successive years. If
    they have no food in common, the chain breaks and the index is null from then on.
    """
    history = series.with_previous_values(
        _food_prices(mart).filter(PRICE.value > 0), [YEAR, PRICE], [_FOOD_COLUMN]
    )
    candidate_links = history.groupBy("year", "prev_year").agg(
        count("*").alias("foods"),
        avg(_log_ratio(PRICE.value, PRICE.previous)).alias("log_link"),
    )
    # Only the candidate with the latest `prev_year` can start in the index's preceding year.
    latest_links = candidate_links.groupBy("year").agg(
        F.max(struct("prev_year", "foods", "log_link")).alias("step")
    )
    year_window = series.series_window()
    is_linked = F.col("step.prev_year") == lag("year").over(year_window)
    links = latest_links.select(
        "year",
        when(is_linked, F.col("step.foods")).otherwise(0).alias("matched_count"),
        when(is_linked, F.col("step.log_link")).alias("log_link"),
    )
    cumulative_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_chain_intact = count_if(F.col("log_link").isNull()).over(cumulative_window) == 1
    log_level = coalesce(F.sum("log_link").over(cumulative_window), lit(0.0))
    return links.select(
        "year",
        "matched_count",
        exp("log_link").alias("link"),
        when(is_chain_intact, 100 * exp(log_level)).alias("index_value"),
    )


def price_change_contributions(mart: DataFrame) -> DataFrame:
    """Compute each food's contribution to annual growth of the mean price, in percentage points.

    A food's share of the mean is its price divided by that year's food count. A food that
    `entered` or `left` the basket therefore affects the mean even if no price changed.
    """
    prices = _food_prices(mart).filter(not_null("avg_price"))
    food_count = series.Measure("foods", "foods")
    price_sum = series.Measure("total", "total")
    totals = prices.groupBy("year").agg(
        count("*").alias(food_count.column), F.sum("avg_price").alias(price_sum.column)
    )
    baskets = pin(
        series.with_previous_values(totals, [YEAR, food_count, price_sum]).filter(
            not_null("prev_year")
        )
    )

    prev_prices = join_calendar(
        prices.withColumnsRenamed({"year": "prev_year", "avg_price": "prev_price"}),
        baskets.select("year", "prev_year"),
        "prev_year",
    ).drop("prev_year")
    joined = join_calendar(
        prices.join(prev_prices, ["year", _FOOD_COLUMN], "full"), baskets, "year"
    )

    status = (
        when(PRICE.previous.isNull(), "entered")
        .when(PRICE.value.isNull(), "left")
        .otherwise("continuing")
    )
    # Use a common denominator to avoid losing precision when subtracting nearly equal shares.
    share_change = (
        coalesce(PRICE.value, lit(0)) * food_count.previous
        - coalesce(PRICE.previous, lit(0)) * food_count.value
    )
    contribution = try_divide(
        100 * share_change.cast("double"),
        food_count.value * price_sum.previous.cast("double"),
    )
    return joined.select(
        "year",
        _FOOD_COLUMN,
        status.alias("status"),
        contribution.alias("contribution_pct"),
    )


def price_pattern_clusters(mart: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the foods priced in every year by their yearly log price changes, using k-means."""
    prices = _food_prices(mart)
    year_count = series.distinct_years(prices).count()
    price_series = sort_array(collect_list(struct("year", "avg_price")))["avg_price"]
    complete_series = (
        prices.filter(PRICE.value > 0)
        .groupBy(_FOOD_COLUMN)
        .agg(price_series.alias("path"))
        .filter(size("path") == max(year_count, 2))
    )
    log_changes = transform(
        F.slice("path", 2, year_count),
        lambda price, index: 100 * _log_ratio(price, get("path", index)),
    )
    overall_growth = _log_ratio(element_at("path", -1), element_at("path", 1))
    features = complete_series.select(
        _FOOD_COLUMN,
        log_changes.alias("profile"),
        overall_growth.alias("overall_growth"),
    )
    return k_means(
        features, _FOOD_COLUMN, "profile", num_clusters, start_order="overall_growth"
    )
