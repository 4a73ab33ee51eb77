"""Statistics on the individual quotes that make up each food's annual price.

The data can be heavily skewed by food and year, so exact statistics process hot groups separately.
Rows that share an id are duplicates of the same quote.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    dense_rank,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from wagebasket.folders import pin
from wagebasket.functions.exact import divide_rounded
from wagebasket.functions.predicates import not_null
from wagebasket.operators.clipping import clip, clip_hot_groups
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.medians import with_median, with_median_of_hot_groups
from wagebasket.operators.ordering import top_n_per_group
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    repartition_for_aggregation,
    apply_join_hint,
)
from wagebasket.operators.skew import apply_by_group_size
from wagebasket.plans.facts import quote_year

_FOOD_YEAR = ("category_code", "year")

# 2**14 HLL registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_SKETCH_BITS = 14

# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def _select_dated_quotes(prices: DataFrame, *columns: Column | str) -> DataFrame:
    valid_quotes = prices.filter(not_null("category_code", "date_from"))
    return valid_quotes.select("category_code", quote_year(), *columns)


def price_outliers(
    prices: DataFrame,
    factor: int = 5,
    min_quotes: int = 5,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return quotes more than `factor` times above or below the median for their food and year.

    These are mostly misplaced decimal points and placeholders such as 0. Groups with fewer than
    `min_quotes` quotes or a non-positive median have no reliable baseline and are skipped.
    """
    quotes = _select_dated_quotes(
        prices.filter(not_null("value")), "id", "region_code", "value"
    )
    # Only groups with max > min * `factor` can contain outliers, so avoid shuffling the rest.
    groups = quotes.groupBy(*_FOOD_YEAR).agg(
        (F.max("value") > F.min("value") * factor).alias("is_suspect"),
        (count("*") > limits.group_rows).alias("is_hot"),
    )
    groups = pin(groups.filter("is_suspect OR is_hot"))

    def add_median_ordinary(df: DataFrame) -> DataFrame:
        candidates = apply_join_hint(
            groups.filter("NOT is_hot").select(*_FOOD_YEAR), limits
        )
        return with_median(
            df.join(candidates, [*_FOOD_YEAR], "semi"), _FOOD_YEAR, "value", "id"
        )

    def add_median_hot(df: DataFrame) -> DataFrame:
        candidates = groups.filter("is_hot AND is_suspect").select(*_FOOD_YEAR)
        deduplicated = join_skewed(df, candidates, _FOOD_YEAR, limits=limits).distinct()
        return with_median_of_hot_groups(deduplicated, _FOOD_YEAR, "value")

    hot_groups = groups.filter("is_hot")
    with_medians = apply_by_group_size(
        quotes,
        _FOOD_YEAR,
        add_median_ordinary,
        add_median_hot,
        limits,
        found=hot_groups,
    )
    value, median = F.col("value"), F.col("median")
    direction = when(value > median * factor, "high").when(
        value * factor < median, "low"
    )
    return (
        with_medians.filter((F.col("group_size") >= min_quotes) & (median > 0))
        .select(
            "id",
            *_FOOD_YEAR,
            "region_code",
            "value",
            median.alias("median_value"),
            direction.alias("direction"),
        )
        .filter(not_null("direction"))
        .distinct()
    )


def trimmed_annual_prices(
    prices: DataFrame, sigmas: int = 3, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each food's annual mean after sigma clipping at `sigmas` standard deviations.

    A large outlier masks smaller ones by inflating the standard deviation, so clipping repeats
    until convergence. `rounds` counts the iterations that removed at least one quote.
    """

    def clip_hot(quotes: DataFrame) -> DataFrame:
        deduplicated = repartition_for_aggregation(quotes, ["id"], limits).distinct()
        return clip_hot_groups(deduplicated, _FOOD_YEAR, "value", sigmas)

    clipped = apply_by_group_size(
        _select_dated_quotes(prices.filter(not_null("value")), "id", "value"),
        _FOOD_YEAR,
        ordinary=lambda quotes: clip(quotes.distinct(), _FOOD_YEAR, "value", sigmas),
        hot=clip_hot,
        limits=limits,
    )
    return clipped.select(
        *_FOOD_YEAR,
        "kept_count",
        "removed_count",
        F.col("passes").alias("rounds"),
        divide_rounded(F.col("kept_total"), F.col("kept_count")).alias("trimmed_price"),
    )


def sample_prices_for_audit(
    prices: DataFrame,
    sample_size: int = 3,
    seed: int = 0,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return a stratified sample of `sample_size` quotes per food and year, with sampling weights.

    Quotes with the lowest id hashes are selected, so the sample is deterministic for each `seed`.
    """
    sort_columns = ("ticket", "id")

    def sample_ordinary(quotes: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(*_FOOD_YEAR).orderBy(*sort_columns)
        stratum = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            quotes.withColumn("pick_no", dense_rank().over(rank_window))
            .withColumn("stratum_size", F.max("pick_no").over(stratum).cast("long"))
            .filter(F.col("pick_no") <= sample_size)
            .distinct()
        )

    def sample_hot(quotes: DataFrame) -> DataFrame:
        deduplicated = quotes.distinct()
        stratum_sizes = deduplicated.groupBy(*_FOOD_YEAR).agg(
            count("*").alias("stratum_size")
        )
        sampled = top_n_per_group(
            deduplicated, _FOOD_YEAR, sort_columns, sample_size, "pick_no"
        )
        return sampled.join(stratum_sizes, list(_FOOD_YEAR))

    id_hash = xxhash64(lit(seed), "id").alias("ticket")
    quotes = _select_dated_quotes(prices, id_hash, "id", "region_code", "value")
    weight = F.col("stratum_size") / least("stratum_size", lit(sample_size))
    return apply_by_group_size(
        quotes, _FOOD_YEAR, sample_ordinary, sample_hot, limits
    ).select(
        *_FOOD_YEAR,
        "pick_no",
        "stratum_size",
        weight.alias("weight"),
        "id",
        "region_code",
        "value",
    )


def compute_approx_price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of regional quotes per food and year."""
    quantiles = percentile_approx(
        F.col("value").cast("double"), [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
    )
    return (
        _select_dated_quotes(prices.filter(not_null("region_code", "value")), "value")
        .groupBy(*_FOOD_YEAR)
        .agg(
            count("*").alias("value_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ],
        )
    )


def approx_price_coverage(prices: DataFrame) -> DataFrame:
    """Estimate distinct quotes, foods, series and prices per year and overall (null year).

    The overall row merges the yearly HLL sketches, so the quotes are read once and never shuffled.
    """

    def hash_if_not_null(required_column: str, *extra_columns: Column) -> Column:
        return when(
            not_null(required_column), xxhash64(required_column, *extra_columns)
        )

    region = F.col("region_code")
    hll_inputs = {
        "approx_ids": F.col("id"),
        "approx_categories": F.col("category_code"),
        "approx_series": hash_if_not_null("category_code", region.isNull(), region),
        "approx_values": hash_if_not_null("value"),
    }
    yearly = (
        prices.filter(not_null("date_from"))
        .groupBy(quote_year())
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(col, _SKETCH_BITS).alias(name)
                for name, col in hll_inputs.items()
            ],
        )
    )
    overall = yearly.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in hll_inputs],
    )
    return yearly.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in hll_inputs}
    )
