"""Test fitted models against dense NumPy solutions, synthetic patterns and holdout years."""

import math
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.builders import (
    code_list,
    to_decimal,
    quote,
    collect_rows,
    collect_sorted_rows,
    table,
    wage,
)
from tests.cross_check import assert_same_rows, run_sql
from wagebasket.jobs import basket as basket_jobs
from wagebasket.jobs import common_sql, stages_sql
from wagebasket.jobs import gdp as gdp_jobs
from wagebasket.jobs import monthly as monthly_jobs
from wagebasket.jobs import regional as regional_jobs
from wagebasket.operators.clustering import k_means
from wagebasket.operators.regression import correlation, fit_linear_regression
from wagebasket.plans import forecasts, monthly, regional, shifts
from wagebasket.sources.tables import Sources

JANUARY_2010 = 2010 * 12


def make_monthly_prices(spark, series):
    """Build a monthly price DataFrame from {category code: {months since January 2010: price}}."""
    rows = [
        (category, JANUARY_2010 + int(month), to_decimal(f"{price:.2f}"))
        for category, prices in series.items()
        for month, price in prices.items()
    ]
    return spark.createDataFrame(
        rows, "category_code long, month int, avg_price decimal(28,2)"
    )


def perturb_holdout_prices(prices):
    is_holdout = F.year("date_from") >= forecasts.HELD_OUT_YEAR
    factor = when(is_holdout, 1 + col("category_code") % 7).otherwise(1)
    return prices.withColumn(
        "value", (col("value") * factor.cast("byte")).cast("decimal(28,10)")
    )


def test_price_levels_and_imputed_prices_match_dense_least_squares(spark):
    rng = np.random.default_rng(1)
    # In 2010 the regions form a chain, a pair and an isolated node; in 2011 they overlap at random.
    coverage = {
        2010: dict(enumerate(["AB", "AB", "BC", "CD", "D", "EF", "E", "G"])),
        2011: {
            food: rng.choice(list("ABCDE"), 3, replace=False).tolist()
            for food in range(30)
        },
    }
    components = {2010: ["ABCD", "EF", "G"], 2011: ["ABCDE"]}
    rows = [(99, "H", 2010, to_decimal(0)), (99, "A", 2010, to_decimal(-1))]
    levels = []
    imputed = []
    for year, foods in coverage.items():
        observed = pd.DataFrame(
            [(f, r) for f in foods for r in foods[f]], columns=["food", "region"]
        )
        observed["price"] = rng.integers(100, 9000, len(observed)) / 100
        rows += [
            (f, r, year, to_decimal(price))
            for f, r, price in observed.itertuples(index=False)
        ]

        design = pd.concat(
            [pd.get_dummies(observed.food), pd.get_dummies(observed.region)], axis=1
        )
        coefficients = np.linalg.lstsq(design.to_numpy(float), np.log(observed.price))[
            0
        ]
        effects = dict(zip(design.columns, coefficients))
        for component in components[year]:
            mean_effect = np.mean([effects[region] for region in component])
            for region in component:
                level = pytest.approx(
                    100 * math.exp(effects[region] - mean_effect), rel=1e-10
                )
                levels.append((year, region, (observed.region == region).sum(), level))
                for food, priced_regions in foods.items():
                    if region not in priced_regions and priced_regions[0] in component:
                        price = pytest.approx(
                            math.exp(effects[food] + effects[region]), rel=1e-10
                        )
                        imputed.append((year, food, region, len(priced_regions), price))

    prices = spark.createDataFrame(
        rows,
        "category_code long, region_code string, year int, avg_price decimal(28,2)",
    )
    assert collect_sorted_rows(regional.compute_regional_price_levels(prices)) == levels
    assert collect_sorted_rows(regional.impute_regional_prices(prices)) == sorted(
        imputed
    )


def test_regression_returns_null_for_collinear_features_at_any_scale(spark):
    rng, rows = random.Random(1), []
    for series_id in range(400):
        factor = rng.randint(-9, 9)
        offset = rng.randint(-999, 999)
        scale = 10 ** rng.randint(2, 26)
        for _ in range(rng.randint(5, 12)):
            x = rng.randint(-scale, scale)
            point = (rng.randint(-999, 999), x, factor * x + offset)
            rows.append((series_id, *(Decimal(f"{value}e-2") for value in point)))
    df = spark.createDataFrame(
        rows, "n int, y decimal(28,2), x decimal(28,2), z decimal(28,2)"
    )
    fits = fit_linear_regression(df, ["n"], "y", "x", "z").drop("n", "row_count")
    assert collect_rows(fits) == [(None,) * 4] * 400


def test_gdp_model_returns_null_when_growth_is_collinear_with_its_lag(answer):
    levels = [Decimal(10**12)]
    for step in range(6):
        levels.append(round(levels[-1] * (1 + Decimal("0.0003") * 3**step)))
    years = range(2010, 2017)
    actual = answer(
        gdp_jobs.gdp_response_model,
        payroll=[wage(None, year, 100 + year**3 % 17) for year in years],
        prices=[quote(1, year, None) for year in years],
        categories=code_list(1),
        countries=[{"country": "X", "iso3": "CZE", "continent": "Europe"}],
        economies=[
            {"country": "X", "year": y, "gdp": to_decimal(v)}
            for y, v in zip(years, levels)
        ],
    )
    assert actual == [("wage", None, None, 5, None, None, None, None)]


def test_correlation_is_invariant_to_constant_offset(spark):
    rows = [
        (power, to_decimal(x), to_decimal(y) + 10**power)
        for power in (0, 8, 16, 24)
        for x, y in ((1, "0.1"), (2, "0.3"), (3, "0.2"), (4, "0.4"))
    ]
    df = spark.createDataFrame(rows, "power int, x decimal(28,2), y decimal(28,2)")
    correlations = df.groupBy("power").agg(correlation("x", "y")).drop("power")
    assert collect_rows(correlations) == [(0.8,)] * 4


def test_regression_matches_least_squares_and_degenerate_fits_are_null(spark):
    x = [0.1, 0.7, -0.3, 2.9, 1.3]
    z = [1.1, 0.1, 0.7, -0.3, 2.9]
    y = [3, -1.25, 4, 1, 5.5]
    cases = {
        "collinear": (y, x, [3 * value + 0.1 for value in x]),
        "constant": ([0.1] * 5, x, z),
        "huge": ([value * 1e19 for value in y], x, z),
        "plain": (y, x, z),
    }
    rows = [
        (name, *(to_decimal(f"{value:.2f}") for value in point))
        for name, columns in cases.items()
        for point in zip(*columns)
    ]
    schema = "name string, y decimal(28,2), x decimal(28,2), z decimal(28,2)"
    df = spark.createDataFrame(rows, schema)
    fits = [
        row[2:]
        for row in collect_sorted_rows(
            fit_linear_regression(df, ["name"], "y", "x", "z")
        )
    ]
    correlations = dict(collect_rows(df.groupBy("name").agg(correlation("x", "y"))))

    coefficients, (residual_ss,), *_ = np.linalg.lstsq(np.c_[np.ones(5), x, z], y)
    r_squared = 1 - residual_ss / (5 * np.var(y))
    assert fits == [
        (None, None, None, None),
        (0.1, 0, 0, None),
        pytest.approx((*coefficients * 1e19, r_squared)),
        pytest.approx((*coefficients, r_squared)),
    ]
    assert correlations.pop("constant") is None
    assert list(correlations.values()) == pytest.approx([np.corrcoef(x, y)[0, 1]] * 3)


def test_price_trend_matches_dense_least_squares(spark):
    rng = np.random.default_rng(2)
    months = {1: range(12), 2: range(0, 150, 3), 3: [-400, *range(20), *range(70, 140)]}
    series = {
        category: {m: rng.integers(500, 900) / 100 for m in months[category]}
        for category in months
    }
    short_series = {4: dict.fromkeys(range(11), 5) | {11: 0}}
    fitted = monthly.price_trend(
        make_monthly_prices(spark, series | short_series)
    ).toPandas()

    assert set(fitted.category_code) == set(series)
    for category, prices in series.items():
        observed = pd.Series(prices).reindex(range(min(prices), max(prices) + 1))
        identity = np.eye(len(observed))
        design = np.vstack(
            [identity[observed.notna()], 120 * np.diff(identity, 2, axis=0)]
        )
        target = np.r_[np.log(observed.dropna()), np.zeros(len(observed) - 2)]
        actual = fitted[fitted.category_code == category].sort_values("month_start")
        np.testing.assert_allclose(actual.avg_price.astype(float), observed)
        expected = np.exp(np.linalg.lstsq(design, target)[0])
        np.testing.assert_allclose(actual.trend_price, expected, rtol=1e-9)


def test_price_trend_preserves_exponential_growth(spark):
    doubling_prices = {month: 2**month for month in range(20) if month not in (5, 6)}
    fitted = collect_sorted_rows(
        monthly.price_trend(make_monthly_prices(spark, {1: doubling_prices}))
    )
    assert [row[3] for row in fitted] == pytest.approx(
        [2**m for m in range(20)], rel=1e-10
    )
    assert fitted[5][1:3] == (date(2010, 6, 1), None)


def test_detects_level_shifts_without_false_positives(spark):
    rng = np.random.default_rng(3)
    month = np.arange(96)
    factors = {
        "larger pack": np.where(month >= 41, 1.5, 1),
        "smaller pack, quoted quarterly": np.where(
            month % 3, 0, np.where(month >= 50, 0.7, 1)
        ),
        "larger pack after a slip": np.where(
            month == 28, 10, np.where(month >= 30, 1.4, 1)
        ),
        "nothing": np.ones(96),
        "misplaced decimal point": np.where(month == 30, 10, 1),
        "shortage": np.where((month >= 30) & (month < 35), 1.8, 1),
        "a year of inflation": 1.04 ** np.clip(month - 36, 0, 12),
        "harvest season": np.where(month % 12 >= 6, 0.5, 1),
        "too recent to last": np.where(month >= 93, 2, 1),
    }
    series = {}
    for category, factor in enumerate(factors.values()):
        baseline = np.exp(
            0.003 * month + 0.15 * np.sin(month * np.pi / 6) + rng.normal(0, 0.015, 96)
        )
        series[category] = dict(enumerate(50 * baseline * factor))

    categories = table(spark, "categories", code_list(*series))
    level_shifts = shifts.detect_price_level_shifts(
        make_monthly_prices(spark, series), categories
    )
    assert collect_sorted_rows(
        level_shifts.select("category_code", "month_start", "direction", "shift_pct")
    ) == [
        (0, date(2013, 6, 1), "up", pytest.approx(50, abs=6)),
        (1, date(2014, 4, 1), "down", pytest.approx(-30, abs=6)),
        (2, date(2012, 6, 1), "up", pytest.approx(40, abs=6)),
    ]


def test_forecasts_beat_naive_baseline_without_holdout_leakage(spark, sample_dir):
    prices, categories = Sources(spark, sample_dir).require("prices", "categories")
    original, perturbed = (
        forecasts.forecast_prices(monthly.monthly_prices(quotes, categories))
        .orderBy("category_code", "month_start")
        .toPandas()
        for quotes in (prices, perturb_holdout_prices(prices))
    )

    def median_relative_error(prediction):
        return (
            (prediction.astype(float) / original.actual_price.astype(float) - 1)
            .abs()
            .median()
        )

    assert len(original) > 1000
    assert original.forecast_price.between(0, np.inf, inclusive="neither").all()
    assert median_relative_error(original.forecast_price) < 0.7 * median_relative_error(
        original.baseline_price
    )
    assert original.forecast_price.equals(perturbed.forecast_price)


def test_every_eligible_month_has_a_forecast(spark, awkward_dir):
    expected_sql = f"""
        WITH {common_sql.MONTHLY_CTES}
        SELECT category_code, month_start, price / 100 AS actual_price, last / 100 AS baseline_price
        FROM months JOIN (
            SELECT category_code, arg_max(price, month_start) AS last
            FROM months WHERE year(month_start) < 2018 GROUP BY 1 HAVING count(*) >= 24
        ) USING (category_code)
        WHERE year(month_start) = 2018
    """
    valid_df = monthly_jobs.price_forecast(spark, awkward_dir).where(
        "forecast_price > 0 AND forecast_price < double('infinity')"
    )
    assert_same_rows(
        valid_df.drop("forecast_price"), run_sql(expected_sql, awkward_dir)
    )


def test_every_series_priced_in_both_years_has_a_fall_risk(spark, awkward_dir):
    expected_sql = f"""
        WITH {common_sql.REGIONAL_CTES}
        SELECT category_code, region_code, price < price0 AS fell
        FROM regional_steps WHERE year = 2018 AND year0 = 2017
    """
    risk_df = regional_jobs.price_fall_risk(spark, awkward_dir)
    valid_df = risk_df.where("fall_probability BETWEEN 0 AND 1")
    assert_same_rows(
        valid_df.drop("fall_probability"), run_sql(expected_sql, awkward_dir)
    )


def test_forecasts_require_24_observations_but_not_every_calendar_month(spark):
    summer_prices = {12 * year + month: 4 for year in range(8) for month in (5, 6, 7)}
    series = {1: summer_prices | {96: 5, 108: 6}, 2: dict.fromkeys(range(73, 100), 4)}
    assert collect_rows(
        forecasts.forecast_prices(make_monthly_prices(spark, series))
    ) == [(1, date(2018, 1, 1), 5, 4, pytest.approx(4))]


def test_fall_risk_ranks_actual_falls_higher_without_holdout_leakage(spark, sample_dir):
    prices, *lookups = Sources(spark, sample_dir).require(
        "prices", "categories", "price_regions"
    )
    original, perturbed = (
        forecasts.predict_price_fall_risk(quotes, *lookups)
        .orderBy("category_code", "region_code")
        .toPandas()
        for quotes in (prices, perturb_holdout_prices(prices).repartition(3))
    )
    risk = original.fall_probability.to_numpy()
    assert ((risk > 0) & (risk < 1)).all()
    assert np.greater.outer(risk[original.fell], risk[~original.fell]).mean() > 0.68
    assert original.fall_probability.equals(perturbed.fall_probability)


@pytest.mark.parametrize(
    "first_year", [2017, 2014], ids=["no history", "no earlier fall"]
)
def test_fall_risk_is_valid_probability_without_positive_training_examples(
    spark, first_year
):
    history = [quote(1, year, 10, "R1") for year in range(first_year, 2018)]
    prices = table(
        spark, "prices", [*history, quote(1, 2018, 0, "R1"), quote(1, 2018, 5, "R2")]
    )
    lookups = table(spark, "categories", code_list(1)), table(
        spark, "price_regions", code_list("R1")
    )
    ((category, region, fell, probability),) = collect_rows(
        forecasts.predict_price_fall_risk(prices, *lookups)
    )
    assert (category, region, fell) == (1, "R1", True)
    assert 0 <= probability <= 0.5


def test_clusters_converge_and_fit_at_least_as_well_as_growth_quartiles(
    spark, sample_dir
):
    prices = run_sql(stages_sql.FOOD_PRICE_HISTORY, sample_dir).to_pandas()
    pivoted = prices.pivot(index="category_code", columns="year", values="avg_price")
    profiles = 100 * np.log(pivoted[(pivoted > 0).all(axis=1)]).diff(axis=1).iloc[:, 1:]
    result = basket_jobs.price_pattern_clusters(spark, sample_dir).toPandas()
    result = result.set_index("category_code").sort_index()

    def compute_residuals(labels):
        return profiles - profiles.groupby(labels).transform("mean")

    assert result.index.equals(profiles.index)
    assert result.cluster_no.unique().tolist() == [1, 2, 3, 4]
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(compute_residuals(result.cluster_no), axis=1)
    )
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.isclose(min_distances, result.distance).mean() >= 0.99

    quartiles = np.array_split(profiles.sum(axis=1).sort_values().index, 4)
    quartile_labels = pd.Series(
        {code: i for i, codes in enumerate(quartiles) for code in codes}
    )
    assert (result.distance**2).sum() <= (
        compute_residuals(quartile_labels) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "positions, clusters",
    [([], []), ([5, 5, 5], [1, 1, 1]), ([1] * 9 + [2, 3, 9], [1] * 9 + [2, 3, 4])],
)
def test_k_means_has_no_empty_clusters_with_few_or_duplicate_vectors(
    spark, positions, clusters
):
    rows = [
        (n, [float(position), 0.1], position) for n, position in enumerate(positions)
    ]
    df = spark.createDataFrame(rows, "code long, profile array<double>, growth int")
    assert collect_sorted_rows(
        k_means(df, "code", "profile", 4, start_order="growth")
    ) == [(n, cluster, pytest.approx(0)) for n, cluster in enumerate(clusters)]
