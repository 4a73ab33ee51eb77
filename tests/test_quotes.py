"""Test outlier trimming, sampling and approximate aggregates against brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction
from statistics import mean, pvariance

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import quote, collect_rows, collect_sorted_rows, table
from tests.cross_check import run_sql
from wagebasket.jobs import quotes as jobs
from wagebasket.operators.sizing import Limits
from wagebasket.plans import quotes


def trim_by_brute_force(rows):
    groups = defaultdict(dict)
    for row in rows:
        if None not in (row["category_code"], row["date_from"], row["value"]):
            groups[row["category_code"], row["date_from"].year][row["id"]] = Fraction(
                row["value"]
            )
    for key, group in sorted(groups.items()):
        values, passes = list(group.values()), 0
        while True:
            mean_value, variance = mean(values), pvariance(values)
            inliers = [
                value for value in values if (value - mean_value) ** 2 <= 9 * variance
            ]
            if inliers == values:
                break
            values, passes = inliers, passes + 1
        price = math.copysign(
            math.floor(abs(mean_value) * 100 + Fraction(1, 2)) / 100, mean_value
        )
        yield *key, len(values), len(group) - len(values), passes, price


@pytest.mark.parametrize(
    "group_rows", [1_000_000, 5], ids=["in one task", "distributed"]
)
def test_trimming_matches_brute_force(spark, group_rows):
    max_decimal = "9" * 18 + "." + "9" * 10
    edge_cases = {
        # With nine equal values, the tenth is exactly 3 sigma from the mean and is retained.
        11: [1] * 9 + ["1.0000000001"],
        12: [1] * 10 + ["1.0000000001"],
        13: [-5] * 30 + [10, -1000, 10**6, -(10**12), max_decimal],
        14: [max_decimal] * 9 + ["-" + max_decimal],
        15: [4] * 20,
    }
    rows = generate_edge_case_tables(seed=5)["prices"]
    rows += [
        quote(category, 2010, value)
        for category in edge_cases
        for value in edge_cases[category]
    ]
    trimmed_df = quotes.trimmed_annual_prices(
        table(spark, "prices", rows), limits=Limits(group_rows)
    )
    assert collect_sorted_rows(trimmed_df) == list(trim_by_brute_force(rows))


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, sample_dir):
    strata_sql = """
        SELECT category_code, year(date_from) AS year, list(DISTINCT id ORDER BY id) AS ids
        FROM prices WHERE category_code IS NOT NULL AND date_from IS NOT NULL GROUP BY ALL
    """
    strata = run_sql(strata_sql, sample_dir).to_pylist()
    samples_by_stratum = defaultdict(list)
    for row in jobs.price_audit_sample(spark, sample_dir).collect():
        samples_by_stratum[row.category_code, row.year].append(row)

    assert len(samples_by_stratum) == len(strata)
    in_lower_half = []
    for category, year, ids in map(dict.values, strata):
        sample = samples_by_stratum[category, year]
        assert sorted(row.pick_no for row in sample) == [1, 2, 3][: len(ids)]
        assert len({row.id for row in sample} & set(ids)) == len(sample)
        assert {(row.stratum_size, row.weight) for row in sample} == {
            (len(ids), len(ids) / len(sample))
        }
        if len(ids) % 2 == 0:
            in_lower_half += [row.id < ids[len(ids) // 2] for row in sample]
    assert abs(mean(in_lower_half) - 0.5) <= 2 / math.sqrt(len(in_lower_half))


def test_audit_sample_is_invariant_to_row_order_duplicates_and_group_limit(spark):
    rows = generate_edge_case_tables(seed=6)["prices"]
    baseline = quotes.sample_prices_for_audit(table(spark, "prices", rows))
    duplicated_df = table(spark, "prices", rows[::-1] + rows[:500])
    assert collect_sorted_rows(
        quotes.sample_prices_for_audit(duplicated_df, limits=Limits(40))
    ) == collect_sorted_rows(baseline)
    assert collect_sorted_rows(
        quotes.sample_prices_for_audit(duplicated_df, seed=1)
    ) != collect_sorted_rows(baseline)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, sample_dir):
    sorted_values_sql = """
        SELECT category_code, year(date_from) AS year, list(value::DOUBLE ORDER BY value)
        FROM prices WHERE COLUMNS('category_code|region_code|date_from|value') IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    groups = map(dict.values, run_sql(sorted_values_sql, sample_dir).to_pylist())
    estimates = collect_sorted_rows(jobs.approx_price_quantiles(spark, sample_dir))
    for (category, year, values), row in zip(groups, estimates, strict=True):
        assert row[:3] == (category, year, len(values))
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_coverage_is_within_five_percent(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    counts_sql = """
        SELECT year(date_from) AS year, count(*), count(DISTINCT id), count(DISTINCT category_code),
               count(DISTINCT (category_code, region_code)) FILTER (category_code IS NOT NULL),
               count(DISTINCT value)
        FROM prices WHERE date_from IS NOT NULL GROUP BY ROLLUP (year) ORDER BY year NULLS FIRST
    """
    exact_counts = [
        tuple(row.values()) for row in run_sql(counts_sql, source_dir).to_pylist()
    ]
    estimates = collect_sorted_rows(jobs.approx_price_coverage(spark, source_dir))
    for exact, estimated in zip(exact_counts, estimates, strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def test_approx_coverage_without_dated_quotes_returns_one_row_of_zeros(spark):
    undated_df = table(spark, "prices", [quote(1, None, 5)])
    assert collect_rows(quotes.approx_price_coverage(undated_df)) == [
        (None, 0, 0, 0, 0, 0)
    ]
