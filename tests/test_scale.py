"""Tests for skew and large-table fallbacks, and for physical plan structure."""

import itertools
import random
import re

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tests.builders import append_source_file, quote, collect_sorted_rows, write_sources
from tests.cross_check import assert_matches_sql
from tests.plans import (
    max_partition_fraction,
    get_executed_plan,
    find_table_scans,
    watched_plans,
)
from wagebasket.folders import pin
from wagebasket.jobs import find_jobs
from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.ordering import running_total
from wagebasket.operators.sizing import Limits
from wagebasket.operators.skew import drop_singleton_keys
from wagebasket.plans import marts, quotes, revisions, shifts
from wagebasket.sources.tables import Sources
from wagebasket.study import MART_SOURCES

JOBS = find_jobs()


@pytest.fixture
def plan_of(settings, capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, like_a_large_run, how
):
    key = when(col("id") < 900, 1).when(col("id") < 990, col("id"))
    left_df = spark.range(1000).withColumn("key", key)
    right_rows = [(1, "a"), (1, "b"), (950, "c"), (None, "d")]
    right_df = spark.createDataFrame(right_rows, "key long, name string")

    joined_df = join_skewed(
        left_df, right_df, ["key"], how, Limits(group_rows=20, broadcast_bytes=0)
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_join_distributes_duplicates_and_null_keys(
    spark, like_a_large_run, hot_key
):
    duplicates_df = spark.range(1000, numPartitions=40).select(
        lit(hot_key).cast("long").alias("id")
    )
    limits = Limits(group_rows=20, broadcast_bytes=0)
    joined_df = join_skewed(pin(duplicates_df), spark.range(3), ["id"], "left", limits)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) < 1000 / 3


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_null_safe_join_matches_hot_null_key(spark, like_a_large_run, broadcast_bytes):
    duplicates_df = spark.range(1000, numPartitions=40).selectExpr(
        "bigint(null) id", "map(1, 2) tags"
    )
    lookup_df = spark.createDataFrame(
        [(None, "none"), (1, "one")], "id long, name string"
    )
    limits = Limits(20, broadcast_bytes)
    joined_df = join_skewed(
        pin(duplicates_df),
        lookup_df,
        ["id"],
        limits=limits,
        null_safe=True,
        spread_by=(),
    )
    assert joined_df.collect() == [(None, {1: 2}, "none")] * 1000
    assert max_partition_fraction(joined_df) < 1 / 3


def test_long_strings_count_toward_broadcast_limit(spark, like_a_large_run, plan_of):
    def get_join_plan(length):
        lookup_df = spark.range(3).withColumn("name", repeat(lit("x"), length))
        return plan_of(
            join_skewed(spark.range(9), lookup_df, ["id"], limits=Limits(100, 1000))
        )

    assert "SortMergeJoin" not in get_join_plan(length=10)
    assert "SortMergeJoin" in get_join_plan(length=500)


def test_running_totals_continue_across_partitions(spark, like_a_large_run):
    rng = random.Random(1)
    keys = [None] * 60 + ["a"] + ["b"] * 200 + ["c", "c", "d"]
    rows = [(key, step, rng.randint(1, 9)) for step, key in enumerate(keys)]
    expected = []
    for _, group_rows in itertools.groupby(rows, lambda row: row[0]):
        _, steps, weights = zip(*group_rows)
        expected += zip(steps, itertools.accumulate(weights), [*steps[1:], None])

    rng.shuffle(rows)
    unordered_df = spark.createDataFrame(rows, "key string, step int, weight int")
    totals_df = running_total(unordered_df, ["key"], ["step"], col("weight"))
    assert (
        collect_sorted_rows(totals_df.select("step", "running_total", "following.step"))
        == expected
    )


def test_outliers_match_sql_for_skewed_groups(spark, like_a_large_run, awkward_dir):
    outliers_df = quotes.price_outliers(
        Sources(spark, awkward_dir)["prices"], limits=Limits(36)
    )
    assert_matches_sql(
        JOBS["price_outliers"], cast_decimals_to_double(outliers_df), awkward_dir
    )


def test_versions_match_sql_for_frequently_revised_quotes(
    spark, like_a_large_run, awkward_dir
):
    tables = Sources(spark, awkward_dir).require("prices", "price_revisions")
    versions_df = revisions.price_versions(
        *tables, Limits(group_rows=3, broadcast_bytes=0)
    )
    assert_matches_sql(
        JOBS["price_versions"], cast_decimals_to_double(versions_df), awkward_dir
    )


def test_jumps_match_sql_for_long_series(spark, like_a_large_run, awkward_dir):
    points_df = shifts.price_points(Sources(spark, awkward_dir)["prices"])
    jumps_df = shifts.price_jumps(points_df, limits=Limits(group_rows=200))
    assert_matches_sql(JOBS["stream_price_jumps"], jumps_df, awkward_dir)


def test_ranking_avoids_single_partition_exchange(
    spark, like_a_large_run, plan_of, sample_dir
):
    ranking_df = JOBS["price_growth_ranking"](spark, sample_dir)
    assert "SinglePartition" not in plan_of(ranking_df)
    assert_matches_sql(JOBS["price_growth_ranking"], ranking_df, sample_dir)


def test_annual_prices_use_predicate_pushdown_and_column_pruning(
    spark, plan_of, awkward_dir
):
    plan = plan_of(JOBS["annual_prices"](spark, awkward_dir))
    (scan,) = re.findall(r"FileScan .*/prices\.parquet.*", plan)
    assert re.search(r"PushedFilters: \[[^]]*IsNull\(region_code\)", scan)
    assert "loaded_at" not in scan and "date_to" not in scan


def test_no_shuffle_after_industry_price_fan_out_join(spark, plan_of, awkward_dir):
    mart_df = marts.wage_price_mart(*Sources(spark, awkward_dir).require(*MART_SOURCES))
    for result_df in (mart_df, JOBS["category_industry_gaps"](spark, awkward_dir)):
        post_join_plan, _ = plan_of(result_df).split("BroadcastHashJoin [year", 1)
        assert "Exchange" not in post_join_plan


def test_slowest_growth_applies_group_limit_before_shuffle(spark, plan_of, awkward_dir):
    plan = plan_of(JOBS["slowest_growth_by_region"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_overall_coverage_reuses_yearly_sketches(spark, plan_of, awkward_dir):
    assert (
        plan_of(JOBS["approx_price_coverage"](spark, awkward_dir)).count("FileScan")
        == 1
    )


@pytest.fixture
def steps_of(spark, settings, awkward_dir):
    """Return a function that runs a job and returns the executed plan of each step."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def collect_job_plans(job_name: str) -> list[str]:
        plans = []
        with watched_plans(lambda df: plans.append(get_executed_plan(df))):
            JOBS[job_name](spark, awkward_dir).toArrow()
        return plans

    return collect_job_plans


def test_cutoff_filter_is_pushed_down_to_both_scans(steps_of):
    plans = steps_of("prices_at_cutoff")
    for table, timestamp_col in (
        ("prices", "loaded_at"),
        ("price_revisions", "revised_at"),
    ):
        scans = find_table_scans(table, plans)
        assert scans and all(
            f"LessThanOrEqual({timestamp_col}," in scan for scan in scans
        )


def test_duplicate_key_detection_uses_one_scan_and_no_join(steps_of):
    plans = steps_of("repeated_price_keys")
    assert len(find_table_scans("prices", plans)) == 1
    assert "Join" not in "".join(plans)


def test_singleton_keys_are_shuffled_only_once(steps_of):
    (plan,) = steps_of("repeated_price_keys")
    *_, post_shuffle_plan, pre_shuffle_plan = plan.split("Exchange")
    assert "Filter" in post_shuffle_plan
    assert "Aggregate" not in pre_shuffle_plan and "loaded_at" not in pre_shuffle_plan


def test_drop_singleton_keys_keeps_hot_key_distributed(spark, like_a_large_run):
    df = spark.range(2000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key"
    )
    duplicates_df = drop_singleton_keys(df, ["key"])
    assert duplicates_df.collect() == [(None,)] * 1000
    assert max_partition_fraction(duplicates_df) < 1 / 3


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_duplicate_keys_are_detected_across_files_and_batches(
    spark, settings, tmp_path, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    keys = itertools.product([None, 1, 2], [None, 2010], [None, "", "R1"])
    source_dir = write_sources(tmp_path)
    rows_by_file = ([], [])
    for n, (category, year, region) in enumerate(keys):
        base_quote = quote(category, year, 4, region)
        rows = [
            base_quote,
            quote(category, year, None, region),
            base_quote,
            quote(category, year, 5, region),
        ]
        rows_by_file[0].extend(rows[: n % 5])
        rows_by_file[1].extend(rows[: n % 4])
    for file_rows in rows_by_file:
        append_source_file(source_dir, "prices", file_rows)
    job = JOBS["repeated_price_keys"]
    assert assert_matches_sql(job, job(spark, source_dir), source_dir) == 15


@pytest.mark.parametrize("name", ["macro_mart", "basket_gaps", "purchasing_power"])
def test_mart_years_are_derived_without_building_mart(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.delattr(marts, "align_on_year")
    assert_matches_sql(JOBS[name], JOBS[name](spark, awkward_dir), awkward_dir)


def test_groups_without_outliers_are_dropped_before_shuffle(steps_of):
    _, pre_shuffle_plan = steps_of("price_outliers")[-1].split(
        "Exchange hashpartitioning"
    )
    assert "LeftSemi" in pre_shuffle_plan


def test_price_versions_shuffles_quotes_and_revisions_once_each(steps_of):
    (plan,) = [
        plan
        for plan in steps_of("price_versions")
        if find_table_scans("prices", [plan])
    ]
    assert plan.count("Exchange") == 2
