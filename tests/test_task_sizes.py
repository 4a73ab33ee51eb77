"""Memory-intensive stages scale their task count with the input, keeping task size bounded."""

import re
from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, spark_partition_id

from tests.builders import code_list, quote, collect_sorted_rows, wage, write_sources
from tests.cross_check import assert_matches_sql
from tests.plans import max_partition_fraction, get_executed_plan, watched_plans
from wagebasket.editions import diff_rows
from wagebasket.folders import pin
from wagebasket.jobs import find_jobs, upkeep
from wagebasket.operators.joins import filter_by_keys, drop_existing_keys
from wagebasket.operators.sizing import Limits, repartition_for_aggregation
from wagebasket.plans import audits, cleaning, marts, monthly, quotes, revisions
from wagebasket.sources import price_files
from wagebasket.sources.stored import StoredTable, partition_by_range
from wagebasket.streaming.alerts import follow_price_jumps
from wagebasket.streaming.intake import ingest_prices
from wagebasket.streaming.revisions import RevisedPrices
from wagebasket.study import Study

SMALL_TASKS = Limits(task_rows=100)
NO_BROADCASTS = Limits(task_rows=100, broadcast_bytes=0)
REVISED_VALUES = [(1, 99), *((n, n % 200 + 1) for n in range(2, 1000))]


def get_fixed_partition_counts(plan: str, key: str) -> list[int]:
    """Return the partition counts of shuffles with leading `key` that Spark will not coalesce."""
    shuffle_pattern = rf"partitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM"
    return [int(count) for count in re.findall(shuffle_pattern, plan)]


@pytest.fixture
def prices(spark):
    """Two copies each of 1,000 synthetic national quotes: 200 foods in five months of one year."""
    return spark.range(2000).selectExpr(
        "id % 1000 AS id",
        "make_timestamp_ntz(2010, int(id % 1000 div 200 * 2 + 1), 1, 0, 0, 0) AS date_from",
        "date_from AS date_to",
        "id % 200 AS category_code",
        "string(NULL) AS region_code",
        "CAST(id % 200 + 1 AS decimal(28,10)) AS value",
        "date_from AS loaded_at",
    )


@pytest.fixture
def corrections(prices):
    """Revisions that withdraw quote 0 and update the price of quote 1 to 99."""
    return prices.filter("id < 2").selectExpr(
        "id AS revision_id",
        "id AS price_id",
        "loaded_at AS revised_at",
        "id = 0 AS withdrawn",
        "* EXCEPT (id, value, loaded_at)",
        "CAST(99 AS decimal(28,10)) AS value",
    )


@pytest.mark.parametrize("size", [1000, 3000])
def test_task_size_is_independent_of_table_size(spark, size):
    df = spark.range(size).selectExpr("-id AS id")
    distinct_df = repartition_for_aggregation(df, ["id"], SMALL_TASKS).distinct()
    assert max_partition_fraction(distinct_df) * size < 150
    assert get_executed_plan(distinct_df).count("Exchange") == 1


def test_hot_key_skips_repartition_to_allow_partial_aggregation(spark):
    df = spark.range(1000).select(greatest("id", lit(500)).alias("id"))
    assert "Exchange" not in get_executed_plan(
        repartition_for_aggregation(df, ["id"], SMALL_TASKS)
    )


def test_high_cardinality_columns_are_profiled_separately_and_exactly(spark):
    special_values = "array(double('NaN'), double('NaN'), double('-0.0'), 0D, NULL)"
    df = spark.range(1000).selectExpr(
        "-id AS id",
        "id % 3 AS few",
        "greatest(id, 500) AS hot",
        f"if(id < 5, {special_values}[int(id)], id) AS amount",
    )
    profile_df = audits.profile_tables({"t": df, "u": df.select("id")}, SMALL_TASKS)
    assert get_fixed_partition_counts(get_executed_plan(profile_df), "id") == [10, 10]
    assert collect_sorted_rows(profile_df) == [
        ("t", "amount", 1000, 1, 997),
        ("t", "few", 1000, 0, 3),
        ("t", "hot", 1000, 0, 500),
        ("t", "id", 1000, 0, 1000),
        ("u", "id", 1000, 0, 1000),
    ]


def test_quote_trimming_has_bounded_task_size(prices):
    trimmed_df = quotes.trimmed_annual_prices(prices, limits=SMALL_TASKS)
    assert get_executed_plan(trimmed_df).count("Exchange") == 1
    assert max_partition_fraction(trimmed_df) < 1 / 8
    assert collect_sorted_rows(trimmed_df) == [
        (food, 2010, 5, 0, 0, food + 1) for food in range(200)
    ]


@pytest.mark.parametrize("industries", [5, 20])
def test_mart_sort_is_sized_by_output_row_count(spark, industries):
    prices_df = spark.range(200).selectExpr(
        "2010 year",
        "id category_code",
        "'food' category_name",
        "1D price_value",
        "'kg' price_unit",
        "1.00 avg_price",
    )
    wages_df = spark.range(industries).selectExpr(
        "2010 year",
        "string(id) industry_branch_code",
        "'work' industry_branch_name",
        "2.00 avg_salary",
    )
    mart_df = marts.sorted_mart(pin(prices_df), pin(wages_df), SMALL_TASKS)
    keys = [(row.category_code, row.industry_branch_code) for row in mart_df.collect()]
    assert keys == sorted(
        (food, str(n)) for food in range(200) for n in range(industries)
    )
    assert max_partition_fraction(mart_df) * len(keys) < 150


def test_price_ingestion_shuffles_once_before_joining_names(spark, prices, tmp_path):
    prices.write.parquet(f"{tmp_path}/prices")
    stream_df = spark.readStream.schema(prices.schema).parquet(f"{tmp_path}/prices")
    categories_df = spark.range(200).selectExpr("id AS code", "string(id) AS name")
    regions_df = spark.range(1).selectExpr("'north' AS code", "'North' AS name")
    plans = []
    with watched_plans(lambda df: plans.append(get_executed_plan(df))):
        ingested_df = ingest_prices(
            stream_df, categories_df, regions_df, f"{tmp_path}/intake"
        )
    _, pre_shuffle_plan = plans[-1].split("Exchange hashpartitioning")
    assert "Join" not in pre_shuffle_plan
    assert collect_sorted_rows(ingested_df.select("id", "category_name")) == [
        (n, str(n % 200)) for n in range(1000)
    ]


@pytest.mark.parametrize("copies", [1, 500])
def test_oversized_partition_is_split_across_tasks(spark, tmp_path, copies):
    table = StoredTable(
        spark, str(tmp_path), "id long", partition=partition_by_range("id")
    )
    df = spark.range(1000 + copies).select(least("id", lit(999)).alias("id"))
    repartitioned_df = table.gather(df, SMALL_TASKS)
    assert max_partition_fraction(repartitioned_df) < 1 / 3
    table.append(repartitioned_df, gathered=True)
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(1000)]


def test_apply_revisions_has_bounded_task_size(prices, corrections):
    revised_df = revisions.apply_revisions(prices, corrections, SMALL_TASKS)
    assert max_partition_fraction(revised_df) < 1 / 10
    assert collect_sorted_rows(revised_df.select("id", "value")) == REVISED_VALUES


def test_payroll_deduplication_has_bounded_task_size(spark):
    payroll_df = spark.range(2000).selectExpr(
        "id % 1000 id",
        "'A' industry_branch_code",
        "5958 value_type_code",
        "200 unit_code",
        "1 value",
    )
    clean_df = cleaning.clean_payroll(
        pin(payroll_df), spark.sql("SELECT 'A' code"), SMALL_TASKS
    )
    assert max_partition_fraction(clean_df) < 1 / 10
    assert collect_sorted_rows(clean_df.select("id")) == [(n,) for n in range(1000)]


def test_monthly_average_and_forward_fill_have_bounded_task_size(prices):
    filled_df = monthly.fill_monthly_prices(prices, SMALL_TASKS)
    assert get_fixed_partition_counts(
        get_executed_plan(filled_df), "category_code"
    ) == [20, 20]
    actual_df = filled_df.select(
        "category_code", F.month("month_start"), "price", "months_carried"
    )
    assert collect_sorted_rows(actual_df) == [
        (food, month + 1, food + 1, month % 2)
        for food in range(200)
        for month in range(9)
    ]


def test_as_of_task_count_depends_only_on_quotes_before_cutoff(prices, corrections):
    snapshot_df = revisions.apply_revisions_as_of(
        prices, corrections, datetime(2010, 6, 1), SMALL_TASKS
    )
    assert get_fixed_partition_counts(get_executed_plan(snapshot_df), "id") == [12, 12]
    assert (
        collect_sorted_rows(snapshot_df.select("id", "value")) == REVISED_VALUES[:599]
    )


def test_revised_prices_load_uses_one_shuffle(spark, prices, corrections, tmp_path):
    table = RevisedPrices(spark, str(tmp_path))
    plans = []
    with watched_plans(lambda df: plans.append(get_executed_plan(df))):
        table.add(prices)
    _, pre_shuffle_plan = plans[-1].split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    table.merge(corrections)
    assert collect_sorted_rows(table.read().select("id", "value")) == REVISED_VALUES


@pytest.mark.parametrize(
    "name",
    [
        "extend_study_from_files",
        "full_study_run",
        "publish_marts",
        "wage_price_mart",
        "stream_wage_price_mart",
    ],
)
def test_mart_write_has_bounded_task_size(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(
        marts, "sorted_mart", partial(marts.sorted_mart, limits=SMALL_TASKS)
    )
    rows_per_task = []

    def record_rows_per_task(df):
        if df.columns == list(marts.MART_COLUMNS) and "Sort" in get_executed_plan(df):
            (num_tasks,) = get_fixed_partition_counts(get_executed_plan(df), "year")
            rows_per_task.append(df.select("year").count() / num_tasks)

    with watched_plans(record_rows_per_task):
        find_jobs()[name](spark, awkward_dir)
    assert 0 < max(rows_per_task) <= SMALL_TASKS.task_rows


def test_price_line_validation_has_bounded_task_size(spark, prices):
    # Synthetic file with ids 500 to 1,499, each twice. The first half already exist in `prices`.
    lines_df = spark.range(2000).selectExpr(
        "id line_id",
        "'delivery' file_name",
        "int(id + 1) line_no",
        "concat(id % 1000 + 500, ';2019-01-07;2019-01-13;1;;2.50') line_text",
    )
    parsed_df = pin(price_files.parse_price_lines(lines_df))
    plans = []
    with watched_plans(lambda df: plans.append(get_executed_plan(df))):
        accepted_df = price_files.new_quotes(parsed_df, prices, NO_BROADCASTS)
    assert [
        get_fixed_partition_counts(plan, "id") for plan in plans if "Window" in plan
    ] == [[20]]
    assert max_partition_fraction(accepted_df) < 1 / 12
    assert collect_sorted_rows(accepted_df.select("id", "line_id")) == [
        (n + 500, n) for n in range(500, 1000)
    ]

    rejected_df = price_files.get_rejected_lines(
        parsed_df, pin(accepted_df), NO_BROADCASTS
    )
    assert max_partition_fraction(rejected_df) < 1 / 12
    assert collect_sorted_rows(rejected_df.select("line_id", "reason")) == [
        (n, "id_taken") for n in (*range(500), *range(1000, 2000))
    ]


@pytest.mark.parametrize("size", [1000, 3000])
def test_semi_join_on_many_keys_has_bounded_task_size(spark, size):
    df = pin(spark.range(size).selectExpr("-id AS id"))
    matched_df = filter_by_keys(df, df.filter("id % 2 = 0"), "left_semi", NO_BROADCASTS)
    assert max_partition_fraction(matched_df) * size < 120
    assert collect_sorted_rows(matched_df) == [(n,) for n in range(2 - size, 1, 2)]


@pytest.mark.parametrize("broadcast_bytes", [0, 12_000, 100_000])
def test_all_anti_join_strategies_preserve_unmatched_duplicates_and_null_keys(
    spark, broadcast_bytes
):
    df = spark.range(1000).selectExpr("nullif(id % 500, 499) AS id")
    existing_df = spark.range(400).selectExpr("nullif(least(id, 99), 0) AS id")
    limits = Limits(task_rows=100, broadcast_bytes=broadcast_bytes)
    id_counts = Counter(
        row.id for row in drop_existing_keys(df, existing_df, ["id"], limits).collect()
    )
    assert id_counts == dict.fromkeys([None, 0, *range(100, 499)], 2)


def test_diff_rows_has_bounded_task_size(spark):
    old_df = spark.range(1000).selectExpr("-id AS code", "1D AS price")
    new_df = spark.range(1000).selectExpr(
        "-id AS code", "if(id < 500, 1D, 2D) AS price"
    )
    changes_df = diff_rows(old_df, new_df, SMALL_TASKS)
    _, pre_shuffle_plan = get_executed_plan(changes_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert max_partition_fraction(changes_df) < 1 / 12
    assert collect_sorted_rows(changes_df) == [
        (code, price, change, 1)
        for code in range(-999, -499)
        for price, change in ((1, "removed"), (2, "added"))
    ]


@pytest.mark.parametrize("foods", [500, 1500])
def test_study_price_growth_has_bounded_task_size(spark, tmp_path, foods):
    mart_df = spark.range(2 * foods).selectExpr(
        "int(2010 + id % 2) year",
        "id div 2 category_code",
        "'food' category_name",
        "1D price_value",
        "'kg' price_unit",
        "string(NULL) industry_branch_code",
        "'all' industry_branch_name",
        "CAST(if(id = 15, 11, 10 + id % 2 * 10) AS decimal(28,2)) avg_price",
        "CAST(100 AS decimal(28,2)) avg_salary",
    )
    study, plans = Study(spark, str(tmp_path)), []
    study.table("wage_price_mart").replace(mart_df)
    study.table("macro_mart").replace(
        spark.sql("SELECT 2010 year, 'CZE' country_code, 1.00 gdp")
    )
    with watched_plans(lambda df: plans.append(get_executed_plan(df))):
        answers = study.answer_questions(limits=SMALL_TASKS)
    (plan,) = [plan for plan in plans if "avg_yoy_growth" in plan]
    assert get_fixed_partition_counts(plan, "category_code") == [
        2 * foods // SMALL_TASKS.task_rows
    ]
    assert plan.count("Exchange") == 1
    assert collect_sorted_rows(answers["slowest_price_growth"]) == [(7, "food", 10)]


def build_initial_price_points_load(prices, folder):
    """Run a new stream over `prices` and return the DataFrame written as its price points."""
    prices.write.parquet(f"{folder}/prices")
    stream_df = prices.sparkSession.readStream.schema(prices.schema).parquet(
        f"{folder}/prices"
    )
    captured_dfs = []
    with watched_plans(captured_dfs.append):
        follow_price_jumps(stream_df, f"{folder}/jumps", limits=SMALL_TASKS)
    (points_df,) = [
        df for df in captured_dfs if {"value_total", "part"} <= set(df.columns)
    ]
    return points_df


def test_initial_load_aggregates_and_writes_with_one_shuffle(prices, tmp_path):
    points_df = build_initial_price_points_load(prices, tmp_path)
    assert get_executed_plan(points_df).count(" Exchange") == 1
    assert max_partition_fraction(points_df) < 1 / 20
    task_partition_pairs = set(points_df.select(spark_partition_id(), "part").collect())
    assert len(task_partition_pairs) == len({task for task, _ in task_partition_pairs})
    assert collect_sorted_rows(
        points_df.select("category_code", "value_total", "value_count")
    ) == [(food, 2 * (food + 1), 2) for food in range(200) for _ in range(5)]


def test_skewed_price_point_is_aggregated_before_shuffle(spark, prices, tmp_path):
    duplicates_df = prices.filter("id = 0").crossJoin(spark.range(500).select())
    points_df = build_initial_price_points_load(prices.union(duplicates_df), tmp_path)
    regular_plan, skewed_plan = get_executed_plan(points_df).split(
        "Exchange hashpartitioning(quarter", 1
    )
    assert re.search(" Exchange.*LeftAnti", regular_plan, re.DOTALL)
    assert re.search("partial_sum.*LeftSemi", skewed_plan, re.DOTALL)
    assert Counter(row.value_count for row in points_df.collect()) == {2: 999, 1002: 1}


@pytest.fixture
def validate_in_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cleaning, "dealt_by_id", partial(cleaning.dealt_by_id, limits=SMALL_TASKS)
    )
    return lambda source_dir: upkeep.validate_facts(spark, source_dir, str(tmp_path))


@pytest.mark.parametrize("size", [1000, 3000])
def test_fact_validation_has_bounded_task_size(validate_in_small_tasks, tmp_path, size):
    source_dir = write_sources(
        tmp_path / "sources",
        prices=[quote(1, 2010, n % 4) for n in range(size // 2)] * 2,
        payroll=[wage(None, 2010, n % 4) for n in range(size // 2)] * 2,
        categories=code_list(1),
        payroll_value_types=code_list(5958),
        payroll_calculations=code_list(200),
        payroll_units=code_list(200),
    )
    captured_dfs = []
    with watched_plans(captured_dfs.append):
        rejected_df = validate_in_small_tasks(source_dir)
    write_plans = [
        get_executed_plan(df)
        for df in captured_dfs
        if {"id", "loaded_at"} <= set(df.columns)
    ]
    shuffle_plans = [plan for plan in write_plans if " Exchange" in plan]
    assert [get_fixed_partition_counts(plan, "id") for plan in shuffle_plans] == [
        [size // 100]
    ] * 4
    for plan in shuffle_plans:
        _, pre_shuffle_plan = plan.split(" Exchange")
        assert "Filter" in pre_shuffle_plan.split("Join")[0]
        assert not re.search("Aggregate|Sort", pre_shuffle_plan)
    assert (
        assert_matches_sql(upkeep.validate_facts, rejected_df, source_dir) == size // 4
    )


@pytest.mark.parametrize("copies", [2, 500])
def test_validation_deduplicates_only_identical_rows(
    spark, validate_in_small_tasks, tmp_path, copies
):
    duplicates = [
        quote(1, 2010, 4, id=1, date_to=None),
        quote(None, 2010, None, id=2),
    ] * copies
    same_id_quotes = [
        quote(1, 2010, value, id=shared_id)
        for shared_id in (None, 3)
        for value in (5, 6)
    ]
    unique_quotes = [quote(1, 2010, 7, id=n) for n in range(10, 210)]
    tables = {
        "prices": duplicates + same_id_quotes + unique_quotes,
        "categories": code_list(1),
    }
    rejected_df = validate_in_small_tasks(write_sources(tmp_path / "sources", **tables))
    assert collect_sorted_rows(rejected_df) == [("prices", 2, copies, "unknown_code")]
    clean_df = (
        StoredTable(spark, f"{tmp_path}/clean_prices").read().select("id", "value")
    )
    edge_case_rows = [(None, 5), (None, 6), (1, 4), (3, 5), (3, 6)]
    assert collect_sorted_rows(clean_df) == edge_case_rows + [
        (n, 7) for n in range(10, 210)
    ]
