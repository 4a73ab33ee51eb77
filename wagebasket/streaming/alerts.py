"""Streaming price anomaly alerts. Later quotes can retract earlier alerts."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    get,
    pmod,
    sort_array,
    xxhash64,
    year,
)

from wagebasket.folders import pin
from wagebasket.functions.periods import quarter_index
from wagebasket.functions.predicates import not_null
from wagebasket.operators.joins import join_calendar, join_null_safe
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits, apply_join_hint
from wagebasket.operators.skew import split_oversized_groups
from wagebasket.plans import reconciliation
from wagebasket.plans.facts import SERIES_KEY
from wagebasket.plans.shifts import POINT_KEY, price_jumps, price_points
from wagebasket.sources.stored import StoredTable, partition_by_range
from wagebasket.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    consume_rows,
    consume_updates,
)
from wagebasket.streaming.totals import merge_totals

_INDEX_SCHEMA = "category_code bigint, region_code string, quarters array<bigint>"
_JUMPS_SCHEMA = (
    "category_code bigint, region_code string, date_from timestamp_ntz, price double, "
    "prev_date_from timestamp_ntz, prev_price double"
)


def follow_price_jumps(
    prices: DataFrame,
    folder: str,
    options: Pace = AVAILABLE_NOW,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Maintain and return `price_jumps`, the large changes between a series' consecutive periods.

    A late-arriving quote can fall between any two periods, so per-period totals are stored in a
    table for looking up the adjacent ones. That table and the alerts are partitioned by quarter,
    and `series_quarters` indexes the quarters of each series. A batch therefore reads only the
    quarters it changes and, for each series, the nearest one on either side.
    """
    spark = prices.sparkSession
    quarter = _quarter("date_from")
    points, alerts = (
        StoredTable(spark, f"{folder}/{name}", schema, POINT_KEY, partition=quarter)
        for name, schema in (
            ("price_points", price_points(prices).schema),
            ("price_jumps", _JUMPS_SCHEMA),
        )
    )
    category_partition = partition_by_range(
        "category_code", width=2**12, partitions=256
    )
    index = StoredTable(
        spark,
        f"{folder}/series_quarters",
        _INDEX_SCHEMA,
        SERIES_KEY,
        partition=category_partition,
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        is_first_batch = not points.labels()
        increment = (
            _aggregate_price_points(batch, limits)
            if is_first_batch
            else price_points(batch)
        )
        points.upsert(merge_totals(points, increment), label, gathered=is_first_batch)
        by_series = points.rows_written(label).groupBy(*SERIES_KEY)
        changed_series = by_series.agg(collect_set(quarter).alias("changed"))
        if not alerts.labels():
            index.upsert(changed_series.withColumnRenamed("changed", "quarters"), label)
            alerts.upsert(price_jumps(points.read()), label)
            return
        series = _with_quarters(pin(changed_series), index)
        index.upsert(series.select(*SERIES_KEY, "quarters"), label)
        _recompute_alerts(series.drop("quarters"), points, alerts, label)

    consume_rows(prices.select(*POINT_KEY, "value"), upsert_batch, folder, options)
    return alerts.read()


def _quarter(timestamp_col: str) -> Column:
    return quarter_index(year(timestamp_col), F.quarter(timestamp_col))


def _aggregate_price_points(quotes: DataFrame, limits: Limits) -> DataFrame:
    """Aggregate `price_points` so they can be written by quarter without a second shuffle.

    Most points have a single quote, so map-side aggregation would barely shrink the shuffle. It is
    used only for skewed series whose quotes in one quarter would exceed the task row limit.
    """
    # Each task holds its points three times: in two aggregation hash tables and in a sort.
    limits = replace(limits, task_rows=max(1, limits.task_rows // 3))
    with_quarter = quotes.withColumn("quarter", _quarter("date_from"))
    regular_quotes, skewed_quotes = split_oversized_groups(
        with_quarter, ("quarter", *SERIES_KEY), limits
    )
    regular_points = price_points(
        _assign_tasks_by_quarter(regular_quotes, limits), ("task", *POINT_KEY)
    )
    skewed_points = price_points(skewed_quotes, ("quarter", *POINT_KEY)).hint(
        "rebalance", "quarter"
    )
    return regular_points.drop("task").unionByName(skewed_points.drop("quarter"))


def _assign_tasks_by_quarter(quotes: DataFrame, limits: Limits) -> DataFrame:
    """Repartition each `quarter` into tasks by row count, keeping each of its series in one `task`.

    Task ids are assigned explicitly, because hash partitioning would mix quarters in some tasks.
    """
    task_counts = quotes.groupBy("quarter").agg(
        ceil(count("*") / limits.task_rows).alias("tasks")
    )
    first_task = F.sum("tasks").over(Window.orderBy("quarter")) - col("tasks")
    task_ranges = pin(task_counts.withColumn("first_task", first_task))
    task_id = col("first_task") + pmod(xxhash64(*SERIES_KEY), "tasks")
    with_task = join_calendar(quotes, task_ranges, "quarter").withColumn(
        "task", task_id.cast("int")
    )
    num_tasks = task_ranges.agg(F.sum("tasks")).first()[0] or 1
    return with_task.drop(*task_ranges.columns).repartitionById(num_tasks, "task")


def _with_quarters(changed_series: DataFrame, index: StoredTable) -> DataFrame:
    """Add all `quarters` of each series, and `nearby`: the changed quarters and their neighbours."""
    indexed_series = index.lookup(changed_series.select(*SERIES_KEY))
    quarters = sort_array(array_union("changed", coalesce("quarters", array())))

    def is_changed_or_adjacent(quarter: Column, position: Column) -> Column:
        quarter_window = array(
            get("quarters", position - 1), quarter, get("quarters", position + 1)
        )
        return arrays_overlap("changed", quarter_window)

    series = join_null_safe(
        changed_series, indexed_series, SERIES_KEY, "left"
    ).withColumn("quarters", quarters)
    return pin(
        series.withColumn("nearby", F.filter("quarters", is_changed_or_adjacent))
    )


def _recompute_alerts(
    series: DataFrame, points: StoredTable, alerts: StoredTable, label: str
) -> None:
    """Recompute the alerts whose interval between consecutive periods overlaps a changed quarter."""
    quarters = [row[0] for row in series.select(explode("nearby")).distinct().collect()]
    affected_series = apply_join_hint(series)

    def read_nearby_rows(table: StoredTable) -> DataFrame:
        stored = table.lookup(series.select(*SERIES_KEY), quarters)
        joined = join_null_safe(stored, affected_series, SERIES_KEY, "inner")
        return joined.filter(array_contains("nearby", _quarter("date_from")))

    quarter_range = _quarter("prev_date_from"), _quarter("date_from")
    is_affected = exists("changed", lambda quarter: quarter.between(*quarter_range))
    jumps = price_jumps(pin(read_nearby_rows(points).drop("changed", "nearby")))
    current_alerts = join_null_safe(jumps, affected_series, SERIES_KEY, "inner").filter(
        is_affected
    )
    stale_alerts = read_nearby_rows(alerts).filter(is_affected)
    alerts.upsert(current_alerts.select(jumps.columns), label, cleared=stale_alerts)


def follow_total_mismatches(
    prices: DataFrame, folder: str, options: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return `total_mismatches`, the national prices that disagree with regional ones.

    Both sides are summed in one aggregation. A stream-stream join would hold every quote in state
    and pair each national quote with each regional one.
    """
    key = reconciliation.PERIOD_KEY

    def find_mismatches(totals: DataFrame) -> DataFrame:
        reconciled = reconciliation.reconcile_price_totals(totals)
        return reconciled.filter(col("status") == "mismatch").select(
            *key, "national_price", "regional_price"
        )

    totals = reconciliation.aggregate_price_period_totals(
        prices.filter(not_null("value"))
    )
    schema = find_mismatches(totals).schema
    table = StoredTable(prices.sparkSession, f"{folder}/total_mismatches", schema, key)

    def upsert_batch(updates: DataFrame, label: str) -> None:
        stale_mismatches = table.read().join(updates, list(key), "left_semi")
        table.upsert(find_mismatches(updates), label, cleared=stale_mismatches)

    consume_updates(totals, upsert_batch, folder, options)
    return table.read()
