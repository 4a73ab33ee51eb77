"""Period-over-period operators.

A series is the set of rows that share `keys`, with one row per period. The number of periods bounds
its length, so a window over a series is safe regardless of the source data volume. Without `keys`
the whole table is one series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    first,
    lag,
    lit,
    row_number,
    when,
)

from wagebasket.functions.exact import (
    divide_rounded,
    percent_change,
    rate_difference,
    rate_ratio,
    rounded_mean,
)


@dataclass(frozen=True)
class Measure:
    """A value column of a series and the short name used in its derived columns."""

    column: str
    name: str

    @property
    def previous_column(self) -> str:
        return f"prev_{self.name}"

    @property
    def growth_column(self) -> str:
        return f"{self.name}_growth_pct"

    @property
    def value(self) -> Column:
        return col(self.column)

    @property
    def previous(self) -> Column:
        return col(self.previous_column)

    @property
    def growth(self) -> Column:
        return percent_change(self.value, self.previous)


def series_window(keys: Sequence[str] = (), order: str = "year") -> WindowSpec:
    """Return a window over each series in chronological order."""
    return Window.partitionBy(*keys).orderBy(order)


def lag_by_periods(value: Column | str, periods: int, window: WindowSpec) -> Column:
    """Return the value exactly `periods` periods earlier, or null if that period has no row."""
    return first(value).over(window.rangeBetween(-periods, -periods))


def distinct_years(df: DataFrame) -> DataFrame:
    """Return the distinct `year` values of a table."""
    return df.select("year").distinct()


def year_span(df: DataFrame) -> DataFrame:
    """Return one row with the `first_year` and `last_year` of a table."""
    return df.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def boundary_years(df: DataFrame) -> DataFrame:
    """Return the earliest and latest `year`, flagged `is_first` and `is_last`; one row if equal."""
    years = explode(array_compact(array_distinct(array("first_year", "last_year"))))
    return (
        year_span(df)
        .withColumn("year", years)
        .select(
            "year",
            (col("year") == col("first_year")).alias("is_first"),
            (col("year") == col("last_year")).alias("is_last"),
        )
    )


def with_previous_values(
    df: DataFrame,
    measures: Sequence[Measure],
    keys: Sequence[str] = (),
    order: str = "year",
) -> DataFrame:
    """Add `prev_NAME` for each measure from the series' preceding row, skipping missing periods."""
    window = series_window(keys, order)
    return df.withColumns(
        {m.previous_column: lag(m.column).over(window) for m in measures}
    )


def _drop_missing_previous(df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    return df.dropna(subset=[measure.previous_column for measure in measures])


def with_change_flags(df: DataFrame, measure: Measure) -> DataFrame:
    """Keep the rows with a previous value; add `NAME_diff` and a 0 or 1 `NAME_decline_flag`."""
    is_decline = measure.value < measure.previous
    return _drop_missing_previous(df, [measure]).withColumns(
        {
            f"{measure.name}_diff": measure.value - measure.previous,
            f"{measure.name}_decline_flag": when(is_decline, 1).otherwise(0),
        }
    )


def summarise_declines(
    df: DataFrame,
    keys: Sequence[str],
    is_decline: Column,
    *extra_aggs: Column,
    order: str = "year",
) -> DataFrame:
    """Return each group's decline count, first and last decline periods, and `extra_aggs`."""
    decline_period = when(is_decline, col(order))
    return df.groupBy(*keys).agg(
        count(decline_period).alias("decline_count"),
        F.min(decline_period).alias(f"first_decline_{order}"),
        F.max(decline_period).alias(f"last_decline_{order}"),
        *extra_aggs,
    )


def with_runs(
    df: DataFrame, flag: Column, keys: Sequence[str], order: str = "year"
) -> DataFrame:
    """Add the cumulative `run_length` and the `run_start` period of consecutive flagged rows.

    Rows that are not flagged get a `run_length` of 0 and a null `run_start`.
    """
    window = series_window(keys, order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_flagged = col("_flagged")
    position = col("_position")
    flagged_df = df.withColumn("_flagged", coalesce(flag, lit(False))).withColumns(
        {
            "_position": row_number().over(window),
            "_opens": is_flagged & ~lag(is_flagged, 1, False).over(window),
        }
    )
    start_position = F.max(when(col("_opens"), position)).over(cumulative_window)
    start_period = F.max(when(col("_opens"), col(order))).over(cumulative_window)
    return flagged_df.select(
        *df.columns,
        when(is_flagged, position - start_position + 1)
        .otherwise(0)
        .cast("long")
        .alias("run_length"),
        when(is_flagged, start_period).alias("run_start"),
    )


def growth_pct(df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Keep the rows in which every measure has a previous value; add each `NAME_growth_pct`."""
    return _drop_missing_previous(df, measures).withColumns(
        {m.growth_column: m.growth for m in measures}
    )


def mean_growth(
    df: DataFrame, keys: Sequence[str], measure: Measure, *extra_aggs: Column
) -> DataFrame:
    """Return the mean and count of each group's rounded growth rates, and `extra_aggs`."""
    return df.groupBy(*keys).agg(
        rounded_mean(measure.growth_column).alias("avg_yoy_growth"),
        count(measure.growth_column).alias("rate_count"),
        *extra_aggs,
    )


def with_growth_gap(df: DataFrame, a: Measure, b: Measure) -> DataFrame:
    """Add both growth rates and `diff_growth_pct`, `a`'s rate minus `b`'s in percentage points.

    The gap is computed before rounding, so it can differ by 0.01 from that of the rounded rates.
    """
    gap = rate_difference(a.value, a.previous, b.value, b.previous)
    return growth_pct(df, [a, b]).withColumn("diff_growth_pct", gap)


def with_growth_ratio(
    df: DataFrame, responses: Sequence[Measure], base: Measure
) -> DataFrame:
    """Add `NAME_vs_BASE_growth`: each rounded response rate over the period's rounded base rate."""
    return growth_pct(df, [*responses, base]).withColumns(
        {
            f"{m.name}_vs_{base.name}_growth": divide_rounded(
                col(m.growth_column), col(base.growth_column)
            )
            for m in responses
        }
    )


def with_lagged_growth_ratio(
    df: DataFrame,
    responses: Sequence[Measure],
    base: Measure,
    keys: Sequence[str] = (),
    offset: int = 1,
    order: str = "year",
) -> DataFrame:
    """Add `NAME_vs_BASE_growth_lag`: each response rate over the base rate `offset` periods ago.

    Unlike in `with_growth_ratio`, neither rate is rounded first. A row is kept only if the series
    has that exact earlier period and the base has a previous value in it.
    """
    window = series_window(keys, order)
    lagged_base = Measure("_then", "_then")
    lagged_df = df.withColumns(
        {
            lagged_base.column: lag_by_periods(base.value, offset, window),
            lagged_base.previous_column: lag_by_periods(base.previous, offset, window),
        }
    )
    ratios = [
        rate_ratio(m.value, m.previous, lagged_base.value, lagged_base.previous).alias(
            f"{m.name}_vs_{base.name}_growth_lag"
        )
        for m in responses
    ]
    return _drop_missing_previous(lagged_df, [lagged_base]).select(*df.columns, *ratios)
