"""Test period-over-period operators against Python loops on random series with gaps and nulls."""

import itertools

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import collect_sorted_rows
from wagebasket.operators import series

LEVEL = series.Measure("level", "level")

levels_by_year = st.dictionaries(
    st.integers(2000, 2012), st.none() | st.integers(0, 4), min_size=1
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(levels_by_year, min_size=20, max_size=40))
@example(
    [{2000: 4, 2001: 3, 2004: 2, 2005: 2, 2006: 1, 2007: None, 2008: 0}, {2003: 1}]
)
def test_declines_and_streaks_match_python_reference(spark, panel):
    rows = []
    expected_rows = []
    expected_summaries = []
    for key, levels in enumerate(panel):
        streak, decline_years = [], []
        for previous_year, year in itertools.pairwise([None, *sorted(levels)]):
            previous_level = levels.get(previous_year)
            level = levels[year]
            declined = None not in (previous_level, level) and level < previous_level
            streak = [*streak, year] if declined else []
            decline_years += streak[-1:]
            rows.insert(0, (key, year, level))
            window_values = (
                previous_level,
                len(streak),
                min(streak, default=None),
                levels.get(year - 1),
            )
            expected_rows.append((key, year, level, *window_values))
        expected_summaries.append(
            (
                key,
                len(decline_years),
                min(decline_years, default=None),
                max(decline_years, default=None),
            )
        )

    df = spark.createDataFrame(rows, "key int, year int, level int")
    is_decline = LEVEL.value < LEVEL.previous
    streaks_df = series.with_runs(
        series.with_previous_values(df, [LEVEL], ["key"]), is_decline, ["key"]
    )
    prior_year_level = series.lag_by_periods("level", 1, series.series_window(["key"]))
    assert (
        collect_sorted_rows(streaks_df.select("*", prior_year_level)) == expected_rows
    )
    assert (
        collect_sorted_rows(series.summarise_declines(streaks_df, ["key"], is_decline))
        == expected_summaries
    )


def test_boundary_years_with_multiple_single_or_no_years(spark):
    df = spark.createDataFrame(
        [(2009,), (2005,), (None,), (2007,), (2009,)], "year int"
    )

    def collect_boundary_years(min_year):
        return collect_sorted_rows(
            series.boundary_years(df.filter(col("year") >= min_year))
        )

    assert collect_boundary_years(2000) == [(2005, True, False), (2009, False, True)]
    assert collect_boundary_years(2009) == [(2009, True, True)]
    assert collect_boundary_years(2010) == []
