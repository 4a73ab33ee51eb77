"""Test the marts and the five research questions on a small dataset with hand-computed results."""

import pytest

from tests.builders import (
    code_list,
    to_decimal,
    quote,
    collect_rows,
    collect_sorted_rows,
    table,
    wage,
    write_sources,
)
from wagebasket import codes
from wagebasket.plans import marts, questions
from wagebasket.sources.tables import Sources
from wagebasket.study import Scope, Study

WAGES = {
    None: {
        2005: [900],
        2006: [1000, 1001],
        2007: [1100],
        2008: [1111],
        2009: [1200],
        2010: [1260],
    },
    "A": {2006: [800], 2007: [780], 2008: [780], 2009: [900], 2010: [850]},
    "B": {2006: [1200], 2007: [1300], 2008: [1400], 2009: [1500], 2010: [1600]},
    "C": {2006: [700]},
    "Z": {2006: [500], 2008: [400]},
}
PRICES = {
    1: {
        2006: [1, 1.01],
        2007: [1.1],
        2008: [1.4],
        2009: [1.3],
        2010: [1.6],
        2011: [1.7],
    },
    2: {2006: [0], 2007: [21], 2008: [35], 2009: [24], 2010: [26]},
    3: {2006: [30], 2007: [27], 2009: [24], 2010: [24]},
    4: {2010: [90]},
}
GDP = {
    "Homeland": {
        2005: 900,
        2006: 1000,
        2007: 1030,
        2008: 1030.02,
        2009: 980,
        2010: 1010,
    },
    "Twinland": {2006: 500},
    "Farland": {2006: 700},
}


def expand_grid(make_row, grid):
    return [
        make_row(code, year, v)
        for code in grid
        for year in grid[code]
        for v in grid[code][year]
    ]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    excluded_codes = [
        {"value_type_code": 316},
        {"calculation_code": 100},
        {"unit_code": 80403},
    ]
    duplicate_country = {"country": "Twinland", "iso3": "TWL", "continent": "Europe"}
    source_dir = write_sources(
        tmp_path_factory.mktemp("sources"),
        payroll=expand_grid(wage, WAGES)
        + [wage("A", 2006, 99999, **overrides) for overrides in excluded_codes],
        industries=code_list("A", "B", "C"),
        prices=expand_grid(quote, PRICES)
        + [quote(1, 2006, 999, "R1"), quote(9, 2006, 999)],
        categories=[
            {"code": code, "name": name, "price_value": 1.0, "price_unit": "kg"}
            for code, name in enumerate(["Bread", "Milk", "Sugar", "Wine"], start=1)
        ],
        countries=[
            {"country": "Homeland", "iso3": "HML", "continent": "Europe"},
            {"country": "Farland", "iso3": "FRL", "continent": "Asia"},
            duplicate_country,
            duplicate_country,
        ],
        economies=[
            {
                "country": country,
                "year": year,
                "gdp": to_decimal(gdp),
                "gini": to_decimal(25.125),
            }
            for country in GDP
            for year, gdp in GDP[country].items()
        ],
    )
    scope = Scope(country_code="HML", foods=("Bread", "Milk"))
    study = Study(spark, str(tmp_path_factory.mktemp("study")), scope)
    study.run(Sources(spark, source_dir))
    return lambda name: study.table(name).read()


def build_mart(spark, prices, wages):
    return marts.wage_price_mart(
        table(spark, "payroll", expand_grid(wage, wages)),
        table(spark, "industries", code_list("A")),
        table(spark, "prices", expand_grid(quote, prices)),
        table(spark, "categories", code_list(*prices)),
    )


def test_mart_joins_categories_and_industries_on_common_years(output):
    mart = output("wage_price_mart")
    expected_counts = [(2006, 15), (2007, 9), (2008, 8), (2009, 9), (2010, 12)]
    assert collect_sorted_rows(mart.groupBy("year").count()) == expected_counts
    assert collect_sorted_rows(mart)[0][-4:] == (None, codes.TOTAL_LABEL, 1.01, 1000.5)


def test_duplicate_country_fans_out_to_four_rows(output):
    counts = output("macro_mart").groupBy("country", "gini").count()
    assert collect_sorted_rows(counts) == [
        ("Homeland", 25.13, 5),
        ("Twinland", 25.13, 4),
    ]


def test_wage_declines(output):
    assert collect_rows(output("wage_declines")) == [
        ("Name A", 2, 2007, 2010),
        (codes.TOTAL_LABEL, 1, 2008, 2008),
        ("Name B", 0, None, None),
        ("Name C", 0, None, None),
    ]


def test_purchasing_power(output):
    assert collect_rows(
        output("purchasing_power").drop("price_value", "price_unit")
    ) == [
        (2006, "Bread", 1.01, 1001, 991),
        (2010, "Bread", 1.6, 1260, 788),
        (2006, "Milk", 0, 1001, None),
        (2010, "Milk", 26, 1260, 48),
    ]


def test_slowest_price_growth(output):
    assert collect_rows(output("slowest_price_growth")) == [(3, "Sugar", -7.04)]
    full_ranking = questions.slowest_price_growth(output("wage_price_mart"), k=9)
    assert collect_rows(full_ranking)[1:] == [(1, "Bread", 13.03), (2, "Milk", 14.52)]


def test_price_wage_gap(output):
    assert collect_rows(output("price_wage_gap")) == [
        (2007, 58.32, 9.95, 48.37),
        (2008, 11.18, 1, 10.18),
        (2010, 115.46, 5, 110.46),
    ]


def test_same_year_ratios_use_rounded_rates_and_lagged_ratios_do_not(output):
    assert collect_rows(output("gdp_growth_ratios")) == [
        (2008, None, None, 0.33, 3.73),
        (2009, -1.65, 2, 4125.56, -5008.52),
        (2010, 1.63, 37.73, -1.03, -23.78),
    ]


def test_purchasing_power_uses_wage_before_display_rounding(spark):
    mart = build_mart(spark, {1: {2006: [0.1]}}, {None: {2006: [100.4]}})
    assert [
        row[-2:] for row in collect_rows(questions.purchasing_power(mart, ["Name 1"]))
    ] == [(100, 1004)]


def test_growth_ranking_sorts_nulls_last_and_breaks_ties_by_lowest_code(spark):
    prices = {
        1: {2006: [0], 2007: [5]},
        2: {2006: [10], 2007: [11]},
        3: {2006: [20], 2007: [22]},
    }
    mart = build_mart(spark, prices, {None: {2006: [1], 2007: [1]}})
    ranking = questions.slowest_price_growth(mart, k=3).drop("category_name")
    assert collect_rows(ranking) == [(2, 10), (3, 10), (1, None)]


def test_wage_declines_excludes_industry_with_single_mart_row(spark):
    assert questions.wage_declines(
        build_mart(spark, {1: {2006: [1]}}, {"A": {2006: [9]}})
    ).isEmpty()


def test_gap_of_exactly_ten_points_is_not_significant(spark):
    prices = {1: {2006: [100], 2007: [110], 2008: [121.02]}}
    mart = build_mart(spark, prices, {None: {2006: [1], 2007: [1], 2008: [1]}})
    flagged_df = questions.flag_significant_gap_years(questions.price_wage_gap(mart))
    assert [row[-2:] for row in collect_rows(flagged_df)] == [
        (10, False),
        (10.02, True),
    ]


def test_ratio_labels_at_boundary_values(spark):
    ratios = spark.createDataFrame([-0.01, 0.0, 0.99, 1.0, 1.01, None], "double")
    labels = [
        row[1]
        for row in collect_rows(questions.classify_growth_ratio(ratios, ["value"]))
    ]
    assert labels == ["opposite", "slower", "slower", "equal", "faster", None]
