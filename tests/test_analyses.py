"""Test the food, industry, regional and monthly analyses against hand-calculated results."""

from datetime import date, datetime

from pytest import approx

from tests.builders import code_list, to_decimal, headcount, quote, wage
from wagebasket.jobs import basket, gdp, monthly, regional, wages


def sources(
    foods: dict[int, dict], industries: dict[str | None, dict] | None = None
) -> dict:
    """Build source tables from yearly prices per food and wages per industry (default: 1000)."""
    industries = industries or {None: dict.fromkeys(range(2010, 2016), 1000)}
    return {
        "categories": code_list(*foods),
        "prices": [
            quote(food, *point) for food in foods for point in foods[food].items()
        ],
        "payroll": [
            wage(code, *p) for code in industries for p in industries[code].items()
        ],
    }


def make_home_gdp_tables(gdp_by_year: dict[int, int]) -> dict:
    return {
        "countries": [{"country": "Home", "iso3": "CZE", "continent": "Europe"}],
        "economies": [
            {"country": "Home", "year": y, "gdp": to_decimal(v)}
            for y, v in gdp_by_year.items()
        ],
    }


def make_monthly_quote(year: int, month: int, price, region: str | None = None) -> dict:
    return quote(
        1, datetime(year + (month - 1) // 12, (month - 1) % 12 + 1, 15), price, region
    )


def test_gaps_are_classified_relative_to_observed_year_range(answer):
    foods = {1: {2010: 0, 2011: None, 2012: 1}, 2: {2011: 1}, 3: {1999: 1}}
    assert answer(basket.basket_gaps, **sources(foods)) == [
        (1, 2011, "Name 1", "inside"),
        (2, 2010, "Name 2", "before_first"),
        (2, 2012, "Name 2", "after_last"),
        *((3, year, "Name 3", "never") for year in (2010, 2011, 2012)),
    ]


def test_tied_foods_share_rank_and_next_rank_is_skipped(answer):
    foods = {
        1: {2010: 100, 2012: 121},
        2: {2010: 100, 2011: 121},
        3: {2010: 10, 2011: 20, 2012: 10},
        4: {2010: 0, 2011: 5},
        5: {2010: 5},
    }
    assert answer(basket.price_growth_ranking, **sources(foods)) == [
        (1, "Name 1", 21, 1, 1, approx(10)),
        (2, "Name 2", 21, 1, 1, approx(21)),
        (3, "Name 3", 25, 2, 3, 0),
        (4, "Name 4", None, 0, None, None),
    ]


def test_purchasing_power_requires_first_and_last_year_of_mart(answer):
    foods = {
        1: {2010: 40, 2011: 1, 2012: 50, 2020: 1},
        2: {2010: 0, 2012: 8},
        3: {2010: 1},
    }
    industries = {"A": {2005: 1, 2010: 100, 2012: 200}, None: {2011: 1, 2012: 1}}
    assert answer(basket.industry_purchasing_power, **sources(foods, industries)) == [
        (1, "A", 3, 4, 33.33),
        (2, "A", None, 25, None),
    ]


def test_gap_threshold_is_exclusive_and_worst_year_ties_resolve_to_earliest(answer):
    foods = {1: {2010: 100, 2011: 110, 2013: 132, 2014: "158.4"}, 2: {2010: 0, 2011: 5}}
    assert answer(basket.category_industry_gaps, **sources(foods)) == [
        (1, None, 3, 2, 20, 2013)
    ]


def test_chained_index_stays_null_after_missing_link(answer):
    foods = {
        1: {2010: 1, 2012: 4},
        2: {2010: 50, 2012: 50},
        3: {2012: 0, 2013: 2, 2014: 3},
    }
    assert answer(basket.chained_food_index, **sources(foods)) == [
        (2010, 0, None, 100),
        (2012, 2, approx(2), approx(200)),
        (2013, 0, None, None),
        (2014, 1, approx(1.5), None),
    ]


def test_contributions_sum_to_growth_of_mean_price(answer):
    foods = {1: {2010: 10, 2012: 12}, 2: {2010: 30}, 3: {2012: 48}}
    assert answer(basket.price_change_contributions, **sources(foods)) == [
        (2012, 1, "continuing", approx(5)),
        (2012, 2, "left", approx(-75)),
        (2012, 3, "entered", approx(120)),
    ]


def test_wage_changes_skip_missing_years_but_not_null_wages(answer):
    wages_by_year = {2005: 0, 2006: 200, 2009: 150, 2010: 150, 2011: None, 2012: 90}
    assert answer(wages.wage_changes, **sources({}, {"A": wages_by_year})) == [
        ("A", 2006, None, 200, 2005, 0, 200, None, 0),
        ("A", 2009, None, 150, 2006, 200, -50, -25, 1),
        ("A", 2010, None, 150, 2009, 150, 0, 0, 0),
        ("A", 2011, None, None, 2010, 150, None, None, 0),
    ]


def test_quarterly_growth_requires_same_quarter_of_previous_year(answer):
    payroll = [
        wage("A", 2010, 100),
        wage("A", 2010, 500, payroll_quarter=4),
        wage("A", 2011, "110.005"),
        wage("A", 2011, 90, calculation_code=100),
        headcount("A", 2011, 7),
        wage("A", 2013, 120),
    ]
    assert answer(wages.quarterly_payroll, payroll=payroll) == [
        ("A", 2010, 1, 100, None, None, None, None),
        ("A", 2010, 4, 500, None, None, None, None),
        ("A", 2011, 1, 110.01, 90, 7, None, 10.01),
        ("A", 2013, 1, 120, None, None, None, None),
    ]


def test_real_wages_are_deflated_by_index_and_growth_requires_consecutive_years(answer):
    tables = sources(
        {1: {2010: 4, 2011: 5, 2013: 8}},
        {None: {2009: 1, 2010: 100, 2011: 150, 2013: 300}},
    )
    assert answer(wages.real_wages, **tables) == [
        (None, 2010, 100, 100, None),
        (None, 2011, 150, approx(120), approx(20)),
        (None, 2013, 300, approx(150), None),
    ]


def test_national_growth_rates_span_missing_years_except_lagged_gdp(answer):
    foods = {1: {2010: 10, 2011: 11, 2012: 11, 2014: 22}, 2: {2010: None, 2012: 33}}
    tables = sources(foods) | make_home_gdp_tables(
        {2010: 100, 2011: 105, 2012: 126, 2013: 1, 2014: 63}
    )
    assert answer(gdp.national_growth_rates, **tables) == [
        (2010, 100, 1000, 10, 1, None, None, None, None),
        (2011, 105, 1000, 11, 1, 5, 0, 10, None),
        (2012, 126, 1000, 22, 2, 20, 0, 100, 5),
        (2014, 63, 1000, 22, 1, -50, 0, 0, None),
    ]


def test_gdp_ratios_use_observed_years_of_each_category(answer):
    foods = {1: {2011: 10, 2012: 10, 2013: 12}, 2: {2010: 5, 2012: 5, 2013: 6}}
    foods[3] = {2010: 1, 2011: 2}
    tables = sources(foods) | make_home_gdp_tables(
        {2010: 100, 2011: 160, 2012: 200, 2013: 220}
    )
    assert answer(gdp.category_gdp_ratios, **tables) == [
        (1, 2013, 20, 2, 0.8),
        (2, 2013, 20, 2, 0.2),
    ]


def test_tied_countries_share_rank_and_gini_is_forward_filled(answer):
    economy_rows = [
        ("X", 2010, 100, 30, 5),
        ("X", 2010, 90, None, 10),
        ("X", 2011, 110, None, 0),
        ("Y", 2010, 20, None, 2),
        ("Y", 2012, 30, 25, 2),
        ("Z", 2010, 5, None, 1),
    ]
    economies = [
        {
            "country": name,
            "year": year,
            "gdp": to_decimal(total_gdp),
            "gini": to_decimal(gini),
            "population": population,
        }
        for name, year, total_gdp, gini, population in economy_rows
    ]
    countries = [{"country": name, "continent": "Europe"} for name in "XYZ"]
    tables = sources({1: dict.fromkeys((2010, 2011, 2012), 1)})
    assert answer(
        gdp.europe_comparison, economies=economies, countries=countries, **tables
    ) == [
        ("X", 2010, 10, 1, None, 30, 2010),
        ("X", 2011, None, None, 10, 30, 2010),
        ("Y", 2010, 10, 1, None, None, None),
        ("Y", 2012, 15, 1, None, 25, 2012),
        ("Z", 2010, 5, 3, None, None, None),
    ]


def test_regional_growth_spans_missing_years_and_excludes_unknown_regions(answer):
    prices = [
        quote(1, *point, "R") for point in ((2009, 0), (2010, 8), (2013, 9), (2013, 11))
    ]
    prices += [quote(1, 2011, 99, region) for region in (None, "r", "R ")]
    lookup_tables = {"categories": code_list(1), "price_regions": code_list("R")}
    assert answer(regional.regional_price_growth, prices=prices, **lookup_tables) == [
        (1, "R", 2009, 0, None, None, None),
        (1, "R", 2010, 8, 2009, 0, None),
        (1, "R", 2013, 10, 2010, 8, 25),
    ]


def test_slowest_growth_by_region_breaks_ties_by_lowest_category_code(answer):
    price_pairs = {1: (0, 1), 2: (10, 11), 3: (20, 22), 4: (30, 33), 5: (10, 5)}
    prices = [
        quote(food, 2010 + n, price_pairs[food][n], "R")
        for food in price_pairs
        for n in (0, 1)
    ]
    lookup_tables = {
        "categories": code_list(*price_pairs),
        "price_regions": code_list("R"),
    }
    assert answer(
        regional.slowest_growth_by_region, prices=prices, **lookup_tables
    ) == [
        ("R", 1, "Name R", 5, "Name 5", -50, 1),
        ("R", 2, "Name R", 2, "Name 2", 10, 1),
        ("R", 3, "Name R", 3, "Name 3", 10, 1),
    ]


def test_regions_with_equal_rounded_purchasing_power_share_rank(answer):
    price_by_region = {"A": 40, "B": 30, "C": 50, "D": 0}
    actual = answer(
        regional.regional_purchasing_power,
        prices=[
            quote(1, y, price_by_region[code], code)
            for code in price_by_region
            for y in (2010, 2011)
        ],
        payroll=[wage(None, 2010, 100), wage("A", 2011, 100)],
        categories=code_list(1),
        price_regions=code_list(*price_by_region),
    )
    assert actual == [
        (1, 2010, "A", 40, 100, 3, 1),
        (1, 2010, "B", 30, 100, 3, 1),
        (1, 2010, "C", 50, 100, 2, 3),
    ]


def test_inflation_is_null_when_comparison_month_is_missing(answer):
    prices = [
        make_monthly_quote(2010, month, price)
        for month, price in ((1, 8), (2, 10), (3, 0), (13, 12))
    ]
    assert answer(
        monthly.monthly_price_inflation, prices=prices, categories=code_list(1)
    ) == [
        (1, date(2010, 1, 1), 8, None, None, 8),
        (1, date(2010, 2, 1), 10, 25, None, 9),
        (1, date(2011, 1, 1), 12, None, 50, 11),
    ]


def test_monthly_purchasing_power_uses_latest_completed_quarter(answer):
    payroll = [wage(None, 2010, 100), wage(None, 2010, 200, payroll_quarter=2)]
    actual = answer(
        monthly.monthly_purchasing_power,
        prices=[
            make_monthly_quote(*year_month, 40)
            for year_month in ((2010, 3), (2010, 4), (2200, 1))
        ],
        payroll=[*payroll, wage(None, 10**9, 1)],
        categories=code_list(1),
    )
    assert actual == [
        (1, date(2010, 3, 1), 40, None, None, None, None),
        (1, date(2010, 4, 1), 40, 2010, 1, 100, 3),
        (1, date(2200, 1, 1), 40, 2010, 2, 200, 5),
    ]


def test_prices_are_forward_filled_only_between_observed_months(answer):
    prices = [
        make_monthly_quote(2010, *point, "x")
        for point in ((11, 5), (12, 0), (14, 6), (15, -1))
    ]
    assert answer(
        monthly.fill_monthly_prices, prices=[*prices, make_monthly_quote(2010, 12, 9)]
    ) == [
        (1, None, date(2010, 12, 1), 9, 0),
        (1, "x", date(2010, 11, 1), 5, 0),
        (1, "x", date(2010, 12, 1), 5, 1),
        (1, "x", date(2011, 1, 1), 5, 2),
        (1, "x", date(2011, 2, 1), 6, 0),
    ]


def test_centred_13_month_moving_average_gives_endpoints_half_weight(answer):
    # July's moving average is 132 / 12. August's window excludes the January spike: 120 / 12.
    prices = [
        make_monthly_quote(2010, month, 34 if month == 1 else 10)
        for month in (*range(1, 15), 16)
    ]
    assert answer(
        monthly.seasonal_price_factors, prices=prices, categories=code_list(1)
    ) == [
        (1, 7, 1, approx(10 / 11)),
        (1, 8, 1, 1),
    ]
