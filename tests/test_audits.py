"""Test the audit jobs on small inputs with hand-computed expected results."""

from datetime import datetime

from tests.builders import code_list, headcount, quote, wage
from wagebasket.jobs import audits, quotes, upkeep


def test_code_audit_flags_only_reversed_pairs_as_swapped(answer):
    pairs = [(5958, 200)] * 2 + [
        (5958, 80403),
        (316, 200),
        (316, 80403),
        (None, 200),
        (316, 1),
    ]
    actual = answer(
        audits.payroll_code_audit,
        payroll=[
            wage("A", 2010, None, value_type_code=a, unit_code=b) for a, b in pairs
        ],
        payroll_value_types=code_list(5958),
        payroll_units=code_list(200),
    )
    assert actual == [
        (None, 200, None, "Name 200", 1, "unknown"),
        (316, 1, None, None, 1, "unknown"),
        (316, 200, None, "Name 200", 1, "swapped"),
        (316, 80403, None, None, 1, "ok"),
        (5958, 200, "Name 5958", "Name 200", 2, "ok"),
        (5958, 80403, "Name 5958", None, 1, "swapped"),
    ]


def test_profile_distinguishes_string_variants_but_treats_nans_as_equal(answer):
    nan = float("nan")
    foods = zip(["milk", "Milk", "milk ", "", None], [nan, -nan, 0.0, -0.0, None])
    categories = [
        {"code": n, "name": a, "price_value": b} for n, (a, b) in enumerate(foods)
    ]
    actual = answer(audits.source_profile, categories=categories)
    assert actual[:4] == [
        ("categories", "code", 5, 0, 5),
        ("categories", "name", 5, 1, 4),
        ("categories", "price_unit", 5, 5, 0),
        ("categories", "price_value", 5, 1, 2),
    ]
    assert [row[2:] for row in actual[4:]] == [(0, 0, 0)] * 26


def test_source_coverage_maps_quarter_to_first_month(answer):
    actual = answer(
        audits.source_coverage,
        payroll=[
            *(
                wage("A", 2010, 1, payroll_quarter=quarter)
                for quarter in (0, 2, 2, 4, 5)
            ),
            wage(None, None, None),
        ],
        prices=[quote(1, 2011, None), quote(1, None, 1, "")],
        economies=[{"country": "X", "year": 1999}],
    )
    assert actual == [
        ("economies", "detail", 1, 1, 0, 1, 199901, 199901),
        ("payroll", "detail", 5, 0, 2, 2, 201004, 201010),
        ("payroll", "total", 1, 1, 1, 0, None, None),
        ("prices", "detail", 1, 0, 1, 0, None, None),
        ("prices", "total", 1, 1, 0, 1, 201106, 201106),
    ]


def test_wage_reconciliation_tolerates_exactly_one_percent(answer):
    payroll = [
        wage(None, 2010, "126.25"),
        wage(None, 2011, "126.26"),
        wage(None, 2012, 5),
    ]
    for year in (2010, 2011):
        payroll += [wage("A", year, 100), wage("B", year, 200), wage("C", year, 600)]
        payroll += [
            headcount("A", year, 3),
            headcount("B", year, 1),
            headcount("C", year, 0),
        ]
    assert answer(audits.reconcile_wage_totals, payroll=payroll) == [
        (2010, 1, 200, 126.25, 3, 300, 125, True),
        (2011, 1, 200, 126.26, 3, 300, 125, False),
        (2012, 1, 200, 5, 0, None, None, None),
    ]


def test_foreign_key_audit_matches_codes_exactly_and_ignores_nulls(answer):
    actual = answer(
        audits.lookup_link_audit,
        prices=[quote(7, 2010, 1, region) for region in ("R1", "r2", "r2", "", None)],
        price_regions=code_list("R1", "R2"),
        countries=[{"country": "X"}, {"country": "X"}, {"country": None}],
    )
    assert actual == [
        ("economies", "country", "X", "unused", 0),
        ("prices", "category_code", "7", "unlisted", 5),
        ("prices", "region_code", "", "unlisted", 1),
        ("prices", "region_code", "R2", "unused", 0),
        ("prices", "region_code", "r2", "unlisted", 2),
    ]


def test_duplicate_keys_are_classified_as_resent_agreeing_or_conflicting(answer):
    prices = [quote(None, 2010, 4)] * 2 + [quote(4, 2010, 4)]
    prices += [quote(2, 2010, value) for value in (4, 4, None)]
    prices += [quote(3, 2010, value) for value in (4, "4.5")]
    date_from = datetime(2010, 6, 1)
    assert answer(audits.repeated_price_keys, prices=prices) == [
        (None, None, date_from, 2, 1, 1, 4, 4, "resent"),
        (2, None, date_from, 3, 3, 1, 4, 4, "agreeing"),
        (3, None, date_from, 2, 2, 2, 4, 4.5, "conflicting"),
    ]


def test_unknown_industry_extends_expected_quarters_without_filling_gaps(answer):
    actual = answer(
        audits.payroll_missing_quarters,
        payroll=[
            wage("A", 2010, 1, payroll_quarter=4, unit_code=None),
            wage(None, 2010, None, payroll_quarter=4),
            wage("a", 2011, 1),
            wage("A", 2015, 1, payroll_quarter=0),
        ],
        industries=code_list("A"),
        payroll_value_types=code_list(5958),
        payroll_calculations=code_list(200),
    )
    assert actual == [
        (2010, 4, None, 5958, 200, "null_only"),
        (2011, 1, None, 5958, 200, "absent"),
        (2011, 1, "A", 5958, 200, "absent"),
    ]


def test_exactly_five_times_the_median_is_not_an_outlier(answer):
    values = ["1.99", 2, 9, 11, 50, "50.01"]
    prices = [quote(1, 2010, value, id=n) for n, value in enumerate(values)] * 2
    prices += [quote(2, 2010, value) for value in (1, 1, 1, 99)] * 2
    prices += [quote(3, 2010, value) for value in (0, 0, 0, 5, 99)]
    assert answer(quotes.price_outliers, prices=prices) == [
        (0, 1, 2010, None, 1.99, 10, "low"),
        (5, 1, 2010, None, 50.01, 10, "high"),
    ]


def test_quotes_loaded_on_or_after_february_first_are_late(answer):
    before_cutoff = datetime(2011, 1, 31, 23, 59, 59, 999_999)
    cutoff = datetime(2011, 2, 1)
    prices = [
        quote(1, 2010, 10, loaded_at=before_cutoff),
        quote(1, 2010, 15, loaded_at=cutoff),
        quote(2, 2010, 10, loaded_at=before_cutoff),
        quote(3, 2010, 7, loaded_at=cutoff),
    ]
    actual = answer(
        upkeep.annual_price_restatements, prices=prices, categories=code_list(1, 2, 3)
    )
    assert actual == [(2010, 1, 1, 10, 12.5, 25), (2010, 3, 1, None, 7, None)]


def test_row_accounting_assigns_first_matching_status(answer):
    payroll = [
        headcount("A", 2010, 1),
        wage("A", 2010, 1, calculation_code=None, unit_code=None),
        wage("A", 2011, 1, unit_code=80403),
        wage("A", None, None),
        wage("A", 2010, None),
        wage("A", 2012, None),
    ]
    prices = [
        quote(9, 2010, 1, ""),
        quote(9, 2012, 1),
        quote(None, None, 1),
        quote(1, None, 1),
    ]
    prices += [quote(1, 2010, 0)] * 2 + [quote(1, 2011, 1)]
    actual = answer(
        audits.mart_row_accounting,
        payroll=payroll,
        prices=prices,
        categories=code_list(1),
    )
    assert actual == [
        ("payroll", None, "undated", 1),
        ("payroll", 2010, "no_value", 1),
        ("payroll", 2010, "not_full_time", 1),
        ("payroll", 2010, "not_wage", 1),
        ("payroll", 2011, "wrong_unit", 1),
        ("payroll", 2012, "year_not_shared", 1),
        ("prices", None, "undated", 1),
        ("prices", None, "unlisted_category", 1),
        ("prices", 2010, "regional", 1),
        ("prices", 2010, "used", 2),
        ("prices", 2011, "year_not_shared", 1),
        ("prices", 2012, "unlisted_category", 1),
    ]
