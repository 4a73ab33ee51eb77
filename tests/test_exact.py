"""Test decimal expressions against exact rational arithmetic."""

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from wagebasket.functions import exact

# Small values make rounding ties and zeros frequent; large ones exercise the precision limit.
hundredths = st.one_of(st.none(), st.integers(-40, 40), st.integers(-(10**14), 10**14))


def evaluate_and_round(formula, *operands, places=2):
    if None in operands:
        return None
    try:
        value = formula(*map(Fraction, operands)) * 10**places
    except ZeroDivisionError:
        return None
    rounded_abs = math.floor(abs(value) + Fraction(1, 2))
    return Fraction(rounded_abs if value > 0 else -rounded_abs, 10**places)


def rate(value, previous):
    return 100 * (value - previous) / previous


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(*[hundredths] * 4), min_size=1, max_size=200))
@example(
    [(20001, 20000, 1, 1), (19999, 20000, 4, 3), (10**14 + 5 * 10**9 - 1, 10**14, 7, 0)]
)
@example([(10**14, 1, 10**14, 10**14 - 1), (601, 600, 4, 3)])
@example([(3 * 10**17 + 10**13, 2 * 10**17, 10**18 - 2, 10**18 - 1)])
def test_rates_match_exact_result_rounded_once(spark, cases):
    rows = [[None if n is None else Decimal(n) / 100 for n in case] for case in cases]
    schema = ", ".join(
        f"{name} {exact.REPORT_DECIMAL.simpleString()}"
        for name in ("a", "a0", "b", "b0")
    )
    df = spark.createDataFrame(rows, schema)
    a, a0, b, b0 = map(col, df.columns)
    result_df = df.select(
        "*",
        exact.divide_rounded(a, a0, places=0),
        exact.percent_change(a, a0),
        exact.rate_difference(a, a0, b, b0),
        exact.rate_ratio(a, a0, b, b0),
    )
    for *case, quotient, change, difference, ratio in result_df.collect():
        assert quotient == evaluate_and_round(lambda n, d: n / d, *case[:2], places=0)
        assert change == evaluate_and_round(rate, *case[:2])
        assert difference == evaluate_and_round(
            lambda p, q, r, s: rate(p, q) - rate(r, s), *case
        )
        assert ratio == evaluate_and_round(
            lambda p, q, r, s: rate(p, q) / rate(r, s), *case
        )


def test_mean_just_below_tie_avoids_double_rounding(spark):
    values = [Decimal("0.005")] * 40_000 + [Decimal("0.0049999999")]
    df = spark.createDataFrame(values, exact.RAW_DECIMAL)
    assert df.agg(F.round(avg("value"), 2)).first()[0] == Decimal("0.01")
    assert df.agg(exact.rounded_mean("value")).first()[0] == 0


def test_mean_of_max_raw_decimal_does_not_overflow(spark):
    df = spark.createDataFrame(
        [Decimal("9" * 18 + "." + "9" * 10)] * 3, exact.RAW_DECIMAL
    )
    assert df.agg(exact.rounded_mean("value")).first()[0] == 10**18


def test_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        map(Decimal, ["1.005", "-1.005", "2.5", "-2.5"]), exact.RAW_DECIMAL
    )
    rounded_df = df.select(
        exact.round_for_report(df.value), exact.round_for_report(df.value, places=0)
    )
    expected = [("1.01", "1"), ("-1.01", "-1"), ("2.50", "3"), ("-2.50", "-3")]
    assert [tuple(map(str, row)) for row in rounded_df.collect()] == expected
