"""Exact sums of products of 28-digit integers, which overflow Spark's 38-digit decimals.

Each integer is split into groups of ten digits. Spark sums the products of the groups, and only the
few partial sums of each aggregate are combined in Python.
"""

import sys
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, lit
from pyspark.sql.types import DecimalType

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BASE, _GROUPS = 10**10, 3


def digit_groups(units: Column) -> Column:
    """Split an integer into an array of signed ten-digit groups, least significant first."""
    upper = call_function("div", units, lit(_BASE))
    highest = call_function("div", upper, lit(_BASE))
    return array(
        [(part % _BASE).cast(DecimalType(10, 0)) for part in (units, upper, highest)]
    )


def product_sum(a: Column, b: Column, weight: Column | int = 1) -> Column:
    """Sum `a * b * weight` over two `digit_groups` columns. Decode with `decode_product_sum`."""

    def sum_partial_products(power: int) -> Column:
        terms = [
            a[i] * b[power - i] for i in range(_GROUPS) if 0 <= power - i < _GROUPS
        ]
        return F.sum(reduce(add, terms) * weight)

    return array([sum_partial_products(power) for power in range(2 * _GROUPS - 1)])


def decode_product_sum(partial_sums: Sequence[Decimal]) -> int:
    """Combine the partial sums of a `product_sum` into one integer."""
    return sum(
        int(partial_sum) * _BASE**power
        for power, partial_sum in enumerate(partial_sums)
    )
