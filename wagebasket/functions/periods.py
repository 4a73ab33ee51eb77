"""Months and quarters as consecutive integer indexes, for use in window functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, make_date, month, pmod


def month_index(date_col: Column | str) -> Column:
    """Return the number of months from January of year 0 to a date or timestamp."""
    return F.year(date_col) * 12 + month(date_col) - 1


def month_of_year(index: Column) -> Column:
    """Return the calendar month (1 to 12) for a month index."""
    return pmod(index, lit(12)) + 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(floor(index / 12).cast("int"), month_of_year(index), lit(1))


def quarter_index(year: Column, quarter: Column) -> Column:
    """Return the number of quarters since the first quarter of year 0."""
    return year.cast("long") * 4 + quarter - 1


def year_and_quarter(index: Column) -> tuple[Column, Column]:
    """Return the year and quarter for a quarter index. Inverse of `quarter_index`."""
    return floor(index / 4).cast("int"), (pmod(index, lit(4)) + 1).cast("int")
