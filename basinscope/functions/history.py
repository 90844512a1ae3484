"""Expressions for *history* columns, which hold all monthly values of a series.

A history is a struct of `start`, a month number, and `values`, an array with one element per calendar
month from `start`, null for missing months. Month numbers count from January of year 0. Month
lookups use array indexing, so calendar lags need neither a join nor a sort.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(year: int, month: int) -> int:
    """Convert a year and calendar month (1 for January) to a month number."""
    return year * 12 + month - 1


def year_of(month: Column) -> Column:
    """Return the calendar year of a month number."""
    return F.floor(month / 12).cast("int")


def month_start_date(month: Column) -> Column:
    """Convert a month number to the first day of that month."""
    return F.make_date(year_of(month), F.pmod(month, 12) + 1, F.lit(1))


def value_at(history: Column, month: Column) -> Column:
    """Look up a history's value by month number; null if the month is missing or out of range."""
    return F.get(history["values"], month - history["start"])
