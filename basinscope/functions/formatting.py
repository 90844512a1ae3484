"""String formatting of numbers and flags for display and CSV output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from basinscope.functions.numeric import is_finite, round_half_even


def _format_decimal(value: Column, places: int, suffix: str = "") -> Column:
    return F.when(
        is_finite(value),
        F.format_string(f"%.{places}f{suffix}", round_half_even(value, places)),
    )


def format_percent(value: Column, places: int = 1) -> Column:
    """Format a percentage, e.g. 7.0% or -12.3%, preserving nulls."""
    return _format_decimal(value, places, "%%")


def format_fixed(value: Column, places: int = 2) -> Column:
    """Format a number as fixed-point, e.g. 0.50 or -3.41; missing values become empty strings."""
    return F.coalesce(_format_decimal(value, places), F.lit(""))


def format_flag(flag: Column) -> Column:
    """Format a flag as "True" if set and an empty string otherwise, so flagged rows stand out."""
    return F.when(flag, "True").otherwise("")


def format_boolean(flag: Column) -> Column:
    """Format a boolean as "True" or "False", preserving nulls."""
    return F.when(flag, "True").when(~flag, "False")


def format_exact(value: Column) -> Column:
    """Format a double so that it round-trips exactly; missing values become null.

    Spark uses scientific notation below 0.001 and from 1e7 upward. Like Python and pandas, this
    uses plain decimal notation from 0.0001 up to 1e16.
    """
    magnitude = F.abs(value)
    needs_expansion = ((magnitude >= 1e-4) & (magnitude < 1e-3)) | (
        (magnitude >= 1e7) & (magnitude < 1e16)
    )
    decimal_str = F.regexp_replace(
        value.cast("decimal(38,22)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    return F.when(needs_expansion, decimal_str).when(
        is_finite(value), value.cast("string")
    )
