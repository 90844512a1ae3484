"""Normalization and conversion of volume units."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale prefixes, as in "million bbl/day", and their multipliers.
SCALE_WORDS = {"thousand": 1e3, "million": 1e6, "billion": 1e9}


def normalize_unit(unit: Column | str) -> Column:
    """Trim a unit and lowercase its ASCII letters; null if the unit is null or blank."""
    return F.nullif(
        F.translate(F.trim(unit), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def conversion_factor(from_unit: Column, to_unit: Column) -> Column:
    """Return the conversion factor between two normalized units; null if their base units differ."""

    def get_scale(unit: Column) -> Column:
        prefix_factors = (
            F.when(unit.startswith(f"{prefix} "), factor)
            for prefix, factor in SCALE_WORDS.items()
        )
        return F.coalesce(*prefix_factors, F.lit(1.0))

    def strip_scale(unit: Column) -> Column:
        return F.regexp_replace(unit, f"^({'|'.join(SCALE_WORDS)}) ", "")

    return F.when(from_unit == to_unit, 1.0).when(
        strip_scale(from_unit) == strip_scale(to_unit),
        get_scale(from_unit) / get_scale(to_unit),
    )
