"""Argument validation and strict-mode data quality checks."""

from collections.abc import Collection

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 3


class DataQualityError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


def require_no_invalid_rows(invalid_df: DataFrame, description: str) -> None:
    """Raise `DataQualityError` with a few sample rows if `invalid_df` is not empty."""
    examples = [row.asDict() for row in invalid_df.take(MAX_ERROR_EXAMPLES)]
    if examples:
        raise DataQualityError(f"Found {description}, for example {examples}")


def check_choices(
    label: str, selected: Collection[str], allowed: Collection[str]
) -> None:
    """Raise `ValueError` if any name in `selected` is not in `allowed`."""
    if unknown := sorted(set(selected) - set(allowed)):
        raise ValueError(f"Unknown {label} {unknown}; choose from {list(allowed)}")
