"""Strict parsers for the periods, numbers and JSON documents in API responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid input formats. Spark's casts alone would also accept '2020-1', '1.5d', '0x1p3' and 'Infinity'.
PERIOD_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z"
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
# Values treated as missing rather than malformed.
MISSING_VALUES = ("", "NaN")

_UNQUOTED_VALUE_PATTERN = r'"value"([ \t\r\n]*:[ \t\r\n]*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
_END_SENTINEL = "end of the wrapped text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_period(text: Column) -> Column:
    """Parse a strict YYYY-MM string to the first day of the month; null if invalid."""
    return F.when(text.rlike(PERIOD_PATTERN), text.try_cast("date"))


def parse_value(text: Column) -> Column:
    """Parse a finite decimal string to a double, ignoring surrounding spaces; null if invalid."""
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    # Input such as 1e999 overflows to infinity, and infinity times zero is NaN.
    return F.nanvl(number + number * 0.0, F.lit(None))


def is_missing_period(text: Column) -> Column:
    """Check whether a period is null or empty."""
    return text.isNull() | (text == "")


def is_missing_value(text: Column) -> Column:
    """Check whether a value is null or, after trimming, one of `MISSING_VALUES`."""
    return text.isNull() | F.trim(text).isin(*MISSING_VALUES)


def quote_numeric_values(text: Column) -> Column:
    """Quote JSON numbers under the key "value" to preserve their original formatting.

    Spark would decode 0.000039 as the string 3.9E-5. Quoting doesn't change whether the JSON is valid.
    """
    return F.regexp_replace(text, _UNQUOTED_VALUE_PATTERN, '"value"$1"$2"')


def _decode_wrapped(text: Column, data_type: str, sentinel: str) -> Column:
    """Parse `text` followed by `sentinel` as a two-element `wrapped` array of `data_type`.

    `from_json` ignores trailing content and returns partial results for malformed input. The sentinel
    is parsed as the second element, with no corrupt record, only if `text` is exactly one valid value.
    """
    document = F.concat(F.lit('{"wrapped":['), text, F.lit(f",{sentinel}]}}"))
    return F.from_json(
        document, f"wrapped array<{data_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _extract_sentinel(decoded: Column) -> Column:
    return F.when(
        decoded["corrupt"].isNull() & (F.size(decoded["wrapped"]) == 2),
        F.get(decoded["wrapped"], 1),
    )


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one complete, valid JSON value of any type."""
    # Bind the result to a lambda argument so Spark doesn't reparse the text for each reference.
    decoded = F.array(_decode_wrapped(text, "string", f'"{_END_SENTINEL}"'))
    return F.exists(
        decoded, lambda result: _extract_sentinel(result).eqNullSafe(_END_SENTINEL)
    )


def decode_object(text: Column, fields: str) -> Column:
    """Parse `text` as a JSON object with the declared `fields`. Unpack the result with `decoded_object`."""
    return _decode_wrapped(
        text,
        f"struct<{fields}, `{_END_SENTINEL}`: boolean>",
        f'{{"{_END_SENTINEL}":true}}',
    )


def decoded_object(decoded: Column) -> Column:
    """Unpack a `decode_object` result; null unless the input was one complete object matching the schema."""
    return F.when(
        _extract_sentinel(decoded)[_END_SENTINEL], F.get(decoded["wrapped"], 0)
    )
