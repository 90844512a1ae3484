"""Normalize chat records from various JSON layouts into canonical turns of `role` and `text`.

A record's schema *fingerprint* is the hash of its nested field paths. The fingerprint selects a layout,
a declarative mapping from fields to turns. Layouts are compiled to Spark expressions, so supporting a new
dataset only requires a new entry in `LAYOUTS`. In a path, "." selects an object field and "[]" array elements.
"""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from basinscope.llm.blocks import map_texts
from basinscope.llm.expressions import bind, null_to_empty
from basinscope.llm.frames import unwrap, wrap

TURNS_TYPE = "array<struct<role: string, text: string>>"


class Turn(NamedTuple):
    """Field mapping for a single turn.

    Values at the `text` paths are joined with a blank line. The role is read from the `role_at` path if set,
    and is the constant `role` otherwise.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    skip_if_empty: bool = False

    def paths(self) -> list[str]:
        """Return the field paths this mapping reads."""
        return [*self.text, *filter(None, [self.role_at])]

    def turns(self, record: Column) -> Column:
        """Return the turn as a single-element array, or an empty array if it is skipped."""
        text = F.array_join(
            F.array_remove(
                F.concat(*(_values_at(record, path) for path in self.text)), ""
            ),
            "\n\n",
        )
        role = (
            null_to_empty(F.get(_values_at(record, self.role_at), 0))
            if self.role_at
            else F.lit(self.role)
        )
        turns = F.array(F.struct(role.alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


class ForEach(NamedTuple):
    """Mapping that applies the turns in `each` to every element at `path`, with paths relative to the element."""

    path: str
    each: tuple[Turn, ...]

    def paths(self) -> list[str]:
        """Return the field paths this mapping reads."""
        return [f"{self.path}.{path}" for turn in self.each for path in turn.paths()]

    def turns(self, record: Column) -> Column:
        """Return the turns of all elements, in order."""
        elements = _values_at(record, self.path)
        return F.flatten(
            F.transform(
                elements,
                lambda element: F.concat(*(turn.turns(element) for turn in self.each)),
            )
        )


class Layout(NamedTuple):
    """Mapping for records that contain every path in `requires`. `roles` maps source roles to canonical roles."""

    name: str
    requires: tuple[str, ...]
    parts: tuple[Turn | ForEach, ...]
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        """Return the field paths this layout reads."""
        return [path for part in self.parts for path in part.paths()]

    def fits(self, record_paths: set[str]) -> bool:
        """Return whether a record has all required paths and the nesting this layout expects."""
        pairs = (
            sorted([expected, actual], key=len)
            for expected in self.paths()
            for actual in record_paths
        )
        conflicts = (
            longer.startswith((f"{shorter}.", f"{shorter}[]"))
            for shorter, longer in pairs
        )
        return record_paths.issuperset(self.requires) and not any(conflicts)

    def turns(self, text: Column) -> Column:
        """Parse a JSON string into canonical turns."""

        def normalize_role(turn: Column) -> Column:
            role_cases = [
                F.when(turn["role"] == source, canonical)
                for source, canonical in self.roles
            ]
            return turn.withField("role", F.coalesce(*role_cases, turn["role"]))

        record = F.from_json(
            text, _build_nested_type([path.split(".") for path in self.paths()])
        )
        return F.transform(
            bind(
                record,
                lambda record: F.concat(*(part.turns(record) for part in self.parts)),
            ),
            normalize_role,
        )


SYSTEM_TURN = Turn(("system",), "system", skip_if_empty=True)

# Common layouts of public instruction and chat datasets. The first matching layout is used.
LAYOUTS = (
    Layout(
        "message_parts",
        ("messages[].role", "messages[].content[].text"),
        (
            SYSTEM_TURN,
            ForEach("messages[]", (Turn(("content[].text",), role_at="role"),)),
        ),
    ),
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (SYSTEM_TURN, ForEach("messages[]", (Turn(("content",), role_at="role"),))),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (SYSTEM_TURN, ForEach("conversations[]", (Turn(("value",), role_at="from"),))),
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
    Layout(
        "exchanges",
        ("conversation[].human", "conversation[].assistant"),
        (
            SYSTEM_TURN,
            ForEach(
                "conversation[]",
                (Turn(("human",), "user"), Turn(("assistant",), "assistant")),
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            SYSTEM_TURN,
            Turn(("instruction", "input"), "user"),
            Turn(("output",), "assistant"),
        ),
    ),
    Layout(
        "instruction_context",
        ("instruction", "response"),
        (
            SYSTEM_TURN,
            Turn(("instruction", "context"), "user"),
            Turn(("response",), "assistant"),
        ),
    ),
    Layout(
        "prompt",
        ("prompt", "completion"),
        (SYSTEM_TURN, Turn(("prompt",), "user"), Turn(("completion",), "assistant")),
    ),
)


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` columns for each JSON `record` string, without a shuffle.

    Null or malformed records have a null fingerprint. These and records that match no layout have a null layout
    and null turns; count them by fingerprint to find missing layouts. A null role or text becomes an empty string.
    All rows are preserved, including duplicates. Other columns pass through unless an output column replaces them.
    """

    def detect_layouts(texts: pa.Array) -> pa.Array:
        fingerprints, layout_cache = [], {None: None}
        for paths in map(_field_paths, texts.to_pylist()):
            fingerprints.append(
                None
                if paths is None
                else xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
            )
            if fingerprints[-1] not in layout_cache:
                layout_cache[fingerprints[-1]] = next(
                    (layout.name for layout in layouts if layout.fits(paths)), None
                )
        columns = [
            pa.array(values, pa.string())
            for values in (fingerprints, map(layout_cache.get, fingerprints))
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "layout"])

    with_layout = wrap(
        records,
        schema=map_texts(
            "record", detect_layouts, "struct<fingerprint: string, layout: string>"
        ),
    )
    layout_cases = [
        F.when(F.col("schema.layout") == layout.name, layout.turns(F.col("row.record")))
        for layout in layouts
    ]
    turns = F.coalesce(*layout_cases, F.lit(None).cast(TURNS_TYPE))
    return unwrap(
        with_layout,
        fingerprint=F.col("schema.fingerprint"),
        layout=F.col("schema.layout"),
        turns=turns,
    )


def _field_paths(text: str) -> set[str] | None:
    """Return the paths of all scalar values in a JSON string, or None if it cannot be parsed."""

    def walk(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, field in value.items():
                yield from walk(field, f"{path}.{name}" if path else name)
        elif isinstance(value, list):
            for element in value:
                yield from walk(element, f"{path}[]")
        else:
            yield path

    try:
        return set(walk(json.loads(text), ""))
    except (ValueError, RecursionError):
        return None


def _build_nested_type(paths: list[list[str]]) -> DataType:
    """Build a nested schema with a string field at each path. Paths are given as lists of segments."""
    if not any(paths):
        return StringType()
    schema = StructType()
    for segment in dict.fromkeys(path[0] for path in paths):
        child_type = _build_nested_type(
            [path[1:] for path in paths if path[0] == segment]
        )
        schema.add(
            segment.removesuffix("[]"),
            ArrayType(child_type) if segment.endswith("[]") else child_type,
        )
    return schema


def _values_at(record: Column, path: str) -> Column:
    """Return an array of all values at a field path."""
    segment, _, rest = path.partition(".")
    values = (
        F.coalesce(record[segment[:-2]], F.array())
        if segment.endswith("[]")
        else F.array(record[segment])
    )
    return (
        F.flatten(F.transform(values, lambda value: _values_at(value, rest)))
        if rest
        else values
    )
