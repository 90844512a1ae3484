"""Synthetic text generators, DataFrame builders and assertions for the corpus tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import get_physical_plan

SYLLABLES = {
    "en": ["th", "ing", "er", "an", "wh", "ly", "ou", "ed"],
    "nl": ["th", "ing", "er", "an", "wh", "ly", "ij", "oe"],
    "es": ["ción", "os", "ar", "ña", "que", "do", "ll", "mi"],
    "pt": ["ção", "os", "ar", "nh", "que", "do", "ll", "mi"],
    "el": ["κα", "ος", "την", "πο", "λη"],
}


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate `n_words` synthetic words from a language's syllables."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Return `text` with `n_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame through Arrow so that scanning it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that conflict with operator column names, plus one that needs quoting. Each holds its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in ("row", "document", "size", "a.b", *names)}
    )


def assert_conflicting_columns_preserved(result: DataFrame, *names: str) -> None:
    """Assert that the columns from `add_conflicting_columns` are preserved and all column names are unique."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    first_row = result.first().asDict()
    assert all(
        first_row[name] == name for name in ("row", "document", "size", "a.b", *names)
    )


def assert_native_plan(result: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
        get_physical_plan(result),
    )
