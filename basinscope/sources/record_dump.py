"""Read and write record dumps in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.functions.columns import with_columns_evaluated_once
from basinscope.functions.parsing import (
    decode_object,
    decoded_object,
    quote_numeric_values,
)
from basinscope.sources.responses import RECORD_KEYS, build_string_fields_ddl


def write_dump(lines: DataFrame, path: str) -> None:
    """Write the `line_text` column to a new directory of text files."""
    lines.select("line_text").write.text(path)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-blank line, with `line_text`, `readable` and the five string fields.

    A line is readable if it is a single complete JSON object. Otherwise, all five fields are null.
    """
    lines = spark.read.schema("line_text string").text(path, lineSep="\n")
    line = F.col("line_text")
    decoded = with_columns_evaluated_once(
        lines.filter(line.rlike(r"\S")),
        decoded=decode_object(
            quote_numeric_values(line), build_string_fields_ddl(RECORD_KEYS.values())
        ),
    )
    return decoded.withColumn("record", decoded_object(F.col("decoded"))).select(
        line,
        F.col("record").isNotNull().alias("readable"),
        *(F.col("record")[key].alias(name) for name, key in RECORD_KEYS.items()),
    )
