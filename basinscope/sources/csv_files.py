"""Read and write the published CSV format: header row, doubled quotes, True/False booleans and nulls as empty fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from basinscope.functions.formatting import format_boolean, format_exact

ORDINAL_COLUMN = "ordinal"
# Fields may contain newlines, so files are not splittable and their size must be limited.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_csv_column(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, BooleanType):
        column = format_boolean(column)
    elif isinstance(field.dataType, DoubleType):
        column = format_exact(column)
    return column.alias(field.name)


def write_csv(df: DataFrame, path: str, indexed: bool = False) -> None:
    """Write `df` to a new directory of CSV files, preserving row order.

    If `indexed` is set, `ordinal` is written as the first column, with an empty header.
    """
    index_columns = [F.col(ORDINAL_COLUMN).alias("")] if indexed else []
    data_columns = [
        _format_csv_column(field)
        for field in df.schema
        if not (indexed and field.name == ORDINAL_COLUMN)
    ]
    df.select(*index_columns, *data_columns).write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, indexed: bool = False
) -> DataFrame:
    """Read CSV files written by `write_csv`. `schema` excludes the index column; empty fields are read as null.

    The read fails if a header or field doesn't match the schema.
    """
    data_schema = StructType.fromDDL(schema)
    file_schema = (
        StructType([*StructType().add("", "long"), *data_schema])
        if indexed
        else data_schema
    )
    reader = spark.read.schema(file_schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(path)
    return df.toDF(ORDINAL_COLUMN, *data_schema.names) if indexed else df
