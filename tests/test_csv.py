"""Tests for the published CSV format and lossless export round trips."""

import csv
import random
from pathlib import Path

from basinscope.jobs import exports
from basinscope.sources.csv_files import write_csv
from tests.helpers import INF, NAN, monthly, rows_of, table


def read_csv_header_and_rows(directory):
    """Return the shared header and all data rows in file order, parsed independently of Spark."""
    headers, rows = set(), []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *file_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += file_rows
    [header] = headers
    return header, rows


def test_write_csv_matches_published_format(spark, tmp_path):
    df = spark.sql(
        "SELECT * FROM VALUES (1990, 0, NULL, false), (1991, 1, 1.2e7d, true) t(year, ordinal, vol, flag)"
    )
    write_csv(df.coalesce(1), str(tmp_path / "report"), indexed=True)
    [path] = (tmp_path / "report").glob("*.csv")
    assert path.read_text() == ",year,vol,flag\n0,1990,,False\n1,1991,12000000.0,True\n"


def test_special_characters_round_trip(spark, tmp_path):
    # Generate random text from characters that CSV readers and writers often mishandle.
    rng, characters = (
        random.Random(4),
        "a ,\"'\\\n\r\t#\0\N{BOM}\N{LINE SEPARATOR}\x85盆\U0001f6e2",
    )
    texts = [
        ["".join(rng.choices(characters, k=rng.randint(1, 4))) for _ in range(3)]
        for _ in range(4000)
    ]
    rows = [
        row
        for series_id, text, unit in texts
        for row in monthly(series_id, "2020-01", [0.1], description=text, unit=unit)
    ]
    export_dir = exports.export_observations(
        table(spark, "observations", rows), str(tmp_path)
    )

    exported_df = exports.read_exported_observations(spark, str(tmp_path))
    assert rows_of(exported_df, "series_id", "description", "unit") == sorted(
        map(tuple, texts)
    )
    header, csv_rows = read_csv_header_and_rows(export_dir)
    assert header == ("Date", "ID", "Description", "Value", "Unit")
    assert sorted(csv_rows) == sorted(
        ["2020-01-01", series_id, text, "0.1", unit] for series_id, text, unit in texts
    )


def test_rerun_overwrites_export_and_writes_missing_values_as_empty(spark, tmp_path):
    exports.export_observations(
        table(spark, "observations", monthly("OLD", "2020-01", [1])), str(tmp_path)
    )
    observations_df = table(
        spark, "observations", monthly("NEW", "2020-01", [NAN, INF], description="")
    )
    export_dir = exports.export_observations(observations_df, str(tmp_path))
    assert read_csv_header_and_rows(export_dir)[1] == [
        ["2020-01-01", "NEW", "", "", ""],
        ["2020-02-01", "NEW", "", "", ""],
    ]
    exported_df = exports.read_exported_observations(spark, str(tmp_path))
    assert rows_of(exported_df, "series_id", "value") == [("NEW", None)] * 2


def test_monthly_export_is_sorted_by_ordinal_across_files(
    spark, sample_tables, tmp_path
):
    observations_df = spark.read.parquet(
        str(sample_tables / "sf0.1" / "observations.parquet")
    )
    export_dir = exports.export_monthly_table(observations_df, str(tmp_path))
    header, csv_rows = read_csv_header_and_rows(export_dir)
    assert len(list(Path(export_dir).glob("*.csv"))) > 1
    assert header == ("", "series_id", "period", "value", "repeated")
    assert [int(row[0]) for row in csv_rows] == list(range(len(csv_rows)))
    assert csv_rows == sorted(csv_rows, key=lambda row: row[1:3])
