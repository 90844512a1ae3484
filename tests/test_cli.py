"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from basinscope.cli import main
from basinscope.plans.registry import discover_queries
from tests.helpers import rows_of


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }


def test_docs_match_query_registry():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", text, re.MULTILINE))
    assert documented == {
        name: query.__doc__ for name, query in discover_queries().items()
    }


@pytest.mark.parametrize(
    "command",
    [
        "run",
        "screen",
        "report",
        "export --monthly",
        "load",
        "merge-releases",
        "refresh",
        "repair",
        "stream shares",
        "query latest_n",
    ],
)
def test_command_writes_output(spark, sample_tables, tmp_path, command):
    output = tmp_path / "output"
    assert (
        main(
            [
                *command.split(),
                "--input",
                str(sample_tables / "sf0.001"),
                "--output",
                str(output),
            ],
            spark,
        )
        == 0
    )
    assert list(output.rglob("part-*"))


def test_strict_mode_reports_malformed_records_and_exits_with_status_1(
    spark, awkward_dir, tmp_path, capsys
):
    assert (
        main(
            ["explore", "--strict", "--input", awkward_dir, "--output", str(tmp_path)],
            spark,
        )
        == 1
    )
    assert "malformed records" in capsys.readouterr().err


def test_read_series_uses_response_log_without_url(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "records")
    assert (
        main(
            [
                "read-series",
                "FLAT",
                "MINUS",
                "--input",
                awkward_dir,
                "--output",
                output,
            ],
            spark,
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output).select("series_id").distinct()) == [
        ("FLAT",),
        ("MINUS",),
    ]


def test_read_dump_reports_malformed_line_count(spark, tmp_path, capsys):
    # The truncated line is synthetic.
    (tmp_path / "dump.jsonl").write_text('{"period": "2020-01"}\n{"period": "20\n')
    assert (
        main(
            [
                "read-dump",
                "--input",
                str(tmp_path / "dump.jsonl"),
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out == "1 lines unreadable\n"


def test_report_logs_quarantine_counts(spark, awkward_dir, tmp_path, caplog):
    assert (
        main(
            [
                "report",
                "--input",
                awkward_dir,
                "--output",
                str(tmp_path),
                "--metrics",
                "zscore",
            ],
            spark,
        )
        == 0
    )
    assert "Set aside as no_answer: 1" in caplog.messages
