"""Tests for the report and exploration jobs: outputs, quarantined input and reruns."""

from datetime import datetime
from pathlib import Path
from threading import Barrier

import pytest

from basinscope.errors import DataQualityError
from basinscope.jobs import exploration, reports
from basinscope.jobs.concurrency import run_concurrently
from tests.helpers import (
    NOON,
    add_file,
    make_response_body,
    make_market,
    record,
    response,
    rows_of,
    write_tables,
)

LATER = datetime(2025, 6, 1)
VOLUMES = [
    ("T", 2020, 8),
    ("T", 2021, 10),
    ("T", 2022, 20),
    ("A", 2021, 1),
    ("A", 2022, 4),
    ("B", 2022, 6),
]
PRODUCTION = [
    record(series_id, f"{year}-01", str(value)) for series_id, year, value in VOLUMES
]
PRICES = [
    record("P", f"{year}-01", price)
    for year, price in [(2020, 50), (2021, 48), (2022, 38)]
]


def read_csv_text(base_dir, name):
    return "".join(
        path.read_text() for path in sorted(Path(base_dir, name).glob("*.csv"))
    )


@pytest.fixture
def input_dir(tmp_path):
    responses = [
        response(1, make_response_body(PRODUCTION)),
        response(2, make_response_body(PRICES), request_kind="price"),
    ]
    return write_tables(
        tmp_path / "input", {"markets": [make_market()], "api_responses": responses}
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


def test_publishes_scorecard_correlation_and_trend_reports(
    spark, input_dir, output_dir
):
    run_dir = reports.publish_reports(spark, input_dir, output_dir, strict=True)
    assert read_csv_text(run_dir, reports.SCORECARD).splitlines() == [
        ",market_id,year,a_vol,b_vol,total_vol,a_pct,b_pct,combined_pct,a_growth,b_growth,total_growth,"
        "a_flag,b_flag,total_flag,a_z,b_z,total_z",
        "0,1,2020,,,8.0,,,,,,,False,False,False,,,",
        "1,1,2021,1.0,,10.0,10.0,,,,,25.0,False,False,False,,,-0.71",
        "2,1,2022,4.0,6.0,20.0,20.0,30.0,50.0,300.0,,100.0,False,False,True,,,0.71",
    ]
    assert read_csv_text(run_dir, reports.CORRELATION).splitlines() == [
        ",market_id,lag_label,a_corr,b_corr,total_corr",
        "0,1,Crude_Price,-1.0,,-1.0",
        "1,1,Crude_Price_Lag1,-1.0,,-1.0",
        "2,1,Crude_Price_Lag3,,,",
        "3,1,Crude_Price_Lag6,,,",
        "4,1,Crude_Price_Lag12,,,",
    ]
    assert read_csv_text(run_dir, reports.TREND).splitlines() == [
        ",market_id,period,year,a_vol,b_vol,total_vol",
        "0,1,2020-01-01,2020,,,8.0",
        "1,1,2021-01-01,2021,1.0,,10.0",
        "2,1,2022-01-01,2022,4.0,6.0,20.0",
    ]


def test_publishes_reports_with_custom_metrics_and_lags(spark, input_dir, output_dir):
    run_dir = reports.publish_reports(
        spark, input_dir, output_dir, metrics=["mean_threshold"], lags=[24, 1]
    )
    scorecard_df = reports.read_report(
        spark, output_dir, reports.SCORECARD, ["mean_threshold"]
    )
    assert rows_of(scorecard_df)[-1] == (1, 2, 2022, 4.0, 6.0, 20.0, False, False, True)
    labels = [
        line.split(",")[2]
        for line in read_csv_text(run_dir, reports.CORRELATION).splitlines()[1:]
    ]
    assert labels == ["Crude_Price", "Crude_Price_Lag24", "Crude_Price_Lag1"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        reports.read_report(spark, output_dir, reports.SCORECARD, ["zscore"]).collect()


@pytest.mark.parametrize(
    "argument", [{"reports": ["trends"]}, {"metrics": ["share"]}, {"lags": [0]}]
)
def test_invalid_arguments_raise_before_writing_output(
    spark, input_dir, output_dir, argument
):
    with pytest.raises(ValueError):
        reports.publish_reports(spark, input_dir, output_dir, **argument)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize(
    ("late", "outcome", "reason", "years"),
    [
        (
            response(3, make_response_body(PRODUCTION[:1]), status=503),
            "refused",
            "http_error",
            3,
        ),
        (
            response(
                3, make_response_body([*PRODUCTION[:1], record("T", "2021Q1", "5")])
            ),
            "rejected",
            "bad_period",
            1,
        ),
    ],
)
def test_invalid_input_is_quarantined_or_raises_in_strict_mode(
    spark, input_dir, output_dir, late, outcome, reason, years
):
    add_file(Path(input_dir), "api_responses", [late])
    with pytest.raises(DataQualityError, match=reason):
        reports.publish_reports(spark, input_dir, output_dir, strict=True)
    with pytest.raises(FileNotFoundError):
        reports.read_report(spark, output_dir, reports.SCORECARD)

    run_dir = reports.publish_reports(
        spark, input_dir, output_dir, reports=[reports.SCORECARD]
    )
    quarantined_df = spark.read.parquet(f"{run_dir}/{reports.INTAKE}").filter(
        "outcome <> 'accepted'"
    )
    assert rows_of(quarantined_df, "response_id", "outcome", "reason") == [
        (3, outcome, reason)
    ]
    assert reports.read_report(spark, output_dir, reports.SCORECARD).count() == years


def test_truncated_response_is_used_and_reported_or_raises_in_strict_mode(
    spark, input_dir, output_dir
):
    add_file(
        Path(input_dir),
        "api_responses",
        [response(3, make_response_body(PRICES * 1667), request_kind="price")],
    )
    with pytest.raises(DataQualityError, match="cut off"):
        reports.publish_reports(
            spark, input_dir, output_dir, strict=True, reports=[reports.TREND]
        )
    run_dir = reports.publish_reports(
        spark, input_dir, output_dir, reports=[reports.CORRELATION]
    )
    assert read_csv_text(run_dir, reports.CAPPED).splitlines() == [
        "market_id,curve,series_id,response_id",
        "1,price,P,3",
    ]
    assert "0,1,Crude_Price,-1.0,,-1.0" in read_csv_text(run_dir, reports.CORRELATION)


def test_strict_mode_ignores_failures_before_fetched_since(
    spark, input_dir, output_dir
):
    add_file(
        Path(input_dir),
        "api_responses",
        [response(3, None, status=503, fetched_at=NOON - NOON.resolution)],
    )
    reports.publish_reports(
        spark,
        input_dir,
        output_dir,
        strict=True,
        reports=[reports.TREND],
        fetched_since=NOON,
    )
    assert reports.read_report(spark, output_dir, reports.TREND).count() == 3


def test_rerun_replaces_reports_atomically_after_interruption(
    spark, input_dir, output_dir, stop_before_commit
):
    def get_row_counts():
        return [
            reports.read_report(spark, output_dir, name).count()
            for name in reports.REPORTS
        ]

    reports.publish_reports(spark, input_dir, output_dir)
    add_file(
        Path(input_dir),
        "api_responses",
        [response(0, make_response_body([]), fetched_at=LATER)],
    )
    stop_before_commit(output_dir)
    with pytest.raises(InterruptedError):
        reports.publish_reports(spark, input_dir, output_dir)
    assert get_row_counts() == [3, 5, 3]
    reports.publish_reports(spark, input_dir, output_dir)
    assert get_row_counts() == [0, 0, 0]


def test_run_studies_writes_all_studies_and_rejected_records(
    spark, awkward_dir, output_dir
):
    exploration.run_studies(spark, awkward_dir, output_dir)

    def read_output(name):
        return exploration.read_study(spark, output_dir, name)

    outliers_df = read_output(exploration.OUTLIERS)
    any_flag = "a_flag OR b_flag OR total_flag"
    max_abs_z = "greatest(abs(a_z), abs(b_z), abs(total_z))"
    predicates = {
        "threshold_years": any_flag,
        "loose_years": f"{any_flag} OR {max_abs_z} > 1.5",
        "strict_years": f"{max_abs_z} > 2",
    }
    for name, predicate in predicates.items():
        assert (
            rows_of(read_output(name))
            == rows_of(outliers_df.filter(predicate), *read_output(name).columns)
            != []
        )
    assert rows_of(read_output(exploration.SHARES), "market_id", "year") == rows_of(
        outliers_df, "market_id", "year"
    )
    assert not read_output(exploration.PRICES).isEmpty()
    assert rows_of(read_output(exploration.REJECTED).select("reason").distinct()) == [
        ("bad_period",),
        ("bad_value",),
        ("missing_period",),
        ("missing_series",),
        ("missing_value",),
    ]
    with pytest.raises(DataQualityError, match="malformed"):
        exploration.run_studies(spark, awkward_dir, output_dir, strict=True)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    barrier, results = Barrier(2, timeout=60), []

    def fail():
        spark.sparkContext.setLocalProperty("team", "other")
        barrier.wait()
        raise InterruptedError

    def succeed():
        barrier.wait()
        results.append(
            (spark.range(3).count(), spark.sparkContext.getLocalProperty("team"))
        )

    spark.sparkContext.setLocalProperty("team", "reports")
    with pytest.raises(InterruptedError):
        run_concurrently(spark, [fail, succeed])
    assert results == [(3, "reports")]
