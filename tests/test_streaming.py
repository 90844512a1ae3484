"""Tests that streaming results match batch results despite out-of-order input, interruptions and restarts."""

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from basinscope.cli import STREAMS
from basinscope.plans import streams_sql
from basinscope.sources.tables import InputTables
from basinscope.streaming import observations, releases, responses
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    add_file,
    assert_matches_sql,
    listed,
    make_market,
    rows_of,
    update,
    write_tables,
    yearly,
)


def split_into_interleaved_thirds(rows):
    rows = random.Random(10).sample(rows, len(rows))
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize(
    ("name", "result_table", "sql"),
    [
        pytest.param(name, result_table, sql, id=name)
        for name, result_table, sql in [
            ("fetch-health", "health", streams_sql.STREAM_FETCH_HEALTH),
            ("shares", "shares", streams_sql.STREAM_YEARLY_SHARES),
            ("outliers", "outliers", streams_sql.STREAM_OUTLIER_YEARS),
            ("latest", "latest", streams_sql.STREAM_LATEST_VALUES),
            ("alerts", "alerts", streams_sql.STREAM_REVISION_ALERTS),
            ("price-match", "matches", streams_sql.STREAM_PRICE_MATCH),
        ]
    ],
)
def test_stream_recovers_from_interruptions_before_and_after_sink_commit(
    spark, tmp_path, stop_before_commit, name, result_table, sql
):
    start_stream, source_table, *static_tables = STREAMS[name]
    input_data = generate_edge_case_tables()
    first, second, third = split_into_interleaved_thirds(input_data[source_table])
    tables = InputTables(
        spark, write_tables(tmp_path, input_data | {source_table: first})
    )
    job_dir = tmp_path / "job"

    def run_stream():
        return start_stream(
            tables.stream(source_table, files_per_batch=1),
            *map(tables.read, static_tables),
            str(job_dir),
        ).when_done()

    run_stream()
    delete_checkpoint_commit(job_dir, 0)
    add_file(tmp_path, source_table, second)
    add_file(tmp_path, source_table, third)
    stop_before_commit(f"job/{result_table}/")
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        run_stream()
    assert_matches_sql(run_stream(), tmp_path, sql)


def delete_checkpoint_commit(job_dir, batch_id):
    """Delete a batch's commit marker so Spark replays it, simulating a failure just after the sink commit."""
    for marker in (job_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        marker.unlink()


def test_responses_are_ingested_exactly_once_and_invalid_input_is_quarantined(
    spark, tmp_path
):
    first, second, third = split_into_interleaved_thirds(
        generate_edge_case_tables()["api_responses"]
    )
    tables = InputTables(spark, write_tables(tmp_path, {"api_responses": first}))
    job_dir = tmp_path / "job"
    responses.ingest_responses(tables.stream("api_responses"), str(job_dir)).when_done()
    delete_checkpoint_commit(job_dir, 0)
    add_file(tmp_path, "api_responses", second + third)
    ingested_df = responses.ingest_responses(
        tables.stream("api_responses"), str(job_dir)
    ).when_done()
    assert_matches_sql(ingested_df, tmp_path, streams_sql.STREAM_RESPONSE_INGEST)
    reasons = rows_of(
        spark.read.parquet(str(job_dir / "intake"))
        .select("outcome", "reason")
        .distinct()
    )
    assert {
        ("refused", "http_error"),
        ("refused", "bad_json"),
        ("rejected", "bad_value"),
    } <= set(reasons)


def test_outlier_is_retracted_when_new_data_shifts_baseline(spark, tmp_path):
    def append_and_process(rows):
        add_file(tmp_path, "observations", rows)
        stream = InputTables(spark, str(tmp_path)).stream("observations")
        return rows_of(
            observations.track_outlier_years(stream, str(tmp_path / "job")).when_done(),
            "series_id",
            "year",
        )

    spike_values = [10] * 6 + [20]
    assert append_and_process(
        yearly("A", 2010, spike_values) + yearly("B", 2010, spike_values)
    ) == [("A", 2016), ("B", 2016)]
    assert append_and_process(yearly("A", 2009, [5])) == [("B", 2016)]


def test_resume_fails_when_table_has_no_checkpoint(spark, tmp_path):
    stream = InputTables(spark, write_tables(tmp_path, {})).stream("release_values")
    releases.track_latest_values(stream, str(tmp_path / "job")).when_done()
    shutil.copytree(tmp_path / "job" / "latest", tmp_path / "copy" / "latest")
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        releases.track_latest_values(stream, str(tmp_path / "copy"))


def test_late_prices_and_corrections_update_stored_match(spark, tmp_path):
    tables = InputTables(
        spark,
        write_tables(
            tmp_path, {"markets": [make_market()], "series_catalog": [listed("A")]}
        ),
    )
    stream = tables.stream("release_values")
    job_dir = str(tmp_path / "job")
    streaming_job = releases.match_prices(
        stream, tables.series_catalog, tables.markets, job_dir, every="0 seconds"
    )

    def append_and_process(*rows):
        add_file(tmp_path, "release_values", rows)
        streaming_job.query.processAllAvailable()
        return rows_of(streaming_job.read(), "vol", "price")

    try:
        assert append_and_process(
            update(1, "2025-01-08", 2.0), update(2, "2025-02-08", 70.0, "P")
        ) == [(2.0, None)]
        assert append_and_process(update(4, "2025-01-08", 60.0, "P")) == [(2.0, 60.0)]
        assert append_and_process(update(3, "2025-01-08", 55.0, "P")) == [(2.0, 60.0)]
        assert append_and_process(update(5, "2025-01-08", None)) == []
    finally:
        streaming_job.query.stop()


def test_unchanged_price_does_not_rewrite_match(spark, tmp_path):
    tables = InputTables(
        spark,
        write_tables(
            tmp_path, {"markets": [make_market()], "series_catalog": [listed("A")]}
        ),
    )

    def append_and_process(*rows):
        add_file(tmp_path, "release_values", rows)
        stream = tables.stream("release_values")
        return releases.match_prices(
            stream, tables.series_catalog, tables.markets, str(tmp_path / "job")
        ).when_done()

    append_and_process(update(1, "2025-01-08", 2.0), update(2, "2025-01-08", 60.0, "P"))
    append_and_process(update(4, "2025-01-08", 60.0, "P"))
    assert rows_of(
        append_and_process(update(3, "2025-01-08", 55.0, "P")), "vol", "price"
    ) == [(2.0, 60.0)]
    assert spark.read.parquet(str(tmp_path / "job" / "matches")).count() == 1
