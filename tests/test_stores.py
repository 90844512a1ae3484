"""Tests that stores reach the same state regardless of input batching, replays or interruptions."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basinscope.jobs.observation_store import ObservationStore
from basinscope.jobs.release_store import OutlookHistory, RevisionHistory
from basinscope.jobs.scorecard_store import ScorecardStore
from basinscope.operators.cleaning import cast_records
from basinscope.plans import intake_sql, revisions, revisions_sql
from basinscope.sources import arrivals
from basinscope.sources.tables import InputTables
from tests.helpers import (
    add_file,
    assert_matches_sql,
    monthly,
    get_physical_plan,
    rows_of,
    table,
    update,
    yearly,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


def split_into_batches(df, column, num_batches=3):
    return [
        df.filter(F.pmod(F.hash(column), num_batches) == batch_id)
        for batch_id in range(num_batches)
    ]


def test_batched_observation_load_is_idempotent_and_recovers_from_interruption(
    spark, tables, tmp_path, stop_before_commit
):
    store = ObservationStore(spark, str(tmp_path))
    first, second, third = split_into_batches(tables.raw_records, "record_id")
    store.load(third)
    stop_before_commit("values")
    with pytest.raises(InterruptedError):
        store.load(first)
    for batch in (first, second, third):
        store.load(batch)
    assert_matches_sql(
        store.values.read(), tables.folder, intake_sql.OBSERVATION_STORE_LOAD
    )
    invalid_df = cast_records(tables.raw_records).filter("reason IS NOT NULL")
    assert rows_of(store.rejected.read(), "record_id", "reason") == rows_of(
        invalid_df, "record_id", "reason"
    )

    plan = get_physical_plan(store.values.read().filter("year = 2020"))
    partition_filters = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert len(partition_filters) == plan.count("ReadSchema") and all(
        "= 2020" in line for line in partition_filters
    )


def test_batched_release_merge_is_idempotent_and_recovers_from_interruption(
    spark, tables, tmp_path, stop_before_commit
):
    history = OutlookHistory(spark, str(tmp_path))
    history.start_from(tables.observations)
    initial_rows = rows_of(history.read())
    stop_before_commit(str(tmp_path))
    with pytest.raises(InterruptedError):
        history.merge(tables.release_values)
    assert rows_of(history.read()) == initial_rows

    for batch in split_into_batches(tables.release_values, "update_id"):
        history.start_from(tables.observations)
        history.merge(batch)
    assert_matches_sql(history.read(), tables.folder, revisions_sql.RELEASE_UPSERT)
    history.merge(tables.release_values)
    assert history.table.rows_of("releases").isEmpty()


def test_initial_snapshot_is_ordered_by_year_without_sorting_monthly_rows(
    spark, tmp_path, monkeypatch
):
    observations = table(
        spark,
        "observations",
        [row for series_id in "BA" for row in monthly(series_id, "2020-01", range(36))],
    )
    plans = []
    original_write = type(observations).write.fget
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(type(observations), "write", write_spy)
    OutlookHistory(spark, str(tmp_path)).start_from(observations)
    (sort_input_columns,) = re.findall(r"\) Sort.*\nInput (.*)", *plans)
    assert "year#" in sort_input_columns and "period#" not in sort_input_columns

    periods_per_file = [
        pq.ParquetFile(path).read()["period"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, periods_per_file)) == 72
    assert all(
        periods == sorted(periods, key=lambda period: period.year)
        for periods in periods_per_file
    )


def test_merge_updates_record_with_mistyped_year(spark, tmp_path):
    history = OutlookHistory(spark, str(tmp_path))
    history.start_from(table(spark, "observations", monthly("A", "0202-06", [1])))
    history.merge(
        table(spark, "release_values", [update(1, "2025-02-08", 5.0, period="0202-06")])
    )
    assert rows_of(history.read(), "value", "origin") == [(5.0, "updated")]


def test_batched_revision_merge_is_idempotent_and_recovers_from_interruption(
    spark, tables, tmp_path, stop_before_commit
):
    history = RevisionHistory(spark, str(tmp_path))
    first, second, third = split_into_batches(tables.release_values, "update_id")
    stop_before_commit("versions")
    with pytest.raises(InterruptedError):
        history.merge(first)
    for batch in (second, third, second):
        history.merge(batch)
    assert_matches_sql(
        history.table.read(), tables.folder, revisions_sql.REVISION_HISTORY
    )


def test_late_arriving_release_splits_validity_interval(spark, tmp_path):
    history = RevisionHistory(spark, str(tmp_path))
    history.merge(
        table(
            spark,
            "release_values",
            [update(1, "2025-01-08", 5.0), update(3, "2025-03-08", 5.0)],
        )
    )
    assert rows_of(history.table.read(), "version_no", "value", "valid_to") == [
        (1, 5.0, None)
    ]
    history.merge(table(spark, "release_values", [update(2, "2025-02-08", None)]))
    assert rows_of(history.table.read(), "version_no", "value", "valid_to") == [
        (1, 5.0, date(2025, 2, 8)),
        (2, None, date(2025, 3, 8)),
        (3, 5.0, None),
    ]


def test_scorecard_refresh_is_idempotent_and_recovers_from_interruption(
    spark, tables, tmp_path, stop_before_commit
):
    store = ScorecardStore(spark, str(tmp_path))
    for cutoff in (datetime(2025, 6, 1), datetime(2026, 1, 1), datetime(2025, 6, 1)):
        store.refresh(tables, cutoff)
    stop_before_commit(str(tmp_path))
    with pytest.raises(InterruptedError):
        store.refresh(tables)
    for _ in range(2):
        store.refresh(tables)
        assert_matches_sql(store.read(), tables.folder, revisions_sql.SCORECARD_REFRESH)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends an observations file, refreshes the scorecard and returns its store."""

    def append_and_refresh(rows):
        add_file(tmp_path, "observations", rows)
        store = ScorecardStore(spark, str(tmp_path / "scorecard"))
        store.refresh(InputTables(spark, str(tmp_path)))
        return store

    return append_and_refresh


@pytest.mark.parametrize("few_files", [0, 10])
def test_late_arriving_rows_with_equal_or_earlier_load_time_are_counted_once(
    arrive, monkeypatch, few_files
):
    monkeypatch.setattr(arrivals, "MAX_NAMED_FILES", few_files)
    monkeypatch.setattr(arrivals, "MAX_BROADCAST_FILES", few_files)
    arrive(yearly("A", 2020, [10]))
    arrive(yearly("A", 2021, [15]))
    store = arrive(yearly("A", 2021, [25, 30], loaded_at=datetime(2024, 12, 1)))
    assert rows_of(store.read(), "year", "vol", "growth") == [
        (2020, 10, None),
        (2021, 20, 100),
        (2022, 30, 50),
    ]


def test_flags_are_unchanged_without_new_loads(spark, tmp_path):
    add_file(tmp_path, "observations", yearly("A", 2020, [8, 8, 10]))
    assert (
        rows_of(revisions.scorecard_refresh(spark, str(tmp_path)), "flag_change")
        == [("same",)] * 3
    )


def test_rewritten_history_triggers_full_refresh(arrive, tmp_path):
    arrive(yearly("A", 2020, [10]) + yearly("B", 2020, [1]))
    next(tmp_path.glob("observations.parquet/*")).unlink()
    assert rows_of(arrive(yearly("A", 2020, [20])).read(), "series_id", "vol") == [
        ("A", 20)
    ]


def test_incremental_refresh_processes_only_new_files_and_affected_series(
    arrive, tmp_path
):
    arrive(yearly("A", 2020, [8, 8, 10]) + yearly("B", 2020, [1, 2]))
    # Corrupt the processed file to verify that the refresh does not read it again.
    processed_file = next(tmp_path.glob("observations.parquet/*"))
    processed_file.write_bytes(bytes(processed_file.stat().st_size))
    store = arrive(yearly("A", 2023, [40], loaded_at=datetime(2026, 2, 1)))
    assert rows_of(
        store.table.rows_of(store.table.last_label()).select("series_id").distinct()
    ) == [("A",)]
    assert rows_of(
        store.read().filter("flag_change <> 'same'"),
        "series_id",
        "year",
        "flag",
        "flag_change",
    ) == [
        ("A", 2022, False, "cleared"),
        ("A", 2023, True, "new"),
    ]
