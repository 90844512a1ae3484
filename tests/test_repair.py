"""Tests for the history repair job, using a few months of synthetic dirty data."""

import pytest

from basinscope.jobs import repair
from tests.helpers import NAN, assert_rows, listed, month, monthly, rows_of, table

DIRTY_OBSERVATIONS = [
    *monthly("A", "2020-11", [2, None, None, 8], unit=" Million BBL/day"),
    *monthly(" a ", "2021-02", [2]),
    *monthly("A", "2021-03", [3000], unit="thousand bbl/day"),
    *monthly("A", "2020-12", [-1, NAN]),
    *monthly("A", "2021-04", [9], unit="tonnes"),
    *monthly("b", "2020-01", [0], unit=""),
    *monthly("P", "2020-01", [60], unit="dollars"),
]


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_normalizes_series_ids_and_units_and_interpolates_gaps(
    spark, tmp_path, monkeypatch, stop_before_commit, most_broadcast
):
    monkeypatch.setattr(repair, "MAX_BROADCAST_KEYS", most_broadcast)
    catalog_df = table(spark, "series_catalog", map(listed, "ABb"))
    output_dir = str(tmp_path)
    repair.publish_repaired_history(
        table(spark, "observations", DIRTY_OBSERVATIONS), catalog_df, output_dir
    )
    stop_before_commit(output_dir)
    with pytest.raises(InterruptedError):
        repair.publish_repaired_history(
            table(spark, "observations", []), catalog_df, output_dir
        )

    assert_rows(
        repair.read_repaired(spark, output_dir, repair.HISTORY),
        [
            ("A", month("2020-11"), 2, "reported"),
            ("A", month("2020-12"), 3, "filled"),
            ("A", month("2021-01"), 4, "filled"),
            ("A", month("2021-02"), 5, "mended"),
            ("A", month("2021-03"), 3, "mended"),
            ("b", month("2020-01"), 0, "reported"),
        ],
    )
    assert rows_of(
        repair.read_repaired(spark, output_dir, repair.UNUSED),
        "series_id",
        "period",
        "reason",
    ) == [
        ("A", month("2020-12"), "negative_value"),
        ("A", month("2021-01"), "missing_value"),
        ("A", month("2021-04"), "other_unit"),
        ("P", month("2020-01"), "unlisted_series"),
    ]
