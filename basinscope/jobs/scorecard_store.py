"""A persistent per-series scorecard, refreshed incrementally from newly loaded observations."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.functions.numeric import array_mean
from basinscope.operators.series import (
    MONTH_TOTALS,
    compute_monthly_totals,
    with_growth,
)
from basinscope.operators.swings import add_swing_scores
from basinscope.sources.arrivals import LEDGER, read_incremental_batch
from basinscope.sources.scratch import materialize
from basinscope.sources.stored_table import KeyedParquetTable, create_bucketed_table
from basinscope.sources.tables import InputTables

# State stored per series and year for incremental refreshes.
_STATE_SCHEMA = (
    "flag boolean, high array<double>, low array<double>, counts array<bigint>"
)


@dataclass(frozen=True)
class ScorecardStore:
    """Yearly volume, growth and threshold flag for every series.

    Each refresh writes a ledger of processed files and uses the ledger's name as its commit label.
    This ensures every observation is processed exactly once, regardless of load time, retries
    or interrupted runs.
    """

    spark: SparkSession
    path: str

    @cached_property
    def table(self) -> KeyedParquetTable:
        """The table of yearly scores. All rows for a series are replaced together."""
        score_schema = "series_id string, year int, vol double, growth double, flag_change string, refresh string"
        return create_bucketed_table(
            self.spark, self.path, f"{score_schema}, {_STATE_SCHEMA}", ["series_id"]
        )

    def refresh(
        self, tables: InputTables, loaded_before: datetime | None = None
    ) -> None:
        """Process observations added since the last refresh, with an optional `loaded_before` cutoff.

        A new month changes a series' mean swing, which can change the flags of earlier years. Each
        series with new rows is therefore rescored in full, while other series are untouched. The first
        refresh is the baseline and reports no flag changes.
        """
        last_label = self.table.last_label()
        label = uuid4().hex
        ledger = (
            self.spark.read.schema(LEDGER).parquet(f"{self.path}/ledgers/{last_label}")
            if last_label
            else None
        )
        if not (
            batch := read_incremental_batch(
                tables, "observations", ledger, loaded_before
            )
        ):
            return
        batch.ledger.write.parquet(f"{self.path}/ledgers/{label}")
        new_totals = compute_monthly_totals(batch.rows)
        if batch.afresh:
            baseline = _merge_and_rescore(
                new_totals.withColumn(
                    "before", F.lit(None).cast(f"struct<{_STATE_SCHEMA}>")
                )
            )
            self.table.replace(
                baseline.withColumns(
                    {"flag_change": F.lit("same"), "refresh": F.lit(label)}
                ),
                label,
            )
            return
        new_totals = materialize(new_totals, "arrived")
        existing_df = self.table.look_up(new_totals.select("series_id"))
        previous_state = existing_df.select(
            "series_id", "year", F.struct("flag", *MONTH_TOTALS).alias("before")
        )
        yearly_df = new_totals.join(previous_state, ["series_id", "year"], "full")
        self.table.merge(
            _merge_and_rescore(yearly_df).withColumn("refresh", F.lit(label)), label
        )

    def read(self) -> DataFrame:
        """Return the scorecard with each flag's change in the last refresh: new, raised, cleared or same."""
        flag_change = F.when(
            F.col("refresh") == self.table.last_label(), F.col("flag_change")
        ).otherwise("same")
        return self.table.read().select(
            "series_id",
            "year",
            "vol",
            "growth",
            "flag",
            flag_change.alias("flag_change"),
        )


def _merge_and_rescore(yearly_df: DataFrame) -> DataFrame:
    """Add the stored totals in `before` to the new totals and recompute the yearly scores."""

    def merge_totals(name: str) -> Column:
        previous_totals = F.col("before")[name]
        return F.coalesce(
            F.zip_with(name, previous_totals, lambda new, old: new + old),
            name,
            previous_totals,
        )

    def monthly_mean(count: Column, month_index: Column) -> Column:
        return F.try_divide(F.col("high")[month_index], count) + F.try_divide(
            F.col("low")[month_index], count
        )

    volumes = (
        yearly_df.withColumns({name: merge_totals(name) for name in MONTH_TOTALS})
        .withColumn("months", F.transform("counts", monthly_mean))
        .select(
            "series_id",
            "year",
            *MONTH_TOTALS,
            array_mean("months").alias("vol"),
            F.expr("before.flag AS was"),
        )
    )
    previous_flag, flag = F.col("was"), F.col("flag")
    flag_change = (
        F.when(previous_flag.isNull(), "new")
        .when(previous_flag == flag, "same")
        .when(flag, "raised")
        .otherwise("cleared")
    )
    return add_swing_scores(with_growth(volumes)).withColumn("flag_change", flag_change)
