"""Production history cleaning: series ID normalization, unit conversion and interpolation of missing months."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.functions.numeric import finite_or_null
from basinscope.functions.units import normalize_unit
from basinscope.operators.series import (
    series_window,
    compute_monthly_totals,
    month_presence_mask,
    pooled_means,
    explode_months,
)

# Supported input units and their conversion factors to million barrels per day.
UNIT_FACTORS = {"million bbl/day": 1.0, "thousand bbl/day": 0.001}
# The series ID and unit as reported, with a null unit replaced by an empty string.
SERIES_UNIT_KEY = ["series_id", "spelled_unit"]


def add_unit_join_key(observations: DataFrame) -> DataFrame:
    """Add `spelled_unit`, a non-null version of `unit` for use as a join key."""
    return observations.withColumn("spelled_unit", F.coalesce("unit", F.lit("")))


def invalid_value_reason() -> Column:
    """Return the reason an observation's value is invalid, or null if it is valid."""
    value = finite_or_null(F.col("value"))
    return F.when(value.isNull(), "missing_value").when(value < 0, "negative_value")


def resolve_monthly_totals(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return monthly totals of valid values by `SERIES_UNIT_KEY` and year, with catalogue `entry` and unit `factor`.

    A series ID without an exact match is looked up again after trimming and uppercasing. A missing unit is
    assumed to be the target unit. `entry` and `factor` are null where they cannot be resolved.
    """
    catalog_ids = catalog.select("series_id")
    normalized_id = F.translate(F.trim("series_id"), ascii_lowercase, ascii_uppercase)
    unit = normalize_unit("spelled_unit")
    factors = [
        F.when(unit.eqNullSafe(name), factor)
        for name, factor in {None: 1.0, **UNIT_FACTORS}.items()
    ]
    return (
        compute_monthly_totals(
            add_unit_join_key(observations).filter(invalid_value_reason().isNull()),
            SERIES_UNIT_KEY,
        )
        .join(catalog_ids.toDF("exact"), F.col("exact") == F.col("series_id"), "left")
        .join(catalog_ids.toDF("tidied"), F.col("tidied") == normalized_id, "left")
        .withColumns(
            {"entry": F.coalesce("exact", "tidied"), "factor": F.coalesce(*factors)}
        )
        .drop("exact", "tidied")
    )


def fill_monthly_gaps(totals: DataFrame) -> DataFrame:
    """Expand `resolve_monthly_totals` output to a `value` and `origin` for every month in each series' date range.

    `origin` is "filled" if linearly interpolated, "mended" if an ID or unit was corrected, and otherwise "reported".
    """
    yearly_df = (
        totals.filter("entry IS NOT NULL AND factor IS NOT NULL")
        .repartition("entry")
        .groupBy("entry", "year")
        .agg(
            pooled_means("factor").alias("value"),
            month_presence_mask("entry <> series_id OR factor <> 1").alias("mended"),
        )
        .withColumnRenamed("entry", "series_id")
    )
    window = series_window().orderBy("period")
    step = F.col("step")
    gap_months = F.coalesce(
        F.months_between(F.lead("period").over(window), "period").cast("int"), F.lit(1)
    )
    delta = F.when(
        step > 0, (F.col("next") - F.col("value")) * (step / F.col("gap"))
    ).otherwise(0.0)
    return (
        explode_months(yearly_df, "value", "mended")
        .filter("value IS NOT NULL")
        .withColumns({"gap": gap_months, "next": F.lead("value").over(window)})
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .select(
            "series_id",
            F.add_months("period", step).alias("period"),
            (F.col("value") + delta).alias("value"),
            F.when(step > 0, "filled")
            .when(F.col("mended"), "mended")
            .otherwise("reported")
            .alias("origin"),
        )
    )
