"""Early warnings that a series is likely to have an unusually large swing (absolute growth) in the coming year.

A *case* is a series-year with a swing and enough prior swings. Its label compares the swing with the
mean of the prior swings only, and all its features come from prior years.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinscope.functions.numeric import array_mean, percent_change
from basinscope.functions.statistics import exceeds_threshold
from basinscope.operators.series import (
    series_window,
    compute_monthly_means,
    with_growth,
)
from basinscope.sources.scratch import materialize

MIN_EARLIER_SWINGS = 3


def build_warning_cases(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the cases for all catalogued series, with the label `flagged` and the feature array `inputs`."""
    reported = F.array_compact("months")
    series_years = (
        compute_monthly_means(observations)
        .join(catalog.select("series_id"), "series_id")
        .select(
            "series_id",
            "year",
            array_mean("months").alias("vol"),
            F.size(reported).alias("reported"),
            F.slice(F.reverse(reported), 1, 3).alias("last_quarter"),
        )
    )
    year_window = series_window().orderBy("year")
    prior_years_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    swing, typical = F.abs("growth"), F.col("typical")
    raw_features = with_growth(series_years).withColumns(
        {
            "typical": F.avg(swing).over(prior_years_window),
            "earlier_swings": F.count(swing).over(prior_years_window),
            "last_swing": F.lag(swing).over(year_window),
            "recent_swing": F.avg(swing).over(year_window.rowsBetween(-3, -1)),
            # A year that ends far from its own mean shifts the next year's mean even if the series then stays flat.
            "carry_over": F.lag(
                F.abs(percent_change(array_mean("last_quarter"), "vol"))
            ).over(year_window),
            "years_skipped": F.col("year") - F.lag("year").over(year_window) - 1,
            "months_missed": 12 - F.lag("reported").over(year_window),
        }
    )

    def log_ratio_to_typical(name: str) -> Column:
        return F.coalesce(F.log1p(name) - F.log1p(typical), F.lit(0.0))

    log_ratios = [
        log_ratio_to_typical(name)
        for name in ("last_swing", "recent_swing", "carry_over")
    ]
    features = F.array(
        *log_ratios,
        *(F.greatest(feature, F.lit(0.0)) for feature in log_ratios),
        *(
            F.log1p(name)
            for name in ("typical", "earlier_swings", "years_skipped", "months_missed")
        ),
    )
    cases = raw_features.filter(
        swing.isNotNull() & (F.col("earlier_swings") >= MIN_EARLIER_SWINGS)
    )
    return cases.select(
        "series_id",
        "year",
        exceeds_threshold(swing, typical).alias("flagged"),
        features.alias("inputs"),
    )


def predict_swing_warnings(
    observations: DataFrame, catalog: DataFrame, first_year: int
) -> DataFrame:
    """Train a logistic regression on the cases before `first_year`, and score the remaining ones."""
    cases = materialize(build_warning_cases(observations, catalog), "cases").withColumn(
        "features", array_to_vector("inputs")
    )
    training = cases.filter(F.col("year") < first_year).withColumn(
        "label", F.col("flagged").cast("double")
    )
    scoring_cases = cases.filter(F.col("year") >= first_year)
    if training.isEmpty():
        return scoring_cases.select(
            "series_id", "year", "flagged", F.lit(0.5).alias("probability")
        )

    predictions = (
        LogisticRegression(regParam=1e-3, tol=1e-4)
        .fit(training)
        .transform(scoring_cases)
    )
    return predictions.select(
        "series_id",
        "year",
        "flagged",
        vector_to_array("probability")[1].alias("probability"),
    )
