"""Regressions pooled over all markets that compare how well a series' age and its price explain its growth.

Cases are reduced to a Gram matrix (sums of products) per kind and age, so the input to each kind's regressions
is bounded by the number of years. Tasks compute the sums directly from the histories, without a row per month.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.functions.in_task import History, map_slices, to_histories
from basinscope.operators.price_lags import DEFAULT_LAGS, validate_lags

# A combination of predictors is treated as constant if it varies by less than this fraction of their sum of squares.
_COLLINEARITY_TOLERANCE = 1e-11
_SUMS_SCHEMA = (
    "kind string, age int, products array<double>, lowest double, highest double"
)


def price_versus_maturity(
    priced: DataFrame, catalog: DataFrame, lags: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Return, per kind, the R-squared of year-over-year changes regressed on price, on age and on both.

    `priced` comes from `price_joins.join_market_price`. The price predictors are its own changes, lagged by 0 and
    `lags` calendar months. Age, in years since the first positive value, is modelled as a fixed effect.
    """
    validate_lags(lags)
    delays = np.array([0, *lags])[:, None]
    series = priced.join(catalog.select("series_id", "kind"), "series_id")
    partial_sums = map_slices(
        series.select("kind", "price_id", "history", "price"),
        partial(_sum_cases, delays=delays),
        _SUMS_SCHEMA,
    )
    num_variables = len(delays) + 2
    products = [
        F.sum(F.col("products")[index])
        for index in range(num_variables * (num_variables + 1) // 2)
    ]
    by_age = partial_sums.groupBy("kind", "age").agg(
        F.array(*products).alias("products"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    schema = "kind string, cases bigint, price_r2 double, maturity_r2 double, joint_r2 double"
    return by_age.groupBy("kind").applyInArrow(_compare_fits, schema)


def _year_over_year_changes(history: History) -> History:
    """Return each twelve-month difference divided by the mean of the two values, or NaN unless both are positive."""
    positive = np.where(history.values > 0, history.values, np.nan)
    current, previous = positive[12:], positive[:-12]
    return History(history.start + 12, 2 * (current - previous) / (current + previous))


def _build_case_matrix(
    history: History, price_changes: History, delays: np.ndarray
) -> np.ndarray:
    """Return one column per complete case: age, a constant 1, the lagged price changes and the series' change."""
    series_changes = _year_over_year_changes(history)
    months = series_changes.months()
    first_positive_year = (history.start + np.argmax(history.values > 0)) // 12
    cases = np.vstack(
        [
            months // 12 - first_positive_year,
            np.ones(len(months)),
            price_changes.at(months - delays),
            series_changes.at(months),
        ]
    )
    return cases[:, ~np.isnan(cases).any(axis=0)]


def _sum_cases(
    batches: Iterator[pa.RecordBatch], delays: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield sums of products and the min and max change per kind and age, for each batch of a few hundred series."""
    for batch in batches:
        price_ids = batch["price_id"].to_pylist()
        cases_by_kind = defaultdict(list)
        prices = dict(zip(price_ids, to_histories(batch["price"])))
        price_changes = {
            price_id: _year_over_year_changes(price)
            for price_id, price in prices.items()
        }
        for kind, price_id, history in zip(
            batch["kind"].to_pylist(), price_ids, to_histories(batch["history"])
        ):
            if (
                cases := _build_case_matrix(history, price_changes[price_id], delays)
            ).size:
                cases_by_kind[kind].append(cases)
        for kind, matrices in cases_by_kind.items():
            yield _sums_by_age(kind, np.hstack(matrices))


def _sums_by_age(kind: str | None, cases: np.ndarray) -> pa.RecordBatch:
    cases = cases[:, cases[0].argsort(kind="stable")]
    ages, group_starts = np.unique(cases[0].astype(np.int32), return_index=True)
    upper_triangle = np.triu_indices(len(cases) - 1)
    return pa.record_batch(
        {
            "kind": pa.array([kind] * len(ages), pa.string()),
            "age": ages,
            "products": [
                (group @ group.T)[upper_triangle]
                for group in np.hsplit(cases[1:], group_starts[1:])
            ],
            "lowest": np.minimum.reduceat(cases[-1], group_starts),
            "highest": np.maximum.reduceat(cases[-1], group_starts),
        }
    )


def _compare_fits(ages: pa.Table) -> pa.Table:
    """Compute one kind's price, maturity and joint R-squared from the upper triangle of each age's Gram matrix."""
    num_variables = math.isqrt(2 * len(ages["products"][0]))
    rows, columns = np.triu_indices(num_variables)
    products = np.zeros((len(ages), num_variables, num_variables))
    products[:, rows, columns] = products[:, columns, rows] = ages[
        "products"
    ].to_pylist()
    pooled = products.sum(axis=0)
    overall = _centre_products(pooled)
    within_ages = sum(map(_centre_products, products))

    tolerance = _COLLINEARITY_TOLERANCE * np.trace(pooled[1:-1, 1:-1])
    rss_values = (
        _residual_sum_of_squares(overall, tolerance),
        within_ages[-1, -1],
        _residual_sum_of_squares(within_ages, tolerance),
    )
    has_variance = (
        min(ages["lowest"].to_pylist()) < max(ages["highest"].to_pylist())
        and overall[-1, -1] > 0
    )
    r2_columns = {
        f"{name}_r2": pa.array(
            [np.clip(1 - rss / overall[-1, -1], 0, 1) if has_variance else None],
            pa.float64(),
        )
        for name, rss in zip(("price", "maturity", "joint"), rss_values)
    }
    return pa.table(
        {"kind": ages["kind"][:1], "cases": [round(pooled[0, 0])], **r2_columns}
    )


def _centre_products(products: np.ndarray) -> np.ndarray:
    """Return mean-centred sums of products from a Gram matrix whose first variable is a constant 1."""
    return (
        products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:]) / products[0, 0]
    )


def _residual_sum_of_squares(centred: np.ndarray, tolerance: float) -> float:
    """Return the residual sum of squares from regressing the last variable on the others."""
    eigenvalues, eigenvectors = np.linalg.eigh(centred[:-1, :-1])
    above_tolerance = eigenvalues > tolerance
    return centred[-1, -1] - np.sum(
        (centred[-1, :-1] @ eigenvectors[:, above_tolerance]) ** 2
        / eigenvalues[above_tolerance]
    )
