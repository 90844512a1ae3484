"""DuckDB reference SQL for the price and co-movement queries."""

from basinscope.plans.shared_sql import (
    change,
    build_lag_summary_sql,
    pearson,
    rounded,
    build_query,
)

_LAGS = (1, 3, 6, 12)
_SERIES_PRICE_MAPPING = "(SELECT series_id, price_series AS price_id FROM series_catalog JOIN markets USING (market_id))"

LAG_STUDY = build_query(
    f"""
    SELECT *, {", ".join(f"lag(price, {lag}) OVER months AS price_lag{lag}" for lag in _LAGS)}
    FROM price_panel WINDOW months AS (PARTITION BY market_id ORDER BY period) QUALIFY year >= 2020"""
)

LAG_SUMMARY = build_query(build_lag_summary_sql("price_panel"))

_FLOAT_COLUMNS = (
    "a_vol",
    "b_vol",
    "total_vol",
    "price",
    *(f"price_lag{lag}" for lag in _LAGS),
)

LAG_DETAIL_DISPLAY = f"""
    SELECT market_id, period, year,
        {", ".join(f"coalesce(printf('%.2f', {rounded(column, 2)}), '') AS {column}" for column in _FLOAT_COLUMNS)}
    FROM ({LAG_STUDY})"""

LAG_PROFILE = f"""
    SELECT market_id, curve,
        CASE WHEN min(step) > 0 THEN 'strengthening' WHEN max(step) < 0 THEN 'weakening' ELSE 'mixed' END AS shape,
        CASE WHEN min(r) > 0 THEN 'positive' WHEN max(r) < 0 THEN 'negative' ELSE 'mixed' END AS direction
    FROM (
        SELECT *, abs(r) - lag(abs(r)) OVER (PARTITION BY market_id, curve ORDER BY ordinal) AS step
        FROM (
            SELECT market_id, ordinal, unnest(['a', 'b', 'total']) AS curve, unnest([a_corr, b_corr, total_corr]) AS r
            FROM ({LAG_SUMMARY})
        )
    )
    GROUP BY market_id, curve HAVING count(r) = 5"""

LAG_CORR_MATRIX = build_query(
    f"""
    SELECT s.series_id, s.price_lag, s.market_id, count(m.value + lagged) AS pairs, {pearson("m.value", "lagged")} AS r
    FROM (
        SELECT series_id, market_id, unnest([0, 1, 3, 6, 12]) AS price_lag
        FROM series_catalog JOIN markets USING (market_id)
    ) s
    LEFT JOIN kept_prices k ON k.market_id = s.market_id AND k.price_lag = s.price_lag
    LEFT JOIN monthly m ON m.series_id = s.series_id AND m.period = k.period
    GROUP BY ALL""",
    kept_prices="""
        SELECT *, lag(price, price_lag) OVER (PARTITION BY market_id, price_lag ORDER BY period) AS lagged
        FROM (
            SELECT market_id, p.period, p.value AS price, unnest([0, 1, 3, 6, 12]) AS price_lag
            FROM (SELECT DISTINCT market_id, period FROM monthly JOIN series_catalog USING (series_id)) produced
            JOIN markets USING (market_id)
            JOIN monthly p ON p.series_id = price_series AND p.period = produced.period
        )""",
)


def _build_calendar_correlations_sql(
    values_table: str, price_mapping: str, lags_expr: str
) -> str:
    """Build SQL for the pair count and Pearson's r per series, price and lag, requiring at least 24 pairs."""
    return f"""
        SELECT s.series_id, price_id, price_lag::INT AS price_lag, count(*) AS pairs,
            {pearson("s.value", "p.value")} AS r
        FROM {values_table} s JOIN {price_mapping} USING (series_id)
        JOIN (
            SELECT series_id AS price_id, price_lag, (period + to_months(price_lag::INT))::DATE AS period, value
            FROM (
                SELECT *, unnest({lags_expr}) AS price_lag FROM {values_table}
                WHERE series_id IN (SELECT price_id FROM {price_mapping})
            )
        ) p USING (price_id, period)
        GROUP BY ALL HAVING count(*) >= 24"""


BEST_PRICE_LAG = build_query(
    f"""
    SELECT series_id, price_lag AS best_lag, pairs, r AS best_r,
        max(if(price_lag = 0, r, NULL)) OVER (PARTITION BY series_id) AS lag0_r
    FROM ({_build_calendar_correlations_sql("monthly", _SERIES_PRICE_MAPPING, "range(25)")}) WHERE r IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY round(abs(r), 12) DESC, price_lag) = 1"""
)

BENCHMARK_COMPARISON = build_query(
    f"""
    SELECT *,
        row_number() OVER (PARTITION BY series_id ORDER BY round(abs(r), 12) DESC, price_lag, price_id) = 1 AS strongest
    FROM ({_build_calendar_correlations_sql("monthly", "all_prices", "[0, 1, 3, 6, 12]")}) WHERE r IS NOT NULL""",
    all_prices="SELECT series_id, unnest((SELECT list(series_id) FROM price_catalog)) AS price_id FROM series_catalog",
)

CHANGE_CORRELATION = build_query(
    f"SELECT * EXCLUDE (price_id) FROM ({_build_calendar_correlations_sql('annual_changes', _SERIES_PRICE_MAPPING, '[0, 1, 3, 6, 12]')})",
    annual_changes=f"""
        SELECT m.series_id, m.period, {change("m.value", "p.value")} AS value
        FROM monthly m JOIN monthly p ON p.series_id = m.series_id AND p.period = m.period - INTERVAL 1 YEAR
        WHERE p.value <> 0""",
)

ROLLING_PRICE_CORRELATION = build_query(f"""
    SELECT s.series_id, s.period, count(*) OVER span AS pairs,
        if(min(s.value) OVER span < max(s.value) OVER span AND min(p.value) OVER span < max(p.value) OVER span,
            corr(s.value, p.value) OVER span, NULL) AS r
    FROM monthly s JOIN {_SERIES_PRICE_MAPPING} USING (series_id) JOIN monthly p ON p.series_id = price_id AND p.period = s.period
    WINDOW span AS (
        PARTITION BY s.series_id ORDER BY s.period RANGE BETWEEN INTERVAL 35 MONTH PRECEDING AND CURRENT ROW
    )
    QUALIFY pairs >= 24""")

PRICE_SHOCK_RESPONSE = build_query(
    f"""
    SELECT price_id, CASE WHEN change <= -15 THEN 'fall' WHEN change >= 15 THEN 'rise' ELSE 'calm' END AS price_move,
        horizon, count(*) AS cases, 100 * avg((later.value > s.value)::INT) AS higher_pct
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS horizon FROM monthly JOIN {_SERIES_PRICE_MAPPING} USING (series_id)) s
    JOIN quarter_changes USING (price_id, period)
    JOIN monthly later ON later.series_id = s.series_id AND later.period = s.period + to_months(horizon)
    GROUP BY ALL""",
    quarter_changes=f"""
        SELECT m.series_id AS price_id, m.period, {change("m.value", "p.value")} AS change
        FROM monthly m JOIN monthly p ON p.series_id = m.series_id AND p.period = m.period - INTERVAL 3 MONTH
        WHERE p.value > 0""",
)

BASIN_PAIR_CORRELATION = build_query(
    f"""
    SELECT x.series_id AS first_id, y.series_id AS second_id, market_id, count(*) AS months,
        {pearson("x.value", "y.value")} AS r
    FROM basin_changes x JOIN basin_changes y USING (market_id, period)
    WHERE x.series_id < y.series_id GROUP BY ALL HAVING count(*) >= 24""",
    basin_changes="FROM monthly_changes JOIN series_catalog USING (series_id) WHERE kind = 'basin'",
)

CLOSEST_BASIN_PARTNER = f"""
    FROM (
        SELECT unnest([first_id, second_id]) AS series_id, market_id, unnest([second_id, first_id]) AS partner_id,
            months, r
        FROM ({BASIN_PAIR_CORRELATION}) WHERE r IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY round(r, 12) DESC, partner_id) = 1"""

COMOVEMENT_GROUPS = build_query(
    """
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (
        WITH RECURSIVE reached AS (
            SELECT series_id, market_id, series_id AS other_id FROM series_catalog
            UNION
            SELECT series_id, market_id, second_id FROM reached JOIN links ON first_id = other_id
        )
        SELECT series_id, market_id, min(other_id) AS group_id FROM reached GROUP BY ALL
    )""",
    listed_changes="FROM monthly_changes JOIN series_catalog USING (series_id)",
    links=f"""
        SELECT x.series_id AS first_id, y.series_id AS second_id
        FROM listed_changes x JOIN listed_changes y USING (market_id, period)
        GROUP BY x.series_id, y.series_id HAVING count(*) >= 36 AND {pearson("x.value", "y.value")} >= 0.8""",
)
