"""DuckDB reference SQL for the reports, studies and exports."""

from basinscope.plans.shared_sql import (
    expand_per_curve,
    build_lag_correlations_sql,
    build_lag_summary_sql,
    mean,
    build_overlap_outliers_sql,
    build_overlap_shares_sql,
    build_pivot_sql,
    rounded,
    build_scorecard_sql,
    build_query,
)

FETCHED_CTES = {
    "fetched": f"""
        SELECT market_id, request_kind, series_id, period, {mean("value")} AS value
        FROM response_values WHERE recency = 1 GROUP BY ALL""",
    "fetched_panel": f"""
        SELECT market_id, period, {expand_per_curve("max(value) FILTER (curve = '@') AS @_vol")}
        FROM fetched JOIN curves USING (market_id, series_id) WHERE request_kind = 'production' GROUP BY ALL""",
}

PRODUCTION_REPORT = build_query(
    f"""
    SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY year) - 1 AS ordinal, * EXCLUDE (market_id)
    FROM ({build_scorecard_sql("fetched_years")})""",
    **FETCHED_CTES,
    fetched_years=f"""
        SELECT market_id, year(period)::INT AS year, {expand_per_curve(mean("@_vol") + " AS @_vol")}
        FROM fetched_panel GROUP BY ALL""",
)

PRICE_CORRELATION_REPORT = build_query(
    build_lag_summary_sql("kept"),
    **FETCHED_CTES,
    kept="""
        SELECT v.*, p.value AS price
        FROM fetched_panel v JOIN fetched p USING (market_id, period) JOIN markets USING (market_id)
        WHERE p.request_kind = 'price' AND p.series_id = price_series""",
)

SERVICE_TO_REPORTS = build_query(
    f"""
    SELECT *, {", ".join(f"lag(price, {lag}) OVER months AS price_lag{lag}" for lag in (1, 3, 6, 12))},
        market_id IN (
            SELECT market_id FROM markets JOIN answers ON series_id IN (basin_a, basin_b, total_series, 'PXVLMR')
            WHERE size >= 5000
        ) AS capped
    FROM kept WINDOW months AS (PARTITION BY market_id ORDER BY period) QUALIFY year >= 2020""",
    answers="""
        FROM (
            SELECT response_id, fetched_at, len(elements) AS size, unnest(requested_series) AS series_id
            FROM good_responses
        )
        QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) = 1""",
    answered=f"""
        SELECT series_id, period, {mean("value")} AS value
        FROM response_values JOIN answers USING (response_id, series_id) GROUP BY ALL""",
    kept=f"""
        SELECT v.*, p.value AS price
        FROM ({build_pivot_sql("answered", "period, year(period)::INT AS year", "value")}) v
        JOIN answered p ON p.series_id = 'PXVLMR' AND p.period = v.period""",
)

OVERLAP_SHARE_STUDY = build_query(build_overlap_shares_sql("typed_records"))

OVERLAP_OUTLIER_STUDY = build_query(build_overlap_outliers_sql("typed_records"))

SUMMED_PRICE_STUDY = build_query(
    build_lag_correlations_sql("kept"),
    summed=f"""
        SELECT series_id, period, {rounded("coalesce(fsum(value), 0)", 3)} AS amount, {mean("value")} AS price
        FROM typed_records WHERE period IS NOT NULL GROUP BY ALL""",
    kept=f"""
        SELECT v.*, p.price
        FROM ({build_pivot_sql("summed", "period", "amount")}) v JOIN markets USING (market_id)
        JOIN summed p ON p.series_id = price_series AND p.period = v.period""",
)

CSV_EXPORT = """
    SELECT period, nullif(series_id, '') AS series_id, nullif(description, '') AS description,
        if(isfinite(value), value, NULL) AS value, nullif(unit, '') AS unit
    FROM observations"""

CSV_EXPORT_INDEXED = f"""
    SELECT row_number() OVER (ORDER BY series_id, period) - 1 AS ordinal, series_id, period,
        {mean("if(isfinite(value), value, NULL)")} AS value, if(count(*) > 1, 'True', 'False') AS repeated
    FROM observations GROUP BY series_id, period"""
