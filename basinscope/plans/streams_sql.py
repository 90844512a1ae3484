"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from basinscope.plans.shared_sql import (
    change,
    expand_per_curve,
    build_query,
    with_shares_and_growth,
)

STREAM_RESPONSE_INGEST = build_query(
    "SELECT response_id, ordinal, series_id, period, value, unit FROM response_values"
)

STREAM_FETCH_HEALTH = build_query("""
    SELECT fetched_at::DATE AS fetch_day, request_kind, count(*) AS calls, count(*) FILTER (j.good) AS good,
        count(*) FILTER (status = 429) AS throttled, count(*) FILTER (j.good AND len(elements) >= 5000) AS capped,
        sum(if(j.good, len(elements), 0))::BIGINT AS records
    FROM judged j GROUP BY ALL""")

STREAM_YEARLY_SHARES = build_query(
    f"SELECT * EXCLUDE ({expand_per_curve('@_growth')}) FROM ({with_shares_and_growth('year_panel')})"
)

STREAM_OUTLIER_YEARS = build_query(
    "SELECT series_id, year, growth, z FROM scored WHERE abs(z) > 2"
)

STREAM_LATEST_VALUES = build_query(
    "SELECT series_id, period, value, release_date, update_id FROM current_figures WHERE value IS NOT NULL"
)

STREAM_PRICE_MATCH = build_query("""
    SELECT f.series_id, f.release_date, f.period, market_id, f.value AS vol, p.value AS price
    FROM figures f JOIN series_catalog USING (series_id) JOIN markets USING (market_id)
    LEFT JOIN figures p ON p.series_id = price_series AND p.release_date = f.release_date AND p.period = f.period
    WHERE f.value IS NOT NULL""")

STREAM_REVISION_ALERTS = build_query(f"""
    SELECT series_id, period, release_date, lag(release_date) OVER releases AS previous_release,
        lag(value) OVER releases AS old_value, value AS new_value, {change("new_value", "old_value")} AS revision_pct
    FROM figures WINDOW releases AS (PARTITION BY series_id, period ORDER BY release_date)
    QUALIFY abs(revision_pct) > 5""")
