"""DuckDB SQL reference implementation of the decline curve fit, the only model expressible in SQL."""

from basinscope.plans.shared_sql import build_query

DECLINE_CURVE_FIT = build_query(
    """
    SELECT series_id, peak_year, count(*) AS months, exp(regr_intercept(ln(value), elapsed)) AS start_vol,
        100 * (1 - exp(12 * regr_slope(ln(value), elapsed))) AS yearly_decline_pct, regr_r2(ln(value), elapsed) AS r2
    FROM (
        SELECT *, date_diff('month', make_date(peak_year, 12, 1), period) AS elapsed
        FROM monthly JOIN peaks USING (series_id)
    )
    WHERE elapsed > 0 AND value > 0 GROUP BY series_id, peak_year HAVING count(*) >= 24 AND min(value) < max(value)""",
    peaks="""
        SELECT series_id, first(year ORDER BY vol DESC, year) AS peak_year
        FROM yearly JOIN series_catalog USING (series_id) WHERE kind IN ('basin', 'field') GROUP BY ALL""",
)
