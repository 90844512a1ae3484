"""DuckDB reference SQL for the panel, scorecard and outlier queries."""

from basinscope.plans.shared_sql import (
    change,
    expand_per_curve,
    flag,
    build_overlap_outliers_sql,
    build_pivot_sql,
    rounded,
    build_scorecard_sql,
    build_query,
    with_shares_and_growth,
    zscore,
)

MONTHLY_PANEL = build_query("SELECT * FROM month_panel")

PIVOT_MONTHLY_SUM = build_query(
    build_pivot_sql("summed", "period", "amount", "sum"),
    summed="SELECT series_id, period, fsum(if(isfinite(value), value, 0)) AS amount FROM observations GROUP BY ALL",
)

TREND_DATASET = build_query(
    """
    SELECT c.market_id, curve, period, dense_rank() OVER (PARTITION BY c.market_id ORDER BY period) - 1 AS ordinal,
        coalesce(series_alias, series_id) AS label,
        CASE curve WHEN 'a' THEN a_vol WHEN 'b' THEN b_vol ELSE total_vol END AS value
    FROM curves c JOIN month_panel USING (market_id) LEFT JOIN series_catalog USING (series_id)"""
)

YEARLY_SCORECARD = build_query(build_scorecard_sql("year_panel"))

SELECT_METRICS = f"""
    SELECT market_id, year, {expand_per_curve("@_vol")}, {expand_per_curve("@_growth")}, {expand_per_curve("@_z")}
    FROM ({YEARLY_SCORECARD})"""


def _format_percent(column: str) -> str:
    return f"printf('%.1f%%', {rounded(f'p.{column}', 1)}) AS {column}"


SCORECARD_DISPLAY = build_query(f"""
    SELECT market_id, year, {_format_percent("a_pct")}, {_format_percent("b_pct")}, {_format_percent("combined_pct")},
        {expand_per_curve(_format_percent("@_growth"))},
        {expand_per_curve("if(" + flag("p.@_growth", "market_id") + ", 'True', '') AS @_flag")}
    FROM ({with_shares_and_growth("year_panel")}) p""")

_OUTLIER_STUDY = build_query(build_overlap_outliers_sql("observations"))

OUTLIERS_THRESHOLD = f"""
    SELECT market_id, year, {expand_per_curve("@_growth")}, {expand_per_curve("@_flag")}
    FROM ({_OUTLIER_STUDY}) WHERE a_flag OR b_flag OR total_flag"""

OUTLIERS_LOOSE = f"""
    SELECT market_id, year, {expand_per_curve("@_growth")}, {expand_per_curve("@_flag")}, {expand_per_curve("@_z")}
    FROM ({_OUTLIER_STUDY}) WHERE a_flag OR b_flag OR total_flag OR greatest({expand_per_curve("abs(@_z)")}) > 1.5"""

OUTLIERS_STRICT = f"""
    SELECT market_id, year, {expand_per_curve("@_growth")}, {expand_per_curve("@_z")}
    FROM ({_OUTLIER_STUDY}) WHERE greatest({expand_per_curve("abs(@_z)")}) > 2"""


def _build_total_zscore_sql(predicate: str) -> str:
    growth = change(
        "total_vol", "lag(total_vol) OVER (PARTITION BY market_id ORDER BY year)"
    )
    return f"""
        SELECT market_id, year, {zscore("growth", "market_id")} AS z
        FROM (SELECT *, {growth} AS growth FROM year_panel WHERE {predicate})"""


BASELINE_COMPARISON = build_query(
    """
    SELECT market_id, year, f.z AS full_z, o.z AS overlap_z,
        CASE WHEN abs(f.z) > 2 AND abs(o.z) > 2 THEN 'both' WHEN abs(f.z) > 2 THEN 'full_only'
            WHEN abs(o.z) > 2 THEN 'overlap_only' ELSE 'neither' END AS verdict
    FROM full_years f JOIN overlap_years o USING (market_id, year)""",
    full_years=_build_total_zscore_sql("total_vol IS NOT NULL"),
    overlap_years=_build_total_zscore_sql(
        "total_vol IS NOT NULL AND coalesce(a_vol, b_vol) IS NOT NULL"
    ),
)
