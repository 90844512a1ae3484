"""DuckDB reference SQL for the outage, seasonality and cumulative output queries."""

from basinscope.plans.shared_sql import change, mean, build_query

_SCALED_UNIT_PATTERN = "'^((thousand|million|billion) )?(.*)'"
_SCALE_FACTORS = "MAP {'': 1, 'thousand': 1e3, 'million': 1e6, 'billion': 1e9}"
_UNIT_CONVERSION_CTES = {
    "with_units": f"""
        SELECT series_id, period, value, nullif(lower(trim(c.unit, ' ')), '') AS own_unit,
            regexp_extract(lower(trim(o.unit, ' ')), {_SCALED_UNIT_PATTERN}, ['prefix', 'scale', 'base']) AS found,
            regexp_extract(own_unit, {_SCALED_UNIT_PATTERN}, ['prefix', 'scale', 'base']) AS wanted
        FROM observations o JOIN series_catalog c USING (series_id) WHERE isfinite(value)""",
    "converted": f"""
        SELECT series_id, period, own_unit, {mean("value * factor")} AS value
        FROM (
            SELECT *, if(found.base = wanted.base, {_SCALE_FACTORS}[found.scale] / {_SCALE_FACTORS}[wanted.scale], 1) AS factor
            FROM with_units
        )
        GROUP BY ALL""",
}

OUTAGE_RECOVERY = build_query(
    """
    SELECT d.*, date_diff('month', d.period, min(later.period)) AS months_down
    FROM drops d LEFT JOIN converted later
        ON later.series_id = d.series_id AND later.period > d.period AND later.value * 100 >= d.level * 90
    GROUP BY d.series_id, d.period, d.level, d.drop_pct""",
    **_UNIT_CONVERSION_CTES,
    drops=f"""
        SELECT m.series_id, m.period, p.value AS level, -{change("m.value", "p.value")} AS drop_pct
        FROM converted m JOIN converted p ON p.series_id = m.series_id AND p.period = m.period - INTERVAL 1 MONTH
        WHERE level > 0 AND drop_pct > 20""",
)

SEASONAL_PROFILE = build_query(
    f"""
    SELECT series_id, month(period)::INT AS calendar_month, count(*) AS years,
        median({change("value", "trend")}) AS above_trend_pct
    FROM trends WHERE trend > 0 GROUP BY ALL HAVING years >= 3""",
    trends="""
        SELECT *, (sum(value) OVER outer_span + sum(value) OVER inner_span) / 24 AS trend
        FROM monthly SEMI JOIN series_catalog USING (series_id)
        WINDOW in_order AS (PARTITION BY series_id ORDER BY year(period) * 12 + month(period)),
            outer_span AS (in_order RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING),
            inner_span AS (in_order RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)
        QUALIFY count(*) OVER outer_span = 13""",
)

CUMULATIVE_OUTPUT = build_query(
    """
    SELECT *, sum(output) OVER (PARTITION BY series_id ORDER BY year) AS output_to_date
    FROM (
        SELECT series_id, year(period)::INT AS year, regexp_replace(own_unit, '/d(ay)?$', '') AS unit,
            sum(day(last_day(period)))::BIGINT AS days, sum(value * day(last_day(period))) AS output
        FROM converted GROUP BY ALL
    )""",
    **_UNIT_CONVERSION_CTES,
)
