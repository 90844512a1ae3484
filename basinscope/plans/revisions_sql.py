"""DuckDB reference SQL for the release and refresh queries."""

from basinscope.plans.shared_sql import (
    change,
    flag,
    mean,
    percent,
    build_pivot_sql,
    build_query,
)

RELEASE_UPSERT = build_query(
    """
    FROM (
        SELECT series_id, period, if(applies, u.value, s.value) AS value,
            CASE WHEN NOT applies THEN 'kept' WHEN s.value IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
            if(applies, release_date, NULL) AS release_date
        FROM starting s FULL JOIN current_figures u USING (series_id, period),
            LATERAL (SELECT s.value IS NULL OR coalesce(u.release_date >= s.loaded_at::DATE, false) AS applies)
    )
    WHERE value IS NOT NULL""",
    starting="""
        SELECT series_id, period, value, loaded_at FROM observations WHERE isfinite(value)
        QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY loaded_at DESC, value DESC) = 1""",
)

SCORECARD_REFRESH = build_query(
    """
    SELECT series_id, year, vol, growth, s.flag,
        CASE WHEN e.flag IS NULL THEN 'new' WHEN e.flag = s.flag THEN 'same' WHEN s.flag THEN 'raised'
            ELSE 'cleared' END AS flag_change
    FROM scored s LEFT JOIN early_flags e USING (series_id, year)""",
    early_months=f"""
        SELECT series_id, period, {mean("value")} AS value FROM observations
        WHERE isfinite(value) AND loaded_at < TIMESTAMP '2026-01-01' GROUP BY ALL""",
    early_growth=f"""
        SELECT *, {change("vol", "lag(vol) OVER (PARTITION BY series_id ORDER BY year)")} AS growth
        FROM (SELECT series_id, year(period)::INT AS year, {mean("value")} AS vol FROM early_months GROUP BY ALL)""",
    early_flags=f"SELECT series_id, year, {flag('growth', 'series_id')} AS flag FROM early_growth",
)

REVISION_HISTORY = build_query("""
    SELECT series_id, period, (row_number() OVER releases)::INT AS version_no, value, release_date AS valid_from,
        lead(release_date) OVER releases AS valid_to
    FROM (
        FROM figures
        QUALIFY [value] IS DISTINCT FROM lag([value]) OVER (PARTITION BY series_id, period ORDER BY release_date)
    )
    WINDOW releases AS (PARTITION BY series_id, period ORDER BY release_date)""")

OUTLOOK_AS_OF_RELEASE = build_query(
    f"""
    SELECT *, {percent("a_vol + b_vol", "total_vol")} AS combined_pct
    FROM ({build_pivot_sql("vintages", "as_of, year", "vol")})""",
    in_force="""
        FROM (SELECT DISTINCT release_date AS as_of FROM release_values) JOIN figures ON release_date <= as_of
        QUALIFY row_number() OVER (PARTITION BY series_id, period, as_of ORDER BY release_date DESC) = 1""",
    vintages=f"""
        SELECT series_id, as_of, year(period)::INT AS year, {mean("value")} AS vol
        FROM in_force WHERE value IS NOT NULL GROUP BY ALL""",
)

FORECAST_ACCURACY = build_query(
    f"""
    SELECT series_id, f.horizon, count(*) AS forecasts, avg({change("f.value", "a.value")}) AS bias_pct,
        avg(abs({change("f.value", "a.value")})) AS abs_error_pct
    FROM dated f JOIN actuals a USING (series_id, period)
    WHERE f.horizon BETWEEN 1 AND 18 AND f.value IS NOT NULL AND a.value <> 0 GROUP BY ALL""",
    dated="SELECT *, date_diff('month', release_date, period)::INT AS horizon FROM figures",
    actuals="""
        FROM dated WHERE horizon < 0
        QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY release_date DESC) = 1""",
)
