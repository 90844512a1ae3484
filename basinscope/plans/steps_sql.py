"""DuckDB reference SQL for the intermediate report steps."""

from basinscope.plans.intake_sql import CLEAN_OBSERVATIONS
from basinscope.plans.reports_sql import FETCHED_CTES
from basinscope.plans.scorecards_sql import PIVOT_MONTHLY_SUM
from basinscope.plans.shared_sql import (
    expand_per_curve,
    flag,
    mean,
    build_overlap_shares_sql,
    pearson,
    build_pivot_sql,
    rounded,
    build_query,
    with_shares_and_growth,
    zscore,
)

PARSE_PERIOD = build_query(
    "SELECT record_id, period_text AS text, period FROM typed_records"
)

PARSE_VALUE = build_query(
    "SELECT record_id, value_text AS text, value FROM typed_records"
)

EXTRACT_YEAR = build_query(
    "SELECT record_id, year(period)::INT AS year FROM typed_records"
)

RENAME_COLUMNS = f"""
    SELECT record_id, period AS "Date", series_id AS "ID", description AS "Description", value AS "Value",
        unit AS "Unit", problem
    FROM ({CLEAN_OBSERVATIONS})"""

SELECT_COLUMNS = build_query("SELECT series_id, period, value FROM typed_records")

INSERT_COLUMN_AFTER = f"""
    SELECT record_id, period, year(period)::INT AS year, * EXCLUDE (record_id, period) FROM ({CLEAN_OBSERVATIONS})"""

FILTER_SERIES = f"""
    SELECT * FROM ({CLEAN_OBSERVATIONS})
    WHERE series_id IN (SELECT basin_a FROM markets UNION SELECT basin_b FROM markets)"""

ALIAS_SERIES = build_query("""
    SELECT c.market_id, curve, series_id, coalesce(series_alias, series_id) AS label
    FROM curves c LEFT JOIN series_catalog USING (series_id)""")

PIVOT_MONTHLY_MEAN = build_query(
    build_pivot_sql("record_months", "period, year(period)::INT AS year", "value"),
    record_months=f"""
        SELECT series_id, period, {mean("value")} AS value FROM typed_records
        WHERE period IS NOT NULL AND value IS NOT NULL GROUP BY ALL""",
)

FILTER_START_YEAR = build_query("SELECT * FROM month_panel WHERE year >= 2020")

SORT_CHRONOLOGICAL = build_query(
    "SELECT row_number() OVER (ORDER BY period, market_id) - 1 AS ordinal, * FROM month_panel"
)

ROUND_MEASURES = f"SELECT market_id, period, {expand_per_curve(rounded('@_sum', 3) + ' AS @_sum')} FROM ({PIVOT_MONTHLY_SUM})"

YEARLY_MEAN = build_query("SELECT * FROM year_panel")

PIVOT_YEARLY_MEAN = build_query(
    build_pivot_sql("pooled", "year", "vol"),
    pooled=f"""
        SELECT series_id, year(period)::INT AS year, {mean("value")} AS vol FROM observations
        WHERE isfinite(value) GROUP BY ALL""",
)

JOIN_PARTS_TOTAL = build_query(
    f"SELECT market_id, year, {expand_per_curve('@_vol')} FROM ({build_overlap_shares_sql('observations')})"
)

_PANEL_WITH_METRICS = f"({with_shares_and_growth('year_panel')})"

SHARE_OF_TOTAL = build_query(
    f"SELECT market_id, year, {expand_per_curve('@_vol')}, a_pct, b_pct FROM {_PANEL_WITH_METRICS}"
)

COMBINED_SHARE = build_query(
    f"SELECT market_id, year, {expand_per_curve('@_vol')}, combined_pct FROM {_PANEL_WITH_METRICS}"
)

_PANEL_WITH_GROWTH = (
    f"(SELECT * EXCLUDE (a_pct, b_pct, combined_pct) FROM {_PANEL_WITH_METRICS})"
)

YOY_GROWTH = build_query(f"SELECT * FROM {_PANEL_WITH_GROWTH}")

ABS_GROWTH = build_query(
    f"SELECT market_id, year, {expand_per_curve('@_growth')}, {expand_per_curve('abs(@_growth) AS @_abs')} FROM {_PANEL_WITH_METRICS}"
)

MEAN_ABS_GROWTH = build_query(
    f"SELECT market_id, {expand_per_curve('avg(abs(@_growth)) AS @_mean')} FROM {_PANEL_WITH_METRICS} GROUP BY ALL"
)

STD_ABS_GROWTH = build_query(
    f"SELECT market_id, {expand_per_curve('stddev_samp(abs(@_growth)) AS @_std')} FROM {_PANEL_WITH_METRICS} GROUP BY ALL"
)

_PANEL_WITH_FLAGS = f"(SELECT *, {expand_per_curve(flag('@_growth', 'market_id') + ' AS @_flag')} FROM {_PANEL_WITH_GROWTH})"

MEAN_THRESHOLD_FLAG = build_query(f"SELECT * FROM {_PANEL_WITH_FLAGS}")

ABS_GROWTH_ZSCORE = build_query(
    f"SELECT *, {expand_per_curve(zscore('@_growth', 'market_id') + ' AS @_z')} FROM {_PANEL_WITH_GROWTH}"
)

JOIN_PREDICTOR = build_query("SELECT * FROM price_panel")

PREDICTOR_LAGS = build_query(f"""
    SELECT market_id, period, price,
        {", ".join(f"lag(price, {lag}) OVER months AS price_lag{lag}" for lag in (1, 3, 6, 12))}
    FROM price_panel WINDOW months AS (PARTITION BY market_id ORDER BY period)""")

PEARSON_CORR = build_query(
    f"SELECT market_id, {expand_per_curve(pearson('@_vol', 'price') + ' AS @_corr')} FROM price_panel GROUP BY ALL"
)

SELECT_FLOAT_COLUMNS = build_query("SELECT * EXCLUDE (year) FROM price_panel")

FORMAT_PERCENT = build_query(
    f"""
    SELECT * REPLACE ({expand_per_curve(f"printf('%.1f%%', {rounded('@_growth', 1)}) AS @_growth")}) FROM {_PANEL_WITH_GROWTH}"""
)

FORMAT_FLAG = build_query(
    f"""SELECT * REPLACE ({expand_per_curve("if(@_flag, 'True', '') AS @_flag")}) FROM {_PANEL_WITH_FLAGS}"""
)

_FIXED_DECIMAL_COLUMNS = (
    expand_per_curve(f"coalesce(printf('%.2f', {rounded(name, 2)}), '') AS {name}")
    for name in ("@_vol", "@_growth")
)

FORMAT_FIXED = build_query(
    f"SELECT * REPLACE ({', '.join(_FIXED_DECIMAL_COLUMNS)}) FROM {_PANEL_WITH_GROWTH}"
)

REPORT_PIPELINE = build_query(
    f"""
    SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY period) - 1 AS ordinal, period,
        year(period)::INT AS year, {expand_per_curve("@_vol")}
    FROM fetched_panel""",
    **FETCHED_CTES,
)
