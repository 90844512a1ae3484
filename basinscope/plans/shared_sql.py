"""CTEs and SQL builders shared by the DuckDB reference queries."""

import re

CURVES = ("a", "b", "total")


def expand_per_curve(template: str) -> str:
    """Build a select list that repeats `template` for each curve, replacing @ with the curve name."""
    return ", ".join(template.replace("@", curve) for curve in CURVES)


def mean(value: str) -> str:
    """Build SQL for an average that is exact for equal values and whose sum is independent of row order."""
    float32_value = f"coalesce(try_cast({value} AS FLOAT), 0)"
    total = f"sum({float32_value}) + sum({value} - {float32_value})"
    return f"if(min({value}) = max({value}), min({value}), ({total}) / count({value}))"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for `numerator` as a percentage of `denominator`; null if the denominator is zero."""
    return f"(({numerator}) / nullif({denominator}, 0) * 100)"


def change(value: str, previous: str) -> str:
    """Build SQL for the percent change from `previous` to `value`; null if `previous` is zero."""
    return f"(({value} / nullif({previous}, 0) - 1) * 100)"


def flag(growth: str, partition_key: str) -> str:
    """Build SQL that flags absolute growth above 1.5 times the partition's mean absolute growth."""
    return f"coalesce(abs({growth}) > 1.5 * avg(abs({growth})) OVER (PARTITION BY {partition_key}), false)"


def zscore(growth: str, partition_key: str) -> str:
    """Build SQL for the z-score of absolute growth within each partition."""
    window = f"OVER (PARTITION BY {partition_key})"
    return f"((abs({growth}) - avg(abs({growth})) {window}) / nullif(stddev_samp(abs({growth})) {window}, 0))"


def pearson(x: str, y: str) -> str:
    """Build SQL for Pearson's r over complete pairs; null if either input is constant across those pairs."""
    variance_checks = (
        f"min({expr}) FILTER ({other_expr} IS NOT NULL) < max({expr}) FILTER ({other_expr} IS NOT NULL)"
        for expr, other_expr in ((x, y), (y, x))
    )
    return f"if({' AND '.join(variance_checks)}, corr({x}, {y}), NULL)"


def rounded(value: str, decimals: int) -> str:
    """Build SQL that rounds to `decimals` places by scaling, rounding half to even and scaling back."""
    scaled = f"({value} * {10**decimals})"
    return f"(if(abs({scaled} % 1) = 0.5, 2 * round({scaled} / 2), round({scaled})) / {10**decimals} + 0.0)"


def parse_period_sql(text: str) -> str:
    """Build SQL that parses a YYYY-MM string to the first day of the month; null if invalid."""
    return f"if(regexp_full_match({text}, '[0-9]{{4}}-(0[1-9]|1[0-2])'), try_cast({text} || '-01' AS DATE), NULL)"


def parse_value_sql(text: str) -> str:
    """Build SQL that parses a decimal string to a double; null if invalid or non-finite."""
    number = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"if(regexp_full_match({text}, {pattern}) AND isfinite({number}), {number}, NULL)"


def extract_text_fields(record: str) -> str:
    """Build a select list that extracts the five text fields of a JSON record."""
    return (
        f"{record} ->> 'period' AS period, {record} ->> 'seriesId' AS series_id, "
        f"{record} ->> 'seriesDescription' AS series_description, {record} ->> 'value' AS value, "
        f"{record} ->> 'unit' AS unit"
    )


def build_pivot_sql(
    source_table: str, group_by: str, value_column: str, suffix: str = "vol"
) -> str:
    """Build SQL that pivots series values to one row per market and `group_by` key, with a column per curve."""
    columns = expand_per_curve(
        f"max({value_column}) FILTER (curve = '@') AS @_{suffix}"
    )
    return f"SELECT market_id, {group_by}, {columns} FROM {source_table} JOIN curves USING (series_id) GROUP BY ALL"


def with_shares_and_growth(panel: str) -> str:
    """Build SQL that adds share and growth rate columns to a yearly panel."""
    return f"""
    SELECT *, {percent("a_vol", "total_vol")} AS a_pct, {percent("b_vol", "total_vol")} AS b_pct,
        {percent("a_vol + b_vol", "total_vol")} AS combined_pct,
        {expand_per_curve(change("@_vol", "lag(@_vol) OVER (PARTITION BY market_id ORDER BY year)") + " AS @_growth")}
    FROM {panel}"""


def build_scorecard_sql(panel: str) -> str:
    """Build SQL for the rounded scorecard of a yearly panel."""
    share_columns = ", ".join(
        f"{rounded(column, 2)} AS {column}"
        for column in ("a_pct", "b_pct", "combined_pct")
    )
    return f"""
    SELECT market_id, year, {expand_per_curve(rounded("p.@_vol", 2) + " AS @_vol")}, {share_columns},
        {expand_per_curve(rounded("p.@_growth", 2) + " AS @_growth")},
        {expand_per_curve(flag("p.@_growth", "market_id") + " AS @_flag")},
        {expand_per_curve(rounded(zscore("p.@_growth", "market_id"), 2) + " AS @_z")}
    FROM ({with_shares_and_growth(panel)}) p"""


def build_overlap_shares_sql(source_table: str) -> str:
    """Build SQL for unweighted yearly mean volumes, shares and growth in years with both basin and total data."""
    volumes_sql = (
        f"(SELECT series_id, year(period)::INT AS year, {mean('value')} AS vol FROM {source_table} "
        "WHERE isfinite(value) AND period IS NOT NULL GROUP BY ALL)"
    )
    overlap_predicate = "total_vol IS NOT NULL AND coalesce(a_vol, b_vol) IS NOT NULL"
    return with_shares_and_growth(
        f"(FROM ({build_pivot_sql(volumes_sql, 'year', 'vol')}) WHERE {overlap_predicate})"
    )


def build_overlap_outliers_sql(source_table: str) -> str:
    """Build SQL for rounded absolute growth, its flags and z-scores in years with both basin and total data."""
    return f"""
    SELECT *, {expand_per_curve("abs(@_growth) AS @_abs")}, {expand_per_curve(flag("@_growth", "market_id") + " AS @_flag")},
        {expand_per_curve(rounded(zscore("@_growth", "market_id"), 2) + " AS @_z")}
    FROM (
        SELECT market_id, year, {expand_per_curve(rounded("@_growth", 2) + " AS @_growth")}
        FROM ({build_overlap_shares_sql(source_table)})
    )"""


def build_lag_correlations_sql(panel: str) -> str:
    """Build SQL for volume-price correlations per market and lag; lags count panel rows, not calendar months."""
    return f"""
    SELECT market_id, price_lag, {expand_per_curve(pearson("@_vol", "lagged") + " AS @_corr")}
    FROM (
        SELECT *, lag(price, price_lag) OVER (PARTITION BY market_id, price_lag ORDER BY period) AS lagged
        FROM (SELECT *, unnest([0, 1, 3, 6, 12]) AS price_lag FROM {panel})
    )
    GROUP BY ALL"""


def build_lag_summary_sql(panel: str) -> str:
    """Build SQL for the labelled, rounded lag correlations of a monthly volume and price panel."""
    return f"""
    SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY price_lag) - 1 AS ordinal,
        'Crude_Price' || if(price_lag = 0, '', '_Lag' || price_lag) AS lag_label,
        {expand_per_curve(rounded("@_corr", 3) + " AS @_corr")}
    FROM ({build_lag_correlations_sql(panel)})"""


# Listed in dependency order: each CTE may reference those defined before it.
SHARED_CTES = {
    "curves": """
        SELECT market_id, unnest(['a', 'b', 'total']) AS curve, unnest([basin_a, basin_b, total_series]) AS series_id
        FROM markets""",
    "monthly": f"""
        SELECT series_id, period, {mean("value")} AS value FROM observations WHERE isfinite(value) GROUP BY ALL""",
    "monthly_changes": f"""
        SELECT m.series_id, m.period, {change("m.value", "p.value")} AS value
        FROM monthly m JOIN monthly p ON p.series_id = m.series_id AND p.period = m.period - INTERVAL 1 MONTH
        WHERE p.value <> 0""",
    "yearly": f"SELECT series_id, year(period)::INT AS year, {mean('value')} AS vol FROM monthly GROUP BY ALL",
    "grown": f"""
        SELECT *, {change("vol", "lag(vol) OVER (PARTITION BY series_id ORDER BY year)")} AS growth FROM yearly""",
    "scored": f"SELECT *, {flag('growth', 'series_id')} AS flag, {zscore('growth', 'series_id')} AS z FROM grown",
    "month_panel": build_pivot_sql(
        "monthly", "period, year(period)::INT AS year", "value"
    ),
    "year_panel": build_pivot_sql("yearly", "year", "vol"),
    "price_panel": """
        SELECT v.*, p.value AS price
        FROM month_panel v JOIN markets USING (market_id)
        JOIN monthly p ON p.series_id = price_series AND p.period = v.period""",
    "typed_records": f"""
        SELECT * REPLACE ({parse_period_sql("period")} AS period, {parse_value_sql("value")} AS value),
            period AS period_text, value AS value_text
        FROM raw_records""",
    "judged": """
        SELECT *, coalesce(status < 400 AND len([e FOR e IN elements IF json_type(e) <> 'OBJECT']) = 0, false) AS good
        FROM (
            SELECT *, if(json_type(doc, '$.response.data') = 'ARRAY', json_extract(doc, '$.response.data[*]'), NULL)
                AS elements
            FROM (SELECT * EXCLUDE (body), if(json_valid(body), body, NULL) AS doc FROM api_responses)
        )""",
    "good_responses": """
        SELECT * EXCLUDE (doc), row_number() OVER newest_first AS recency FROM judged WHERE good
        WINDOW newest_first AS (PARTITION BY market_id, request_kind ORDER BY fetched_at DESC, response_id DESC)""",
    "response_records": f"""
        SELECT response_id, market_id, request_kind, recency, ordinal, {extract_text_fields("element")}
        FROM (
            SELECT response_id, market_id, request_kind, recency,
                unnest(range(len(elements))) AS ordinal, unnest(elements) AS element
            FROM good_responses
        )""",
    "response_values": f"""
        FROM (
            SELECT * REPLACE ({parse_period_sql("period")} AS period, {parse_value_sql("value")} AS value)
            FROM response_records
        )
        WHERE period IS NOT NULL AND value IS NOT NULL AND series_id IS NOT NULL""",
    "figures": """
        SELECT series_id, period, release_date, update_id, if(isfinite(value), value, NULL) AS value
        FROM release_values
        QUALIFY row_number() OVER (PARTITION BY series_id, period, release_date ORDER BY update_id DESC) = 1""",
    "current_figures": """
        FROM figures QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY release_date DESC) = 1""",
}


def build_query(select_sql: str, **extra_ctes: str) -> str:
    """Prefix `select_sql` with the CTEs it references, directly or transitively, from `SHARED_CTES` and `extra_ctes`."""
    cte_clauses, referenced_sql = [], select_sql
    for name, cte_sql in reversed((SHARED_CTES | extra_ctes).items()):
        if re.search(rf"\b{name}\b", referenced_sql):
            cte_clauses.insert(0, f"{name} AS MATERIALIZED ({cte_sql}\n)")
            referenced_sql += f"\n{cte_sql}"
    return f"WITH {', '.join(cte_clauses)}\n{select_sql}" if cte_clauses else select_sql
