"""DuckDB SQL reference implementations of the exact (non-approximate) audit queries."""

from string import ascii_lowercase, ascii_uppercase

from basinscope.plans.shared_sql import change, flag, mean, rounded, build_query, zscore

COVERAGE_AUDIT = build_query(
    """
    SELECT series_id, series_id IN (FROM catalogued) AS listed, coalesce(any_value(row_count), 0) AS row_count,
        coalesce(any_value(missing_values), 0) AS missing_values, count(period) AS months, min(period) AS first_period,
        max(period) AS last_period, coalesce(sum(gap), 0)::BIGINT AS gap_months, coalesce(max(gap), 0) AS longest_gap,
        count(*) FILTER (valued > 1) AS repeated_months, count(*) FILTER (different > 1) AS conflicting_months
    FROM catalogued FULL JOIN counted USING (series_id) LEFT JOIN valued_months USING (series_id)
    GROUP BY series_id""",
    catalogued="SELECT series_id FROM series_catalog UNION SELECT series_id FROM price_catalog",
    counted="""
        SELECT series_id, count(*) AS row_count, count(*) FILTER (isfinite(value) IS NOT true) AS missing_values
        FROM observations GROUP BY ALL""",
    valued_months="""
        SELECT series_id, period, count(*) AS valued, count(DISTINCT value) AS different,
            date_diff('month', lag(period) OVER (PARTITION BY series_id ORDER BY period), period) - 1 AS gap
        FROM observations WHERE isfinite(value) GROUP BY series_id, period""",
)

UNIT_MISMATCHES = f"""
    SELECT series_id, translate(trim(o.unit, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS found_unit,
        translate(trim(c.unit, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS expected_unit,
        count(*) AS row_count, min(period) AS first_period, max(period) AS last_period
    FROM observations o JOIN series_catalog c USING (series_id)
    WHERE found_unit <> expected_unit AND '' NOT IN (found_unit, expected_unit) GROUP BY ALL"""

UNIT_CORRECTED_FLAGS = build_query(
    f"""
    SELECT * EXCLUDE (growth, corrected_growth), {flag("growth", "series_id")} AS flag,
        {flag("corrected_growth", "series_id")} AS corrected_flag,
        CASE WHEN flag = corrected_flag THEN 'none' WHEN flag THEN 'faked' ELSE 'hidden' END AS effect
    FROM (
        SELECT *, {rounded(change("vol", "lag(vol) OVER in_order"), 9)} AS growth,
            {rounded(change("corrected_vol", "lag(corrected_vol) OVER in_order"), 9)} AS corrected_growth
        FROM volumes WINDOW in_order AS (PARTITION BY series_id ORDER BY year)
    )""",
    units="""
        SELECT unit, part.base,
            1000 ** (list_position(['', 'thousand ', 'million ', 'billion '], part.word) - 1) AS size
        FROM (
            SELECT unit,
                regexp_extract(lower(trim(unit, ' ')), '(thousand |[mb]illion |)(.+)', ['word', 'base']) AS part
            FROM (SELECT unit FROM observations UNION SELECT unit FROM series_catalog) WHERE trim(unit, ' ') <> ''
        )""",
    converted="""
        SELECT series_id, period, value, if(found.base = due.base, found.size / due.size, 1) AS factor
        FROM observations o JOIN series_catalog c USING (series_id)
        LEFT JOIN units found ON found.unit = o.unit LEFT JOIN units due ON due.unit = c.unit
        WHERE isfinite(value) QUALIFY bool_or(factor <> 1) OVER (PARTITION BY series_id)""",
    volumes="""
        SELECT series_id, year(period)::INT AS year, avg(stored) AS vol, avg(corrected) AS corrected_vol
        FROM (
            SELECT series_id, period, avg(value) AS stored, avg(value * factor) AS corrected FROM converted GROUP BY ALL
        )
        GROUP BY ALL""",
)

LIKE_FOR_LIKE_GROWTH = build_query(
    f"""
    SELECT series_id, year, growth, count(now + earlier) AS shared_months,
        {change("avg(now) FILTER (earlier IS NOT NULL)", "avg(earlier) FILTER (now IS NOT NULL)")} AS like_for_like
    FROM compared GROUP BY ALL HAVING shared_months < count(coalesce(now, earlier))""",
    compared="""
        SELECT g.series_id, g.year, g.growth, m.value AS now, p.value AS earlier
        FROM (
            SELECT *, lag(year) OVER (PARTITION BY series_id ORDER BY year) AS year_before,
                unnest(range(1, 13)) AS month
            FROM grown
        ) g
        LEFT JOIN monthly m ON m.series_id = g.series_id AND m.period = make_date(g.year, g.month, 1)
        LEFT JOIN monthly p ON p.series_id = g.series_id AND p.period = make_date(g.year_before, g.month, 1)
        WHERE g.year_before IS NOT NULL""",
)

SOURCE_RECONCILIATION = build_query(
    """
    SELECT series_id, source, count(*) AS months, count(*) - count(m.value) AS unstored,
        count(*) FILTER (abs(o.value - m.value) * 100 > abs(m.value)) AS disputed,
        max(abs(o.value - m.value)) AS largest_gap
    FROM offered o LEFT JOIN monthly m USING (series_id, period)
    WHERE series_id IS NOT NULL AND period IS NOT NULL AND o.value IS NOT NULL GROUP BY ALL""",
    offered=f"""
        SELECT series_id, 'raw_records' AS source, period, {mean("value")} AS value FROM typed_records GROUP BY ALL
        UNION ALL
        SELECT series_id, 'releases', period, value FROM current_figures""",
)

PROJECTED_OUTLIER_YEARS = build_query(
    """
    SELECT *, CASE WHEN forecast_months > 0 THEN 'projected' WHEN abs(history_z) > 2 THEN 'confirmed'
        ELSE 'forecast_baseline' END AS verdict
    FROM (
        SELECT series_id, year, growth, z, history_z,
            months + lag(months) OVER (PARTITION BY series_id ORDER BY year) AS forecast_months
        FROM scored JOIN foreseen USING (series_id, year) LEFT JOIN past_scores USING (series_id, year)
    )
    WHERE abs(z) > 2""",
    told_apart="""
        SELECT *, year(period)::INT AS year, period > date_trunc('month', loaded_at) AS forecast
        FROM observations WHERE isfinite(value)""",
    foreseen="SELECT series_id, year, count(DISTINCT period) FILTER (forecast) AS months FROM told_apart GROUP BY ALL",
    past_years=f"""
        SELECT series_id, year, {mean("value")} AS vol
        FROM (SELECT series_id, year, period, {mean("value")} AS value FROM told_apart WHERE NOT forecast GROUP BY ALL)
        GROUP BY ALL""",
    past_scores=f"""
        SELECT series_id, year, {zscore("rate", "series_id")} AS history_z
        FROM (
            SELECT *, {change("vol", "lag(vol) OVER (PARTITION BY series_id ORDER BY year)")} AS rate FROM past_years
        )""",
)

REPAIRED_HISTORY = build_query(
    """
    SELECT c.series_id, c.period,
        earlier.value + coalesce(
            (later.value - earlier.value) * date_diff('month', earlier.period, c.period)
                / nullif(date_diff('month', earlier.period, later.period), 0),
            0
        ) AS value,
        CASE WHEN earlier.period < c.period THEN 'filled' WHEN earlier.changed THEN 'mended' ELSE 'reported' END
            AS origin
    FROM calendar c
    ASOF JOIN used earlier ON earlier.series_id = c.series_id AND earlier.period <= c.period
    ASOF JOIN used later ON later.series_id = c.series_id AND later.period >= c.period""",
    tidied=f"""
        SELECT period, value, series_id AS code,
            coalesce(translate(trim(unit, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS plain,
            if(
                series_id IN (SELECT series_id FROM series_catalog),
                series_id,
                translate(trim(series_id, ' '), '{ascii_lowercase}', '{ascii_uppercase}')
            ) AS entry
        FROM observations WHERE isfinite(value) AND value >= 0""",
    used="""
        SELECT entry AS series_id, period, avg(if(plain = 'thousand bbl/day', value / 1000, value)) AS value,
            bool_or(entry <> code OR plain = 'thousand bbl/day') AS changed
        FROM tidied
        WHERE entry IN (SELECT series_id FROM series_catalog) AND plain IN ('', 'million bbl/day', 'thousand bbl/day')
        GROUP BY ALL""",
    calendar="""
        SELECT series_id, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
        FROM used GROUP BY series_id""",
)
