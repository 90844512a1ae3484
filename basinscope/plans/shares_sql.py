"""DuckDB reference SQL for the market share and leading basin queries."""

from basinscope.plans.shared_sql import change, flag, percent, build_query, zscore

_TOTALS = "SELECT market_id, year, vol AS total_vol FROM markets JOIN yearly ON series_id = total_series"
_BASIN_YEARS = "FROM yearly JOIN series_catalog USING (series_id) WHERE kind = 'basin'"

SERIES_SCORECARD = build_query(
    f"""
    SELECT *, {flag("growth", "series_id")} AS flag, {zscore("growth", "series_id")} AS z
    FROM (
        SELECT s.series_id, s.year, s.market_id, s.vol, {percent("s.vol", "total_vol")} AS pct,
            {change("s.vol", "p.vol")} AS growth
        FROM listed s LEFT JOIN totals USING (market_id, year)
        LEFT JOIN listed p ON p.series_id = s.series_id AND p.market_year = s.market_year - 1
    )""",
    totals=_TOTALS,
    listed="""
        SELECT *, dense_rank() OVER (PARTITION BY market_id ORDER BY year) AS market_year
        FROM yearly JOIN series_catalog USING (series_id)""",
)

COMBINED_BASIN_SHARE = build_query(
    f"""
    SELECT t.market_id, t.year, total_vol, count(c.series_id) AS basins, count(vol) AS reporting,
        if(basins = reporting, fsum(vol), NULL) AS combined_vol, {percent("combined_vol", "total_vol")} AS combined_pct,
        coalesce(fsum(vol) > total_vol, false) AS exceeds_total
    FROM totals t LEFT JOIN series_catalog c ON c.market_id = t.market_id AND kind = 'basin'
    LEFT JOIN yearly y ON y.series_id = c.series_id AND y.year = t.year
    GROUP BY t.market_id, t.year, total_vol""",
    totals=_TOTALS,
)

DOMINANT_BASIN = build_query(
    """
    SELECT market_id, min(year) AS first_year, max(year) AS last_year, series_id, count(*) AS years_led,
        lag(series_id) OVER (PARTITION BY market_id ORDER BY min(year)) AS previous_leader
    FROM (
        SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY year)
            - row_number() OVER (PARTITION BY market_id, series_id ORDER BY year) AS run
        FROM leaders
    )
    GROUP BY market_id, series_id, run""",
    leaders=f"{_BASIN_YEARS} QUALIFY row_number() OVER (PARTITION BY market_id, year ORDER BY vol DESC, series_id) = 1",
)

GROWTH_CONTRIBUTION = build_query(
    f"""
    SELECT b.series_id, b.year, b.market_id, b.vol - p.vol AS rise, {percent("rise", "earlier.total_vol")} AS points,
        {change("t.total_vol", "earlier.total_vol")} AS total_growth,
        row_number() OVER (PARTITION BY b.market_id, b.year ORDER BY rise DESC, b.series_id)::INT AS place
    FROM basin_years b JOIN yearly p ON p.series_id = b.series_id AND p.year = b.year - 1
    JOIN totals t ON t.market_id = b.market_id AND t.year = b.year
    JOIN totals earlier ON earlier.market_id = b.market_id AND earlier.year = b.year - 1
    WHERE earlier.total_vol <> 0""",
    totals=_TOTALS,
    basin_years=_BASIN_YEARS,
)

HIERARCHY_SHARES = build_query(
    f"""
    SELECT l.series_id, ancestor_id, s.year, depth, {percent("s.vol", "a.vol")} AS pct
    FROM lineage l JOIN yearly s USING (series_id) JOIN yearly a ON a.series_id = ancestor_id AND a.year = s.year""",
    lineage="""
        WITH RECURSIVE walk AS (
            SELECT series_id, series_id AS ancestor_id, parent_id, 0 AS depth, [series_id] AS passed FROM series_catalog
            UNION ALL
            SELECT w.series_id, c.series_id, c.parent_id, depth + 1, list_append(passed, c.series_id)
            FROM walk w JOIN series_catalog c ON c.series_id = w.parent_id
            WHERE NOT list_contains(passed, c.series_id)
        )
        FROM walk WHERE depth > 0""",
)
