"""DuckDB reference SQL for the per-series volatility and outlier queries."""

from basinscope.plans.shared_sql import change, percent, build_query, zscore

SWING_STATISTICS = build_query("""
    SELECT series_id, count(*) AS years, count(growth) AS swings, avg(abs(growth)) AS mean_swing,
        stddev_samp(abs(growth)) AS std_swing
    FROM grown GROUP BY ALL""")

MONTHLY_OUTLIERS = build_query(f"""
    SELECT *, {zscore("growth", "series_id")} AS z
    FROM (
        SELECT *, {change("value", "lag(value) OVER (PARTITION BY series_id ORDER BY period)")} AS growth FROM monthly
    )
    QUALIFY abs(z) > 2""")

ROLLING_OUTLIERS = build_query("""
    SELECT s.series_id, s.year, s.growth, if(count(n.growth) >= 2, avg(abs(n.growth)), NULL) AS local_mean,
        coalesce(abs(s.growth) > 1.5 * local_mean, false) AS local_flag, s.flag AS history_flag
    FROM scored s LEFT JOIN grown n ON n.series_id = s.series_id AND abs(n.year - s.year) IN (1, 2)
    WHERE s.growth IS NOT NULL GROUP BY s.series_id, s.year, s.growth, s.flag""")

OUTLIER_METHOD_AGREEMENT = build_query(
    """
    SELECT series_id, count(*) FILTER (flag AND by_z) AS by_both, count(*) FILTER (flag AND NOT by_z) AS threshold_only,
        count(*) FILTER (NOT flag AND by_z) AS z_only, count(*) FILTER (NOT flag AND NOT by_z) AS by_neither
    FROM (SELECT *, coalesce(abs(z) > 2, false) AS by_z FROM scored WHERE growth IS NOT NULL) GROUP BY ALL"""
)

OUTLIER_PEELING = build_query(f"""
    FROM (
        WITH RECURSIVE passes AS (
            SELECT series_id, year, growth, 1 AS round_no, z FROM scored WHERE growth IS NOT NULL
            UNION ALL
            SELECT series_id, year, growth, round_no + 1, {zscore("growth", "series_id")}
            FROM (FROM passes QUALIFY max(abs(z)) OVER (PARTITION BY series_id) > 2 AND abs(z) <= 2)
        )
        FROM passes WHERE abs(z) > 2
    )""")

VOLATILE_EPISODES = build_query("""
    SELECT series_id, min(year) AS first_year, max(year) AS last_year,
        first(year ORDER BY abs(growth) DESC, year) AS peak_year,
        first(growth ORDER BY abs(growth) DESC, year) AS peak_growth
    FROM (SELECT *, year - row_number() OVER (PARTITION BY series_id ORDER BY year) AS run FROM scored WHERE flag)
    GROUP BY series_id, run""")

RECORD_YEARS = build_query(f"""
    SELECT series_id, first(year ORDER BY vol DESC, year) AS peak_year, max(vol) AS peak_vol,
        first(year ORDER BY rise DESC, year) FILTER (rise IS NOT NULL) AS rise_year, max(rise) AS top_rise,
        first(year ORDER BY growth DESC, year) FILTER (growth IS NOT NULL) AS growth_year, max(growth) AS top_growth,
        {percent("arg_max(vol, year)", "max(vol)")} AS last_pct_of_peak
    FROM (SELECT *, vol - lag(vol) OVER (PARTITION BY series_id ORDER BY year) AS rise FROM grown)
    GROUP BY series_id""")

VOLATILITY_BY_MATURITY = build_query("""
    SELECT kind, age, count(*) AS swings, avg(abs(growth)) AS mean_swing, median(abs(growth)) AS median_swing
    FROM (SELECT *, year - min(if(vol > 0, year, NULL)) OVER (PARTITION BY series_id) AS age FROM grown)
    JOIN series_catalog USING (series_id)
    WHERE age >= 1 AND growth IS NOT NULL GROUP BY ALL""")

SHARED_SHOCK_YEARS = build_query(
    f"""
    SELECT year, count(*) AS series_scored, count(*) FILTER (flag AND growth > 0) AS flagged_up,
        count(*) FILTER (flag AND growth < 0) AS flagged_down, count(DISTINCT market_id) AS markets_scored,
        count(DISTINCT market_id) FILTER (flag) AS markets_hit, {percent("markets_hit", "markets_scored")} AS hit_pct
    FROM scored JOIN series_catalog USING (series_id) WHERE growth IS NOT NULL GROUP BY year"""
)
