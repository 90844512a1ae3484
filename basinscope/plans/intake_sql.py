"""DuckDB SQL reference implementations of the ingestion queries."""

from basinscope.plans.shared_sql import mean, build_query, extract_text_fields

SERIES_SCAN = build_query(
    """
    SELECT response_id, period, series_id, series_description, value, unit
    FROM response_records JOIN answers USING (response_id, series_id)
    WHERE series_id IN (SELECT series_id FROM curves UNION SELECT price_series FROM markets)""",
    answers="""
        FROM (SELECT response_id, fetched_at, unnest(requested_series) AS series_id FROM good_responses)
        QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) = 1""",
)

PAYLOAD_VALIDATION = build_query("""
    SELECT response_id,
        CASE WHEN status IS NULL THEN 'no_answer' WHEN status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json' WHEN NOT good THEN 'no_data'
            WHEN len(elements) = 0 THEN 'empty' WHEN len(elements) >= 5000 THEN 'capped' ELSE 'ok' END AS verdict,
        good AS accepted, if(good, len(elements), NULL) AS records
    FROM judged""")

ENVELOPE_UNNEST = build_query(
    "SELECT response_id, ordinal, period, series_id, series_description, value, unit FROM response_records"
)

RECORDS_SCAN = f"""
    SELECT {extract_text_fields("doc")}
    FROM (SELECT if(json_valid(line_text), line_text, NULL) AS doc FROM record_lines)
    WHERE json_type(doc) = 'OBJECT'"""

CLEAN_OBSERVATIONS = build_query("""
    SELECT record_id, period, series_id, series_description AS description, value, unit,
        CASE WHEN period IS NULL AND period_text <> '' THEN 'bad_period'
            WHEN value IS NULL AND trim(value_text, ' ') NOT IN ('', 'NaN') THEN 'bad_value' END AS problem
    FROM typed_records""")

OBSERVATION_STORE_LOAD = build_query(
    """
    SELECT series_id, period, year(period)::INT AS year, value, unit, record_id, fetched_at
    FROM typed_records WHERE series_id IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY fetched_at DESC, record_id DESC) = 1"""
)

LATEST_N = build_query("""
    SELECT row_number() OVER (ORDER BY period DESC, series_id, value NULLS LAST) - 1 AS ordinal, *
    FROM (SELECT period, series_id, if(isfinite(value), value, NULL) AS value FROM observations)
    WHERE series_id IN (SELECT series_id FROM curves)
    QUALIFY ordinal < 5000""")

REFETCH_PLAN = build_query(
    """
    SELECT market_id, request_kind,
        CASE WHEN count(age) = 0 THEN 'never_fetched' WHEN NOT arg_min(good, age) THEN 'failed'
            WHEN arg_min(size, age) >= 5000 THEN 'capped' END AS reason,
        arg_min(response_id, age) FILTER (good) AS last_good_id,
        coalesce(min(age) FILTER (good) - 1, count(age)) AS failures
    FROM (SELECT market_id, unnest(['production', 'price']) AS request_kind FROM markets)
    LEFT JOIN attempts USING (market_id, request_kind)
    GROUP BY market_id, request_kind HAVING reason IS NOT NULL""",
    attempts="""
        SELECT market_id, request_kind, response_id, good, len(elements) AS size,
            row_number() OVER (PARTITION BY market_id, request_kind ORDER BY fetched_at DESC, response_id DESC) AS age
        FROM judged""",
)

FETCH_DIFF = build_query(
    """
    SELECT *, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
        WHEN abs(new_value - old_value) > 1e-9 THEN 'revised' END AS difference
    FROM compared SEMI JOIN (FROM good_responses WHERE recency = 2) USING (market_id, request_kind)
    WHERE difference IS NOT NULL""",
    compared=f"""
        SELECT market_id, request_kind, series_id, period,
            {mean("if(recency = 2, value, NULL)")} AS old_value, {mean("if(recency = 1, value, NULL)")} AS new_value
        FROM response_values WHERE recency <= 2 GROUP BY ALL""",
)
