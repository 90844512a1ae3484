"""DuckDB SQL for the queries, or for the columns of them that SQL can state. The tests compare the two."""

URL_RULE_MATCHES = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS row_id, page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BASE_QUALITY_MEASURES = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, place, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
        AS words
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), repeated AS (
    SELECT row_id, place FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY row_id, words) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place - back) AS n FROM repeated, range(8) AS steps(back) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_id)
"""

DEDUPLICATED_LINES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS row_id, *, string_split(text, chr(10)) AS lines
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), lines AS (
    SELECT row_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM texts
), windows AS (
    SELECT row_id, number AS first, max(number) OVER three AS last, list(trimmed) OVER three AS content
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed FROM lines)
    WHERE trimmed <> ''
    WINDOW three AS (PARTITION BY row_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT * FROM windows WHERE len(content) = 3
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY row_id, first) > 1
), kept AS (
    SELECT row_id, string_agg(line, chr(10) ORDER BY number) AS rest, count(*) AS n
    FROM lines ANTI JOIN (SELECT row_id, unnest(range(first, last + 1)) AS number FROM later) USING (row_id, number)
    GROUP BY row_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text, coalesce(len(lines), 0) AS n_lines,
    n_lines - coalesce(n, 0) AS n_removed_lines
FROM texts LEFT JOIN kept USING (row_id)
"""
