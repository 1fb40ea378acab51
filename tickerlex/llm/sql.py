"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BOILERPLATE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT
        doc_id, hash(text) AS text_hash, source, line, position, trim(line, E' \t\r') AS trimmed
    FROM documents, unnest(string_split(text, E'\n')) WITH ORDINALITY AS split(line, position)
),
widespread AS (
    SELECT trimmed FROM lines
    WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT source) >= 10
),
marked AS (
    SELECT
        doc_id, text_hash, trimmed, position,
        left(trimmed, 32) IN (SELECT left(trimmed, 32) FROM widespread)
            OR right(trimmed, 32) IN (SELECT right(trimmed, 32) FROM widespread) AS is_shared
    FROM lines
),
versions AS (
    SELECT DISTINCT doc_id, text_hash, trimmed, is_shared, if(is_shared, NULL, position)
    FROM marked
),
texts AS (
    SELECT doc_id, text_hash, sum(if(is_shared, 1, -1) * length(trimmed)) > 0 AS is_copy
    FROM versions GROUP BY doc_id, text_hash
),
boilerplate AS (
    SELECT trimmed, true AS is_removed
    FROM lines JOIN widespread USING (trimmed) JOIN texts
        ON lines.doc_id IS NOT DISTINCT FROM texts.doc_id AND lines.text_hash = texts.text_hash
    WHERE source IS NOT NULL
    GROUP BY trimmed
    HAVING count(DISTINCT source) FILTER (NOT is_copy) + max(is_copy::INTEGER) >= 10
)
SELECT
    doc_id,
    coalesce(string_agg(line, E'\n' ORDER BY position) FILTER (is_removed IS NULL), '') AS text,
    count(*)::INTEGER AS n_lines,
    count(is_removed)::INTEGER AS n_removed
FROM lines LEFT JOIN boilerplate USING (trimmed)
GROUP BY doc_id
UNION ALL
SELECT doc_id, text, 0, 0 FROM documents WHERE text IS NULL
"""

# Covers rule-based URL verdicts only; `verdict` is null for pages classified by path template.
URL_RULE_VERDICTS_SQL = """
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
addresses AS (
    SELECT page_id, split_part(split_part(
        if(contains(url, '://'), url[instr(url, '://') + 3:], ''), '#', 1), '?', 1) AS address
    FROM pages
),
parsed AS (
    SELECT
        page_id,
        translate(split_part(address, '/', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        address[length(host) + 1:] AS path
    FROM addresses
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
