"""DuckDB reference SQL for testing the saved-search queries."""

from tickerlex.plans.sql import (
    ARTICLES,
    STOCK_COUNTS,
    TERMS,
    TOKENS,
    WORD_RUN_PATTERN,
    matches_sql,
    terms_sql,
    tokens_sql,
    unit_costs_sql,
)
from tickerlex.quality.sql import TITLE_RUNS

REQUIRED_TERMS = f"(SELECT DISTINCT search_id, term FROM {terms_sql('saved_searches', 'search_text')})"
EXCLUDED_TERMS = f"(SELECT DISTINCT search_id, term FROM {terms_sql('saved_searches', 'exclude_text')})"

MATCHING_RECORDS = f"""(
    WITH wanted AS (SELECT *, count(*) OVER (PARTITION BY search_id) AS n_wanted FROM {REQUIRED_TERMS}),
    held AS MATERIALIZED (SELECT DISTINCT line_id, stock_code, url, fetched_at, term FROM {TERMS}),
    complete AS (
        SELECT search_id, line_id, stock_code, url, fetched_at
        FROM held JOIN wanted USING (term) GROUP BY ALL HAVING count(*) = min(n_wanted)
    ), barred AS (SELECT search_id, line_id FROM held JOIN {EXCLUDED_TERMS} USING (term))
    SELECT complete.*
    FROM complete ANTI JOIN barred USING (search_id, line_id)
    JOIN saved_searches AS s USING (search_id)
    WHERE s.stock_code IS NULL OR s.stock_code = complete.stock_code
)"""

SEARCH_BOOLEAN_SQL = (
    f"SELECT search_id, line_id, stock_code, url FROM {MATCHING_RECORDS}"
)

SEARCH_PHRASE_SQL = f"""
    WITH phrases AS (
        SELECT *, count(*) OVER (PARTITION BY search_id) AS n_tokens
        FROM {tokens_sql("saved_searches", "search_text")}
    ), hits AS (
        SELECT search_id, line_id, t.pos - p.pos + 1 AS hit
        FROM {TOKENS} AS t JOIN phrases AS p USING (term)
        WHERE p.stock_code IS NULL OR p.stock_code = t.stock_code
        GROUP BY ALL HAVING count(*) = min(n_tokens)
    )
    SELECT search_id, line_id, count(*) AS n_hits, min(hit) AS first_pos FROM hits GROUP BY ALL
"""

SEARCH_NEARBY_SQL = f"""
    WITH wanted AS (SELECT *, count(*) OVER (PARTITION BY search_id) AS n_terms FROM {REQUIRED_TERMS}),
    hits AS MATERIALIZED (SELECT wanted.*, line_id, pos FROM {TERMS} JOIN wanted USING (term)),
    following_hits AS (
        SELECT search_id, line_id, a.n_terms, a.pos, b.term, min(b.pos) AS next_pos
        FROM hits AS a JOIN hits AS b USING (search_id, line_id) WHERE b.pos >= a.pos GROUP BY ALL
    ), stretches AS (
        SELECT search_id, line_id, max(next_pos) - pos + 1 - n_terms AS n_others
        FROM following_hits GROUP BY search_id, line_id, n_terms, pos HAVING count(*) = n_terms
    )
    SELECT search_id, line_id, min(n_others)::INT AS n_between
    FROM stretches GROUP BY ALL HAVING n_between <= 2
"""

# DuckDB's built-in edit distance is byte-based, so character-level edits are checked explicitly.
SEARCH_SPELLING_SUGGESTIONS_SQL = f"""
    WITH counts AS MATERIALIZED (SELECT term AS word, count(*) AS freq FROM {TERMS} GROUP BY term),
    runs AS (
        SELECT DISTINCT search_id, unnest(regexp_extract_all(search_text, '{WORD_RUN_PATTERN}')) AS typed
        FROM saved_searches
    ), tokens AS MATERIALIZED (
        SELECT search_id, typed, pos, term, max(pos) OVER (PARTITION BY search_id, typed) AS n,
            coalesce(term IN (FROM stop_terms), false) AS is_stop
        FROM {tokens_sql("runs", "typed")}
    ), stretches AS (
        SELECT search_id, typed, a.pos AS low, b.pos AS high,
            string_agg(t.term, '' ORDER BY t.pos) AS term
        FROM tokens AS a JOIN tokens AS b USING (search_id, typed)
        JOIN tokens AS t USING (search_id, typed)
        WHERE t.pos BETWEEN a.pos AND b.pos AND (b.pos - a.pos < 5 OR b.pos - a.pos + 1 = t.n)
        GROUP BY ALL HAVING bool_or(NOT t.is_stop AND (a.pos = b.pos) <> (length(t.term) = 1))
    ), missing AS MATERIALIZED (FROM stretches WHERE term NOT IN (SELECT word FROM counts)),
    corrected AS MATERIALIZED (
        FROM missing JOIN counts ON abs(length(term) - length(word)) <= 1 AND list_bool_or([
            left(term, i) = left(word, i)
            AND substr(term, i + 1 + (length(term) >= length(word))::INT)
                = substr(word, i + 1 + (length(word) >= length(term))::INT)
            FOR i IN range(length(term) + 1)
        ])
        WHERE NOT (term SIMILAR TO '[一-龥]+' AND length(word) < length(term)) OR list_contains(
            [left(term, i) || substr(term, i + 2) FOR i IN range(1, length(term) - 1)], word)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY search_id, typed, low, high ORDER BY freq DESC, word)
    )
    SELECT DISTINCT search_id, term, word AS suggestion, freq FROM corrected AS c
    WHERE NOT EXISTS (
        FROM corrected WHERE search_id = c.search_id AND typed = c.typed
            AND low <= c.low AND high >= c.high AND high - low > c.high - c.low)
"""

SEARCH_TOP_STOCKS_SQL = f"""
    WITH matched AS (
        SELECT search_id, stock_code, count(*) AS n_matched, sum(freq)::BIGINT AS freq
        FROM {STOCK_COUNTS} JOIN {REQUIRED_TERMS} USING (term) GROUP BY ALL
    )
    SELECT search_id, (row_number() OVER best)::INT AS rank_no, stock_code, n_matched, freq
    FROM matched
    WINDOW best AS (PARTITION BY search_id ORDER BY n_matched DESC, freq DESC, stock_code)
    QUALIFY rank_no <= 10
"""

SEARCH_BM25_SQL = f"""
    WITH articles AS MATERIALIZED {ARTICLES},
    postings AS (
        SELECT url, term, count(*)::DOUBLE AS f, count(*) OVER (PARTITION BY term) AS n,
            sum(count(*)) OVER (PARTITION BY url) / sum(count(*)) OVER () AS length_share,
            (SELECT count(*) FROM articles) AS n_all
        FROM {terms_sql("articles")} GROUP BY url, term
    ), scored AS (
        SELECT search_id, url, sum(
            ln(1 + (n_all - n + 0.5) / (n + 0.5))
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length_share * n_all))
        ) AS score
        FROM postings JOIN {REQUIRED_TERMS} USING (term) GROUP BY ALL
    )
    SELECT search_id, (row_number() OVER best)::INT AS rank_no, url, score
    FROM scored WINDOW best AS (PARTITION BY search_id ORDER BY round(score, 6) DESC, url)
    QUALIFY rank_no <= 10
"""

PREFIX_SUGGESTIONS_SQL = f"""
    WITH counts AS (SELECT term, count(*) AS freq FROM {TERMS} GROUP BY term)
    SELECT prefix, (row_number() OVER best)::INT AS rank_no, term, freq
    FROM (SELECT *, left(term, unnest(range(1, length(term) + 1))) AS prefix FROM counts)
    WINDOW best AS (PARTITION BY prefix ORDER BY freq DESC, term) QUALIFY rank_no <= 5
"""

ALL_MATCHES_INDEX_SQL = f"""
    WITH all_runs AS MATERIALIZED {TITLE_RUNS}
    SELECT term, stock_code, count(*) AS freq, count(DISTINCT line_id) AS n_records
    FROM all_runs
    JOIN {matches_sql("(SELECT DISTINCT run FROM all_runs)", unit_costs_sql())} USING (run)
    ANTI JOIN stop_terms USING (term)
    WHERE length(term) >= 2 GROUP BY ALL
"""
