"""Batch DuckDB queries that compute each streaming job's expected final result for the tests."""

from tickerlex.maintenance.sql import REVISED_TERMS
from tickerlex.plans.sql import LINE_WORDS, RECORDS, TERMS, postings_sql, terms_sql
from tickerlex.search.sql import MATCHING_RECORDS

STREAM_WORD_COUNT_SQL = f"""
    SELECT term, count(*) AS freq, max(fetched_at) AS last_fetched_at
    FROM {LINE_WORDS} GROUP BY term HAVING freq >= 100
"""

STREAM_INVERTED_INDEX_SQL = (
    f"SELECT term, stock_code, freq, urls FROM {postings_sql(TERMS)}"
)

STREAM_NEWS_INGEST_SQL = f"""
    SELECT stock_code, url, line_id, title, published_at,
        min(fetched_at) OVER same AS first_fetched_at, count(*) OVER same AS n_deliveries
    FROM {RECORDS} WINDOW same AS (PARTITION BY stock_code, url)
    QUALIFY row_number() OVER (same ORDER BY fetched_at DESC, line_id DESC) = 1
"""

STREAM_HOURLY_TERM_COUNTS_SQL = f"""
    SELECT date_trunc('hour', published_at) AS hour_start, term,
        count(*) FILTER (fetched_at <= published_at + INTERVAL 24 HOURS) AS freq,
        count(*) FILTER (fetched_at > published_at + INTERVAL 24 HOURS) AS late_freq
    FROM {TERMS} WHERE published_at IS NOT NULL GROUP BY hour_start, term
"""

STREAM_SLIDING_TOP_TERMS_SQL = f"""
    WITH windowed AS (
        SELECT term,
            time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(unnest([0, 6, 12, 18]))
                AS window_start
        FROM {TERMS}
    ), counts AS (SELECT window_start, term, count(*) AS freq FROM windowed GROUP BY ALL)
    SELECT window_start, (row_number() OVER best)::INT AS rank_no, term, freq
    FROM counts WINDOW best AS (PARTITION BY window_start ORDER BY freq DESC, term)
    QUALIFY rank_no <= 10
"""

STREAM_SEARCH_ALERTS_SQL = f"""
    SELECT search_id, url, line_id, stock_code, fetched_at FROM {MATCHING_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY search_id, url ORDER BY fetched_at, line_id) = 1
"""

STREAM_STOCK_NEWS_BURSTS_SQL = f"""
    WITH gaps AS (
        SELECT *, published_at - lag(published_at) OVER in_order > INTERVAL 60 MINUTES AS opens
        FROM {RECORDS} WHERE published_at IS NOT NULL
        WINDOW in_order AS (PARTITION BY stock_code ORDER BY published_at)
    ), numbered AS MATERIALIZED (
        SELECT stock_code, published_at, title,
            count(*) FILTER (opens) OVER (PARTITION BY stock_code ORDER BY published_at) AS burst
        FROM gaps
    ), counts AS (
        SELECT stock_code, burst, term, count(*) AS n FROM {terms_sql("numbered")} GROUP BY ALL
    ),
    leaders AS (
        SELECT stock_code, burst, first(term ORDER BY n DESC, term) AS top_term
        FROM counts GROUP BY ALL
    )
    SELECT stock_code, min(published_at) AS burst_start, max(published_at) AS burst_end,
        count(*) AS n_records, top_term
    FROM numbered LEFT JOIN leaders USING (stock_code, burst)
    GROUP BY stock_code, burst, top_term HAVING n_records >= 3
"""

STREAM_REVISED_TERM_COUNTS_SQL = f"""
    SELECT term, stock_code, count(*) AS freq FROM {REVISED_TERMS} GROUP BY ALL
"""
