"""DuckDB reference queries for testing the output of the batch jobs."""

from tickerlex.plans.sql import (
    FIELDS,
    LINE_WORDS,
    RECORDS,
    TERMS,
    WORD_COUNTS,
    numbered_postings_sql,
    postings_sql,
    ranked_words_sql,
    records_sql,
    terms_sql,
    word_counts_sql,
)

WORD_COUNT_JOB_SQL = ranked_words_sql(WORD_COUNTS)

TITLE_WORD_COUNT_JOB_SQL = ranked_words_sql(
    word_counts_sql(f"(SELECT title FROM {FIELDS} WHERE n_fields IN (5, 6))", "title")
)

INVERTED_INDEX_JOB_SQL = numbered_postings_sql(TERMS)

INVERTED_INDEX_INTACT_URLS_JOB_SQL = numbered_postings_sql(
    terms_sql(records_sql("news_lines", intact=True))
)

WORD_COUNT_FILES_MERGE_SQL = f"""
    SELECT term, sum(n)::BIGINT AS freq, count(*) AS n_months, max(n) AS peak_freq
    FROM (SELECT term, count(*) AS n FROM {LINE_WORDS} GROUP BY term, strftime(fetched_at, '%Y-%m'))
    GROUP BY term HAVING freq >= 100
"""

INDEX_FILE_LOAD_SQL = f"""
    SELECT term, stock_code, freq, len(pieces) AS n_urls,
        len(list_distinct(pieces)) AS n_distinct_urls, len(pieces) = freq AS consistent
    FROM (SELECT *, regexp_extract_all(urls, '[^ ]+') AS pieces FROM {postings_sql(TERMS)})
"""

PARSE_NEWS_RECORDS_SQL = f"""
    SELECT line_id, n_fields, stock_code, published_at, title, url FROM {RECORDS}
"""

HEADLINE_TERMS_SQL = f"SELECT term, stock_code, line_id, pos, url FROM {TERMS}"

PAGED_POSTINGS_SQL = f"""
    WITH placed AS (
        SELECT term, stock_code, url, count(*) OVER (PARTITION BY term, stock_code) AS freq,
            (row_number() OVER (PARTITION BY term, stock_code ORDER BY url) + 99) // 100 AS page_no
        FROM {TERMS}
    )
    SELECT term, stock_code, page_no, freq, count(*)::INT AS n_urls,
        string_agg(url, ' ' ORDER BY url) AS urls
    FROM placed GROUP BY term, stock_code, page_no, freq
"""

INDEX_FILES_MERGE_SQL = r"""
    WITH parsed AS (
        SELECT unnest(regexp_extract(
            ltrim(raw_line, chr(65279)), '(?s)^([^ \t]+) ([0-9]{1,10})\t([^,]+),(.*)$',
            ['term', 'stated', 'stock_code', 'rest']))
        FROM saved_index_lines
    ), merged AS (
        SELECT term, sum(stated::BIGINT)::BIGINT AS freq, stock_code,
            list_sort(flatten(list(regexp_extract_all(rest, '[^ ]+')))) AS pieces
        FROM parsed WHERE term <> '' GROUP BY term, stock_code
    )
    SELECT row_number() OVER (ORDER BY term DESC, freq DESC, stock_code) AS line_no,
        term, freq, stock_code, coalesce(array_to_string(pieces, ' '), '') AS urls
    FROM merged
"""

DICTIONARY_BOOTSTRAP_JOB_SQL = f"""
    WITH places AS MATERIALIZED (
        SELECT *, row_number() OVER () AS place FROM (
            SELECT run, unnest(range(1, length(run) + 1)) AS p
            FROM (SELECT DISTINCT title FROM {RECORDS}),
                unnest(regexp_extract_all(title, '[一-龥]+')) AS runs(run))
    ), strings AS MATERIALIZED (
        SELECT substr(run, p, size) AS term, if(p > 1, run[p - 1], place::VARCHAR) AS preceding,
            if(p + size <= length(run), run[p + size], place::VARCHAR) AS following
        FROM places, range(1, 8) AS sizes(size) WHERE p + size <= length(run) + 1
    ), counts AS MATERIALIZED (
        SELECT term, count(*) AS freq FROM strings GROUP BY term HAVING freq >= 5
    ), entropies AS (
        SELECT term, entropy(preceding) * ln(2) AS left_entropy,
            entropy(following) * ln(2) AS right_entropy
        FROM strings SEMI JOIN counts USING (term) GROUP BY term
    ), cohesions AS (
        SELECT w.term, w.freq,
            min(w.freq * (SELECT count(*) FROM places) / (a.freq * b.freq)) AS cohesion
        FROM (SELECT *, unnest(range(1, length(term))) AS cut FROM counts) AS w
        JOIN counts AS a ON a.term = left(w.term, cut)
        JOIN counts AS b ON b.term = substr(w.term, cut + 1)
        GROUP BY w.term, w.freq
    )
    FROM cohesions JOIN entropies USING (term)
    WHERE cohesion >= 50 AND round(least(left_entropy, right_entropy), 6) >= 1
"""
