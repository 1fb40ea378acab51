"""DuckDB reference queries for testing the analytics reports. Pairs use plain self-joins."""

from tickerlex.plans.sql import (
    ARTICLES,
    MONTH_OF_PUBLICATION,
    RECORDS,
    STOCK_COUNTS,
    TERMS,
    terms_sql,
)

TERM_DIRECTORY_SQL = f"""
    WITH placed AS (SELECT *, count(*) OVER (PARTITION BY term, stock_code) AS n FROM {TERMS})
    SELECT term, count(*) AS freq, count(DISTINCT line_id) AS n_records,
        count(DISTINCT stock_code) AS n_stocks, count(DISTINCT url) AS n_urls,
        first(stock_code ORDER BY n DESC, stock_code) AS top_stock, max(n) AS top_freq,
        min(published_at) AS first_published_at, max(published_at) AS last_published_at
    FROM placed GROUP BY term
"""

STOCK_KEYWORDS_SQL = f"""
    WITH scored AS (
        SELECT *, count(*) OVER (PARTITION BY term) AS n_stocks,
            freq * ln(count(DISTINCT stock_code) OVER () / n_stocks) AS score
        FROM {STOCK_COUNTS}
    )
    SELECT stock_code, (row_number() OVER best)::INT AS rank_no, term, freq, n_stocks, score
    FROM scored WINDOW best AS (PARTITION BY stock_code ORDER BY round(score, 6) DESC, term)
    QUALIFY rank_no <= 10
"""

SECTOR_MONTH_TOP_TERMS_SQL = f"""
    WITH labelled AS (
        SELECT term, coalesce(sector, 'unknown') AS s, {MONTH_OF_PUBLICATION} AS m
        FROM {TERMS} LEFT JOIN listed_stocks USING (stock_code)
    ), counts AS (
        SELECT ['sector_month', 'sector', 'month', 'total'][grouping(s, m) + 1] AS grain,
            coalesce(s, 'all') AS sector, coalesce(m, 'all') AS news_month, term, count(*) AS freq
        FROM labelled GROUP BY term, CUBE (s, m)
    )
    SELECT grain, sector, news_month,
        (row_number() OVER (same ORDER BY freq DESC, term))::INT AS rank_no,
        term, freq, freq / sum(freq) OVER same AS group_share
    FROM counts WINDOW same AS (PARTITION BY grain, sector, news_month) QUALIFY rank_no <= 10
"""

SECTOR_DISTINCTIVE_TERMS_SQL = f"""
    WITH classed AS MATERIALIZED (
        SELECT line_id, title, sector, count(*) OVER (PARTITION BY sector) AS n_sector,
            count(*) OVER () AS n
        FROM {RECORDS} JOIN listed_stocks USING (stock_code) WHERE sector IS NOT NULL
    ), holding AS (
        SELECT sector, term, n_sector, n, count(DISTINCT line_id) AS a
        FROM {terms_sql("classed")} GROUP BY ALL
    ), cells AS (
        SELECT *, sum(a) OVER (PARTITION BY term) - a AS b, n_sector - a AS c, n - a - b - c AS d
        FROM holding
    ), scored AS (
        SELECT *, n * (a * d - b * c) ^ 2 / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
        FROM cells WHERE a >= 5 AND a * d > b * c
    )
    SELECT sector, (row_number() OVER best)::INT AS rank_no, term, a AS n_records, chi_square
    FROM scored WINDOW best AS (PARTITION BY sector ORDER BY round(chi_square, 4) DESC, term)
    QUALIFY rank_no <= 20
"""

TRENDING_TERMS_SQL = f"""
    WITH dated AS MATERIALIZED (
        SELECT line_id, title, published_at::DATE AS news_day
        FROM {RECORDS} WHERE published_at IS NOT NULL
    ), all_days AS (
        SELECT news_day, count(*) AS n, coalesce(sum(count(*)) OVER earlier, 0) AS m
        FROM dated GROUP BY news_day
        WINDOW earlier AS (ORDER BY news_day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
    ), term_days AS (
        SELECT news_day, term, count(*) AS n_records,
            coalesce(sum(count(*)) OVER earlier, 0)::BIGINT AS n_before
        FROM (SELECT DISTINCT news_day, term, line_id FROM {terms_sql("dated")})
        GROUP BY news_day, term
        WINDOW earlier AS (
            PARTITION BY term ORDER BY news_day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING
        )
    )
    SELECT term_days.*, (n_records / n) / ((n_before + 1) / (m + 1)) AS lift
    FROM term_days JOIN all_days USING (news_day)
    WHERE n_records >= 5 AND n_records * (m + 1) >= 3 * n * (n_before + 1)
"""

MONTHLY_RANK_CHANGES_SQL = f"""
    WITH counts AS (
        SELECT date_trunc('month', published_at) AS first_day, term, count(*) AS freq
        FROM {TERMS} WHERE published_at IS NOT NULL GROUP BY ALL
    ), ranked AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY freq DESC, term) AS rank_no
        FROM counts
    )
    SELECT strftime(now.first_day, '%Y-%m') AS news_month, now.rank_no, now.term, now.freq,
        was.rank_no AS previous_rank, coalesce(was.freq, 0) AS previous_freq
    FROM ranked AS now
    LEFT JOIN ranked AS was
        ON was.term = now.term AND was.first_day + INTERVAL 1 MONTH = now.first_day
    WHERE now.rank_no <= 100
"""

VOCABULARY_GROWTH_SQL = f"""
    WITH seen AS (
        SELECT fetched_at::DATE AS fetch_day, term, stock_code,
            fetch_day = min(fetch_day) OVER (PARTITION BY term) AS new_term,
            fetch_day = min(fetch_day) OVER (PARTITION BY term, stock_code) AS new_posting
        FROM {TERMS}
    ), daily AS (
        SELECT fetch_day, count(*) AS n_occurrences, count(DISTINCT term) AS n_terms,
            count(DISTINCT term) FILTER (new_term) AS n_new_terms,
            count(DISTINCT (term, stock_code)) FILTER (new_posting) AS n_new_postings
        FROM seen GROUP BY fetch_day
    )
    SELECT *, (sum(n_new_terms) OVER (ORDER BY fetch_day))::BIGINT AS total_terms,
        (sum(n_new_postings) OVER (ORDER BY fetch_day))::BIGINT AS total_postings
    FROM daily
"""

TERM_COOCCURRENCE_SQL = f"""
    WITH held AS MATERIALIZED (
        SELECT line_id, term, count(*) OVER (PARTITION BY term) AS n
        FROM {TERMS} GROUP BY line_id, term
    ), pairs AS (
        SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
        FROM held AS a JOIN held AS b USING (line_id) WHERE a.term < b.term GROUP BY ALL
    )
    SELECT *, n_both * (SELECT count(DISTINCT line_id) FROM held) / (n_a * n_b) AS lift
    FROM pairs WHERE n_both >= 5
"""

FREQUENT_PHRASES_SQL = f"""
    WITH RECURSIVE
    placed_terms AS MATERIALIZED (SELECT line_id, stock_code, pos, term FROM {TERMS}),
    phrases(line_id, stock_code, pos, phrase, n_words) AS (
        SELECT *, 1 FROM placed_terms
        UNION ALL
        SELECT t.line_id, t.stock_code, t.pos, phrase || ' ' || term, n_words + 1
        FROM phrases AS p JOIN placed_terms AS t ON t.line_id = p.line_id AND t.pos = p.pos + 1
        WHERE n_words < 4
    )
    SELECT phrase, n_words, count(*) AS freq, count(DISTINCT stock_code) AS n_stocks
    FROM phrases WHERE n_words > 1 GROUP BY ALL HAVING freq >= 10
"""

FREQUENT_TERM_SETS_SQL = f"""
    WITH RECURSIVE articles AS MATERIALIZED (SELECT *, count(*) OVER () AS n_all FROM {ARTICLES}),
    held AS MATERIALIZED (SELECT DISTINCT url, n_all, term FROM {terms_sql("articles")}),
    grown(url, n_all, terms) AS (
        SELECT url, n_all, [term] FROM held
        UNION ALL
        SELECT url, n_all, terms || [term] FROM grown JOIN held USING (url, n_all)
        WHERE term > terms[-1] AND len(terms) < 4
        QUALIFY count(*) OVER (PARTITION BY terms, term) >= greatest(5, n_all / 2000)
    )
    SELECT array_to_string(terms, ' ') AS term_set, len(terms)::INT AS n_terms,
        count(*) AS n_articles, count(*) / n_all AS support
    FROM grown WHERE len(terms) > 1 GROUP BY terms, n_all
"""

TERM_TEXTRANK_SQL = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT term, lead(term) OVER (PARTITION BY line_id ORDER BY pos) AS neighbour
        FROM {TERMS} QUALIFY term <> neighbour
    ), links AS MATERIALIZED (
        SELECT term, neighbour, count(*) AS weight,
            sum(count(*)) OVER (PARTITION BY term) AS strength
        FROM (SELECT * FROM steps UNION ALL SELECT neighbour, term FROM steps)
        GROUP BY term, neighbour
    ), scores(term, iteration, score) AS (
        SELECT DISTINCT term, 0, 1::DOUBLE FROM links
        UNION ALL
        SELECT neighbour, iteration + 1, 0.15 + 0.85 * sum(score * weight / strength)
        FROM scores JOIN links USING (term) WHERE iteration < 20 GROUP BY neighbour, iteration
    )
    SELECT term, count(*) AS n_neighbours, sum(weight)::BIGINT AS strength, score
    FROM links JOIN scores USING (term) WHERE iteration = 20 GROUP BY term, score
"""

COMPANY_MENTIONS_SQL = f"""
    SELECT r.stock_code, s.stock_code AS mentioned_code, count(*) AS n_records,
        count(DISTINCT url) AS n_urls
    FROM {RECORDS} AS r JOIN listed_stocks AS s ON contains(title, company_name)
    WHERE company_name <> '' AND r.stock_code <> s.stock_code GROUP BY ALL
"""

CO_LISTED_STOCKS_SQL = f"""
    WITH listings AS MATERIALIZED (
        SELECT stock_code, url, count(*) OVER (PARTITION BY stock_code) AS n
        FROM {RECORDS} GROUP BY stock_code, url
    )
    SELECT a.stock_code AS stock_a, b.stock_code AS stock_b, count(*) AS n_shared,
        a.n + b.n - count(*) AS n_either, n_shared / n_either AS jaccard
    FROM listings AS a JOIN listings AS b USING (url) WHERE a.stock_code < b.stock_code
    GROUP BY stock_a, stock_b, a.n, b.n HAVING n_shared >= 2
"""

STOCK_GROUPS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([stock_a, stock_b]) AS stock_code, unnest([stock_b, stock_a]) AS other
        FROM ({CO_LISTED_STOCKS_SQL}) WHERE 50 * n_shared >= n_either
    ), reached(origin, stock_code) AS (
        SELECT DISTINCT stock_code, stock_code FROM {RECORDS}
        UNION
        SELECT origin, other FROM reached JOIN links USING (stock_code)
    )
    SELECT origin AS stock_code, min(reached.stock_code) AS group_code, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.stock_code = origin) AS n_links
    FROM reached GROUP BY origin
"""

LISTED_UNIT_VECTORS = f"""(
    WITH weights AS (
        SELECT stock_code, term, count(*) OVER (PARTITION BY stock_code) AS n_terms,
            freq * ln(count(DISTINCT stock_code) OVER () / count(*) OVER (PARTITION BY term)) AS w
        FROM {STOCK_COUNTS} SEMI JOIN listed_stocks USING (stock_code)
    )
    SELECT stock_code, term, n_terms, w / sqrt(sum(w * w) OVER (PARTITION BY stock_code)) AS weight
    FROM weights WHERE w > 0
)"""

SIMILAR_STOCKS_SQL = f"""
    WITH vectors AS MATERIALIZED {LISTED_UNIT_VECTORS},
    cosines AS (
        SELECT a.stock_code, b.stock_code AS peer_code, sum(a.weight * b.weight) AS cosine
        FROM vectors AS a JOIN vectors AS b USING (term) WHERE a.stock_code <> b.stock_code
        GROUP BY ALL
    )
    SELECT stock_code, (row_number() OVER best)::INT AS rank_no, peer_code, cosine
    FROM cosines WINDOW best AS (PARTITION BY stock_code ORDER BY round(cosine, 9) DESC, peer_code)
    QUALIFY rank_no <= 5
"""

NEWS_EVENTS_SQL = f"""
    WITH RECURSIVE mentions AS MATERIALIZED (
        SELECT DISTINCT news_day, term, line_id, stock_code, published_at, title
        FROM (SELECT *, published_at::DATE AS news_day FROM {TERMS})
        SEMI JOIN ({TRENDING_TERMS_SQL}) USING (news_day, term)
    ), titles AS MATERIALIZED (
        SELECT news_day, term, title, count(*) OVER (PARTITION BY news_day, term) AS n
        FROM mentions GROUP BY news_day, term, title
    ), links AS MATERIALIZED (
        SELECT news_day, a.term, b.term AS other
        FROM titles AS a JOIN titles AS b USING (news_day, title) WHERE a.term <> b.term
        GROUP BY news_day, a.term, b.term, a.n, b.n
        HAVING count(*) >= 3 AND 5 * count(*) >= a.n + b.n - count(*)
    ), reached(news_day, origin, term) AS (
        SELECT news_day, term, other FROM links
        UNION
        SELECT news_day, origin, other FROM reached JOIN links USING (news_day, term)
    ), members AS (
        SELECT news_day, origin AS term, string_agg(term, ' ' ORDER BY term) AS terms
        FROM reached GROUP BY news_day, origin
    ), reports AS (
        SELECT news_day, terms, line_id, stock_code, published_at, title,
            count(*) OVER (PARTITION BY news_day, terms, stock_code) AS n
        FROM mentions JOIN members USING (news_day, term)
        GROUP BY news_day, terms, line_id, stock_code, published_at, title HAVING count(*) >= 2
    )
    SELECT news_day, terms, count(*) AS n_records, count(DISTINCT stock_code) AS n_stocks,
        first(stock_code ORDER BY n DESC, stock_code) AS top_stock,
        first(line_id ORDER BY published_at, line_id) AS first_line_id,
        first(title ORDER BY published_at, line_id) AS first_title
    FROM reports GROUP BY news_day, terms
"""

STOCK_DAILY_NEWS_SIGNALS_SQL = f"""
    WITH items AS MATERIALIZED (
        SELECT stock_code, title, fetched_at::DATE AS fetch_day FROM {RECORDS}
        QUALIFY row_number() OVER (PARTITION BY stock_code, url ORDER BY fetched_at, line_id) = 1
    ), days AS (
        SELECT stock_code, fetch_day, count(*) AS n_items,
            coalesce(sum(count(*)) OVER earlier, 0)::BIGINT AS n_before
        FROM items GROUP BY stock_code, fetch_day
        WINDOW earlier AS (
            PARTITION BY stock_code ORDER BY fetch_day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING
        )
    ), uses AS (
        SELECT stock_code, fetch_day, term,
            fetch_day - lag(fetch_day) OVER (PARTITION BY stock_code, term ORDER BY fetch_day) gap
        FROM {terms_sql("items")} GROUP BY stock_code, fetch_day, term
    )
    SELECT days.*, 28 * n_items / (n_before + 1) AS attention, count(term) AS n_terms,
        count(term) FILTER (gap IS NULL OR gap > 28) AS n_fresh,
        n_fresh / nullif(n_terms, 0) AS novelty
    FROM days LEFT JOIN uses USING (stock_code, fetch_day)
    GROUP BY stock_code, fetch_day, n_items, n_before
"""
