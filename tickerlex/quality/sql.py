"""DuckDB reference SQL for the data quality audits, used by the tests."""

from tickerlex.plans.sql import (
    FIELDS,
    MONTH_OF_PUBLICATION,
    NOISE_PATTERN,
    RECORDS,
    TERMS,
    TOKENS,
    WORD_COUNTS,
    segment_runs_sql,
    fields_sql,
    keep_han_sql,
    matches_sql,
    unit_costs_sql,
)

TITLE_RUNS = (
    f"(SELECT *, unnest(regexp_extract_all(title, '[一-龥]+')) AS run FROM {RECORDS})"
)

_KNOWN_TERMS = "(SELECT term FROM dict_terms UNION SELECT term FROM stop_terms)"


def _segment_backward_sql(runs: str) -> str:
    """Build SQL that forward-matches the reversed text and dictionary, then reverses the result."""
    reversed_segmentation = segment_runs_sql(
        f"(SELECT reverse(run) AS run FROM {runs})",
        unit_costs_sql("(SELECT reverse(term) AS term FROM dict_terms)"),
    )
    return f"""(
        SELECT reverse(run) AS run, [reverse(w) FOR w IN list_reverse(words)] AS words
        FROM {reversed_segmentation}
    )"""


def _count_words_sql(segmented_runs: str) -> str:
    return f"""(
        SELECT term, count(*) AS freq
        FROM (SELECT unnest(words) AS term FROM all_runs JOIN {segmented_runs} USING (run)) GROUP BY term
    )"""


def _reestimate_counts_sql(counts: str) -> str:
    total = f"(SELECT coalesce(sum(freq), 0) + 1 FROM {counts})"
    costs = f"""(
        SELECT term, round(1000 * ln({total} / (coalesce(freq, 0) + 1))) AS cost
        FROM (SELECT term FROM {unit_costs_sql()}) FULL JOIN {counts} USING (term)
    )"""
    return _count_words_sql(
        segment_runs_sql("all_runs", costs, True, f"round(1000 * ln({total}))")
    )


FEED_QUALITY_REPORT_SQL = f"""
    WITH outcomes AS (
        SELECT *, CASE
            WHEN raw_line IS NULL THEN 'null_line'
            WHEN n_fields < 5 THEN 'too_few_fields'
            WHEN n_fields > 6 THEN 'too_many_fields'
            WHEN is_record THEN if(n_fields = 5, 'five_fields', 'six_fields')
            ELSE if(stock_code = '', 'empty_code', 'comma_in_code') END AS outcome
        FROM {FIELDS}
    )
    SELECT feed, outcome, count(*) AS n_lines, count(DISTINCT raw_line) AS n_distinct_lines,
        min(line_id) AS first_line_id,
        count(*) / sum(count(*)) OVER (PARTITION BY feed) AS feed_share
    FROM outcomes GROUP BY feed, outcome
"""

CLEANING_DAMAGE_AUDIT_SQL = f"""
    SELECT line_id, CASE
            WHEN NOT c.is_record THEN 'lost'
            WHEN NOT i.is_record THEN 'gained'
            WHEN c.title <> i.title THEN 'title'
            WHEN c.stock_code <> i.stock_code THEN 'code'
            WHEN c.url <> i.url THEN 'url' END AS damage,
        if(c.is_record, c.url, NULL) AS cleaned_url, if(i.is_record, i.url, NULL) AS intact_url
    FROM {FIELDS} AS c JOIN {fields_sql("news_lines", intact=True)} AS i USING (line_id)
    WHERE (c.is_record OR i.is_record) AND damage IS NOT NULL
"""

DELETED_CHARACTER_COUNTS_SQL = f"""
    SELECT unicode(deleted) AS code_point, count(*) AS freq, count(DISTINCT line_id) AS n_lines,
        count(DISTINCT feed) AS n_feeds
    FROM (SELECT *, unnest(regexp_extract_all(raw_line, '{NOISE_PATTERN}')) AS deleted FROM news_lines)
    WHERE deleted <> chr(9) GROUP BY code_point
"""

COUNT_INDEX_RECONCILIATION_SQL = f"""
    WITH indexed AS (SELECT term, count(*) AS freq FROM {TERMS} GROUP BY term)
    SELECT term, coalesce(counted.freq, 0) AS line_freq, coalesce(indexed.freq, 0) AS index_freq,
        line_freq - index_freq AS gap,
        if(index_freq = 0, 'count', if(line_freq = 0, 'index', 'both')) AS found_in
    FROM {WORD_COUNTS} AS counted FULL JOIN indexed USING (term) WHERE gap <> 0
"""

DICTIONARY_USAGE_SQL = f"""
    WITH entries AS (
        SELECT term, count(*) AS n_entries FROM dict_terms WHERE term IS NOT NULL GROUP BY term
    ), used AS (
        SELECT term, count(*) AS n FROM {TOKENS} WHERE term SIMILAR TO '[一-龥]+' GROUP BY term
    )
    SELECT term, n_entries, coalesce(n, 0) AS freq, CASE
        WHEN term NOT SIMILAR TO '[一-龥]+' THEN 'unusable'
        WHEN term IN (SELECT term FROM stop_terms) THEN 'stopped'
        WHEN n > 0 THEN 'used'
        WHEN term IN (SELECT term FROM {matches_sql(TITLE_RUNS, unit_costs_sql())}) THEN 'shadowed'
        ELSE 'absent' END AS status
    FROM entries LEFT JOIN used USING (term)
"""

DICTIONARY_COVERAGE_SQL = f"""
    SELECT coalesce(sector, 'unknown') AS sector, {MONTH_OF_PUBLICATION} AS news_month,
        count(*) AS n_tokens, sum(length(t.term))::BIGINT AS n_chars, count(s.term) AS n_stopped,
        count(*) - count(k.term) AS n_unknown, (n_chars - n_unknown) / n_chars AS coverage
    FROM {TOKENS} AS t
    LEFT JOIN listed_stocks USING (stock_code)
    LEFT JOIN (SELECT DISTINCT term FROM stop_terms) AS s ON s.term = t.term
    LEFT JOIN {_KNOWN_TERMS} AS k ON k.term = t.term
    WHERE t.term SIMILAR TO '[一-龥]+' GROUP BY 1, 2
"""

NEW_WORD_CANDIDATES_SQL = f"""
    WITH pieces AS MATERIALIZED (
        SELECT line_id, stock_code, title, unnest(runs) AS run,
            generate_subscripts(runs, 1) AS run_no
        FROM (SELECT *, regexp_extract_all(title, '[一-龥]+|[^一-龥]+') AS runs FROM {RECORDS})
    ), han_pieces AS (SELECT run FROM pieces WHERE run SIMILAR TO '[一-龥]+'),
    cut AS (
        SELECT *, unnest(coalesce(words, [run])) AS term, generate_subscripts(words, 1) AS word_no
        FROM pieces LEFT JOIN {segment_runs_sql("han_pieces", unit_costs_sql())} USING (run)
    ), placed AS (
        SELECT *, sum(length(term)) OVER (PARTITION BY line_id ORDER BY run_no, word_no)::INT AS p
        FROM cut
    ), unlisted AS (
        SELECT *, p - row_number() OVER (PARTITION BY line_id ORDER BY p) AS stretch
        FROM placed ANTI JOIN {_KNOWN_TERMS} USING (term) WHERE words IS NOT NULL
    ), stretches AS (
        SELECT stock_code, title, title[min(p):max(p)] AS candidate,
            ('^' || title)[min(p)] AS to_left, (title || '^')[max(p) + 1] AS to_right
        FROM unlisted GROUP BY line_id, stock_code, title, stretch HAVING count(*) >= 2
    )
    SELECT candidate, count(*) AS freq, count(DISTINCT title) AS n_titles,
        count(DISTINCT stock_code) AS n_stocks, count(DISTINCT to_left) AS n_left,
        count(DISTINCT to_right) AS n_right
    FROM stretches GROUP BY candidate HAVING n_titles >= 3
"""

STOP_WORD_CANDIDATES_SQL = f"""
    WITH shares AS (
        SELECT term, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY term) AS p,
            sum(count(*)) OVER (PARTITION BY stock_code) / sum(count(*)) OVER () AS q
        FROM {TERMS} GROUP BY term, stock_code
    ), scored AS (
        SELECT term, sum(n)::BIGINT AS freq, count(*) AS n_stocks, sum(least(p, q)) AS evenness
        FROM shares GROUP BY term HAVING freq >= 100
    )
    SELECT (row_number() OVER (ORDER BY round(evenness, 9) DESC, term))::INT AS rank_no, *
    FROM scored QUALIFY rank_no <= 100
"""

SEGMENTATION_AMBIGUITIES_SQL = f"""
    WITH all_runs AS MATERIALIZED (SELECT run, count(*) AS freq FROM {TITLE_RUNS} GROUP BY run)
    SELECT run AS han_run, array_to_string(f.words, ' ') AS forward_cut,
        array_to_string(b.words, ' ') AS backward_cut, freq
    FROM all_runs
    JOIN {segment_runs_sql("all_runs", unit_costs_sql())} AS f USING (run)
    JOIN {_segment_backward_sql("all_runs")} AS b USING (run)
    WHERE f.words <> b.words
"""

WORD_COUNT_FEWEST_WORDS_SQL = f"""
    WITH all_runs AS MATERIALIZED (SELECT {keep_han_sql("raw_line")} AS run FROM news_lines)
    SELECT term, fewest.freq, coalesce(greedy.freq, 0) AS greedy_freq
    FROM {_count_words_sql(segment_runs_sql("all_runs", unit_costs_sql(), cheapest=True))} AS fewest
    ANTI JOIN stop_terms USING (term)
    LEFT JOIN {WORD_COUNTS} AS greedy USING (term)
    WHERE fewest.freq >= 100
"""

WORD_COUNT_REESTIMATED_SQL = f"""
    WITH all_runs AS MATERIALIZED (SELECT run FROM {TITLE_RUNS}),
    counts_0 AS MATERIALIZED {_count_words_sql(segment_runs_sql("all_runs", unit_costs_sql()))},
    counts_1 AS MATERIALIZED {_reestimate_counts_sql("counts_0")},
    counts_2 AS MATERIALIZED {_reestimate_counts_sql("counts_1")},
    counts_3 AS MATERIALIZED {_reestimate_counts_sql("counts_2")}
    SELECT term, coalesce(counts_0.freq, 0) AS first_freq, coalesce(counts_3.freq, 0) AS freq
    FROM counts_0 FULL JOIN counts_3 USING (term)
    WHERE term NOT IN (SELECT term FROM stop_terms WHERE term IS NOT NULL)
"""

SEGMENTER_ACCURACY_SQL = f"""
    WITH samples AS MATERIALIZED (
        SELECT sample_id, words, array_to_string(words, '') AS run FROM hand_cut_titles
        WHERE len(words) > 0 AND len([w FOR w IN words IF w SIMILAR TO '[一-龥]+']) = len(words)
    ), methods AS (
        SELECT 'forward' AS cut_method, * FROM {segment_runs_sql("samples", unit_costs_sql())}
        UNION ALL SELECT 'backward', * FROM {_segment_backward_sql("samples")}
        UNION ALL SELECT 'fewest', * FROM {segment_runs_sql("samples", unit_costs_sql(), cheapest=True)}
    ), cuts AS (
        SELECT cut_method, sample_id, methods.words FROM samples JOIN methods USING (run)
        UNION ALL SELECT 'hand', sample_id, words FROM samples
    ), spans AS MATERIALIZED (
        SELECT cut_method, sample_id, word,
            sum(length(word)) OVER (PARTITION BY cut_method, sample_id ORDER BY i) AS word_end
        FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM cuts)
    ), hand AS (SELECT * FROM spans WHERE cut_method = 'hand'),
    totals AS (
        SELECT spans.cut_method, (SELECT count(*) FROM hand) AS n_true, count(*) AS n_cut,
            count(hand.word) AS n_right
        FROM spans LEFT JOIN hand USING (sample_id, word, word_end)
        WHERE spans.cut_method <> 'hand' GROUP BY spans.cut_method
    )
    SELECT *, n_right / n_cut AS word_precision, n_right / n_true AS word_recall,
        2 * n_right / (n_true + n_cut) AS f1
    FROM totals
"""
