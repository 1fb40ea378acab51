"""DuckDB reference implementations of the core queries, used in tests to verify the Spark results.

The functions return subqueries reused by every package's `sql` module. They share no code with the
Spark operators: text is segmented by a recursive CTE over a join with the dictionary.
"""

NOISE_PATTERN = "[^a-zA-Z0-9一-龥 -/:]"
WORD_RUN_PATTERN = r"[一-龥]+|(?:[^\P{L}一-龥]|\p{Nd})+"
MONTH_OF_PUBLICATION = "coalesce(strftime(published_at, '%Y-%m'), 'undated')"


def keep_han_sql(text: str) -> str:
    return f"regexp_replace({text}, '[^一-龥]', '', 'g')"


def strip_noise_sql(text: str) -> str:
    return f"regexp_replace({text}, '{NOISE_PATTERN}', '', 'g')"


def fields_sql(lines: str, intact: bool = False) -> str:
    """Return SQL that adds `fields`, `n_fields`, the news columns and `is_record` to every line."""
    line_expr = "replace(ltrim(raw_line, chr(65279)), chr(9), '  ')"
    return f"""(
        WITH split AS (
            SELECT *, string_split({line_expr if intact else strip_noise_sql(line_expr)}, '  ') AS pieces
            FROM {lines}
        ), trimmed AS (
            SELECT * EXCLUDE (pieces),
                pieces[:list_max(list_transform(pieces, lambda x, i: if(x = '', 0, i)))] AS fields
            FROM split
        )
        SELECT *, len(fields)::INT AS n_fields, fields[1] AS stock_code, fields[-1] AS url,
            {strip_noise_sql("fields[-2]")} AS title,
            CASE WHEN regexp_full_match(fields[-4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    AND fields[-4] >= '0001'
                    AND regexp_full_match(fields[-3], '([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN try_strptime(fields[-4] || fields[-3], '%Y-%m-%d%H:%M') END AS published_at,
            coalesce(len(fields) IN (5, 6) AND regexp_full_match(fields[1], '[^,]+'), false)
                AS is_record
        FROM trimmed
    )"""


def records_sql(lines: str, intact: bool = False) -> str:
    return f"(SELECT * EXCLUDE (raw_line, fields) FROM {fields_sql(lines, intact)} WHERE is_record)"


def unit_costs_sql(dictionary: str = "dict_terms") -> str:
    return f"(SELECT DISTINCT term, 1 AS cost FROM {dictionary} WHERE term SIMILAR TO '[一-龥]+')"


def matches_sql(runs: str, costs: str) -> str:
    """Return SQL selecting (`run`, `p`, `term`, `cost`) per match of a `costs` term in a `run`."""
    return f"""(
        WITH listed AS MATERIALIZED {costs},
        sizes AS (SELECT DISTINCT term[1] AS initial, length(term) AS size FROM listed),
        places AS (
            SELECT run, unnest(string_split(run, '')) AS initial,
                unnest(range(1, length(run) + 1)) AS p
            FROM {runs}
        ), proposed AS MATERIALIZED (
            SELECT run, p, substr(run, p, size) AS term
            FROM places JOIN sizes USING (initial) WHERE length(term) = size
        )
        SELECT run, p, term, cost FROM proposed JOIN listed USING (term)
    )"""


# Both queries return `steps`: the length of the word selected at each position of a run.
_LONGEST_MATCH_STEPS = """
    SELECT run, list_transform(options, lambda here: list_max([o[2] FOR o IN here])) AS steps
    FROM lattice
"""
_MIN_COST_STEPS = """
    WITH RECURSIVE solved(run, options, best) AS (
        SELECT run, options, [[0, 0]]::BIGINT[][] FROM lattice
        UNION ALL
        SELECT run, options[:-2],
            [list_min([[o[1] + best[o[2]][1], -o[2]] FOR o IN options[-1]])] || best
        FROM solved WHERE len(options) > 0
    )
    SELECT run, [-b[2] FOR b IN best] AS steps FROM solved WHERE len(options) = 0
"""


def segment_runs_sql(
    runs: str, costs: str, cheapest: bool = False, single_cost: str = "1"
) -> str:
    """Return SQL segmenting each distinct Han `run` into `words`.

    Uses forward maximum matching, or minimum-cost segmentation if `cheapest` is set.
    """
    return f"""(
        WITH RECURSIVE texts AS MATERIALIZED (SELECT DISTINCT run FROM {runs} WHERE run <> ''),
        edges AS (
            SELECT run, p, [cost::BIGINT, length(term)] AS edge FROM {matches_sql("texts", costs)}
            UNION ALL
            SELECT run, unnest(range(1, length(run) + 1)), [{single_cost}::BIGINT, 1] FROM texts
        ), lattice AS (
            SELECT run, list(here ORDER BY p) AS options
            FROM (SELECT run, p, list(edge) AS here FROM edges GROUP BY ALL) GROUP BY run
        ), chosen AS ({_MIN_COST_STEPS if cheapest else _LONGEST_MATCH_STEPS}),
        walk(run, steps, p) AS (
            SELECT run, steps, 1::BIGINT FROM chosen
            UNION ALL
            SELECT run, steps, p + steps[p] FROM walk WHERE p + steps[p] <= length(run)
        )
        SELECT run, list(substr(run, p, steps[p]) ORDER BY p) AS words FROM walk GROUP BY run
    )"""


def tokens_sql(source: str, text: str = "title", dictionary: str = "dict_terms") -> str:
    """Return SQL selecting the columns of `source` plus `term` and `pos` per token of `text`."""
    han_runs = "(SELECT run FROM placed WHERE run SIMILAR TO '[一-龥]+')"
    return f"""(
        WITH source AS MATERIALIZED (
            SELECT *, row_number() OVER () AS source_row,
                regexp_extract_all({text}, '{WORD_RUN_PATTERN}') AS runs
            FROM {source}
        ), placed AS (
            SELECT source_row, unnest(runs) AS run, generate_subscripts(runs, 1) AS run_no
            FROM source
        ), joined AS (
            SELECT source_row, flatten(list(coalesce(words, [run]) ORDER BY run_no)) AS tokens
            FROM placed LEFT JOIN {segment_runs_sql(han_runs, unit_costs_sql(dictionary))} USING (run)
            GROUP BY source_row
        )
        SELECT * EXCLUDE (runs, tokens), unnest(tokens) AS term,
            generate_subscripts(tokens, 1)::INT AS pos
        FROM source JOIN joined USING (source_row)
    )"""


def terms_sql(
    source: str,
    text: str = "title",
    dictionary: str = "dict_terms",
    stop_list: str = "stop_terms",
) -> str:
    return f"(SELECT * FROM {tokens_sql(source, text, dictionary)} ANTI JOIN {stop_list} USING (term))"


def word_counts_sql(lines: str, text: str = "raw_line") -> str:
    return f"(SELECT term, count(*) AS freq FROM {terms_sql(lines, keep_han_sql(text))} GROUP BY term)"


def postings_sql(terms: str) -> str:
    return f"""(
        SELECT term, count(*) AS freq, stock_code, string_agg(url, ' ' ORDER BY url) AS urls
        FROM {terms} GROUP BY term, stock_code
    )"""


def ranked_words_sql(counts: str, rank_col: str = "line_no") -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY freq DESC, term) AS {rank_col}, freq, term
        FROM {counts} WHERE freq >= 100
    """


def numbered_postings_sql(terms: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY term DESC, freq DESC, stock_code) AS line_no, *
        FROM {postings_sql(terms)}
    """


FIELDS = fields_sql("news_lines")
RECORDS = records_sql("news_lines")
TOKENS = tokens_sql(RECORDS)
TERMS = terms_sql(RECORDS)
LINE_WORDS = terms_sql("news_lines", keep_han_sql("raw_line"))
WORD_COUNTS = word_counts_sql("news_lines")
STOCK_COUNTS = f"(SELECT term, stock_code, count(*) AS freq FROM {TERMS} GROUP BY ALL)"
ARTICLES = f"""(
    SELECT url, title FROM {RECORDS}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, line_id DESC) = 1
)"""

READ_LINES_SQL = """
    SELECT ltrim(raw_line, chr(65279)) AS raw_line FROM news_lines WHERE raw_line IS NOT NULL
"""

KEEP_HAN_SQL = (
    f"SELECT line_id, {keep_han_sql('raw_line')} AS line_text FROM news_lines"
)

NORMALIZE_DELIMITERS_SQL = """
    SELECT line_id, replace(raw_line, chr(9), '  ') AS line_text FROM news_lines
"""

STRIP_NOISE_SQL = f"""
    SELECT line_id, {strip_noise_sql("line_text")} AS line_text FROM ({NORMALIZE_DELIMITERS_SQL})
"""

SPLIT_FIELDS_SQL = f"""
    SELECT line_id, n_fields, if(n_fields = 0, '', array_to_string(fields, '|')) AS fields
    FROM {FIELDS}
"""

KEEP_VALID_RECORDS_SQL = f"SELECT * FROM ({SPLIT_FIELDS_SQL}) WHERE n_fields IN (5, 6)"

PROJECT_NEWS_SQL = (
    f"SELECT line_id, stock_code, title, url FROM {FIELDS} WHERE n_fields IN (5, 6)"
)

KEEP_VALID_KEYS_SQL = f"SELECT line_id, stock_code, title, url FROM {RECORDS}"

SEGMENT_SQL = f"SELECT line_id, pos, term FROM {tokens_sql('news_lines', keep_han_sql('raw_line'))}"

REMOVE_STOPWORDS_SQL = f"SELECT line_id, pos, term FROM {LINE_WORDS}"

COUNT_TERMS_SQL = f"SELECT term, freq FROM {WORD_COUNTS}"

MIN_FREQUENCY_SQL = f"SELECT term, freq FROM {WORD_COUNTS} WHERE freq >= 100"

SORT_BY_FREQUENCY_SQL = f"SELECT freq, term FROM {WORD_COUNTS} ORDER BY freq DESC, term"

WORD_COUNT_SQL = (
    f"SELECT freq, term FROM {WORD_COUNTS} WHERE freq >= 100 ORDER BY freq DESC, term"
)

COUNT_TERMS_BY_SQL = f"SELECT * FROM {STOCK_COUNTS}"

SORT_POSTINGS_SQL = (
    f"SELECT * FROM {STOCK_COUNTS} ORDER BY term DESC, freq DESC, stock_code"
)

COLLECT_POSTINGS_SQL = f"SELECT * FROM {postings_sql(TERMS)}"

INVERTED_INDEX_SQL = f"{COLLECT_POSTINGS_SQL} ORDER BY term DESC, freq DESC, stock_code"

WRITE_WORD_COUNTS_SQL = f"""
    SELECT line_no, freq || chr(9) || term AS line_text FROM ({ranked_words_sql(WORD_COUNTS)})
"""

WRITE_POSTINGS_SQL = f"""
    SELECT line_no, term || ' ' || freq || chr(9) || stock_code || ',' || urls || ' ' AS line_text
    FROM ({numbered_postings_sql(TERMS)})
"""

SEGMENT_HEADLINES_SQL = f"SELECT line_id, pos, term AS token FROM {TOKENS}"

STOCK_TERM_COUNTS_SQL = f"""
    SELECT term, stock_code, count(*) AS freq, count(DISTINCT line_id) AS n_records,
        count(DISTINCT url) AS n_urls
    FROM {TERMS} GROUP BY ALL
"""

ARTICLE_WORD_COUNT_SQL = f"""
    SELECT term, count(*) AS freq, count(DISTINCT url) AS n_articles
    FROM {terms_sql(ARTICLES)} GROUP BY term HAVING freq >= 100
"""

THRESHOLD_SWEEP_SQL = f"""
    SELECT freq AS k, count(*) AS n_terms,
        (sum(count(*)) OVER (ORDER BY freq DESC))::BIGINT AS terms_kept,
        (sum(sum(freq)) OVER (ORDER BY freq DESC))::BIGINT AS occurrences_kept,
        occurrences_kept / sum(sum(freq)) OVER () AS share_kept
    FROM {WORD_COUNTS} GROUP BY freq
"""

_DOCUMENT_COUNTS = r"""(
    SELECT term, count(*) AS freq
    FROM (SELECT unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term FROM documents)
    WHERE term NOT IN ('the', 'and', 'of', 'de', 'la', 'der') GROUP BY term
)"""

DOCUMENT_WORD_COUNT_SQL = ranked_words_sql(_DOCUMENT_COUNTS, "rank_no")

PAGE_TITLE_INDEX_SQL = r"""
    WITH titled AS (
        SELECT url, regexp_extract(url, '://([^/?#]+)', 1) AS host,
            regexp_extract(html, '(?s)<title>(.*?)</title>', 1) AS title
        FROM pages
    )
    SELECT term, host, count(*) AS freq, string_agg(url, ' ' ORDER BY url) AS urls
    FROM (SELECT *, unnest(regexp_extract_all(lower(title), '\p{L}+')) AS term FROM titled)
    WHERE host <> '' GROUP BY term, host
"""
