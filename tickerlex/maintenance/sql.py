"""DuckDB reference queries for the tests, expressing each update as a diff of two full builds."""

from tickerlex.plans.sql import (
    RECORDS,
    STOCK_COUNTS,
    TERMS,
    WORD_COUNTS,
    postings_sql,
    records_sql,
    terms_sql,
    word_counts_sql,
)

REVISED_LINES = """(
    WITH winners AS (
        SELECT * FROM line_revisions WHERE change_kind IN ('put', 'delete')
        QUALIFY
            row_number() OVER (PARTITION BY line_id ORDER BY revised_at DESC, revision_id DESC) = 1
    )
    SELECT line_id, raw_line FROM news_lines ANTI JOIN winners USING (line_id)
    UNION ALL
    SELECT line_id, raw_line FROM winners WHERE change_kind = 'put'
)"""

REVISED_TERMS = terms_sql(records_sql(REVISED_LINES))


def _build_edited_list_sql(table: str, list_name: str) -> str:
    return f"""(
        WITH winners AS (
            SELECT * FROM word_list_edits
            WHERE list_name = '{list_name}' AND change_kind IN ('add', 'remove')
            QUALIFY row_number() OVER (PARTITION BY term ORDER BY edited_at DESC, edit_id DESC) = 1
        )
        (SELECT term FROM {table} UNION SELECT term FROM winners)
        EXCEPT
        SELECT term FROM winners WHERE change_kind = 'remove'
    )"""


WORD_COUNT_UPSERT_SQL = f"""
    SELECT term, coalesce(was.freq, 0) AS old_freq, coalesce(now.freq, 0) AS new_freq
    FROM {WORD_COUNTS} AS was FULL JOIN {word_counts_sql(REVISED_LINES)} AS now USING (term)
    WHERE was.freq >= 100 OR now.freq >= 100
"""

INDEX_UPSERT_SQL = f"""
    SELECT term, stock_code,
        if(was.freq IS NULL, 'insert', if(now.freq IS NULL, 'delete', 'update')) AS change_kind,
        coalesce(was.freq, 0) AS old_freq, coalesce(now.freq, 0) AS new_freq, now.urls
    FROM {postings_sql(TERMS)} AS was
    FULL JOIN {postings_sql(REVISED_TERMS)} AS now USING (term, stock_code)
    WHERE was.freq IS DISTINCT FROM now.freq OR was.urls IS DISTINCT FROM now.urls
"""

_EDITED_TERMS = terms_sql(
    RECORDS,
    "title",
    _build_edited_list_sql("dict_terms", "dictionary"),
    _build_edited_list_sql("stop_terms", "stop"),
)

REINDEX_AFTER_LIST_EDITS_SQL = f"""
    WITH now AS (SELECT term, stock_code, count(*) AS freq FROM {_EDITED_TERMS} GROUP BY ALL)
    SELECT term, stock_code, coalesce(was.freq, 0) AS old_freq, coalesce(now.freq, 0) AS new_freq
    FROM {STOCK_COUNTS} AS was FULL JOIN now USING (term, stock_code)
    WHERE was.freq IS DISTINCT FROM now.freq
"""
