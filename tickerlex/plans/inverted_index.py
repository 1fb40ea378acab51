"""Build inverted indexes over news headlines and web page titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, substring_index

from tickerlex.functions.text import extract_lowercase_words
from tickerlex.operators.postings import collect_postings, sort_postings
from tickerlex.operators.records import Cleaning, parse_news
from tickerlex.operators.segmenter import (
    Segmenter,
    explode_terms_with_first_flag,
    explode_terms,
)
from tickerlex.runtime.partitioning import shuffles_sized_for
from tickerlex.runtime.scratch import materialize


def tokenize_headlines(
    lines: DataFrame, segmenter: Segmenter, clean: Cleaning = "line"
) -> DataFrame:
    """Parse the valid records and tokenize their titles into `terms`, excluding stop words."""
    return segmenter.terms(parse_news(lines, clean), "title")


def build_index_entries(
    lines: DataFrame, segmenter: Segmenter, clean: Cleaning = "line"
) -> DataFrame:
    """Return (`stock_code`, `url`, `term`) per occurrence, materializing the tokens for reuse."""
    headlines = tokenize_headlines(lines, segmenter, clean)
    return explode_terms(materialize(headlines.select("stock_code", "url", "terms")))


def inverted_index(
    lines: DataFrame, segmenter: Segmenter, clean: Cleaning = "line"
) -> DataFrame:
    """Return (`term`, `freq`, `stock_code`, `urls`) per headline term and stock, in index order."""
    return sort_postings(collect_postings(build_index_entries(lines, segmenter, clean)))


def stock_term_counts(headlines: DataFrame) -> DataFrame:
    """Count occurrences, records and distinct URLs per term and stock, without posting lists.

    Titles are partitioned by stock and URL before the explode to avoid shuffling a URL per term.
    """
    with shuffles_sized_for(headlines, growth=4):
        titles = headlines.groupBy("stock_code", "url", "terms").agg(
            count("*").alias("copies")
        )
        terms = explode_terms_with_first_flag(titles.repartition("stock_code", "url"))
        counts_by_url = terms.groupBy("term", "stock_code", "url").agg(
            F.sum("copies").alias("freq"),
            expr("sum(if(first_in_row, copies, 0)) AS n_records"),
        )
        counts = counts_by_url.groupBy("term", "stock_code").agg(
            F.sum("freq").alias("freq"),
            F.sum("n_records").alias("n_records"),
            count("url").alias("n_urls"),
        )
        return materialize(counts)


def page_title_index(pages: DataFrame) -> DataFrame:
    """Return (`term`, `host`, `freq`, `urls`) for the words in the first `<title>` of each page."""
    tokenized_pages = (
        pages.filter("contains(html, '<title>')")
        .selectExpr(
            "url",
            "regexp_extract(url, '://([^/?#]+)', 1) AS host",
            "substring(html, instr(html, '<title>') + length('<title>')) AS rest",
        )
        .filter("host <> '' AND contains(rest, '</title>')")
        .withColumn(
            "terms", extract_lowercase_words(substring_index("rest", "</title>", 1))
        )
    )
    entries = explode_terms(materialize(tokenized_pages.select("host", "url", "terms")))
    return collect_postings(entries, key="host").select("term", "host", "freq", "urls")
