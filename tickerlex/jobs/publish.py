"""Jobs that publish the records and the index as tables, overwriting any previous version."""

from pyspark.sql import DataFrame

from tickerlex.operators.postings import join_urls, posting_order, posting_pages
from tickerlex.operators.records import split_valid_and_invalid_lines, parse_news
from tickerlex.operators.segmenter import Segmenter, explode_terms_with_positions
from tickerlex.plans.inverted_index import build_index_entries
from tickerlex.runtime.partitioning import estimate_num_partitions
from tickerlex.runtime.scratch import materialize, scratch_scope
from tickerlex.sources.lines import read_numbered_lines
from tickerlex.sources.result_files import parse_postings
from tickerlex.sources.store import Store, Table
from tickerlex.sources.tables import SCHEMAS

RECORDS = Table(
    "records",
    "line_id bigint, n_fields int, stock_code string, published_at timestamp_ntz, title string,"
    " url string",
)
QUARANTINE = Table("quarantine", SCHEMAS["news_lines"])
TERM_POSITIONS = Table(
    "term_positions",
    "term string, stock_code string, line_id bigint, pos int, url string",
)
POSTING_PAGES = Table(
    "posting_pages",
    "term string, stock_code string, page_no bigint, freq bigint, n_urls int, urls string",
)
LOADED_POSTINGS = Table(
    "loaded_postings",
    "line_no bigint, term string, stock_code string, freq bigint, n_urls bigint,"
    " n_distinct_urls bigint, consistent boolean",
)
LOADED_URLS = Table("loaded_urls", "line_no bigint, url string, copies bigint")


def publish_records(lines: DataFrame, store: Store) -> None:
    """Write valid records to RECORDS and invalid lines, unchanged, to QUARANTINE."""
    with scratch_scope(store.spark):
        records, invalid_lines = split_valid_and_invalid_lines(lines)
        store.commit(replace={RECORDS: records, QUARANTINE: invalid_lines})


def publish_term_positions(
    lines: DataFrame, segmenter: Segmenter, store: Store
) -> None:
    """Write TERM_POSITIONS with one row per term occurrence.

    Sorting by term lets lookups skip row groups that do not contain it. The remaining sort columns
    let a hot term span multiple files.
    """
    records = parse_news(lines).select("stock_code", "line_id", "url", "title")
    with scratch_scope(store.spark):
        segmented = materialize(
            segmenter.terms(records, "title", keep_gaps=True).drop("title")
        )
        store.commit(
            replace={
                TERM_POSITIONS: explode_terms_with_positions(segmented).orderBy(
                    "term", "line_id", "pos"
                )
            }
        )


def publish_posting_pages(
    lines: DataFrame, segmenter: Segmenter, store: Store, page_size: int = 100
) -> None:
    """Write POSTING_PAGES to one directory, range-partitioned so file names follow index order."""
    with scratch_scope(store.spark):
        pages = join_urls(
            posting_pages(build_index_entries(lines, segmenter), page_size)
        )
        sort_keys = *posting_order(), "page_no"
        partitioned = pages.repartitionByRange(
            estimate_num_partitions(pages), *sort_keys
        )
        store.commit(
            replace={POSTING_PAGES: partitioned.sortWithinPartitions(*sort_keys)}
        )


def load_index_file(path: str, store: Store) -> None:
    """Load a saved index file or directory into LOADED_POSTINGS and its URL lists into LOADED_URLS.

    Postings whose URL count differs from `freq` are flagged as inconsistent. This happens when a
    URL was blank or contained a space, which the text format cannot represent. URLs are counted
    within each row to avoid a shuffle.
    """
    # A generator stops Catalyst from inlining the sort into every iteration of the lambdas below.
    sorted_urls = (
        "explode(array(sort_array(array_remove(split(urls, ' '), '')))) AS urls"
    )
    run_starts = (
        "filter(transform(urls, (url, i) -> i), i -> NOT urls[i] <=> get(urls, i - 1))"
    )
    run_length = "bigint(nvl(get(firsts, n + 1), size(urls)) - i)"
    runs = (
        f"transform(firsts, (i, n) -> struct(urls[i] AS url, {run_length} AS copies))"
    )
    with scratch_scope(store.spark):
        lines = (
            parse_postings(read_numbered_lines(store.spark, path))
            .selectExpr("* EXCEPT (urls)", sorted_urls)
            .selectExpr("*", f"explode(array({run_starts})) AS firsts")
        )
        postings = lines.selectExpr(
            "*",
            "size(urls) AS n_urls",
            "size(firsts) AS n_distinct_urls",
            "size(urls) = freq AS consistent",
        )
        urls = lines.selectExpr("line_no", f"inline({runs})")
        store.commit(replace={LOADED_POSTINGS: postings, LOADED_URLS: urls})
