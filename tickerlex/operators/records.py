"""Parse raw lines into news records.

A line has five fields (code, date, time, title, URL) or six (with a company name after the code),
separated by a tab or by two spaces.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    desc,
    explode,
    expr,
    get,
    split,
    when,
)

from tickerlex.functions import text
from tickerlex.functions.times import format_month, parse_minute
from tickerlex.operators.ranking import first_per_key
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize

Cleaning = Literal["line", "title"]

_HAS_VALID_LAYOUT = "n_fields IN (5, 6)"
_HAS_VALID_CODE = "stock_code <> '' AND NOT contains(stock_code, ',')"


def keep_han(df: DataFrame, col: str) -> DataFrame:
    """Remove all non-Han characters from a column."""
    return df.withColumn(col, text.remove_non_han(col))


def drop_byte_order_marks(df: DataFrame, col: str) -> DataFrame:
    """Remove leading byte-order marks from a column."""
    return df.withColumn(
        col, expr(f"trim(LEADING '{text.BYTE_ORDER_MARK}' FROM `{col}`)")
    )


def normalize_delimiters(df: DataFrame, col: str) -> DataFrame:
    """Replace each tab in a column with two spaces, so lines split on a single delimiter."""
    return df.withColumn(col, text.tabs_to_delimiters(col))


def strip_noise(df: DataFrame, col: str) -> DataFrame:
    """Remove garbled text, most punctuation and tabs from a column. Normalize delimiters first."""
    return df.withColumn(col, text.remove_noise(col))


def split_fields(df: DataFrame, col: str) -> DataFrame:
    """Add `fields` and `n_fields` by splitting on two spaces and dropping trailing empty fields."""
    # Lines never contain a newline, so it is a safe placeholder delimiter that `trim` can strip.
    newline_delimited = rf"replace(`{col}`, '{text.DELIMITER}', '\n')"
    fields = split(expr(rf"trim(TRAILING '\n' FROM {newline_delimited})"), "\n")
    # The explode blocks predicate pushdown. Without it, each filter on the fields would be pushed
    # down with its own copy of the cleaning and splitting expressions.
    return (
        df.withColumn("fields", explode(array(fields)))
        .withColumn("fields", expr("if(fields = array(''), array(), fields)"))
        .withColumn("n_fields", array_size("fields"))
    )


def keep_valid_records(df: DataFrame) -> DataFrame:
    """Keep the split lines that have five or six fields."""
    return df.filter(_HAS_VALID_LAYOUT)


def project_news(df: DataFrame) -> DataFrame:
    """Replace `fields` of either layout with `stock_code`, `published_at`, `title` and `url`."""
    date, time, title, url = (
        expr(f"get(fields, n_fields - {offset})") for offset in (4, 3, 2, 1)
    )
    return df.withColumns(
        {
            "stock_code": get("fields", 0),
            "published_at": parse_minute(date, time),
            "title": title,
            "url": url,
        }
    ).drop("fields")


def keep_valid_keys(df: DataFrame) -> DataFrame:
    """Drop rows that break the index format: an empty code, or a comma in the code or `term`."""
    df = df.filter(_HAS_VALID_CODE)
    return df.filter("NOT contains(term, ',')") if "term" in df.columns else df


def parse_fields(lines: DataFrame, clean: Cleaning = "line") -> DataFrame:
    """Parse every `raw_line` into the news columns without filtering invalid rows.

    `clean="line"` strips noise before splitting, which also alters URLs and can shift fields.
    `clean="title"` strips it from the title only and leaves the code and URL unchanged.
    """
    if clean not in ("line", "title"):
        raise ValueError(f"clean must be 'line' or 'title', not {clean!r}")
    df = lines.selectExpr("*", "raw_line AS _line")
    df = normalize_delimiters(drop_byte_order_marks(df, "_line"), "_line")
    if clean == "line":
        df = strip_noise(df, "_line")
    news = project_news(split_fields(df, "_line")).drop("_line")
    return strip_noise(news, "title") if clean == "title" else news


def is_valid_record() -> Column:
    """Return whether a row from `parse_fields` is a valid record. The result is never null."""
    return expr(f"coalesce({_HAS_VALID_LAYOUT} AND {_HAS_VALID_CODE}, false)")


def parse_news(lines: DataFrame, clean: Cleaning = "line") -> DataFrame:
    """Parse `lines` and return the valid records. Columns other than `raw_line` are preserved."""
    return keep_valid_keys(keep_valid_records(parse_fields(lines, clean))).drop(
        "raw_line"
    )


def split_valid_and_invalid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `parse_news` result and the unmodified rejected lines, parsing only once."""
    parsed = materialize(
        parse_fields(lines).withColumn(
            "raw_line", when(~is_valid_record(), F.col("raw_line"))
        )
    )
    invalid = parsed.filter(~is_valid_record()).select(*lines.columns)
    return parsed.filter(is_valid_record()).drop("raw_line"), invalid


def get_latest_articles(records: DataFrame) -> DataFrame:
    """Deduplicate by URL across all stocks, keeping the most recently fetched record."""
    return first_per_key(records, ["url"], [desc("fetched_at"), desc("line_id")])


def with_news_month(records: DataFrame) -> DataFrame:
    """Add `news_month`: the month of publication as `yyyy-MM`, or 'undated'."""
    return records.withColumn("news_month", format_month("published_at"))


def with_sector(df: DataFrame, listed_stocks: DataFrame) -> DataFrame:
    """Add the `sector` of each row's `stock_code`, or 'unknown' if it has none or is unlisted."""
    sectors = broadcast_if_small(listed_stocks.select("stock_code", "sector"))
    return df.join(sectors, "stock_code", "left").fillna("unknown", ["sector"])
