"""Character classes and column expressions for cleaning and tokenizing news text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
)

# The Han range U+4E00-U+9FA5, the ASCII characters retained by cleaning, and the field delimiter.
HAN = "\u4e00-\u9fa5"
ALLOWED_ASCII = " !\"#$%&'()*+,-./:" + string.digits + string.ascii_letters
DELIMITER = "  "

BYTE_ORDER_MARK = "\ufeff"

# Java regexes match enumerated ASCII characters with one bit set, much faster than chained ranges.
_NOISE_PATTERN = f"[^{re.escape(ALLOWED_ASCII)}{HAN}]"


def remove_non_han(text: Column | str) -> Column:
    """Remove non-Han characters, concatenating the remaining Han runs."""
    return regexp_replace(text, f"[^{HAN}]+", "")


def is_han(text: Column | str) -> Column:
    """Check whether the text is non-empty and contains only Han characters."""
    return regexp_like(text, lit(rf"\A[{HAN}]+\z"))


def is_han_character(column: str) -> Column:
    """Check whether the column value is exactly one Han character."""
    return expr(
        f"length(`{column}`) = 1 AND `{column}` BETWEEN '{HAN[0]}' AND '{HAN[-1]}'"
    )


def tabs_to_delimiters(text: Column | str) -> Column:
    """Replace each tab with the two-space delimiter."""
    return replace(text, lit("\t"), lit(DELIMITER))


def remove_noise(text: Column | str) -> Column:
    """Remove everything except Han characters and `ALLOWED_ASCII`."""
    return regexp_replace(text, f"{_NOISE_PATTERN}+", "")


def extract_noise_characters(text: Column | str) -> Column:
    """Return an array of the individual characters that `remove_noise` removes."""
    return _find_all(text, _NOISE_PATTERN)


def extract_word_runs(text: Column | str) -> Column:
    """Extract maximal Han runs and non-Han alphanumeric runs, in order."""
    return _find_all(text, rf"[{HAN}]+|[\p{{L}}\p{{Nd}}&&[^{HAN}]]+")


def extract_han_runs(text: Column | str) -> Column:
    """Extract maximal runs of Han characters, in order."""
    return _find_all(text, f"[{HAN}]+")


def split_by_script(text: Column | str) -> Column:
    """Split the text into alternating Han and non-Han runs, preserving every character."""
    return _find_all(text, f"[{HAN}]+|[^{HAN}]+")


def extract_lowercase_words(text: Column | str) -> Column:
    """Lowercase space-delimited text and tokenize it into maximal runs of letters."""
    # Without a collation, `lower` uses the system locale: a Turkish locale maps I to U+0131.
    lowered = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return _find_all(lowered, r"\p{L}+")


def _find_all(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)
