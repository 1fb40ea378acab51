"""Sample rows and helpers for the corpus tests. All texts are synthetic."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces \t and\r\nbreaks \n x  ",
    "It's THEY'RE we'll 'd ''s !'t 1've I 'm'",
    "end<|endoftext|><|startoftext|> start <|ENDOFTEXT|> <s> </s> <unk><|endoftext|>",
    "İstanbul ΟΔΟΣ ẞ e\u0301 \u212b \u1112\u1161\u11ab ﬁ",
    "no\u00a0break \u3000wide\u2028 \u0085x \x1c\x00 ▁mark▁ ▁▁",
    "高速公路涨停，2024年３月 ½ 👩\u200d👩\u200d👧",
    "a" * 3000 + " " + "ab" * 700 + " " * 300 + "!" * 257,
    "many words " * 30_000,
]


def make_edge_case_rows() -> list[tuple]:
    """Return `EDGE_CASE_TEXTS` as rows, plus a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
        (None, "no id"),
    ]


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("extra") for name in names})


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
