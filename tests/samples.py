"""Small test inputs. The news, word lists and malformed text are all synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tickerlex.sources.tables import SCHEMAS

DICTIONARY = "高速 公路 高速公路 业绩 增长 公告 银行 甲乙银行 涨停 月日 股份 科技 研究 研究生 生命 重组".split()
STOP_WORDS = ["的", "得", "在"]

LINES = [
    "sh600001  2017-10-09  09:30  高速公路的业绩增长  http://n.example/1",
    "sh600001  2017-10-10  10:00  高速公路公告：高速公路涨停  http://n.example/2",
    "sz000002\t甲乙银行\t2017-10-10\t11:00\t银行业绩公告\thttp://n.example/3",
    "sz000002\t甲乙银行\t2017-10-11\t11:05\t10月11日高速公路涨停\thttp://n.example/a_b?id=4",
    "sh600001  2017-10-12  业绩",
    "sh600003  2017-10-12  12:00  银行 — 业绩  http://n.example/6",
    "sh600003  2017-10-13  12:00  公告  http://n.example/7\t\t",
    "  2017-10-13  13:00  公告  http://n.example/8",
    "sh6,04  2017-10-13  13:00  公告  http://n.example/9",
    "",
    "sh600003  2017-10-14  09:00  在的  http://n.example/11",
    "sz000002\t甲乙银行\t2017-10-14\t14:00\t涨停\t",
]

WORD_COUNT_FILE = (
    "5\t公告\n4\t业绩\n4\t高速公路\n3\t涨停\n3\t甲乙银行\n2\t银行\n1\t增长\n1\t月日\n"
)

INDEX_FILE = (
    "高速公路 3\tsh600001,http://n.example/1 http://n.example/2 http://n.example/2 \n"
    "高速公路 1\tsz000002,http://n.example/abid4 \n"
    "银行 1\tsz000002,http://n.example/3 \n"
    "涨停 1\tsh600001,http://n.example/2 \n"
    "涨停 1\tsz000002,http://n.example/abid4 \n"
    "月 1\tsz000002,http://n.example/abid4 \n"
    "日 1\tsz000002,http://n.example/abid4 \n"
    "增长 1\tsh600001,http://n.example/1 \n"
    "公告 1\tsh600001,http://n.example/2 \n"
    "公告 1\tsh600003,http://n.example/7 \n"
    "公告 1\tsz000002,http://n.example/3 \n"
    "业绩 1\tsh600001,http://n.example/1 \n"
    "业绩 1\tsh600003,http://n.example/6 \n"
    "业绩 1\tsz000002,http://n.example/3 \n"
    "14 1\tsz000002,涨停 \n"
    "11 1\tsz000002,http://n.example/abid4 \n"
    "10 1\tsz000002,http://n.example/abid4 \n"
    "00 1\tsz000002,涨停 \n"
)

# This wall-clock time does not exist in the test session's time zone.
FETCHED_AT = datetime(2024, 3, 10, 2, 30)


def make_line(
    title: str, code: str = "s1", url: str = "u1", at: str = "2024-03-10 02:15"
) -> str:
    """Build a well-formed news line with five tab-separated fields."""
    return "\t".join([code, *at.split(" "), title, url])


def make_news_rows(
    texts, first_id: int = 1, fetched_at: datetime = FETCHED_AT
) -> list[tuple]:
    return [
        (line_id, "feed", fetched_at, text)
        for line_id, text in enumerate(texts, first_id)
    ]


_BASE_ID = 10**12
_LONG_TITLE = "公告".join(f"w{i}" for i in range(300))
_EDGE_CASE_LINES = [
    *LINES,
    None,
    " " * 9,
    "\ufeff\ufeff" + make_line("业绩", url="http://n.example/x,7"),
    make_line("业绩", code=" s1"),
    make_line("业绩", url=" "),
    make_line("业绩", url="a b a"),
    make_line("", url="untitled"),
    make_line("研究生命\U00020000\U0001f600\x00\u2028ST科技 5.2%"),
    *(
        make_line("重组", at=at)
        for at in ["2023-02-30 10:00", "2024-02-29 24:00", "0000-01-01 00:00"]
    ),
    *(
        make_line("重组", at=at)
        for at in ["2024-2-9 10:00", "1500-01-01 00:00", "2999-12-31 23:59"]
    ),
    *(make_line(_LONG_TITLE + "x" * i, url=f"long{i}") for i in range(3)),
    *[make_line("高速公路涨停涨停的股份", url="copied")] * 250,
    *(make_line("股份", code=f"c{i}", url="front-page") for i in range(300)),
]

EDGE_CASE_ROWS = {
    "news_lines": [
        (_BASE_ID + i, "odd", FETCHED_AT + timedelta(hours=i % 2), text)
        for i, text in enumerate(_EDGE_CASE_LINES)
    ],
    "line_revisions": [
        (_BASE_ID, _BASE_ID, "put", FETCHED_AT, make_line("增长")),
        (_BASE_ID, _BASE_ID, "put", FETCHED_AT, make_line("增长")),
        (_BASE_ID + 1, _BASE_ID + 1, "put", FETCHED_AT, make_line("增长")),
        (_BASE_ID + 2, _BASE_ID + 1, "delete", FETCHED_AT, make_line("增长")),
        (_BASE_ID + 3, _BASE_ID + 2, "put", FETCHED_AT, None),
        (_BASE_ID + 4, _BASE_ID + 3, "PUT", FETCHED_AT, None),
        (_BASE_ID + 5, -1, "put", FETCHED_AT, make_line("生命")),
    ],
    "dict_terms": [
        (word,) for word in [*DICTIONARY, "公告", " 公告", "A股", "公告\n", "", None]
    ],
    "stop_terms": [(word,) for word in [*STOP_WORDS, "w7", " 股份", "", None]],
    "word_list_edits": [
        (_BASE_ID, "dictionary", "remove", "高速公路", FETCHED_AT),
        (_BASE_ID + 1, "stop", "add", "ST", FETCHED_AT),
        (_BASE_ID + 2, "stop", "add", "", FETCHED_AT),
        (_BASE_ID + 3, "stop", "remove", None, FETCHED_AT),
    ],
    "listed_stocks": [
        ("s1", "高速公路", "all"),
        ("c1", "公路", "unknown"),
        ("c2", "", None),
    ],
    "saved_searches": [
        (_BASE_ID, "涨停，涨停", "公告", None),
        (_BASE_ID + 1, "业绩", None, " s1"),
        (_BASE_ID + 2, "的", "的", ""),
        (_BASE_ID + 3, "ST科技 é５", None, None),
        (_BASE_ID + 4, None, None, "s1"),
    ],
    "headline_labels": [
        (_BASE_ID, "market", None),
        (_BASE_ID, "deals", "positive"),
        (-1, None, None),
    ],
    "hand_cut_titles": [
        (_BASE_ID, ["研究", "生命"]),
        (_BASE_ID + 1, []),
        (_BASE_ID + 2, ["研究", ""]),
    ],
    "documents": [
        (_BASE_ID, None),
        (_BASE_ID + 1, "THE Café3CAFÉ_e\u0301\u00a0" * 100),
    ],
    "pages": [
        (
            _BASE_ID,
            "x:///y://Host.example?q",
            "<TITLE>no</TITLE><title>One\nONE &amp;</title></title>",
        ),
        (_BASE_ID + 1, "http://h.example/", "<title>never closed"),
        (_BASE_ID + 2, None, "<title>no host</title>"),
    ],
}


def write_tables(
    output_dir: Path, extra_rows: dict, base_dir: Path, keep_base: bool = True
) -> str:
    """Copy the `base_dir` tables, or only their schemas, to `output_dir`, adding `extra_rows`."""
    for name in SCHEMAS:
        table = pq.read_table(base_dir / f"{name}.parquet").slice(
            0, None if keep_base else 0
        )
        rows = [dict(zip(table.column_names, row)) for row in extra_rows.get(name, [])]
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)
