"""Classify URLs by explicit rules, falling back to a learned tree of path templates.

Each host has a tree with one level per path segment. Numbers and long identifiers are first
replaced with placeholders. Then, level by level, rare segments become the wildcard `*`, and sibling
branches with statistically similar labels are merged along with their subtrees. A template is
blocked when its purity, the smoothed bad-page rate, is high.

Everything is a DataFrame aggregation or join. URLs are pre-aggregated by normalized path (`shape`),
and no window or collected list spans a host, so the job tolerates any amount of host skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    when,
)

from tickerlex.operators.counts import with_group_totals
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: Literal["allow", "block"]


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    A segment needs `min_urls` URLs to stay literal. A branch differs from a group of branches when
    its bad-page rate is more than `z` standard errors from the group's. A branch is extended while
    at least `min_urls` URLs continue below it. Rarer suffixes collapse into `**`, as do segments
    beyond `max_depth` if it is set. Purity is smoothed with `prior_weight` pseudo-counts at the
    host's rate, which is smoothed in the same way towards the global rate. Templates with a purity
    of at least `block_purity` are blocked.
    """

    min_urls: int = 10
    z: float = 3.0
    max_depth: int | None = None
    prior_weight: float = 5.0
    block_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    page_id: str = "page_id",
    url: str = "url",
    is_bad: str = "is_bad",
) -> DataFrame:
    """Return (`page_id`, `host`, `path`, `rule`, `verdict`, `template`, `purity`) for every row.

    `is_bad` is the label column, null for unlabelled pages. The longest matching rule takes
    precedence, with ties broken by rule order. A null URL, or one without `://`, has an empty host
    and path. Duplicate rows are counted and preserved, ids may be null, other columns are ignored,
    and empty input returns no rows. Without labels every template has purity 0.
    """
    url_or_empty = coalesce(url, lit(""))
    host = regexp_extract(url_or_empty, _URL_PATTERN, 1)
    path = regexp_extract(url_or_empty, _URL_PATTERN, 2)
    parsed = pages.select(
        col(page_id).alias("page_id"),
        translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"),
        path.alias("path"),
        col(is_bad).cast("boolean").alias("is_bad"),
    ).withColumn("shape", _normalize_path(col("path"), settings.max_depth))
    shapes = parsed.groupBy("host", "shape").agg(
        count("*").alias("n_urls"),
        count("is_bad").alias("n_labelled"),
        count_if("is_bad").alias("n_bad"),
    )
    templates = materialize(
        _with_purity(_build_template_trees(shapes, settings), settings)
    )
    template_verdict = when(col("purity") >= settings.block_purity, "block").otherwise(
        "allow"
    )
    return (
        parsed.join(broadcast_if_small(templates), ["host", "shape"], "left")
        .withColumn("fit", _match_longest_rule(rules))
        .withColumn("verdict", coalesce("fit.verdict", template_verdict))
        .select("page_id", "host", "path", "fit.rule", "verdict", "template", "purity")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for host, path, verdict in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _normalize_path(path: Column, max_depth: int | None) -> Column:
    """Replace identifiers with `{id}`, numbers with `{n}` and segments past `max_depth` with `**`."""
    if max_depth is not None:
        path = regexp_replace(path, rf"(?s)^((?:/[^/]*+){{{max_depth}}})/.*", "$1/**")
    return regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _build_template_trees(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add each shape's `template`, consuming its segments (`rest`) one branch point at a time."""
    shapes = shapes.withColumns({"template": lit(""), "rest": split("shape", "/")})
    shapes = materialize(shapes.withColumn("rest", _drop_leading_segments("1")))
    while not shapes.filter("size(rest) > 0").isEmpty():
        shapes = materialize(_extend_common_prefixes(shapes, settings))
        with_segment = shapes.withColumn("segment", get("rest", 0))
        branching_shapes = with_segment.filter("segment IS NOT NULL")
        if branching_shapes.isEmpty():
            break
        suffix_sql = "if(segment IS NULL, '', '/' || coalesce(branch, '*'))"
        shapes = materialize(
            with_segment.join(
                _assign_branches(branching_shapes, settings),
                ["host", "template", "segment"],
                "left",
            )
            .withColumns(
                {
                    "template": expr(f"template || {suffix_sql}"),
                    "rest": _drop_leading_segments("1"),
                }
            )
            .drop("segment", "branch")
        )
    return shapes.drop("rest")


def _extend_common_prefixes(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """End rare branches with a wildcard and extend the others by their longest common prefix.

    Neither case needs a sibling comparison, so even a very long path takes one iteration.
    """
    segment_matches_sql = (
        "zip_with(min(rest), max(rest), (low, high) -> low <=> high) || array(false)"
    )
    branches = materialize(
        shapes.filter("size(rest) > 0")
        .groupBy("host", "template")
        .agg(
            expr(f"sum(n_urls) < {settings.min_urls} AS is_rare"),
            expr(f"int(array_position({segment_matches_sql}, false)) - 1 AS n_common"),
        )
    )
    suffix_sql = """CASE
        WHEN size(rest) = 0 THEN ''
        WHEN is_rare THEN if(size(rest) = 1, '/*', '/**')
        ELSE concat_ws('/', '', slice(rest, 1, n_common)) END"""
    remaining_segments = _drop_leading_segments(
        "if(size(rest) = 0 OR is_rare, size(rest), n_common)"
    )
    return (
        shapes.join(branches, ["host", "template"], "left")
        .withColumns(
            {"template": expr(f"template || {suffix_sql}"), "rest": remaining_segments}
        )
        .drop("is_rare", "n_common")
    )


def _drop_leading_segments(n_segments: str) -> Column:
    return expr(f"slice(rest, {n_segments} + 1, size(rest))")


def _assign_branches(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return (`host`, `template`, `segment`, `branch`) for the frequent segments.

    Rare segments are pooled into one sibling, `*`. Siblings whose bad-page rate is close to their
    parent's are merged. The rest are grouped by whether they are above or below that rate (`side`),
    and those close to their group's rate are merged too. A merged branch is named `*` if it
    contains the wildcard, and otherwise after its first segment in sort order.
    """
    parent_keys = ["host", "template"]
    count_aggs = [F.sum(column).alias(column) for column in _COUNT_COLUMNS]

    def build_deviation_sign_sql(rate_col: str) -> str:
        residual = f"(n_bad - n_labelled * {rate_col})"
        threshold = f"{settings.z} * sqrt(n_labelled * {rate_col} * (1 - {rate_col}))"
        return f"if(abs({residual}) > {threshold}, int(sign({residual})), 0)"

    def with_bad_rate(
        df: DataFrame, group_keys: list[str], output_col: str
    ) -> DataFrame:
        return with_group_totals(
            df, group_keys, f"try_divide(sum(n_bad), sum(n_labelled)) AS {output_col}"
        )

    children = materialize(
        shapes.groupBy(*parent_keys, "segment")
        .agg(*count_aggs)
        .withColumn("segment", expr(f"if(n_urls >= {settings.min_urls}, segment, '*')"))
        .groupBy(*parent_keys, "segment")
        .agg(*count_aggs)
    )
    deviations = materialize(
        with_bad_rate(children, parent_keys, "rate").withColumn(
            "side", expr(build_deviation_sign_sql("rate"))
        )
    )
    grouped = with_bad_rate(deviations, [*parent_keys, "side"], "side_rate").withColumn(
        "apart",
        expr(
            f"if(side <> 0 AND {build_deviation_sign_sql('side_rate')} <> 0, '/' || segment, '')"
        ),
    )
    branch_name_sql = """CASE
        WHEN any(segment = '*') THEN '*'
        WHEN count(*) = 1 THEN min(segment)
        ELSE '{' || min(segment) || '|...}' END"""
    branches = with_group_totals(
        grouped, [*parent_keys, "side", "apart"], f"{branch_name_sql} AS branch"
    )
    return branches.select(*parent_keys, "segment", "branch")


def _with_purity(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return (`host`, `shape`, `template`, `purity`), where purity is the smoothed bad-page rate."""
    global_rate = shapes.selectExpr(
        "coalesce(try_divide(sum(n_bad), sum(n_labelled)), 0)"
    ).first()[0]
    weight = settings.prior_weight

    def build_smoothed_rate_sql(prior: str) -> str:
        return (
            f"try_divide(sum(n_bad) + {weight}D * {prior}, sum(n_labelled) + {weight}D)"
        )

    hosts = with_group_totals(
        shapes, ["host"], f"{build_smoothed_rate_sql(f'{global_rate}D')} AS host_rate"
    )
    templates = with_group_totals(
        hosts,
        ["host", "template"],
        f"{build_smoothed_rate_sql('max(host_rate)')} AS purity",
    )
    return templates.select("host", "shape", "template", "purity")
