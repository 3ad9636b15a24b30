"""URL filtering with allow and block rules, using Bloom filter cascades to avoid a join."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    left,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from panelspark.llm.bloom import build_cascade, cascade_contains
from panelspark.llm.expressions import (
    bind_once,
    null_to_empty,
    columns_except,
    unique_column_name,
    with_struct_fields,
)
from panelspark.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"
# Cascades for this many rules take about 10 MB, even for a corpus of 10^12 URLs.
MAX_CASCADE_RULES = 1_500_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rules_df(spark: SparkSession, rules: Sequence[Sequence[str]]) -> DataFrame:
    """Create a rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _label_count(host: Column) -> Column:
    return F.length(host) - F.length(replace(host, lit("."))) + 1


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per rule ``key`` (host + path) with its ``blocks`` flag and ``shape``."""
    host = _lower_ascii(col("host"))
    path = null_to_empty("path")
    is_valid = host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/"))
    shape = struct(
        _label_count(host).alias("labels"), F.length(path).alias("path_chars")
    )
    return (
        rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(concat(host, path).alias("key"), shape.alias("shape"))
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )


def _candidate_keys(host: Column, path: Column, keys: DataFrame) -> Column:
    """Return the rule keys that could match a URL, highest precedence first.

    Only host depths and path lengths that occur in the rules are generated. Their number is
    bounded by the length of the longest rule, regardless of URL length.
    """
    shapes = keys.agg(
        collect_set("shape.labels"), collect_set("shape.path_chars")
    ).first()
    depths, lengths = (lit(sorted(values)).cast("array<int>") for values in shapes)

    def build_domain_candidates(depth: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -depth)

        def build_candidate(length: Column) -> Column:
            key = concat(domain, left(path, length))
            return struct(
                F.length(key).alias("chars"), depth.alias("labels"), key.alias("key")
            )

        return transform(
            F.filter(lengths, lambda length: length <= F.length(path)), build_candidate
        )

    valid_depths = F.filter(depths, lambda depth: depth <= _label_count(host))
    return sort_array(
        flatten(transform(valid_depths, build_domain_candidates)), asc=False
    ).key


def _decision_struct(rule: Column, is_blocked: Column, default: str) -> Column:
    verdict = when(rule.isNull(), default).when(is_blocked, BLOCK).otherwise(ALLOW)
    return struct(rule.alias("rule"), verdict.alias("verdict"))


def _match_by_cascade(
    pages: DataFrame, candidates: Column, keys: DataFrame, default: str
) -> DataFrame:
    rule_cascade = build_cascade(keys, pages.select(explode(candidates).alias("key")))
    block_cascade = build_cascade(keys.filter("blocks"), keys)
    best_match = get(
        F.filter(candidates, lambda key: cascade_contains(key, rule_cascade)), 0
    )
    decision = bind_once(
        best_match,
        lambda rule: _decision_struct(
            rule, cascade_contains(rule, block_cascade), default
        ),
    )
    return with_struct_fields(pages, decision)


def _match_by_join(
    pages: DataFrame, candidates: Column, keys: DataFrame, default: str
) -> DataFrame:
    join_keys = ["host", "path"]
    match_col = unique_column_name(pages, "_winner")
    ranked_df = (
        pages.select(join_keys)
        .distinct()
        .select("*", posexplode(candidates).alias("nr", "key"))
    )
    best_match = min_by(struct("key", "blocks"), "nr").alias(match_col)
    matches_df = checkpoint(
        ranked_df.join(keys, "key").groupBy(join_keys).agg(best_match)
    )
    joined_df = pages.join(matches_df, join_keys, "left")
    result_df = with_struct_fields(
        joined_df, _decision_struct(col(match_col).key, col(match_col).blocks, default)
    )
    return result_df.select(
        *columns_except(pages, ["rule", "verdict"]), "rule", "verdict"
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    max_cascade_rules: int = MAX_CASCADE_RULES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its matching ``rule``, and the ``verdict``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII
    letters lowercased. The path extends from there to ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence, with
    ties broken by the longer host and then by block over allow. Rules without a host or a verdict
    are ignored, and unmatched URLs get the ``default`` verdict. Duplicate pages are preserved, and
    either DataFrame may be empty.

    The cascade is built over the candidate keys of all URLs in ``pages``, so lookups are exact and
    ``pages`` is not shuffled. With more than ``max_cascade_rules`` rules, the cascade would be too
    large to send to every task, so this falls back to a join that gives the same result.
    """
    host, path = (
        regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = with_struct_fields(
        pages, struct(_lower_ascii(host).alias("host"), path.alias("path"))
    )
    keys = checkpoint(_build_rule_keys(rules))
    match_fn = (
        _match_by_cascade if keys.count() <= max_cascade_rules else _match_by_join
    )
    return match_fn(
        parsed_df, _candidate_keys(col("host"), col("path"), keys), keys, default
    )
