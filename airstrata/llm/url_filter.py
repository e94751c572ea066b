"""URL classification against allowlists and blocklists of any size.

A rule is a host and a path. It matches that host and its subdomains if the URL's path starts with
the rule's path. Instead of testing rules one by one, each URL is expanded into lookup expressions
built from its host suffixes and path prefixes. These are equi-joined to the rules on a four-byte
SHA-256 prefix, each match is verified against the full digest, and the longest rule applies.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from airstrata.llm.columns import null_to_empty, record
from airstrata.llm.frames import unique_column_name
from airstrata.operators.joins import lookup_join
from airstrata.operators.projection import create_string_df
from airstrata.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


def create_rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that ``classify_urls`` expects."""
    return create_string_df(spark, rules, *UrlRule._fields)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` or null and ``verdict``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. Ties on rule length go to the longer
    host, then to block over allow. A rule without a path matches every path, a rule without a host
    is ignored, and a verdict other than allow or block raises ``ValueError``.

    The host is everything between the first ``://`` and the path, with ASCII letters lowercased. A
    URL that is null or lacks ``://`` has an empty host and path and, like any unmatched URL, gets
    ``default_verdict``. Rows are deduplicated on id, host and path; ids may be null. Other columns
    are ignored.
    """
    rule_index = materialize(_build_rule_index(rules, prefix_bytes))
    # Both sets are safe to collect: n distinct lengths require about n * n / 2 characters of rules.
    depths, lengths, has_invalid_verdict = rule_index.agg(
        collect_set("depth"), collect_set("path_length"), F.max("invalid")
    ).first()
    if has_invalid_verdict:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")

    expressions = _url_lookup_expressions(
        col("host"), col("path"), sorted(depths), sorted(lengths)
    )
    candidates = (
        pages.select(inline(array(_parse_page_url(page_id, url))))
        .withColumn("expression", explode_outer(expressions))
        .withColumn("own_digest", _sha256_digest(col("expression")))
        .withColumn("prefix", _hash_prefix(col("own_digest"), prefix_bytes))
    )
    match_precedence = when(col("own_digest") == col("digest"), col("precedence"))
    return (
        lookup_join(candidates, rule_index, ["prefix"])
        .groupBy("page_id", "host", "path")
        .agg(F.max(match_precedence).alias("winner"))
        .withColumn("verdict", coalesce("winner.verdict", lit(default_verdict)))
        .select("page_id", "host", "path", "winner.rule", "verdict")
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Drop the rows that ``classify_urls`` blocks, preserving all columns and duplicate rows."""
    key = unique_column_name(pages, "page")
    verdicts = classify_urls(pages, rules, default_verdict, page_id=page_id, url=url)
    blocked = verdicts.filter(col("verdict") == BLOCK)
    blocked = blocked.select(struct("page_id", "host", "path").alias(key))
    return (
        pages.withColumn(key, _parse_page_url(page_id, url))
        .join(blocked, key, "left_anti")
        .drop(key)
    )


def _parse_page_url(page_id: str, url: str) -> Column:
    host, path = (
        regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return record(page_id=col(page_id), host=_lower_ascii(host), path=path)


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Index rules by hash prefix, deduplicating on host and path to avoid join fan-out."""
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    rule = concat(host, path)
    return (
        rules.filter(host != "")
        .groupBy(_lower_ascii(host).alias("host"), null_to_empty(path).alias("path"))
        .agg(
            F.max(verdict).alias("verdict"),
            F.max(~null_to_empty(verdict).isin(ALLOW, BLOCK)).alias("invalid"),
        )
        .select(
            _hash_prefix(_sha256_digest(rule), prefix_bytes).alias("prefix"),
            _sha256_digest(rule).alias("digest"),
            record(
                length=F.length(rule),
                host_length=F.length(host),
                verdict=verdict,
                rule=rule,
            ).alias("precedence"),
            _host_depth(host).alias("depth"),
            F.length(path).alias("path_length"),
            "invalid",
        )
    )


def _url_lookup_expressions(
    host: Column, path: Column, depths: list[int], lengths: list[int]
) -> Column:
    """Combine the URL's host suffixes and path prefixes at the depths and lengths used by rules."""
    host_depths = F.filter(
        lit(depths).cast("array<int>"), lambda depth: depth <= _host_depth(host)
    )
    path_lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda n: n <= F.length(path)
    )

    def build_expressions(depth: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -depth)
        return transform(
            path_lengths, lambda length: concat(suffix, left(path, length))
        )

    return flatten(transform(host_depths, build_expressions))


def _host_depth(host: Column) -> Column:
    return size(split(host, r"\."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _sha256_digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    return substring(digest, 1, prefix_bytes)
