"""All URLs, allowlists and blocklists in these tests are synthetic."""

from __future__ import annotations

import random

import pytest

from airstrata.llm import queries
from airstrata.llm.corpus import URL_RULES
from airstrata.llm.url_filter import (
    UrlRule,
    drop_blocked,
    classify_urls,
    create_rule_table,
)
from airstrata.sql_statements import load_statement
from tests.comparison import assert_same_table
from tests.llm.samples import make_df, run_corpus_sql, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def test_url_parsing_and_rule_precedence(spark):
    www_host = "www.example.com"
    cases = {
        "https://WWW.Example.com/en/a?x#y": (
            www_host,
            "/en/a",
            f"{www_host}/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://net/es/x://y.com/": ("net", "/es/x://y.com/", "net/es/", "block"),
        "http://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_df(spark, enumerate(cases), PAGE_SCHEMA),
        create_rule_table(spark, URL_RULES),
    )
    assert [row[1:] for row in classified_df.orderBy("page_id").collect()] == list(
        cases.values()
    )


def test_matches_brute_force_with_colliding_prefixes(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(600)
    ]
    pages = make_df(
        spark,
        enumerate("http://" + "".join(generate_host_and_path()) for _ in range(600)),
        PAGE_SCHEMA,
    )
    for row in classify_urls(
        pages, make_df(spark, rules, RULE_SCHEMA), "block", prefix_bytes=1
    ).collect():
        matching_rules = (
            (len(host + path), len(host), verdict, host + path)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        )
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:]


def test_handles_edge_cases_and_conflicting_columns(spark):
    blocked_url = "http://" + "x." * 50_000 + "Bad.org"
    allowed_url = "http://fine.org/" + "y/" * 50_000
    rows = [
        (1, blocked_url),
        (1, blocked_url),
        (1, allowed_url),
        (2, allowed_url),
        (2, allowed_url),
        (None, blocked_url),
        (None, None),
    ]
    pages = with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA))
    rules = make_df(
        spark, [("block", "BAD.org", None), ("block", None, "/")], RULE_SCHEMA
    )
    allowed_df = drop_blocked(pages, rules)
    assert allowed_df.columns == pages.columns
    assert sorted(row.page_id or 0 for row in allowed_df.collect()) == [0, 1, 2, 2]
    default_rows = classify_urls(pages, create_rule_table(spark, [])).collect()
    assert [row.verdict for row in default_rows] == ["allow"] * 5
    assert classify_urls(make_df(spark, [], PAGE_SCHEMA), rules).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, create_rule_table(spark, [UrlRule("deny", "org")]))


def test_query_matches_sql(spark, corpus_folder):
    expected = run_corpus_sql(load_statement("url_verdicts"), corpus_folder)
    assert_same_table(queries.url_verdicts(spark, corpus_folder).toArrow(), expected)
