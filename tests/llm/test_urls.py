"""Tests for URL filtering and Bloom filter cascades, using synthetic URLs."""

import random

import pytest
from pyspark.sql.functions import col

from panelspark.llm.bloom import build_cascade, cascade_contains
from panelspark.llm.jobs import URL_RULES, evaluate_url_rules
from panelspark.llm.statements import URL_VERDICTS_SQL
from panelspark.llm.urls import (
    BLOCK,
    MAX_CASCADE_RULES,
    apply_url_rules,
    create_rules_df,
)
from panelspark.runtime import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    get_executed_plan,
    collect_rows,
    run_sql,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"
EXPECTED_BY_URL = {
    "HTTP://WWW.Example.NET/en/a?b": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "a://É.org/fr/#b://x.net/": ("É.org", "/fr/", "org/fr/", "allow"),
    "://" + "a." * 50_000 + "net/\n": ("a." * 50_000 + "net", "/\n", "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_multilevel_cascade_is_exact_within_universe(spark):
    universe_df = spark.range(20_000).select(col("id").cast("string").alias("key"))
    members_df = spark.range(0, 30_000, 7).select(col("id").cast("string").alias("key"))
    cascade = build_cascade(members_df, universe_df, error_rate=1 / 8)

    matches = universe_df.filter(cascade_contains(col("key"), cascade)).collect()
    assert sorted(int(key) for (key,) in matches) == list(range(0, 20_000, 7))
    assert len(cascade) >= 4


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    pages_df = add_conflicting_columns(
        create_local_df(spark, enumerate(EXPECTED_BY_URL), PAGES_SCHEMA),
        "host",
        "Rule",
        "key",
    )
    result_df = apply_url_rules(
        pages_df.union(pages_df), create_rules_df(spark, URL_RULES)
    )
    rows = collect_rows(result_df)

    assert len(rows) == 2 * len(EXPECTED_BY_URL)
    for row in rows:
        assert (
            row["host"],
            row["path"],
            row["rule"],
            row["verdict"],
        ) == EXPECTED_BY_URL[row["url"]]
        assert row["key"] == "own"
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)
    assert_no_python_udfs(result_df)


@pytest.mark.parametrize("max_cascade_rules", [MAX_CASCADE_RULES, 0])
def test_large_rule_set_matches_brute_force(spark, max_cascade_rules):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/a", "/ab"], k=rng.randrange(3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(200)
    ]
    url_parts = [generate_host_and_path() for _ in range(1500)]
    invalid_rules = [(None, "a", ""), ("block", None, ""), ("block", "a", "b")]
    pages_df = create_local_df(
        spark, enumerate(f"x://{host}{path}" for host, path in url_parts), PAGES_SCHEMA
    )
    rules_df = create_local_df(spark, [*rules, *invalid_rules], RULES_SCHEMA)
    rows_by_id = collect_by_id(
        apply_url_rules(pages_df, rules_df, max_cascade_rules=max_cascade_rules),
        "page_id",
    )

    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        assert (rows_by_id[page_id]["verdict"], rows_by_id[page_id]["rule"]) == (
            verdict,
            rule,
        )


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_local_df(spark, [(1, "http://example.net/")], PAGES_SCHEMA)

    assert (
        apply_url_rules(pages_df.limit(0), create_rules_df(spark, URL_RULES)).count()
        == 0
    )
    assert (
        apply_url_rules(pages_df, create_rules_df(spark, []), default=BLOCK)
        .first()
        .verdict
        == BLOCK
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        evaluate_url_rules(spark, sample_dir),
        run_sql(URL_VERDICTS_SQL, sample_dir, "pages"),
    )
