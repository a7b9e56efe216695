from itertools import product
from random import Random
from time import perf_counter

import pytest

from shelfworks.llm import url_filter
from shelfworks.llm.jobs import URL_RULES
from shelfworks.llm.url_filter import Rule, apply_url_rules
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_executed_plan
from tests.llm.corpora import with_conflicting_columns

RULES = [Rule.parse(line) for line in URL_RULES]


def make_urls_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_returns_expected_hosts_paths_and_verdicts(spark):
    long_path = "/en/" + "a/" * 50_000
    expected = [
        (
            "http://M.Example.NET/en/1?x=/#y",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("x://ÅB.org/fr/a://b\nc#d", "Åb.org", "/fr/a://b\nc", "org/fr/", "allow"),
        *[("://example.com/de/", "example.com", "/de/", "example.com/de/", "block")]
        * 2,
        (
            f"ftp://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, "", "example.net/de/")],
    ]
    result_df = apply_url_rules(
        make_urls_df(spark, [row[0] for row in expected]), RULES
    )
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_trie_lookup_matches_brute_force(spark):
    rng = Random(1)
    hosts = [
        ".".join(labels) for n in (1, 2, 3) for labels in product(["a", "ba"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("x/y", repeat=n)),
    ]
    rules = [
        Rule(rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(120)
    ]
    expected = []
    for host, path in product(hosts, paths):
        matches = (
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.host + rule.path,
                rule.verdict,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        )
        best_match = max(matches, default=(None, "block"))[-2:]
        expected.append((f"http://{host}{path}", host, path, *best_match))
    assert_rows_equal(
        apply_url_rules(
            make_urls_df(spark, [row[0] for row in expected]), rules, "block"
        ),
        expected,
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    row = apply_url_rules(
        with_conflicting_columns(make_urls_df(spark, ["a://b.net/"])), RULES
    ).first()
    assert (row.host, row.verdict, row.carried, row["a.b c"]) == (
        "b.net",
        "block",
        "mine",
        "mine",
    )
    assert apply_url_rules(make_urls_df(spark, []), []).count() == 0


def test_rejects_malformed_rules_and_oversized_rule_lists(spark, monkeypatch):
    for line in ("deny example.com/", "block /path"):
        with pytest.raises(ValueError):
            Rule.parse(line)
    monkeypatch.setattr(url_filter, "MAX_TRIE_NODES", 10)
    with pytest.raises(ValueError, match="more than 10 nodes"):
        apply_url_rules(make_urls_df(spark, []), RULES)


def test_avoids_linear_scan_when_many_rules_share_a_directory(spark):
    rules = [Rule("block", "videos.example", f"/user{i}-") for i in range(100_000)]
    urls_df = spark.range(200_000).selectExpr(
        "concat('http://videos.example/user', id, '-a') AS url"
    )
    start_time = perf_counter()
    verdict_counts_df = apply_url_rules(urls_df, rules).groupBy("verdict").count()
    assert_rows_equal(verdict_counts_df, [("block", 100_000), ("allow", 100_000)])
    assert perf_counter() - start_time < 60
