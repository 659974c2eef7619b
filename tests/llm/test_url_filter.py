"""Tests for URL filtering, checked against brute-force matching of every rule against every URL."""

import random

import pytest

from strainloom.llm import sql
from strainloom.llm.queries import url_verdicts
from strainloom.llm.url_filter import build_url_index, evaluate_urls
from tests.comparison import assert_matches_sql, collect_sorted
from tests.llm.corpora import make_documents_df, write_table

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


@pytest.mark.parametrize(("digest_bits", "copy"), [(64, False), (3, False), (64, True)])
def test_sharded_index_finds_longest_match_despite_hash_collisions(
    spark, tmp_path, digest_bits, copy
):
    rng = random.Random(1)

    def make_host_and_path(num_labels: int, num_segments: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=num_labels))
        return host, "".join(rng.choices(["/x", "/", "/ü"], k=num_segments))

    rules = {
        make_host_and_path(rng.randint(1, 3), rng.randint(1, 3)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(120)
    }
    urls = [make_host_and_path(rng.randint(1, 5), rng.randrange(5)) for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )

    rules_df = make_documents_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES
    )
    index = build_url_index(
        rules_df, str(tmp_path), shard_keys=60, digest_bits=digest_bits
    )
    pages_df = make_documents_df(
        spark,
        [
            (page_id, f"http://{host}{path}?q")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES,
    )
    assert len(index.shards) > 1
    assert (
        collect_sorted(evaluate_urls(pages_df, index, default="block", copy=copy))
        == expected
    )


def test_url_edge_cases(spark, tmp_path):
    long_host = "a." * 50_000 + "net"
    cases = [
        ((None, None), ("", "", None, "allow")),
        ((1, ""), ("", "", None, "allow")),
        ((2, "example.com/en/"), ("", "", None, "allow")),
        (
            (3, "HTTP://WWW.Example.COM/en/1#x"),
            ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ),
        (
            (4, "http://m.example.com/en/?u=http://a.net/es/"),
            ("m.example.com", "/en/", "example.com/en/", "block"),
        ),
        ((5, "http://badexample.com/en/"), ("badexample.com", "/en/", "com/", "allow")),
        ((6, "http://example.com"), ("example.com", "", None, "allow")),
        ((7, "://É.net/fr/\n"), ("É.net", "/fr/\n", "net/fr/", "block")),
        ((8, "http://a.net/ES/"), ("a.net", "/ES/", None, "allow")),
        ((8, "http://a.net/ES/"), ("a.net", "/ES/", None, "allow")),
        ((9, f"http://{long_host}/es/"), (long_host, "/es/", "net/es/", "block")),
    ]
    source_dir = write_table(tmp_path, "pages", PAGES, [page for page, _ in cases])
    assert collect_sorted(url_verdicts(spark, source_dir)) == [
        (page[0], *expected) for page, expected in cases
    ]


def test_rule_edge_cases_and_empty_tables(spark):
    pages_df = make_documents_df(spark, [(1, "http://a.org/x")], PAGES)
    edge_case_rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("a.org", "/x", None),
    ]
    index = build_url_index(make_documents_df(spark, edge_case_rules, RULES))
    assert collect_sorted(evaluate_urls(pages_df, index)) == [
        (1, "a.org", "/x", "a.org", "block")
    ]
    empty_index = build_url_index(make_documents_df(spark, [], RULES))
    assert collect_sorted(evaluate_urls(pages_df, empty_index)) == [
        (1, "a.org", "/x", None, "allow")
    ]
    assert evaluate_urls(make_documents_df(spark, [], PAGES), index).collect() == []
    assert collect_sorted(
        evaluate_urls(make_documents_df(spark, [(1, None)], PAGES), index)
    ) == [(1, "", "", None, "allow")]


def test_report_matches_sql(spark, medium_sample):
    assert (
        assert_matches_sql(
            url_verdicts(spark, medium_sample), sql.URL_VERDICTS, medium_sample
        )
        > 0
    )
