"""Tests for URL normalisation, the Bloom filter and allow/block classification. All hosts and pages are synthetic."""

import pytest
from pyspark.sql.functions import col

from tallyglass.llm.bloom import BlockedBloomFilter
from tallyglass.llm.queries.reports import CRAWL_RULES, get_url_verdicts
from tallyglass.llm.urls import HostRule, canonical_url, classify_urls
from tests.support import assert_rows, get_physical_plan, table

URL_NORMALISATION_CASES = {
    "HTTPS://user:pw@WWW.Example.org.:443/a/./b/../%7Ec//?z=1&utm_source=x&a=%2f#top": "example.org/a/~c?a=%2F&z=1",
    " http://example.org:80 \n": "example.org/",
    "example.org/../A/": "example.org/A",
    "http://example.org:443/100%?gclid=1": "example.org:443/100%",
    "http://example.org?mail=a@b": "example.org/?mail=a@b",
    "http://example.org/" + "x" * 50_000: "example.org/" + "x" * 50_000,
    "http:///path": None,
    "": None,
    None: None,
}


def test_normalises_urls_to_canonical_form(spark):
    urls_df = table(spark, "url string", [(url,) for url in URL_NORMALISATION_CASES])
    assert_rows(
        urls_df.select("url", canonical_url("url")), URL_NORMALISATION_CASES.items()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select("id", col("id").cast("string").alias("key"))
    probed_df = BlockedBloomFilter.build(keys_df.filter("id < 20000"), "key").probe(
        keys_df, "key", "is_possible"
    )
    true_positives, false_positives = probed_df.selectExpr(
        "count_if(is_possible AND id < 20000)", "count_if(is_possible AND id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 100
    assert "Exchange hashpartitioning" not in get_physical_plan(probed_df)


@pytest.mark.parametrize("bits_per_url", [1, 16])
def test_false_positives_are_never_blocked(spark, either_route, bits_per_url):
    page_ids = [*range(1200), *[7] * 600]
    pages_df = table(
        spark,
        "url string, block int, words int",
        [(f"https://example.net/{page_id}", page_id, 0) for page_id in page_ids],
    )
    blocked_urls = [f"http://EXAMPLE.net/{page_id}/" for page_id in range(1, 2000, 2)]
    classified_df = classify_urls(
        pages_df,
        table(spark, "url string", zip([*blocked_urls, blocked_urls[3], None])),
        bits_per_url=bits_per_url,
    )
    assert_rows(
        classified_df.select("block", "verdict"),
        [(page_id, "block" if page_id % 2 else "allow") for page_id in page_ids],
    )


def test_longest_matching_rule_overrides_blocklist(spark):
    rules = [
        HostRule("allow", "org"),
        HostRule("block", "example.org", "/es/"),
        HostRule("allow", "example.org", "/es/"),
    ]
    expected = [
        (
            "http://M.Example.ORG/es/1?q#f",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        ("http://example.org/ES/listed", "example.org", "/ES/listed", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.example.net/listed", "É.example.net", "/listed", None, "block"),
        ("example.org/es/1", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(
        spark,
        "url string, verdict int, is_listed int",
        [(row[0], 1, 1) for row in expected],
    )
    blocklist_df = table(
        spark, "url string", [("example.org/ES/listed",), ("é.example.net/listed",)]
    )
    assert_rows(
        classify_urls(pages_df, blocklist_df, rules).select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_verdicts_match_brute_force_rule_and_blocklist_lookup(spark):
    hosts = [
        "example.org",
        "a.b.Example.org",
        "badexample.org",
        "org",
        "x.com",
        "com.example.net",
    ]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/en/12",
        "/en/2",
        "/fr/a",
        "/de/",
        "/DE/",
        "/" + "x" * 50_000,
    ]
    pages = [
        (host, path, f"https://{host}{path}{fragment}")
        for host in hosts
        for path in paths
        for fragment in ("", "#a/de/")
    ]
    blocklist = {(host.lower(), path.rstrip("/")) for host, path, _ in pages[::7]}
    expected = []
    for page_id, (host, path, _) in enumerate(pages):
        labels = host.lower().split(".")
        domains = {".".join(labels[start:]) for start in range(len(labels))}
        matching_rules = [
            rule
            for rule in CRAWL_RULES
            if rule.host in domains and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda candidate: len(candidate.name), default=None
        )
        is_listed = (host.lower(), path.rstrip("/")) in blocklist
        verdict = rule.verdict if rule else "block" if is_listed else "allow"
        expected.append(
            (page_id, host.lower(), path, rule and rule.name, verdict, is_listed)
        )
    blocklist_df = table(
        spark, "url string", [(f"http://{host}{path}",) for host, path in blocklist]
    )
    classified_df = get_url_verdicts(
        table(spark, "page_id int, url string", enumerate(page[2] for page in pages)),
        blocklist_df,
    )
    assert_rows(classified_df, expected)
