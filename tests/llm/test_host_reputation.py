"""Tests for URL rules against a reference parser, and for host reputation.

Reputation tests use synthetic hosts with known bad-page rates.
"""

import re

import numpy as np
import pytest

from tests.building import values
from tests.llm.corpus import sort_rows, get_physical_plan, table
from tillstar.llm import queries
from tillstar.llm.host_reputation import UrlRule, compute_host_reputation, classify_urls
from tillstar.llm.tables import read_corpus_table


def make_outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Create labelled pages from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{host}/", n < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for n in range(n_pages)
    ]
    return table(spark, "url STRING, is_bad BOOLEAN", rows)


def make_pages(spark, urls):
    return table(spark, "page_id BIGINT, url STRING", enumerate(urls))


def reference_url_verdict(url: str | None) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule.name), rule.name, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (host, path, *max(matching_rules, default=(0, None, "allow"))[1:])


def test_parses_edge_case_urls_and_applies_rules_without_labels(spark):
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "http://example.org",
        "HTTP://WWW.Example.ORG/es/A?x#y",
    ]
    urls += [
        "a://notexample.org/es/",
        "a://example.org/en/12",
        "a://org/",
        "a://É.com/de/\nb://c",
    ]
    urls += ["a://x.com?/de/", "a://x.com:80/de/", "a://x.com/fr/" + "y" * 100_000]
    pages_df = make_pages(spark, urls).selectExpr(
        "*", "1 AS host", "2 AS site", "NULL AS standing"
    )
    classified_df = classify_urls(
        pages_df.union(pages_df), make_outcomes(spark, {}), queries.URL_RULES
    )
    actual = values(classified_df, "site", "host", "path", "rule", "verdict")
    assert sort_rows(actual) == sort_rows(
        [(2, *reference_url_verdict(url)) for url in urls] * 2
    )


def test_hosts_with_few_labels_inherit_parent_domain_reputation(spark):
    counts = {f"www.shop{n}.co.uk": (n % 3, 20) for n in range(12)}
    counts |= {f"m{n}.spam.co.uk": (19, 20) for n in range(6)}
    counts |= {"honest.spam.co.uk": (2, 100), "once.shop1.co.uk": (1, 1)}
    expected = {
        "http://m1.spam.co.uk/": "block",
        "http://me@M1.spam.co.uk.:8080/": "block",
        "http://m1.spam.co.uk/about": "allow",
        "http://honest.spam.co.uk/": "allow",
        "http://once.shop1.co.uk/": "allow",
        "http://unknown.net/": "allow",
    }
    urls = [*expected, "http://new.spam.co.uk/", "http://new.shop2.co.uk/"]
    rules = [UrlRule("allow", "spam.co.uk", "/about")]
    classified_df = classify_urls(
        make_pages(spark, urls), make_outcomes(spark, counts), rules
    ).orderBy("page_id")
    *verdicts, (_, new_spam_host_rate), (_, new_shop_host_rate) = values(
        classified_df, "verdict", "bad_rate"
    )
    assert [verdict for verdict, _ in verdicts] == list(expected.values())
    assert new_spam_host_rate > 0.5 > 0.15 > new_shop_host_rate


def test_shrinkage_reduces_error_and_lower_bound_has_expected_coverage(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{host}.d{domain}.com": rng.beta(20 * rate, 20 * (1 - rate))
        for domain, rate in enumerate(rng.beta(2, 4, 60))
        for host in range(10)
    }
    counts = {host: (rng.binomial(8, rate), 8) for host, rate in true_rates.items()}
    estimates = values(
        compute_host_reputation(make_outcomes(spark, counts)),
        "site",
        "bad_rate",
        "bad_rate_bound",
    )
    raw_error = sum(
        (counts[host][0] / 8 - rate) ** 2 for host, rate in true_rates.items()
    )
    assert (
        sum((rate - true_rates[host]) ** 2 for host, rate, _ in estimates)
        < 0.5 * raw_error
    )
    coverage = np.mean([true_rates[host] >= bound for host, _, bound in estimates])
    assert coverage == pytest.approx(0.95, abs=0.07)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        make_pages(spark, []), make_outcomes(spark, {"a.com": (1, 1)})
    ).isEmpty()


def test_query_applies_rules_without_python_udfs(spark, data_dir):
    classified_df = queries.url_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow", get_physical_plan(classified_df))
    urls = values(read_corpus_table(spark, data_dir, "pages"), "page_id", "url")
    actual = values(
        classified_df.orderBy("page_id"), "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == [(page_id, *reference_url_verdict(url)) for page_id, url in urls]
