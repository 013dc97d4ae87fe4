"""Tests for URL rules and host reputation. The hostnames are fictional."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from quarterbook.llm import jobs
from quarterbook.llm.host_reputation import (
    beta_lower_quantile,
    beta_lower_bound,
    compute_host_reputation,
    with_domain_and_suffix,
)
from quarterbook.llm.url_filter import classify_urls
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents, sample_rows

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"
URL_RULE_CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    (
        "x://É.EXAMPLE.org/es/1#a?b",
        "É.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
    (
        "http://example.org/en/17\n",
        "example.org",
        "/en/17\n",
        "example.org/en/1",
        "block",
    ),
    ("://com/de/?u=http://org/", "com", "/de/", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (
        f"http://{'a.' * 50_000}com/fr/",
        f"{'a.' * 50_000}com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
]


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(URL_RULE_CASES)]
    pages = make_documents(spark, [*rows, rows[0], (None, None)], PAGES)
    result = classify_urls(pages, spark.createDataFrame([], OUTCOMES), jobs.URL_RULES)
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(URL_RULE_CASES)]
    assert [row[:5] for row in collect_tuples(result)] == [
        (None, *URL_RULE_CASES[0][1:]),
        expected[0],
        *expected,
    ]
    assert (
        classify_urls(pages.limit(0), spark.createDataFrame([], OUTCOMES)).collect()
        == []
    )


def test_reputation_combines_host_labels_with_domain_prior(spark):
    host_counts = {f"h{n}.spam.net": (20, 20) for n in range(8)}
    host_counts |= {f"h{n}.site{n % 5}.net": (1, 20) for n in range(30)}
    host_counts |= {"rotten.site0.net": (190, 200), "unlucky.site1.net": (1, 1)}
    host_counts |= {"clean.spam.net": (0, 300), "huge.site2.net": (5000, 5000)}
    outcomes = [
        (f"http://{host}/", n < bad_count)
        for host, (bad_count, total) in host_counts.items()
        for n in range(total)
    ]
    expected = {
        "h0.spam.net/": "block",
        "h0.spam.net/contact": "allow",
        "unseen.spam.net/": "allow",
        "clean.spam.net/": "allow",
        "rotten.site0.net/": "block",
        "unlucky.site1.net/": "allow",
        "unseen.site2.net/": "allow",
        "unseen.elsewhere/": "allow",
    }
    pages = make_documents(
        spark, [(0, f"http://{address}") for address in expected], PAGES
    )
    labelled = spark.createDataFrame([*outcomes, (None, None)], OUTCOMES)
    result = classify_urls(pages, labelled, {"spam.net/contact": "allow"}).collect()
    assert {row.host + row.path: row.verdict for row in result} == expected
    rates = {row.host: row.bad_rate for row in result}
    assert rates["unseen.site2.net"] < 0.3 and rates["unseen.spam.net"] > 0.6


def test_shrinkage_reduces_error_and_lower_bound_meets_coverage(spark):
    rng = np.random.default_rng(1)
    true_rates = {}
    outcomes = []
    for domain, domain_rate in enumerate(rng.beta(2, 4, 40)):
        for i, rate in enumerate(
            rng.beta(30 * domain_rate, 30 * (1 - domain_rate), 20)
        ):
            true_rates[host := f"h{i}.d{domain}.org"] = rate
            outcomes += [(host, bool(is_bad)) for is_bad in rng.random(6) < rate]
    labelled = spark.createDataFrame(outcomes, "host string, bad boolean")
    raw_rates = dict(
        collect_tuples(labelled.groupBy("host").agg(avg(col("bad").cast("int"))))
    )
    estimates = compute_host_reputation(labelled).collect()
    squared_error = sum((row.bad_rate - true_rates[row.host]) ** 2 for row in estimates)
    assert squared_error < 0.3 * sum(
        (raw_rates[host] - rate) ** 2 for host, rate in true_rates.items()
    )
    assert sum(
        row.bad_rate_floor <= true_rates[row.host] for row in estimates
    ) >= 0.95 * len(true_rates)


def test_beta_lower_bound_limits_tail_probability(spark):
    shapes = [(a, b) for a in (0.05, 1.0, 7.0, 400.0) for b in (0.05, 1.0, 7.0, 400.0)]
    a, b = col("a"), col("b")
    bound_col = beta_lower_bound(a / (a + b), a + b, 0.9)
    for alpha, beta, bound in collect_tuples(
        spark.createDataFrame(shapes, ["a", "b"]).select(a, b, bound_col)
    ):
        samples = np.random.default_rng(1).beta(alpha, beta, 20_000)
        assert (samples < bound).mean() <= 0.1
        assert bound >= samples.mean() - 3.2 * samples.std()


@pytest.mark.parametrize("confidence", [0.3, 0.95, 0.999])
def test_beta_lower_quantile_matches_closed_form(spark, confidence):
    shapes = [(a, b) for a in (2.0, 21.0, 400.0) for b in (2.0, 9.0, 400.0)]
    shapes += [shape for n in (1e-6, 0.05, 1.0, 1e7) for shape in ((n, 1.0), (1.0, n))]
    a, b = col("a"), col("b")
    quantile_col = beta_lower_quantile(a / (a + b), a + b, confidence)
    for alpha, beta, x in collect_tuples(
        spark.createDataFrame(shapes, ["a", "b"]).select(a, b, quantile_col)
    ):
        if beta == 1:
            assert x == pytest.approx((1 - confidence) ** (1 / alpha), abs=1e-10)
        elif alpha == 1:
            assert x == pytest.approx(1 - confidence ** (1 / beta), abs=1e-10)
        else:
            n = int(alpha + beta) - 1
            upper_tail = sum(
                math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(int(alpha))
            )
            assert upper_tail == pytest.approx(confidence, abs=1e-9)


def test_blocks_host_with_high_bad_rate_and_few_labels(spark):
    pages = make_documents(spark, [(1, "http://example.net/")], PAGES)
    for bad_count, verdict in ((15, "block"), (14, "allow")):
        outcomes = [("http://example.net/", n < bad_count) for n in range(20)]
        result = classify_urls(pages, spark.createDataFrame(outcomes, OUTCOMES))
        assert collect_tuples(result, "verdict") == [(verdict,)]


def test_extracts_domain_and_suffix(spark):
    expected = [
        ("", "", ""),
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("[::1]", "[::1]", ""),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("me@www.example.org.:8080", "example.org", "org"),
    ]
    hosts = spark.createDataFrame([row[:1] for row in expected], "host string")
    assert collect_tuples(with_domain_and_suffix(hosts)) == expected


def test_url_verdicts_on_sample_data(spark, sample_dir):
    urls = dict(sample_rows(sample_dir, "pages", "page_id", "url"))
    result = jobs.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in result) == sorted(urls)
    for row in result:
        assert f"://{row.host}{row.path}" in urls[row.page_id]
        reputation_verdict = "block" if row.bad_rate_floor > 0.5 else "allow"
        assert row.verdict == jobs.URL_RULES.get(row.rule, reputation_verdict)
        assert 0 <= row.bad_rate_floor < row.bad_rate and not math.isclose(
            row.bad_rate, 0.5
        )
