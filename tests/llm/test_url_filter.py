import random

import pytest
from pyspark.sql.functions import col

from claimdock.llm.queries import URL_RULES
from claimdock.llm.url_filter import (
    STRONGEST_PRIOR,
    Rule,
    host_reputation,
    classify_urls,
)
from claimdock.llm.web import public_suffix, registered_domain
from claimdock.operators import skew
from tests.llm.corpora import collect_by_id, table

# Each case is a URL followed by the expected host, path, rule and verdict.
URL_RULE_CASES = [
    ("http://a.com/", "a.com", "/", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://com/x", "com", "/x", "com/", "allow"),
    (
        "HTTPS://M.Example.COM/en/1?q=/#f",
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "x://a.www.example.com/en/#?",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://É.net/es/\nx", "É.net", "/es/\nx", "net/es/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://a.net?u=http://b.net/fr/", "a.net", "", None, "allow"),
    (
        "http://a.net/fr/" + "x" * 100_000,
        "a.net",
        "/fr/" + "x" * 100_000,
        "net/fr/",
        "block",
    ),
    ("a.net/fr/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def run_url_filter(spark, pages, outcomes, rules=()):
    pages = table(spark, pages, "page_id bigint, url string")
    return classify_urls(
        pages, table(spark, outcomes, "url string, bad boolean"), rules
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages = [
        *enumerate(case[0] for case in URL_RULE_CASES),
        (0, URL_RULE_CASES[0][0]),
        (None, None),
    ]
    expected = [
        (n, *case[1:])
        for n, case in [
            *enumerate(URL_RULE_CASES),
            (0, URL_RULE_CASES[0]),
            (None, URL_RULE_CASES[-1]),
        ]
    ]
    actual = [row[:5] for row in run_url_filter(spark, pages, [], URL_RULES).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_hosts_inherit_domain_reputation_unless_host_evidence_overrides_it(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    outcome_counts = {f"h{n}.spam.org": (30, 0) for n in range(20)}
    outcome_counts |= {f"h{n}.site{n % 9}.org": (1, 20) for n in range(40)}
    outcome_counts |= {"honest.spam.org": (0, 60), "hacked.site1.org": (60, 0)}
    outcome_counts |= {"unlucky.site1.org": (1, 0)}
    outcomes = [(None, True), ("http://new.site1.org/", None)] + [
        (f"http://{host}/", outcome)
        for host, (bad_count, good_count) in outcome_counts.items()
        for outcome in [True] * bad_count + [False] * good_count
    ]
    expected = {
        "h1.spam.org": "block",
        "new.spam.org": "block",
        "honest.spam.org": "allow",
        "h2.spam.org": "allow",
        "unlucky.site1.org": "allow",
        "hacked.site1.org": "block",
        "new.site1.org": "allow",
        "tied.site1.org": "block",
        "unknown.example": "allow",
    }
    rules = [
        Rule("allow", "h2.spam.org"),
        *(Rule(v, "tied.site1.org") for v in ("allow", "block")),
    ]
    result_df = run_url_filter(
        spark, enumerate(f"http://{host}/" for host in expected), outcomes, rules
    )
    assert dict(result_df.select("host", "verdict").collect()) == expected


def test_shrinkage_estimates_are_more_accurate_than_observed_rates(spark):
    rng, true_rates = random.Random(1), {}
    for domain in range(40):
        mean = rng.betavariate(2, 4)
        for host in range(15):
            true_rates[f"h{host}.d{domain}.org"] = rng.betavariate(
                20 * mean, 20 * (1 - mean)
            )
    visits = [
        (host, rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(6)
    ]
    reputation = host_reputation(
        table(spark, visits, "host string, bad boolean")
    ).collect()

    shrinkage_error = sum(
        (row.bad_rate - true_rates[row.host]) ** 2 for row in reputation
    )
    observed_error = sum(
        (row.bad_pages / 6 - true_rates[row.host]) ** 2 for row in reputation
    )
    assert shrinkage_error < observed_error / 3
    assert (
        0.9
        < sum(row.bad_rate_lower_bound <= true_rates[row.host] for row in reputation)
        / 600
        < 1
    )


def test_reputation_does_not_double_count_host_pages(spark):
    visits = table(spark, [("a.org", True)], "host string, bad boolean")
    expected = (STRONGEST_PRIOR / 2 + 1) / (STRONGEST_PRIOR + 1)
    assert host_reputation(visits).first().bad_rate == pytest.approx(expected)


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "user:pw@www.shop.co.uk.:8080": ("shop.co.uk", "co.uk"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "[::1]": ("[::1]", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    hosts_df = table(spark, zip(expected), "host string")
    host = col("host")
    assert (
        collect_by_id(
            hosts_df, registered_domain(host), public_suffix(host), key="host"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], []).collect() == []
