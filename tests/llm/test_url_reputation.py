"""Tests for URL rules and host reputation scoring. All hosts and labels are synthetic."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from feedwharf.llm.queries import URL_RULES
from feedwharf.llm.url_reputation import (
    UrlRule,
    compute_host_reputations,
    classify_urls,
)
from feedwharf.llm.urls import host_name, public_suffix, registered_domain
from tests.llm.support import with_conflicting_columns
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_rows

OUTCOME_SCHEMA = "url string, bad boolean"


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_df(spark, enumerate(urls), "page_id bigint, url string")
    )


def make_labelled_urls(host, bad_count, total_count):
    return [(f"https://{host}/{n}", n < bad_count) for n in range(total_count)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://Shop.EXAMPLE.com/en/a?b#c": (
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "x?u=ftp://net/fr/://y\nz": ("net", "/fr/://y\nz", "net/fr/", "block"),
        "http://É.example.org/"
        + "a" * 100_000: ("É.example.org", "/" + "a" * 100_000, "org/a", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_pages_df(spark, cases)
    tied_rules = [UrlRule("allow", "org", "/a"), UrlRule("block", "org", "/a")]
    result_df = classify_urls(
        pages_df.union(pages_df),
        create_df(spark, [], OUTCOME_SCHEMA),
        [*URL_RULES, *tied_rules],
    )
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        [(n, *case) for n, case in enumerate(cases.values())],
    )


def test_extracts_registered_domain_and_public_suffix(spark):
    cases = {
        "me@a.b.example.com.:8080": ("example.com", "com"),
        "www.example.co.uk": ("example.co.uk", "co.uk"),
        "x.user.hosting.test": ("user.hosting.test", "hosting.test"),
        "192.0.2.1": ("192.0.2.1", ""),
        "localhost": ("localhost", ""),
    }
    domain = registered_domain(host_name("host"), ["hosting.test"])
    result_df = create_df(spark, [(host,) for host in cases], "host string").select(
        "host", domain, public_suffix(domain)
    )
    assert_same_rows(result_df, [(host, *parts) for host, parts in cases.items()])


def make_outcomes_with_bad_domain():
    outcomes = [
        row
        for site in range(20)
        for subdomain in "ab"
        for row in make_labelled_urls(f"{subdomain}.good{site}.test", site % 3, 20)
    ]
    return outcomes + [
        row
        for subdomain in "abcde"
        for row in make_labelled_urls(f"{subdomain}.spam.test", 19, 20)
    ]


def test_domain_reputation_propagates_to_hosts(spark, no_broadcasts):
    outcomes = [
        *make_outcomes_with_bad_domain(),
        *make_labelled_urls("unlucky.good1.test", 1, 1),
        (None, None),
    ]
    expected_verdicts = {
        "https://a.spam.test/": "block",
        "https://unseen.spam.test/": "block",
        "https://a.spam.test/vetted/": "allow",
        "https://unlucky.good1.test/": "allow",
        "https://unseen.invalid/": "allow",
    }
    rules = [UrlRule("allow", "spam.test", "/vetted/")]
    result_df = classify_urls(
        create_pages_df(spark, expected_verdicts),
        create_df(spark, outcomes, OUTCOME_SCHEMA),
        rules,
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"), enumerate(expected_verdicts.values())
    )


def test_large_host_keeps_own_rate_without_dominating_domain_prior(spark):
    outcomes = [
        *make_outcomes_with_bad_domain(),
        *make_labelled_urls("honest.spam.test", 5, 400),
        ("http://unseen.spam.test", None),
    ]
    rates = dict(
        collect_rows(
            compute_host_reputations(create_df(spark, outcomes, OUTCOME_SCHEMA)).select(
                "name", "bad_rate"
            )
        )
    )
    assert rates["honest.spam.test"] < 0.05 and rates["unseen.spam.test"] > 0.5


def test_posteriors_outperform_raw_rates_and_lower_bounds_hold(spark):
    rng = random.Random(1)
    true_rates = {f"h{n}.example.com": rng.betavariate(2, 8) for n in range(1500)}
    labels_by_host = {
        host: [rng.random() < rate for _ in range(rng.randint(1, 20))]
        for host, rate in true_rates.items()
    }
    outcomes_df = create_df(
        spark,
        [
            (f"http://{host}", is_bad)
            for host, labels in labels_by_host.items()
            for is_bad in labels
        ],
        OUTCOME_SCHEMA,
    )
    estimates = collect_rows(
        compute_host_reputations(outcomes_df).select("name", "bad_rate", "bad_rate_low")
    )

    exact_posterior_means = {
        host: (sum(labels) + 2) / (len(labels) + 10)
        for host, labels in labels_by_host.items()
    }
    assert {host: rate for host, rate, _ in estimates} == pytest.approx(
        exact_posterior_means, abs=0.04
    )
    raw_mse = mean(
        (mean(labels) - true_rates[host]) ** 2
        for host, labels in labels_by_host.items()
    )
    assert (
        mean((rate - true_rates[host]) ** 2 for host, rate, _ in estimates)
        < raw_mse / 2
    )
    assert (
        mean(lower_bound <= true_rates[host] for host, _, lower_bound in estimates)
        > 0.94
    )


def test_empty_input_returns_no_rows(spark):
    outcomes_df = create_df(
        spark, make_labelled_urls("a.test", 1, 2), OUTCOME_SCHEMA
    ).withColumn("name", F.lit(1))
    assert classify_urls(create_pages_df(spark, []), outcomes_df).count() == 0
