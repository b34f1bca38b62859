"""Test URL rules against reference SQL, and host reputations against the label-generating model."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.support.compare import get_physical_plan, collect_sorted
from wordloom.llm import queries
from wordloom.llm.domains import read_suffix_rules
from wordloom.llm.host_reputation import (
    UrlRule,
    beta_lower_bound,
    host_reputations,
    classify_urls,
)

OUTCOME_SCHEMA = "url string, bad boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/2?x=/es/#y",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/3",
    "http://example.com/EN/4",
    "http://example.com:80/en/5",
    "http://É.net/fr/\n?to=http://example.com/",
    "http://example.net?/es/",
    f"http://{'a.' * 5000}org/{'9' * 50_000}",
    *["http://example.com/en/6"] * 2,
]


def make_outcomes(host, n_bad, n_good):
    return [(f"https://{host}/{n}", n < n_bad) for n in range(n_bad + n_good)]


@pytest.mark.parametrize("odd", [False, True])
def test_hosts_paths_and_rules_match_reference_sql(spark, medium_corpus, tmp_path, odd):
    pages = list(enumerate(EDGE_CASE_URLS))
    corpus_dir = (
        support.write_corpus(tmp_path, pages=pages, labels=[(6, 0)])
        if odd
        else medium_corpus
    )
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert not re.search(support.PYTHON_UDF_PATTERN, get_physical_plan(verdicts_df))
    rows = collect_sorted(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    expected = support.query_duckdb(queries.URL_RULE_MATCHES_SQL, corpus_dir)
    assert rows == [(*row[:4], row[4] or "allow") for row in expected]


def test_hosts_with_few_labels_inherit_domain_reputation(spark, no_broadcast):
    outcomes = [
        row for n in range(60) for row in make_outcomes(f"s{n}.farm.test", 28, n % 3)
    ]
    for n in range(30):
        outcomes += make_outcomes(f"h{n % 3}.site{n // 3}.test", n % 4, 30)
    outcomes += make_outcomes("honest.farm.test", 2, 200) + make_outcomes(
        "hacked.site1.test", 200, 2
    )
    outcomes += make_outcomes("unlucky.site2.test", 1, 0) + [
        ("https://h0.site0.test/", None)
    ]
    expected = {
        "s0.farm.test": "block",
        "unseen.farm.test": "block",
        "honest.farm.test": "allow",
        "hacked.site1.test": "block",
        "unseen.site1.test": "allow",
        "unlucky.site2.test": "allow",
        "unseen.example": "allow",
        "pardoned.farm.test": "allow",
    }
    pages_df = spark.createDataFrame(
        [(f"https://{host}/",) for host in expected], ["url"]
    )
    rows = classify_urls(
        support.with_extra_columns(pages_df, "verdict", "alpha"),
        spark.createDataFrame(outcomes, OUTCOME_SCHEMA),
        [UrlRule("allow", "pardoned.farm.test")],
        confidence=0.9,
    ).collect()
    assert {row.host: row.verdict for row in rows} == expected
    assert all(0 <= row.bad_share_bound < row.bad_share < 1 for row in rows)
    support.assert_extra_columns_preserved(rows)


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    outcomes = []
    for domain in range(150):
        domain_rate = rng.beta(3, 6)
        for host in (f"h{n}.d{domain}.test" for n in range(6)):
            true_rates[host] = rng.beta(30 * domain_rate, 30 * (1 - domain_rate))
            n_pages = int(rng.integers(1, 20))
            n_bad = int(rng.binomial(n_pages, true_rates[host]))
            outcomes += make_outcomes(host, n_bad, n_pages - n_bad)
    rows = host_reputations(spark.createDataFrame(outcomes, OUTCOME_SCHEMA)).collect()
    shrinkage_mse = np.mean(
        [(row.bad_share - true_rates[row.host]) ** 2 for row in rows]
    )
    raw_mse = np.mean(
        [(row.n_bad / row.n_labelled - true_rates[row.host]) ** 2 for row in rows]
    )
    assert shrinkage_mse < raw_mse / 3
    assert (
        0.92
        < np.mean([row.bad_share_bound < true_rates[row.host] for row in rows])
        < 0.98
    )


def test_beta_lower_bound_approximates_quantile(spark):
    shapes = [
        (0.01, 5.0),
        (1.0, 1.0),
        (2.0, 30.0),
        (30.0, 2.0),
        (9.0, 0.7),
        (400.0, 600.0),
    ]
    shapes += [(0.95, 0.05), (0.5, 0.5), (1e-9, 1.0), (1.0, 1e-9), (3e9, 1e9)]
    bound = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, actual in (
        spark.createDataFrame(shapes, ["a", "b"]).select("*", bound).collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 2_000_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.003)


def resolve_domains(spark, hosts, rules=None):
    outcomes_df = spark.createDataFrame(
        [(f"http://{host}", None) for host in hosts], OUTCOME_SCHEMA
    )
    return collect_sorted(
        host_reputations(outcomes_df, suffix_rules=rules), "host", "domain", "suffix"
    )


def test_resolves_registered_domains_and_suffixes(spark):
    hosts = [
        "",
        "10.0.0.1:8080",
        "a.b.github.io",
        "localhost",
        "me@www.example.com.:80",
    ]
    assert resolve_domains(spark, [*hosts, "www.shop.co.uk"]) == [
        ("", "", ""),
        ("10.0.0.1", "10.0.0.1", "ip"),
        ("a.b.github.io", "b.github.io", "github.io"),
        ("localhost", "localhost", "localhost"),
        ("www.example.com", "example.com", "com"),
        ("www.shop.co.uk", "shop.co.uk", "co.uk"),
    ]


def test_suffix_list_supports_wildcards_and_exceptions(spark, tmp_path, no_broadcast):
    (tmp_path / "list").write_text(
        "// a.test\n\ntest\nPages.test x\n*.ck\n!www.ck\n*.ck\n"
    )
    expected = [
        ("a.b.pages.test", "b.pages.test", "pages.test"),
        ("a.www.ck", "www.ck", "ck"),
        ("b.a.test", "a.test", "test"),
        ("ck", "ck", "ck"),
        ("pages.test", "pages.test", "pages.test"),
        ("x.shop.any.ck", "shop.any.ck", "any.ck"),
    ]
    rules = read_suffix_rules(spark, str(tmp_path / "list"))
    assert resolve_domains(spark, [row[0] for row in expected], rules) == expected


def test_host_variants_share_reputation_and_first_rule_wins_ties(spark):
    outcomes = make_outcomes("spam.test", 200, 0) + make_outcomes("fine.test", 0, 200)
    variants = [
        "spam.test",
        "spam.test:443",
        "spam.test.",
        "u@spam.test",
        "u:p@spam.test.:",
    ]
    pages_df = spark.createDataFrame(
        [(f"https://{h}/",) for h in [*variants, "fine.test"]], ["url"]
    )
    rules = [UrlRule("allow", "fine.test"), UrlRule("block", "fine.test")]
    verdicts_df = classify_urls(
        pages_df, spark.createDataFrame(outcomes, OUTCOME_SCHEMA), rules
    )
    verdicts = dict(verdicts_df.select("host", "verdict").collect())
    assert verdicts == dict.fromkeys(variants, "block") | {"fine.test": "allow"}


def reference_prior_strength(sibling_groups):
    """Estimate the prior strength by one-way ANOVA, capping each node's weight at 20 pages."""
    sums = np.zeros(5)
    for siblings in sibling_groups:
        n, n_bad = np.array(siblings, float).T
        n, bad_rate = n[n > 0], n_bad[n > 0] / n[n > 0]
        if (weight := np.minimum(n, 20)).any():
            adjusted_weight = weight * (1 - weight / weight.sum())
            between_ss = weight @ (bad_rate - np.average(bad_rate, weights=weight)) ** 2
            within = [weight @ (bad_rate - bad_rate**2), weight @ (1 - 1 / n)]
            sums += [
                *within,
                between_ss,
                adjusted_weight @ (1 / n),
                adjusted_weight.sum(),
            ]
    within = sums[0] / sums[1]
    return np.clip(within / max((sums[2] - within * sums[3]) / sums[4], 1e-12), 1, 1000)


def reference_posteriors(label_counts):
    """Compute the posterior (alpha, beta) of each root-to-node path from (n_labelled, n_bad)."""
    if () in label_counts:
        n, n_bad = label_counts[()]
        return {(): (1 + n_bad, 1 + n - n_bad)}
    by_parent = defaultdict(list)
    for path, counts in label_counts.items():
        by_parent[path[:-1]].append(counts)
    strength = reference_prior_strength(by_parent.values())

    def discount(counts):
        return np.array(counts) * (strength + 1) / (strength + max(counts[0], 1))

    parents = reference_posteriors(
        {p: sum(map(discount, children)) for p, children in by_parent.items()}
    )
    posteriors = {}
    for path, (n, n_bad) in label_counts.items():
        n_others, n_bad_others = [
            sum(parents[path[:-1]]),
            parents[path[:-1]][0],
        ] - discount((n, n_bad))
        prior = (
            np.array([n_bad_others, n_others - n_bad_others])
            * strength
            / (strength + n_others + 1)
        )
        posteriors[path] = prior + [n_bad, n - n_bad]
    return posteriors


def test_query_verdicts_match_reference_posteriors(spark, tmp_path):
    rng = np.random.default_rng(1)
    pages = []
    labels = []
    label_counts = {}
    for suffix, domain in np.ndindex(4, 8):
        domain_rate = rng.beta(1 + suffix, 4 - suffix)
        for host in range(4):
            bad_flags = rng.random(host * 9) < rng.beta(
                8 * domain_rate + 0.1, 8.1 - 8 * domain_rate
            )
            label_counts[f"s{suffix}", f"d{domain}", f"h{host}"] = (
                len(bad_flags),
                bad_flags.sum(),
            )
            for is_bad in [*bad_flags, None]:
                labels += [(len(pages), int(not is_bad), 0)] * (is_bad is not None)
                pages.append(
                    (len(pages), f"http://h{host}.d{domain}.s{suffix}/{len(pages)}")
                )
    verdicts_df = queries.url_verdicts(
        spark, support.write_corpus(tmp_path, pages=pages, labels=labels)
    )
    rows = set(
        collect_sorted(verdicts_df, "host", "verdict", "bad_share", "bad_share_bound")
    )
    posteriors = reference_posteriors(label_counts)
    assert (
        len(rows) == len(posteriors)
        and 20 < sum(row[1] == "block" for row in rows) < 80
    )
    for host, verdict, mean, bound in rows:
        alpha, beta = posteriors[tuple(reversed(host.split(".")))]
        quantile = np.quantile(rng.beta(alpha, beta, 200_000), 0.05)
        assert mean == pytest.approx(alpha / (alpha + beta))
        assert bound == pytest.approx(quantile, abs=0.005)
        assert (verdict == "block") == (quantile > 0.5) or abs(quantile - 0.5) < 0.005


@pytest.mark.parametrize("pages", [[], [(1, "https://example.org/1")]])
def test_nothing_is_blocked_without_labels(spark, tmp_path, pages):
    verdicts_df = queries.url_verdicts(
        spark, support.write_corpus(tmp_path, pages=pages)
    )
    assert collect_sorted(verdicts_df, "verdict", "bad_share") == [
        ("allow", 0.5)
    ] * len(pages)
