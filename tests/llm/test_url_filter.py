"""Tests for URL filtering. All hosts and pages are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from sparecast.frames import create_local_df
from sparecast.llm import queries, url_filter
from sparecast.llm.url_filter import (
    UrlRule,
    UrlPolicy,
    compute_host_reputation,
    is_junk_page,
    classify_urls,
)
from tests.builders import collect_by_key, collect_column_by_key, collect_sorted_tuples
from tests.comparison import assert_same_table
from tests.llm.corpora import run_sql


def build_labeled_pages(spark, counts):
    """Build the given number of bad and good pages for each host, plus one unlabeled page."""
    rows = [
        (host, is_bad)
        for host, (n_bad, n_good) in counts.items()
        for is_bad in [True] * n_bad + [False] * n_good + [None]
    ]
    return create_local_df(spark, rows, "host string, is_bad boolean")


def test_rules_match_reference_sql_without_python_udfs(
    spark, corpus_dir, written_plans
):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    expected = run_sql("url_rules", corpus_dir)
    assert_same_table(verdicts_df.select(expected.column_names), expected)
    rule_verdicts = {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
    assert set(
        collect_sorted_tuples(verdicts_df.select("rule", "verdict"))
    ) == rule_verdicts | {(None, "allow")}
    plans = "".join(
        [*written_plans, verdicts_df._jdf.queryExecution().executedPlan().toString()]
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


def blocked_hosts(spark, extra_counts):
    """Return the extra hosts that are blocked when added to a baseline of six good domains and one bad domain."""
    counts = {
        f"h{host}.fine{domain}.test": (1 + host % 2, 18)
        for host in range(5)
        for domain in range(6)
    }
    counts |= {f"h{host}.spam.test": (18, 1 + host % 2) for host in range(8)}
    pages_df = build_labeled_pages(spark, counts | extra_counts).withColumn(
        "url", expr("concat('https://', host, '/')")
    )
    verdicts_df = classify_urls(
        pages_df, col("is_bad"), UrlPolicy([UrlRule("allow", "h0.spam.test")])
    )
    blocked = {row.host for row in verdicts_df.where("verdict = 'block'").collect()}
    assert blocked & counts.keys() == {f"h{host}.spam.test" for host in range(1, 8)}
    return blocked - counts.keys()


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    sparse_counts = {
        "new.spam.test": (0, 0),
        "unlucky.fine0.test": (1, 0),
        "unheard.example": (0, 0),
    }
    assert blocked_hosts(spark, sparse_counts) == {"new.spam.test"}


def test_hosts_with_many_labels_override_domain_prior(spark):
    assert blocked_hosts(
        spark, {"hacked.fine1.test": (90, 10), "honest.spam.test": (2, 200)}
    ) == {"hacked.fine1.test"}


def test_shrinkage_recovers_prior_and_has_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(4, 16, 1500)
    bad_counts = rng.binomial(12, true_rates)
    counts = {
        f"h{i}.one.test": (int(count), 12 - int(count))
        for i, count in enumerate(bad_counts)
    }
    reputation_df = compute_host_reputation(build_labeled_pages(spark, counts))
    assert url_filter._prior_strength(reputation_df, ["domain"]) == pytest.approx(
        20, rel=0.25
    )
    rows = collect_by_key(reputation_df, "host")
    means, lower_bounds = np.array(
        [(rows[host].bad_rate, rows[host].bad_rate_low) for host in counts]
    ).T
    assert np.mean((means - true_rates) ** 2) < 0.5 * np.mean(
        (bad_counts / 12 - true_rates) ** 2
    )
    assert np.mean(lower_bounds <= true_rates) == pytest.approx(0.95, abs=0.025)


def test_posteriors_match_recursive_three_level_reference(spark, monkeypatch):
    strength, rng = 7.0, np.random.default_rng(1)
    monkeypatch.setattr(url_filter, "_prior_strength", lambda *_: strength)
    counts = {
        path: rng.integers(0, 9, 2) for path in product(["org", "test"], "abc", "xy")
    }

    def compute_effective_counts(path):
        n_bad, n_pages = compute_evidence(path)
        return np.array([n_bad, n_pages]) * (strength + 1) / (strength + n_pages)

    def compute_evidence(path):
        if path in counts:
            return np.array([counts[path][0], counts[path].sum()])
        return sum(
            map(
                compute_effective_counts,
                {host[: len(path) + 1] for host in counts if host[: len(path)] == path},
            )
        )

    def compute_posterior(path):
        if not path:
            return compute_evidence(path) + [0.5, 1]
        leave_one_out = compute_posterior(path[:-1]) - compute_effective_counts(path)
        return compute_evidence(path) + leave_one_out * strength / (
            strength + leave_one_out[1] + 1
        )

    hosts = {".".join(path[::-1]): path for path in counts}
    reputation_df = compute_host_reputation(
        build_labeled_pages(
            spark, {host: counts[path].tolist() for host, path in hosts.items()}
        )
    )
    expected = {
        host: np.divide(*compute_posterior(path)) for host, path in hosts.items()
    }
    assert collect_column_by_key(
        reputation_df, "bad_rate", key="host"
    ) == pytest.approx(expected)


def test_query_blocks_spam_host_with_very_long_urls_and_pages(spark, tmp_path):
    junk_html, clean_html = "<p>buy### now$$$</p>", "<p>plain words</p>"
    pages = [(f"https://h{n % 4}.fine.test/{n}", clean_html) for n in range(40)] + [
        ("https://spam.test/", junk_html)
    ] * 20
    pages += [(f"https://spam.test/{'a/' * 200_000}", junk_html * 50_000)]
    pages += [(f"https://{'a.' * 50_000}fine.test", "<" * 10**6)]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    create_local_df(spark, rows, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    blocked_df = queries.url_verdicts(spark, str(tmp_path)).where("verdict = 'block'")
    assert (
        collect_sorted_tuples(blocked_df.select("host", "rule"))
        == [("spam.test", None)] * 21
    )


def test_extracts_registered_domains(spark):
    domains = {
        "a.b.example.org": "example.org",
        "me@shop.example.co.uk.:8080": "example.co.uk",
        "10.0.0.1": "10.0.0.1",
        "localhost": "localhost",
        "": "",
    }
    assert (
        collect_column_by_key(
            compute_host_reputation(
                build_labeled_pages(spark, dict.fromkeys(domains, (0, 0)))
            ),
            "domain",
            key="host",
        )
        == domains
    )


def test_junk_detection_uses_only_visible_text(spark):
    pages = [
        "<p>buy### now$$$</p>",
        "<style>#a{}#b{}</style><!-- x --><p>plain&#33; words</p>",
        "<br>",
        None,
    ]
    result_df = create_local_df(
        spark, [(html,) for html in pages], "html string"
    ).select(is_junk_page("html"))
    assert [row[0] for row in result_df.collect()] == [True, False, None, None]


def test_handles_dirty_and_empty_input(spark):
    pages_df = create_local_df(
        spark, [("x://a.test",), ("x://a.test",), (None,)], "url string"
    )
    pages_df = pages_df.selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS reputation", "4 AS bad_rate"
    )
    verdicts_df = classify_urls(pages_df, lit(False)).select(
        "host", "verdict", "reputation"
    )
    assert collect_sorted_tuples(verdicts_df) == [
        ("", "allow", 3),
        ("a.test", "allow", 3),
        ("a.test", "allow", 3),
    ]
    assert classify_urls(pages_df.limit(0), lit(True)).collect() == []
