"""Allow or block URLs based on manually maintained rules and host reputation. Runs entirely in the JVM.

Reputation uses a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on its registered
domain's rate, a domain's on its suffix's rate, and a suffix's on the global rate. Each level's prior strength is
estimated from the labelled pages (empirical Bayes). Hosts with few labels therefore shrink towards related hosts, while
hosts with many are scored mostly on their own data. A host is blocked only if the lower bound of its posterior rate
exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from sparecast.llm.storage import materialize_table
from sparecast.llm.texts import unique_column_name, sanitize_text

_LEVELS = ("host", "domain", "suffix")
# Prior strength as a pseudo-count of pages: minimum, maximum, and the default when there are too few labels.
_WEAKEST = 1.0
_STRONGEST = 1000.0
_UNKNOWN_STRENGTH = 10.0
# Public suffixes with two labels, such as co.uk and com.br: a common second-level domain under a country-code TLD.
_TWO_LABEL_SUFFIX = r"(?:ac|co|com|edu|gob|gov|ne|net|or|org)\.[a-z]{2}"


class UrlRule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with `path`. The longest match applies."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlPolicy:
    """If no rule matches, block hosts whose bad-page rate exceeds `max_bad_rate` at the given confidence level."""

    rules: Sequence[UrlRule] = ()
    max_bad_rate: float = 0.3
    confidence: float = 0.95
    suffix_pattern: str = _TWO_LABEL_SUFFIX


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    host = regexp_extract(sanitize_text(url), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(sanitize_text(url), "://[^/?#]*+([^?#]*)", 1)


def is_junk_page(html: Column | str, max_symbol_ratio: float = 0.05) -> Column:
    """Heuristic label for unlabelled pages: true if the ratio of symbols like `#` is too high, null if no text."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
    visible_text = regexp_replace(html, markup_pattern, "")
    return (
        try_divide(regexp_count(visible_text, lit("[#$%*|!]")), length(visible_text))
        > max_symbol_ratio
    )


def classify_urls(
    pages: DataFrame, is_bad: Column, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, and the host's `bad_rate` and `bad_rate_low`, to pages with a `url`.

    `is_bad` is the page's label, or null if unlabelled. URLs that are null or lack `://` share the empty host. Rows are
    not deduplicated. If there are no labels, no host is blocked by reputation. If two rules tie, the first applies.
    URLs are never truncated, and empty input yields empty output. Other columns are preserved unless an output column
    has the same name.
    """
    labels = pages.select(url_host("url").alias("host"), is_bad.alias("is_bad"))
    temp_col = unique_column_name(pages, "reputation")
    hosts = materialize_table(
        compute_host_reputation(labels, policy).select(
            struct("host", "bad_rate", "bad_rate_low").alias(temp_col)
        )
    )
    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    rule = _match_longest_rule(policy.rules)
    reputation = col(temp_col)
    reputation_verdict = when(
        reputation.bad_rate_low > policy.max_bad_rate, "block"
    ).otherwise("allow")
    return (
        parsed_pages.join(hosts, col("host") == reputation.host, "left")
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": coalesce(rule["verdict"], reputation_verdict),
            }
        )
        .withColumns(
            {"bad_rate": reputation.bad_rate, "bad_rate_low": reputation.bad_rate_low}
        )
        .drop(temp_col)
    )


def compute_host_reputation(
    labels: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Aggregate (host, is_bad) rows to one row per host: (host, domain, labelled, bad, bad_rate, bad_rate_low).

    Counts are first rolled up the hierarchy, down-weighted so that no child outweighs its level's prior. Priors are
    then propagated down, excluding each child's own contribution (leave-one-out).
    """
    counts = labels.groupBy("host").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    level, levels = _with_domain_and_suffix(counts, policy.suffix_pattern), []
    for depth in range(1, len(_LEVELS) + 1):
        level, ancestor_cols = materialize_table(level), _LEVELS[depth:]
        strength = _prior_strength(level, ancestor_cols)
        level = level.withColumn(
            "weight", (strength + 1) / (strength + col("labelled"))
        )
        levels.append((level, strength))
        level = level.groupBy(*ancestor_cols).agg(
            expr("sum(weight * labelled) AS labelled"), expr("sum(weight * bad) AS bad")
        )

    total_labelled, total_bad = (total or 0.0 for total in level.first())
    (hosts, host_strength), (domains, domain_strength), (suffixes, suffix_strength) = (
        levels
    )
    # Use the Jeffreys prior for the global rate.
    global_counts = {
        "parent_bad": lit(total_bad + 0.5),
        "parent_pages": lit(total_labelled + 1),
    }
    suffixes = _with_posterior(suffixes.withColumns(global_counts), suffix_strength)
    domains = _with_posterior(
        _join_parent(domains, suffixes, "suffix"), domain_strength
    )
    hosts = _with_posterior(_join_parent(hosts, domains, "domain"), host_strength)
    rate = expr("posterior_bad / posterior_pages")
    pages = col("posterior_pages")
    lower_bound = _wilson_lower_bound(
        rate, pages, NormalDist().inv_cdf(policy.confidence)
    )
    return hosts.select(
        "host",
        "domain",
        "labelled",
        "bad",
        rate.alias("bad_rate"),
        lower_bound.alias("bad_rate_low"),
    )


def _with_domain_and_suffix(hosts: DataFrame, suffix_pattern: str) -> DataFrame:
    """Add the registered domain and its suffix. An IP address or single-label host is a domain with an empty suffix."""
    hostname = regexp_replace("host", r"(?s)^.*@|\.?(?::\d*)?\z", "")
    domain = regexp_extract(
        hostname, rf"(?:^|\.)([^.]++\.(?:{suffix_pattern}|[^.\d][^.]*+))\z", 1
    )
    return hosts.withColumns(
        {
            "domain": when(domain == "", hostname).otherwise(domain),
            "suffix": regexp_replace(domain, r"^[^.]*\.", ""),
        }
    )


def _prior_strength(level: DataFrame, ancestor_cols: Sequence[str]) -> float:
    """Estimate the strength of the beta prior from the overdispersion among siblings.

    Uses the ANOVA estimator of the beta-binomial intraclass correlation, pooled over all sibling groups.
    """
    group_stats = (
        level.where("labelled > 0")
        .groupBy(*ancestor_cols)
        .agg(
            expr("count(*) AS children"),
            expr("sum(double(labelled)) AS pages"),
            expr("sum(double(bad)) AS bad_pages"),
            expr("sum(pow(bad, 2) / labelled) AS explained"),
            expr("sum(pow(labelled, 2)) AS squared_sizes"),
        )
    )
    ss_between, dof_between, ss_within, dof_within, effective_size = (
        group_stats.selectExpr(
            "sum(explained - pow(bad_pages, 2) / pages)",
            "sum(children - 1)",
            "sum(bad_pages - explained)",
            "sum(pages - children)",
            "sum(pages - squared_sizes / pages)",
        ).first()
    )
    if ss_between is None or min(dof_between, dof_within) < 1:
        return _UNKNOWN_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, _WEAKEST), _STRONGEST)
        if var_between > 0
        else _STRONGEST
    )


def _join_parent(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Join each child to its parent's posterior. Parents are materialized first so AQE can split skewed join keys."""
    posteriors = parents.selectExpr(
        key, "posterior_bad AS parent_bad", "posterior_pages AS parent_pages"
    )
    return children.join(materialize_table(posteriors), key)


def _with_posterior(level: DataFrame, strength: float) -> DataFrame:
    """Add the beta posterior. The prior gets less weight when the parent's rate is more uncertain."""
    leave_one_out_pages = expr("parent_pages - weight * labelled")
    prior_pages = strength * leave_one_out_pages / (strength + leave_one_out_pages + 1)
    prior_bad = prior_pages * expr("parent_bad - weight * bad") / leave_one_out_pages
    return level.withColumns(
        {
            "posterior_bad": prior_bad + col("bad"),
            "posterior_pages": prior_pages + col("labelled"),
        }
    )


def _wilson_lower_bound(rate: Column, pages: Column, z: float) -> Column:
    """Return the Wilson score lower bound, a closed form that approximates the beta quantile even at extreme rates."""
    margin = z * sqrt(greatest(rate * (1 - rate), lit(0)) * pages + z * z / 4)
    return greatest((rate * pages + z * z / 2 - margin) / (pages + z * z), lit(0))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dot_prefixed_host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            dot_prefixed_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
