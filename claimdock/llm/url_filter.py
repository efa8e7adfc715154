"""Classify URLs using explicit rules and host reputation.

Reputation is an empirical-Bayes estimate of a host's bad-page rate. The model is hierarchical,
from all pages down to public suffix, registered domain and host. Each node gets a beta prior
centred on its parent's estimate *excluding* the node's own pages, then updates it with its own
labelled outcomes. The prior strength at each level is fitted to the variance between its nodes.
Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from claimdock.llm.corpus import stored_step
from claimdock.llm.web import (
    COMPOUND_SUFFIXES,
    public_suffix,
    registered_domain,
    url_host,
    url_path,
)
from claimdock.operators.skew import SkewAwareLookup
from claimdock.sources.scratch import materialize

# Lower and upper bounds on prior strength, as pseudo-counts of labelled pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0

_LEVELS = ("root", "suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given confidence level.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation.
    Duplicate rows are preserved, ids may be null, URLs are never truncated and extra columns are
    ignored. With no outcomes, only rules can block a page. Empty ``pages`` produces no rows.

    Args:
        pages: ``page_id`` and ``url``.
        outcomes: Labelled pages with ``url`` and boolean ``bad``. A null ``bad`` is unlabelled.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, and the
        host's ``labelled_pages``, posterior mean ``bad_rate`` and ``bad_rate_lower_bound``.
    """
    url = col("url")
    host = col("host")
    path = col("path")
    urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    labelled = outcomes.select(url_host(url).alias("host"), col("bad").cast("boolean"))
    visits = labelled.unionByName(urls.select("host"), allowMissingColumns=True)
    reputation = SkewAwareLookup(
        host_reputation(visits, confidence, compound_suffixes), ["host"], "pages"
    )

    ranked_rules = sorted(
        rules, key=lambda rule: (len(str(rule)), rule.verdict), reverse=True
    )
    rule_matches = [
        when(rule.fits(host, path), array(lit(str(rule)), lit(rule.verdict)))
        for rule in ranked_rules
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    host_verdict = when(col("bad_rate_lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return reputation.join(urls).select(
        "page_id",
        "host",
        "path",
        best_match[0].alias("rule"),
        coalesce(best_match[1], host_verdict).alias("verdict"),
        "labelled_pages",
        "bad_rate",
        "bad_rate_lower_bound",
    )


@stored_step
def host_reputation(
    visits: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the reputation of each ``host`` in ``visits``, where a null ``bad`` is unlabelled.

    ``bad_rate`` is the mean of the host's beta posterior. ``bad_rate_lower_bound`` is its
    one-sided lower bound at the given confidence level, using the normal approximation.
    """
    hosts = materialize(
        visits.groupBy("host")
        .agg(
            count("*").alias("pages"),
            count("bad").alias("labelled_pages"),
            count_if("bad").alias("bad_pages"),
        )
        .withColumn("domain", registered_domain(col("host"), compound_suffixes))
        .withColumn("suffix", public_suffix(col("host"), compound_suffixes))
        .withColumn("root", lit(""))
    )
    totals = [
        F.sum(name).alias(name) for name in ("pages", "labelled_pages", "bad_pages")
    ]
    nodes = _with_posterior(hosts.groupBy("root").agg(*totals), lit(0.5), WEAKEST_PRIOR)
    for depth in range(1, len(_LEVELS)):
        parent_keys = _LEVELS[:depth]
        parents = SkewAwareLookup(
            nodes.select(*parent_keys, "pages", "alpha", "mass"), parent_keys, "pages"
        )
        children = hosts.groupBy(*parent_keys, _LEVELS[depth]).agg(*totals)
        joined = parents.join(children.withColumnRenamed("pages", "own_pages"))
        nodes = _apply_shrinkage(
            materialize(joined.drop("pages").withColumnRenamed("own_pages", "pages"))
        )

    rate = col("alpha") / col("mass")
    margin = NormalDist().inv_cdf(confidence) * sqrt(
        rate * (1 - rate) / (col("mass") + 1)
    )
    return nodes.withColumns(
        {"bad_rate": rate, "bad_rate_lower_bound": greatest(rate - margin, lit(0.0))}
    ).drop("root", "alpha", "mass")


def _apply_shrinkage(children: DataFrame) -> DataFrame:
    """Replace the parent posterior on each child row with the child's own posterior.

    Prior strength is the beta-binomial method-of-moments estimate: given correlation ``rho`` among
    a child's pages, its bad-page count has ``1 + (n - 1) * rho`` times the binomial variance, and
    the prior has a pseudo-count of ``1 / rho - 1`` pages.
    """
    n_labelled = col("labelled_pages").cast("double")
    n_bad = col("bad_pages")
    prior_mean = (col("alpha") - n_bad) / (col("mass") - n_labelled)
    prior_mean = least(greatest(prior_mean, lit(1e-6)), lit(1 - 1e-6))
    variance = n_labelled * prior_mean * (1 - prior_mean)
    excess_variance = F.sum((n_bad - n_labelled * prior_mean) ** 2 - variance)
    (rho,) = children.agg(
        try_divide(excess_variance, F.sum(variance * (n_labelled - 1)))
    ).first()
    strength = 1 / rho - 1 if rho and rho > 0 else STRONGEST_PRIOR
    return _with_posterior(
        children, prior_mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)
    )


def _with_posterior(
    nodes: DataFrame, prior_mean: Column, prior_strength: float
) -> DataFrame:
    """Add the beta posterior parameters ``alpha`` and ``mass`` (alpha + beta)."""
    return nodes.withColumns(
        {
            "alpha": prior_strength * prior_mean + col("bad_pages"),
            "mass": prior_strength + col("labelled_pages"),
        }
    )
