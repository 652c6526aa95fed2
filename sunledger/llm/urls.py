"""URL filtering in native Spark SQL: static rules first, then host reputation learned from labelled pages.

Reputation is a hierarchical empirical-Bayes estimate of a host's share of good pages. The global share is the
prior mean for each public suffix, a suffix's posterior mean is the prior mean for its registered domains, and
likewise from domains to hosts. Each beta prior's strength is estimated from its level's between-group variance.
"""

import re
from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from sunledger.operators.lookup import skew_safe_join
from sunledger.workspace import stored

# Common multi-label public suffixes. For any other host, the suffix is its last label.
LONG_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

MIN_GOOD_SHARE = 0.5
CONFIDENCE = 0.95

# Minimum and maximum prior strength, as a pseudo-count of pages.
STRENGTH_RANGE = (2.0, 1000.0)

# Ordered from coarsest to finest. A site is a host with userinfo, port and trailing dot removed.
LEVELS = ("suffix", "domain", "site")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.host + self.path), len(self.host), self.verdict == "block"


class Reputation(NamedTuple):
    """A fitted reputation model: the global share of good pages, plus prior strength and posteriors per level."""

    overall: float
    strengths: dict[str, float]
    posteriors: dict[str, DataFrame]
    long_suffixes: Sequence[str]


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1), _UPPER, _LOWER
    )


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _with_host_levels(df: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """Derive ``site``, ``domain`` and ``suffix`` from ``host``. An IP address is its own domain, with no suffix."""
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip = col("site").rlike(r"\A([0-9.]+|\[.*)\z")
    suffix = substring_index("site", ".", -1)
    domain = substring_index("site", ".", -2)
    for n_labels in sorted({name.count(".") + 1 for name in long_suffixes}):
        candidate_suffix = substring_index("site", ".", -n_labels)
        is_known_suffix = candidate_suffix.isin(*long_suffixes)
        suffix = when(is_known_suffix, candidate_suffix).otherwise(suffix)
        domain = when(
            is_known_suffix, substring_index("site", ".", -n_labels - 1)
        ).otherwise(domain)
    suffix = when(is_ip, "").otherwise(suffix)
    domain = when(is_ip, col("site")).otherwise(domain)
    return df.withColumn("site", site).withColumns({"suffix": suffix, "domain": domain})


def _estimate_prior_strength(groups_df: DataFrame) -> float:
    """Estimate prior strength by the method of moments: var(good) = n p (1 - p) (1 + (n - 1) / (strength + 1))."""
    excess = "pow(good - n * prior, 2) / (n * prior * (1 - prior)) - 1"
    # Cap the weights so that one very large group, which determines its own prior, cannot dominate the estimate.
    weight = f"least(n - 1, {STRENGTH_RANGE[1]})"
    corr_df = groups_df.filter("n > 1").selectExpr(
        f"try_divide(sum({weight} * ({excess}) / (n - 1)), sum({weight}))"
    )
    correlation = corr_df.first()[0]
    min_strength, max_strength = STRENGTH_RANGE
    if correlation is None:
        return min_strength
    return max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def fit_reputation(
    labelled_df: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES
) -> Reputation:
    """Fit the reputation model on pages with a ``url`` and a ``good`` label.

    Rows with a null label or no host are ignored, and rows are not deduplicated. If no usable rows remain, all
    hosts get the uniform prior.
    """
    hosts_df = labelled_df.select(
        extract_host("url").alias("host"), col("good").cast("boolean").alias("good")
    )
    counts = hosts_df.filter("host != '' AND good IS NOT NULL").groupBy("host")
    counts = counts.agg(count_if("good").alias("good"), count("*").alias("n"))
    counts = stored(_with_host_levels(counts, long_suffixes))
    global_mean = counts.selectExpr(
        "coalesce((sum(good) + 1) / (sum(n) + 2), 0.5D)"
    ).first()[0]

    strengths, posteriors = {}, {}
    for depth, level in enumerate(LEVELS):
        groups_df = counts.groupBy(*LEVELS[: depth + 1]).agg(
            F.sum("good").alias("good"), F.sum("n").alias("n")
        )
        if depth:
            parent = LEVELS[depth - 1]
            priors_df = posteriors[parent].selectExpr(parent, f"{parent}_mean AS prior")
            groups_df = skew_safe_join(
                groups_df, priors_df, parent, "inner", spread_by=level
            )
        else:
            groups_df = groups_df.withColumn("prior", lit(global_mean))
        groups_df = stored(
            groups_df.withColumn(
                "prior", expr("least(greatest(prior, 1e-9), 1 - 1e-9)")
            )
        )
        strengths[level] = strength = _estimate_prior_strength(groups_df)
        mean = (col("good") + strength * col("prior")) / (col("n") + strength)
        posteriors[level] = groups_df.select(
            level, mean.alias(f"{level}_mean"), col("n").alias(f"{level}_pages")
        )
    return Reputation(global_mean, strengths, posteriors, long_suffixes)


def _with_reputation(
    df: DataFrame, reputation: Reputation, confidence: float
) -> DataFrame:
    """Add the posterior mean and upper credible bound of each host's share of good pages."""
    df = _with_host_levels(df, reputation.long_suffixes)
    mean = lit(reputation.overall)
    certainty = lit(1.0)
    for level in LEVELS:
        df = skew_safe_join(
            df, reputation.posteriors[level], level, "left", spread_by="page_id"
        )
        # A beta distribution with concentration k has variance p (1 - p) (1 - k / (k + 1)). A group with no labelled
        # pages adds its own variance to its parent's uncertainty, so the k / (k + 1) factors multiply.
        strength = reputation.strengths[level]
        concentration = col(f"{level}_pages") + strength
        certainty = coalesce(
            concentration / (concentration + 1), certainty * (strength / (strength + 1))
        )
        mean = coalesce(f"{level}_mean", mean)
    # Spark SQL has no beta quantile, so use the Cornish-Fisher expansion: a normal quantile corrected for skewness.
    z = NormalDist().inv_cdf(confidence)
    normal_margin = z * expr("sqrt(doubt * good_share * (1 - good_share))")
    skew_correction = (
        (z * z - 1) / 3 * expr("(1 - 2 * good_share) * doubt / (1 + doubt)")
    )
    upper_bound = least(
        lit(1.0),
        col("good_share") + greatest(lit(0.0), normal_margin + skew_correction),
    )
    return df.withColumns({"good_share": mean, "doubt": 1 - certainty}).withColumn(
        "good_share_bound", upper_bound
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    match = when(lit(False), lit(None).cast("struct<name: string, verdict: string>"))
    for rule in sorted(rules, key=UrlRule.precedence, reverse=True):
        host = re.sub("[A-Z]", lambda letter: letter[0].lower(), rule.host)
        cond = concat(lit("."), "host").endswith(f".{host}") & col("path").startswith(
            rule.path
        )
        match = match.when(
            cond,
            struct(
                lit(host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
            ),
        )
    return match


def classify_urls(
    pages_df: DataFrame,
    reputation: Reputation,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = MIN_GOOD_SHARE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation for each page.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule. If no rule
    matches, a page is blocked when the upper bound of its host's share of good pages is below ``min_good_share``.
    Hosts without labelled pages fall back to the domain, suffix or global estimate. A null URL or one without
    ``://`` has an empty host and path, and is blocked as invalid. URL length is unlimited, rows are not
    deduplicated, extra columns are ignored, and empty input produces empty output.
    """
    parsed_df = pages_df.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    scored_df = _with_reputation(parsed_df, reputation, confidence).withColumn(
        "rule", _match_longest_rule(rules)
    )
    is_untrusted = (col("host") == "") | (col("good_share_bound") < min_good_share)
    verdict = coalesce("rule.verdict", when(is_untrusted, "block").otherwise("allow"))
    decision_cols = (col("rule.name").alias("rule"), verdict.alias("verdict"))
    return scored_df.select(
        "page_id",
        "host",
        "path",
        *decision_cols,
        "domain",
        "good_share",
        "good_share_bound",
    )
