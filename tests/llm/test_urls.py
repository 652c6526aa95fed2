import re

import numpy as np
import pytest

from sunledger.llm.urls import UrlRule, classify_urls, fit_reputation
from sunledger.operators import lookup
from tests.builders import make_df
from tests.compare import plan, rows
from tests.llm.corpus import with_clashing_columns


def pages(spark, *urls):
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string", enumerate(urls))
    )


def make_labelled_pages(spark, counts, *extra_rows):
    """Build a DataFrame of labelled pages from per-host (good, bad) page counts."""
    labelled = [
        (f"http://{host}/", n < good)
        for host, (good, bad) in counts.items()
        for n in range(good + bad)
    ]
    return with_clashing_columns(
        make_df(spark, "url string, good boolean", [*labelled, *extra_rows])
    )


HOST_LABEL_COUNTS = {
    "a.fine.test": (40, 1),
    "b.fine.test": (30, 2),
    "unlucky.fine.test": (0, 1),
    "hacked.fine.test": (1, 60),
    "a.junk.test": (1, 50),
    "b.junk.test": (0, 40),
    "shop.co.uk": (25, 1),
    "www.spam.co.uk": (0, 30),
}


@pytest.fixture(scope="module")
def no_reputation(spark):
    return fit_reputation(make_labelled_pages(spark, {}))


def test_parses_and_classifies_edge_case_urls(spark, no_reputation):
    long_path = "/" + "p" * 10**6
    cases = [
        (None, "", "", "block"),
        ("", "", "", "block"),
        ("a.test/x", "", "", "block"),
        ("HTTP://User@ÉX.Test:80/A/?q=/b#c", "user@Éx.test:80", "/A/", "allow"),
        ("x://a.test?next=http://b.test/c", "a.test", "", "allow"),
        ("http://[::1]:80/a\nb#", "[::1]:80", "/a\nb", "allow"),
        (f"http://a.test{long_path}", "a.test", long_path, "allow"),
    ]
    pages_df = pages(spark, *(url for url, *_ in cases))
    null_id_df = pages_df.where("page_id = 4").selectExpr(
        "bigint(NULL)", "* EXCEPT (page_id)"
    )
    classified_df = classify_urls(
        pages_df.union(null_id_df).union(null_id_df), no_reputation
    )
    expected = [(None, *cases[4][1:])] * 2 + [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    assert rows(classified_df, "page_id", "host", "path", "verdict") == expected
    assert classify_urls(pages(spark), no_reputation).isEmpty()


def test_longest_matching_rule_takes_precedence(spark, no_reputation):
    rules = [
        UrlRule("allow", "test"),
        UrlRule("block", "Site.test", "/en/"),
        UrlRule("allow", "www.site.test", "/en/"),
        UrlRule("allow", "tie.test"),
        UrlRule("block", "tie.test"),
    ]
    cases = {
        "http://site.test/en/1": ("site.test/en/", "block"),
        "http://m.SITE.test/en/": ("site.test/en/", "block"),
        "http://a.www.site.test/en/1": ("www.site.test/en/", "allow"),
        "http://mysite.test/en/1": ("test/", "allow"),
        "http://site.test/EN/1": ("test/", "allow"),
        "http://site.test": (None, "allow"),
        "http://tie.test/": ("tie.test/", "block"),
    }
    actual = rows(
        classify_urls(pages(spark, *cases), no_reputation, rules),
        "page_id",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_hosts_with_few_pages_shrink_toward_domain_prior(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    reputation = fit_reputation(
        make_labelled_pages(
            spark, HOST_LABEL_COUNTS, (None, False), ("http://a.fine.test/", None)
        )
    )
    cases = {
        "unlucky.fine.test": ("fine.test", "allow"),
        "me@Hacked.fine.test.:8080": ("fine.test", "block"),
        "new.fine.test": ("fine.test", "allow"),
        "new.junk.test": ("junk.test", "block"),
        "new.spam.co.uk": ("spam.co.uk", "block"),
        "other.co.uk": ("other.co.uk", "allow"),
        "192.0.2.7": ("192.0.2.7", "allow"),
    }
    classified_df = classify_urls(
        pages(spark, *(f"https://{host}/" for host in cases)), reputation
    )
    actual = rows(
        classified_df, "page_id", "domain", "verdict", "good_share", "good_share_bound"
    )
    assert [row[1:3] for row in actual] == list(cases.values())
    assert not re.search("Python|Pandas|ArrowEval|InArrow", plan(classified_df))

    mean = reputation.overall
    for suffix, strength in zip(
        (".test", ".fine.test", "hacked.fine.test"), reputation.strengths.values()
    ):
        good, bad = np.sum(
            [
                counts
                for host, counts in HOST_LABEL_COUNTS.items()
                if host.endswith(suffix)
            ],
            axis=0,
        )
        alpha = good + strength * mean
        beta = bad + strength * (1 - mean)
        mean = alpha / (alpha + beta)
    quantile = np.quantile(np.random.default_rng(0).beta(alpha, beta, 100_000), 0.95)
    assert actual[1][3:] == (pytest.approx(mean), pytest.approx(quantile, abs=0.03))


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    good_counts = rng.binomial(40, rng.beta(0.7 * 12, 0.3 * 12, 800)).tolist()
    counts = {
        f"h{index}.one.test": (count, 40 - count)
        for index, count in enumerate(good_counts)
    }
    assert fit_reputation(make_labelled_pages(spark, counts)).strengths[
        "site"
    ] == pytest.approx(12, rel=0.2)
