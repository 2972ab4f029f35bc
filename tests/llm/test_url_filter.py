"""Tests for URL rules against hand-written cases, and for trust propagation against a direct linear solve."""

from __future__ import annotations

import numpy as np
import pytest

from revtide.frames import create_small_df
from revtide.llm.queries import url_rules
from revtide.llm.tables import workspace
from revtide.llm.url_filter import classify_urls, propagate_trust
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows

RULES_SCHEMA = "verdict string, host string, path string"


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://Shop.Example.COM/en/x?q=/es/#top",
            "shop.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "https://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://a.www.example.com/en/1",
            "a.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("ftp://net/es/http://com/", "net", "/es/http://com/", "net/es/", "block"),
        ("http://bare.com?x=/en/", "bare.com", "", None, "allow"),
        ("http://É.net:80/fr/\n1", "É.net:80", "/fr/\n1", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("file:///en/", "", "/en/", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"http://{'a.' * 20_000}net/fr/",
            f"{'a.' * 20_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
    ]
    classified_df = classify_urls(
        pages(spark, [(n, case[0], None) for n, case in enumerate(cases)]),
        url_rules(spark),
    )
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == [
        case[1:] for case in cases
    ]


def test_falls_back_to_link_scores_when_no_rule_matches(spark):
    html_by_host = {
        "good.test": '<a class="x" HREF="https://Cited.test/a">',
        "cited.test": "<a href='//bad.test'>",
        "fan.test": "<a href=http://bad.test/1> <a href=http://bad.test/2> <a href=http://good.test>",
        "fan-of-fan.test": "<p>" * 100_000 + '<a href="http://fan.test?x">',
        "loner.test": '<a href="/bad.test"> <a href="http://loner.test/"> <img src="http://bad.test/">',
    }
    rows = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    rules = [
        ("allow", "GOOD.test", "/"),
        ("allow", "bad.test", ""),
        ("block", "bad.test", ""),
        (None, "test", "/"),
    ]
    rows += [rows[4], (None, None, html_by_host["fan.test"])]
    classified_df = classify_urls(
        pages(spark, rows), create_small_df(spark, rules, RULES_SCHEMA)
    )
    assert collect_sorted_rows(
        classified_df, "page_id", "verdict", "trust", "distrust"
    ) == [
        (None, "allow", 0, 0),
        (0, "allow", pytest.approx(1), pytest.approx(0.425 * 0.85, abs=1e-3)),
        (1, "allow", pytest.approx(0.85), pytest.approx(0.425)),
        (2, "block", 0, pytest.approx(0.425 + 0.425 * 0.85**2)),
        (3, "block", 0, pytest.approx(0.85 * (0.425 + 0.425 * 0.85**2))),
        (4, "allow", 0, 0),
        (4, "allow", 0, 0),
    ]


def test_scores_match_personalised_pagerank(spark):
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 5, (30, 30)) * (rng.random((30, 30)) < 0.1)
    weights[1:, 0] = 1
    seeds = rng.random((2, 30)) * (rng.random((2, 30)) < 0.3)
    edges = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    with workspace(spark, "test") as store:
        score_rows = propagate_trust(
            create_small_df(
                spark, edges, "source string, target string, weight bigint"
            ),
            create_small_df(
                spark,
                zip(map(str, range(30)), *seeds),
                "host string, trust double, distrust double",
            ),
            store,
            damping=0.5,
            tolerance=1e-4,
        ).collect()
    actual = np.zeros((2, 30))
    for host, *host_scores in score_rows:
        actual[:, int(host)] = host_scores
    for adjacency, seed, score in zip((weights, weights.T), seeds, actual, strict=True):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        np.testing.assert_allclose(
            score,
            np.linalg.solve(np.eye(30) - 0.5 * transition_matrix.T, seed),
            atol=1e-3,
        )


def test_handles_empty_tables(spark):
    assert classify_urls(pages(spark, []), url_rules(spark)).isEmpty()
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.test/", "")]),
        create_small_df(spark, [], RULES_SCHEMA),
    )
    assert collect_sorted_rows(classified_df) == [
        (1, "a.test", "/", None, "allow", 0, 0)
    ]
