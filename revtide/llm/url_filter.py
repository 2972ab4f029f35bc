"""Rule-based URL filtering, with a fallback to link-graph scores for hosts that no rule covers.

Allowed hosts seed *trust*, which propagates along links, because good sites rarely link to bad ones
(Gyongyi et al., 2004). Blocked hosts seed *distrust*, which propagates in reverse, because a site that links to a
bad one is suspect (Krishnan and Raj, 2006). Both scores are personalised PageRank on the host graph.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    transform,
    translate,
)

from revtide.frames import union_all
from revtide.functions.columns import aliased_columns
from revtide.joins import balanced_join
from revtide.llm.tables import Materializer, keep, workspace

DAMPING_FACTOR = 0.85
MAX_ITERATIONS = 30
TOLERANCE = 1e-3
MIN_DISTRUST = 0.05

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING_FACTOR,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each page.

    The host is the part of ``url`` from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the
    path runs from there to ``?`` or ``#``. A row of ``rules`` (``host``, ``path``, and ``verdict``: ``allow`` or
    ``block``) matches its host and all subdomains, by path prefix. The longest match (host plus path) takes precedence,
    and ``block`` wins ties. A page with no matching rule is blocked if its host's distrust is at least ``min_distrust``
    and greater than its trust. The graph is built from the links in ``html``; see :func:`propagate_trust`. A host's
    trust and distrust seeds are the fractions of its pages that the rules allow and block. A host that appears only as
    a link target is seeded from its root URL.

    A ``url`` that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed. A
    null ``html`` has no links. Duplicate rows are each counted and returned. Rules with a null field or an unknown
    verdict are ignored, as are all other columns.
    """
    with workspace(pages.sparkSession, "urls") as materialize:
        parsed_pages = materialize(
            pages.select(
                "page_id",
                *_extract_host_and_path(),
                _extract_linked_hosts().alias("targets"),
            )
        )
        edges = materialize(
            parsed_pages.selectExpr("host AS source", "explode(targets) AS target")
            .filter("source NOT IN ('', target)")
            .groupBy("source", "target")
            .agg(*aliased_columns(weight="count(*)"))
        )
        root_urls = edges.selectExpr(
            "target AS host", "'/' AS path", "false AS is_page"
        ).distinct()
        urls = union_all(
            parsed_pages.selectExpr("page_id", "host", "path", "true AS is_page"),
            root_urls,
        )
        urls_with_rules = materialize(_apply_rules(urls, rules, materialize))

        def build_seed_expr(verdict: str) -> str:
            mean = f"avg(int(verdict <=> '{verdict}'))"
            return f"coalesce({mean} FILTER (WHERE is_page), {mean})"

        seeds = urls_with_rules.groupBy("host").agg(
            *aliased_columns(
                trust=build_seed_expr("allow"), distrust=build_seed_expr("block")
            )
        )
        scores = materialize(
            propagate_trust(edges, seeds, materialize, damping, max_iterations)
        )
        graph_verdict = (
            f"if(distrust >= {min_distrust}D AND distrust > trust, 'block', 'allow')"
        )
        scored_pages = balanced_join(
            urls_with_rules.filter("is_page"), scores, ["host"], "left"
        ).fillna(0.0, ["trust", "distrust"])
        verdict = aliased_columns(verdict=f"coalesce(verdict, {graph_verdict})")
        return keep(
            scored_pages.select(
                "page_id", "host", "path", "rule", *verdict, "trust", "distrust"
            ),
            "verdicts",
        )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    materialize: Materializer,
    damping: float = DAMPING_FACTOR,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Propagate ``seeds`` (host, trust, distrust) over ``edges`` (source, target, weight), returning the same columns.

    In each iteration, a host distributes ``damping`` times the mass it just received to its neighbours, in proportion
    to the edge weights. Its score is the total mass received, including its seed. This is personalised PageRank, scaled
    so that a seed of 1 means the same for any graph size. Iteration stops once every update is below ``tolerance``.
    """
    directions = "stack(2, true, source, target, false, target, source) AS (is_trust, host, next)"
    bidirectional_edges = edges.selectExpr(directions, "weight")
    join_keys = ["is_trust", "host"]
    totals = bidirectional_edges.groupBy(*join_keys).agg(
        *aliased_columns(total="sum(weight)")
    )
    transitions = materialize(
        balanced_join(bidirectional_edges, totals, join_keys).select(
            *join_keys, "next", *aliased_columns(share="weight / total")
        )
    )

    initial_mass = seeds.selectExpr(
        "host", "stack(2, true, trust, false, distrust) AS (is_trust, mass)"
    )
    deltas = [materialize(initial_mass.filter("mass > 0"))]
    while (
        len(deltas) <= max_iterations
        and not deltas[-1].filter(col("mass") >= tolerance).isEmpty()
    ):
        contributions = balanced_join(transitions, deltas[-1], join_keys).groupBy(
            "is_trust", col("next").alias("host")
        )
        deltas.append(
            materialize(
                contributions.agg((damping * expr("sum(mass * share)")).alias("mass"))
            )
        )
    sums = aliased_columns(
        trust="sum(if(is_trust, mass, 0))", distrust="sum(if(is_trust, 0, mass))"
    )
    return union_all(*deltas).groupBy("host").agg(*sums)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(expr("coalesce(url, '')"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return aliased_columns(host=_ascii_lower(host), path=path)


def _extract_linked_hosts() -> Column:
    return array_distinct(
        transform(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)), _ascii_lower)
    )


def _apply_rules(
    urls: DataFrame, rules: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add ``rule`` and ``verdict``. Rules are joined to distinct hosts by domain suffix, so any number is supported."""
    valid_rules = rules.filter(
        "verdict IN ('allow', 'block') AND host <> '' AND path IS NOT NULL"
    )
    ranked_rules = valid_rules.select(
        _ascii_lower(col("host")).alias("domain"), "path", "verdict"
    ).selectExpr(
        "domain",
        "struct(length(domain || path) AS size, verdict, domain || path AS rule, path) AS candidate",
    )
    max_depth = valid_rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    domains = (
        urls.select("host")
        .distinct()
        .selectExpr("host", r"split(host, r'\.') AS labels")
        .selectExpr(
            "host",
            "labels",
            f"explode(sequence(1, least(size(labels), {max_depth}))) AS depth",
        )
        .selectExpr("host", "array_join(slice(labels, -depth, depth), '.') AS domain")
    )
    rules_by_host = balanced_join(
        materialize(domains), ranked_rules, ["domain"]
    ).groupBy("host")
    candidates = materialize(
        rules_by_host.agg(
            *aliased_columns(candidates="sort_array(collect_set(candidate), false)")
        )
    )
    best_match = "get(filter(candidates, candidate -> startswith(path, candidate.path)), 0) AS best"
    matched = balanced_join(urls, candidates, ["host"], "left").selectExpr(
        "*", best_match
    )
    return matched.select(*urls.columns, "best.rule", "best.verdict")
