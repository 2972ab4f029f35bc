"""Predict which paying customers will have churned a year from now, based on past renewals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from revtide.frames import materialize, create_small_df, union_all
from revtide.functions.columns import aliased_columns
from revtide.functions.money import total
from revtide.months import MONTHS_PER_YEAR
from revtide.operators.breakdowns import with_country
from revtide.operators.timeline import SPAN_MONTHS, drop_null_customers

HORIZON_MONTHS = MONTHS_PER_YEAR

# Train on one snapshot per quarter over a year, so that renewal seasonality does not bias the model.
_TRAINING_LAGS = (0, 3, 6, 9)
# (bin count, SQL for the zero-based bin index) per feature. Binning bounds the number of feature combinations.
_FEATURES = (
    (8, "least(greatest(floor(log2(mrr)) - 2, 0), 7)"),
    (5, "least(floor(log2(coalesce(licenses, 1))), 4)"),
    (5, "least(months_contracted DIV 3, 4)"),
    (2, f"months_known >= {MONTHS_PER_YEAR}"),
    (3, "least(terms - 1, 2)"),
    (3, f"signum(term_months - {MONTHS_PER_YEAR}) + 1"),
    (64, "pmod(hash(country), 64)"),
)
*_FIRST_SLOTS, _SLOTS = accumulate((n_bins for n_bins, _ in _FEATURES), initial=0)


@dataclass(frozen=True)
class Scorecard:
    """Logistic churn model. The log odds are the intercept (``base``) plus one coefficient (``points``) per active bin."""

    base: float
    points: tuple[float, ...]

    def probability(self) -> Column:
        """Return the churn probability for rows from :func:`build_customer_snapshots`."""
        coefficients = expr(f"array({', '.join(f'{value}D' for value in self.points)})")
        log_odds = sum(
            (coefficients[col("bands")[feature]] for feature in range(len(_FEATURES))),
            lit(self.base),
        )
        return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing predicted probabilities with actual churn. Rates are None if there are no customers."""

    customers: int
    churned_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def build_customer_snapshots(
    billed_terms: DataFrame, users: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Build point-in-time features and the ``churned`` label per paying customer and ``as_of`` month in ``months``.

    To avoid leakage, features only use terms that had started by ``as_of``.
    """
    has_started = "first_month <= as_of"
    is_active = "as_of BETWEEN first_month AND last_month"
    aggregations = aliased_columns(
        mrr=total(f"if({is_active}, mrr, NULL)"),
        churned=f"coalesce(sum(mrr) FILTER (WHERE as_of + {HORIZON_MONTHS} BETWEEN first_month AND last_month), 0) <= 0",
        licenses=f"max(number_of_licenses) FILTER (WHERE {is_active})",
        months_contracted=f"max(last_month - as_of) FILTER (WHERE {is_active})",
        term_months=f"max({SPAN_MONTHS}) FILTER (WHERE {is_active})",
        months_known=f"max(as_of - first_month) FILTER (WHERE {has_started})",
        terms=f"count_if({has_started})",
    )
    customers = (
        drop_null_customers(billed_terms)
        .selectExpr("*", f"explode(array({', '.join(map(str, months))})) AS as_of")
        .groupBy("customer_id", "as_of")
        .agg(*aggregations)
        .filter("mrr > 0")
    )
    one_hot_indices = ", ".join(
        f"{offset} + int({bin_sql})"
        for offset, (_, bin_sql) in zip(_FIRST_SLOTS, _FEATURES, strict=True)
    )
    binned = with_country(customers, users).withColumn(
        "bands", expr(f"array({one_hot_indices})")
    )
    return binned.select("customer_id", "as_of", "mrr", "churned", "bands")


def fit(training_df: DataFrame) -> Scorecard:
    """Fit a logistic regression to :func:`build_customer_snapshots` rows, weighting each bin combination by its count."""
    counts = training_df.groupBy("bands", "churned").count()
    # One pseudo-observation per class, with no active bins, keeps the fit defined for empty or single-class data.
    prior = create_small_df(
        training_df.sparkSession, [([], False, 1), ([], True, 1)], counts.schema.toDDL()
    )
    one_hot = expr(
        f"transform(sequence(0, {_SLOTS - 1}), slot -> double(array_contains(bands, slot)))"
    )
    # The aggregated data is small, so use a single sorted partition to make floating-point sums deterministic.
    examples = (
        union_all(counts, prior).repartition(1).sortWithinPartitions("bands", "churned")
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-5
    ).fit(
        examples.select(
            "count",
            *aliased_columns(
                features=array_to_vector(one_hot), label="double(churned)"
            ),
        )
    )
    return Scorecard(model.intercept, tuple(model.coefficients.toArray().tolist()))


def score(billed_terms: DataFrame, users: DataFrame, as_of: int) -> DataFrame:
    """Predict ``churn_probability`` for customers paying in month ``as_of``, training only on outcomes known by then.

    ``churned`` is the outcome a year later according to the billed terms. It is included for evaluation only.
    """
    months = [as_of, *(as_of - HORIZON_MONTHS - lag for lag in _TRAINING_LAGS)]
    snapshots = materialize(
        build_customer_snapshots(billed_terms, users, months), "churn"
    )
    probability = (
        fit(snapshots.filter(f"as_of < {as_of}"))
        .probability()
        .alias("churn_probability")
    )
    return snapshots.filter(f"as_of = {as_of}").select(
        "customer_id", "mrr", "churned", probability
    )


def evaluate(scores: DataFrame) -> EvaluationMetrics:
    """Evaluate the output of :func:`score`. Only meaningful once the following year's outcomes are known."""
    n_customers, churn_rate, mean_probability = scores.selectExpr(
        "count(*)", "avg(int(churned))", "avg(churn_probability)"
    ).first()
    has_both_classes = n_customers and 0 < churn_rate < 1
    labelled = scores.selectExpr(
        "churn_probability AS rawPrediction", "double(churned) AS label"
    )
    auc = (
        BinaryClassificationEvaluator(numBins=0).evaluate(labelled)
        if has_both_classes
        else None
    )
    return EvaluationMetrics(n_customers, churn_rate, mean_probability, auc)
