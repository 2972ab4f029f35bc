"""Bootstrap confidence intervals for each cohort's MRR retention."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from revtide.functions.columns import aliased_columns
from revtide.functions.dates import month_label
from revtide.functions.money import percent

BOOTSTRAP_REPLICATES = 1_500

_KEPT_SHARE = 1 / 3
# A Poisson(1) variable exceeds this about once in 10^14 draws.
_MAX_POISSON_WEIGHT = 15


def bootstrap_retention_intervals(
    outcomes: DataFrame,
    confidence: float = 0.9,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Return each cohort's MRR retention with a percentile confidence interval.

    ``outcomes`` comes from ``cohorts.renewal_outcomes``. Uses the Poisson bootstrap: each customer gets a Poisson
    weight per replicate, so replicates are weighted sums that can be aggregated map-side. Conditional on the weights
    summing to the cohort size, this is exactly sampling with replacement, so the interval is computed from the third
    of the replicates whose total weight is closest to that size. Weights are derived from hashes, which makes the
    result deterministic.
    """
    # Whole cents sum exactly as doubles, in any order. Replicate 0 is the original sample.
    amounts_in_cents = aliased_columns(
        joined="double(100 * mrr_joined)", renewed="double(100 * mrr_renewed)"
    )
    retention_sql = percent("sum(weight * renewed)", "sum(weight * joined)")
    resampled = (
        outcomes.select(
            "cohort",
            *amounts_in_cents,
            *aliased_columns(customer=f"xxhash64({seed}, customer_id)"),
        )
        .repartition(outcomes.sparkSession.sparkContext.defaultParallelism, "customer")
        .selectExpr("*", f"explode(sequence(0, {replicates})) AS replicate")
        .selectExpr("*", "xxhash64(customer, replicate) AS draw")
        .selectExpr("*", f"if(replicate = 0, 1, {_poisson_sql('draw')}) AS weight")
        .groupBy("cohort", "replicate")
        .agg(*aliased_columns(n_drawn="sum(weight)", pct=retention_sql))
    )

    def observed_sql(column: str) -> str:
        return f"max(if(replicate = 0, {column}, NULL)) OVER (PARTITION BY cohort)"

    tail = (1 - confidence) / 2
    return (
        resampled.select(
            "*",
            *aliased_columns(
                cohort_size=observed_sql("n_drawn"), retention_pct=observed_sql("pct")
            ),
        )
        .selectExpr(
            "*",
            "percent_rank() OVER (PARTITION BY cohort ORDER BY abs(n_drawn - cohort_size)) AS distance",
        )
        .filter(f"distance <= {_KEPT_SHARE}")
        .groupBy("cohort", "cohort_size", "retention_pct")
        .agg(
            *aliased_columns(
                low_pct=f"percentile(pct, {tail}D)",
                high_pct=f"percentile(pct, {1 - tail}D)",
            )
        )
        .withColumn("cohort", month_label("cohort"))
        .withColumnRenamed("cohort", "cohort_month")
    )


def _poisson_sql(hash_col: str) -> str:
    """Return a SQL expression that maps a 64-bit hash to a Poisson(1) sample using the inverse CDF."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(weight) for weight in range(_MAX_POISSON_WEIGHT)
    )
    cases = (
        f"WHEN {hash_col} < {int((prob - 0.5) * 2**64)}L THEN {weight}"
        for weight, prob in enumerate(cdf)
    )
    return f"CASE {' '.join(cases)} ELSE {_MAX_POISSON_WEIGHT} END"
