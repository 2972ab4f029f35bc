"""Cluster customers by size, tenure and growth with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit

from revtide.frames import cached, materialize
from revtide.functions.columns import aliased_columns
from revtide.operators.timeline import SPAN_MONTHS, filter_paying_spans

FEATURE_COLUMNS = ("log_mrr", "paying_months", "log_growth")
N_SEGMENTS = 5

_CELLS_PER_STDDEV = 10
# The grid is clipped at this many standard deviations from the mean, so it has at most 121 cells per axis.
_GRID_STDDEVS = 6


def build_customer_features(spans: DataFrame) -> DataFrame:
    """Aggregate each customer's paying months into their count, log mean MRR and log ratio of last to first MRR."""
    features = aliased_columns(
        log_mrr=f"ln(double(sum(mrr * {SPAN_MONTHS})) / sum({SPAN_MONTHS}))",
        paying_months=f"int(sum({SPAN_MONTHS}))",
        log_growth="ln(double(max_by(mrr, first_month)) / double(min_by(mrr, first_month)))",
    )
    return filter_paying_spans(spans).groupBy("customer_id").agg(*features)


def segment_customers(
    spans: DataFrame, n_segments: int = N_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return :func:`build_customer_features` with a ``segment`` column, numbered from 0 by ascending MRR.

    The standardised features are binned into a fine grid and k-means is fitted to the cells, weighted by customer
    count, so the iterations do not rescan the customers. Each customer is then assigned to the nearest centroid.
    """
    customers = materialize(build_customer_features(spans), "segments")
    moments = customers.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in FEATURE_COLUMNS)
    ).first()
    if moments[0][0] is None:
        return customers.withColumn("segment", lit(0))
    # Round away floating-point noise, which depends on the order in which Spark summed the rows.
    scaled = [
        (col(name) - round(mean, 6)) / (round(stddev, 6) or 1.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments, strict=True)
    ]
    clipped = (
        least(greatest(value, lit(-_GRID_STDDEVS)), lit(_GRID_STDDEVS))
        for value in scaled
    )
    cell = array(
        *(F.round(value * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV for value in clipped)
    )
    cell_counts = customers.groupBy(cell.alias("cell")).count()
    centroids = sorted(_fit_centroids(cell_counts, n_segments, seed))
    distances = (
        " + ".join(
            f"pow(point[{axis}] - {coord}D, 2)" for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    return (
        customers.withColumn("point", array(*scaled))
        .selectExpr("*", f"array({', '.join(distances)}) AS distances")
        .selectExpr(
            *customers.columns,
            "int(array_position(distances, array_min(distances))) - 1 AS segment",
        )
    )


def _fit_centroids(
    cell_counts: DataFrame, n_segments: int, seed: int
) -> list[list[float]]:
    # The grid is small. A single sorted partition makes the seeded initialisation and all sums deterministic.
    grid = (
        cell_counts.repartition(1)
        .sortWithinPartitions("cell")
        .select(array_to_vector("cell").alias("features"), "count")
    )
    with cached(grid):
        first_cells = grid.head(n_segments + 1)
        if len(first_cells) <= n_segments:
            return [cell.features.toArray().tolist() for cell in first_cells]
        model = KMeans(k=n_segments, seed=seed, weightCol="count", tol=0.01).fit(grid)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the customer count and mean feature values of each segment."""
    return segmented.groupBy("segment").agg(
        *aliased_columns(
            customers="count(*)", **{name: f"avg({name})" for name in FEATURE_COLUMNS}
        )
    )
