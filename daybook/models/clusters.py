"""Cluster sites by weekly revenue profile to find peer groups for comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.models.series import reported_revenue
from daybook.operators.calendar import Period
from daybook.session import map_concurrently
from daybook.sources.workspace import materialize

MIN_VALUES_PER_WEEKDAY = 4
# k-means can converge to a poor local optimum, so try several seeds and keep the best fit.
SEEDS = (1, 2, 3, 4)


def week_profiles(readings: DataFrame, period: Period) -> DataFrame:
    """Compute each site's mean revenue for Monday to Sunday, normalized to a mean of 1."""
    weekday_values = [
        F.when(F.weekday("date") == day, F.col("value")) for day in range(7)
    ]
    return (
        reported_revenue(readings)
        .filter(period.contains() & (F.col("value") > 0))
        # Scale by the site's maximum so that summing very large values can't overflow.
        .withColumn(
            "value", F.col("value") / F.max("value").over(Window.partitionBy("site_id"))
        )
        .groupBy("site_id")
        .agg(
            F.array(*map(F.avg, weekday_values)).alias("means"),
            F.least(*map(F.count, weekday_values)).alias("fewest"),
        )
        .filter(F.col("fewest") >= MIN_VALUES_PER_WEEKDAY)
        .withColumn(
            "week", F.expr("aggregate(means, 0D, (sum, mean) -> sum + mean) / 7")
        )
        .selectExpr("site_id", "transform(means, mean -> mean / week) AS profile")
    )


def cluster_sites(
    readings: DataFrame, period: Period, cluster_count: int = 4
) -> DataFrame:
    """Cluster the weekly profiles and return each site's cluster and distance to its centroid.

    Clusters are numbered from 0 by their lowest site ID, so numbering doesn't depend on the seed.
    """
    profiles = materialize(week_profiles(readings, period), "week-profiles")
    centres = (
        [[1.0] * 7] if profiles.isEmpty() else _best_centres(profiles, cluster_count)
    )
    nearest = F.array_min(
        F.array(*[_distance_to(i, centre) for i, centre in enumerate(centres)])
    )
    assigned = profiles.withColumn("nearest", nearest)
    min_ids = (
        assigned.groupBy("nearest.centre")
        .agg(F.min("site_id").alias("site_id"))
        .collect()
    )
    centre_order = [
        row.centre for row in sorted(min_ids, key=lambda row: row.site_id)
    ] or [0]
    cluster_no = F.array_position(F.lit(centre_order), F.col("nearest.centre")) - 1
    return assigned.select(
        "site_id",
        F.expr("(profile[5] + profile[6]) / 2 AS weekend_index"),
        cluster_no.cast("int").alias("cluster_no"),
        "nearest.distance",
    )


def _best_centres(profiles: DataFrame, cluster_count: int) -> list[list[float]]:
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))

    def fit(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct profiles than clusters.
        return KMeans(
            k=cluster_count, seed=seed, tol=1e-6, maxIter=300, solver="row"
        ).fit(vectors)

    models = map_concurrently(profiles.sparkSession, fit, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _distance_to(centre_index: int, centre: Sequence[float]) -> Column:
    sum_sq = " + ".join(
        f"pow(profile[{day}] - {mean!r}D, 2)" for day, mean in enumerate(centre)
    )
    return F.expr(f"struct(sqrt({sum_sq}) AS distance, {centre_index} AS centre)")
