"""Compute the centres of each rep's customers: one base point, or one centre per weekday.

No task receives all of a rep's customers. Spark aggregates them into a bounded number of weighted
points, using cells that keep the approximation error low around the current solution. A task solves
the reduced problem, and each rep is iterated until the solution converges on the full data.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.geo import bearing, distance_km
from fieldbook.kernels.centres import PRECISION_KM, fit_kmeans, spherical_median
from fieldbook.operators.skew import lookup, salt, spread
from fieldbook.sources.workspace import materialize

# Centres have converged once they move no more than this many degrees in an iteration.
CONVERGENCE_TOLERANCE = 1e-10


def compute_base_points(candidates: DataFrame) -> DataFrame:
    """Return each rep's centroid and base point, with the customers' mean distance to each.

    The base point is the geometric median, which minimises the mean distance. Unlike the centroid,
    it is robust to outliers, such as a few customers geocoded to the wrong continent.
    """
    customers = materialize(candidates.where("in_range").select("rep_id", "lat", "lon"))
    centroids = customers.groupBy("rep_id").agg(
        F.count("*").alias("customer_count"),
        F.avg("lat").alias("centroid_lat"),
        F.avg("lon").alias("centroid_lon"),
    )
    seeds = centroids.select(
        "rep_id", F.array("centroid_lat", "centroid_lon").alias("base")
    )
    bases = _refine_bases(customers, seeds)
    points = centroids.join(bases, "rep_id").withColumns(
        {"base_lat": F.col("base")[0], "base_lon": F.col("base")[1]}
    )
    return (
        lookup(customers, points, "rep_id", "inner")
        .groupBy("rep_id")
        .agg(
            *[
                F.any_value(name).alias(name)
                for name in points.drop("rep_id", "base").columns
            ],
            F.avg(distance_km("lat", "lon", "centroid_lat", "centroid_lon")).alias(
                "centroid_km"
            ),
            F.avg(distance_km("lat", "lon", "base_lat", "base_lon")).alias("base_km"),
        )
        .select(*centroids.columns, "centroid_km", "base_lat", "base_lon", "base_km")
    )


def cluster_day_groups(candidates: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster each rep's customers with k-means, treating lat and lon as planar coordinates.

    A rep with fewer than `num_clusters` distinct positions gets fewer clusters. Every customer is
    nearest to its own cluster's mean, and clusters are numbered by their smallest customer key.
    """
    customers = materialize(
        candidates.where("in_range").select("customer_key", "rep_id", "lat", "lon")
    )
    centres = _refine_centres(customers, _seed_centres(customers, num_clusters))
    assignments = materialize(
        lookup(customers, centres, "rep_id", "inner").select(
            *customers.columns, _centres_by_distance()[0]["index"].alias("index")
        )
    )
    rep_window = Window.partitionBy("rep_id").orderBy("first_key")
    clusters = (
        assignments.groupBy("rep_id", "index")
        .agg(
            F.min("customer_key").alias("first_key"),
            F.avg("lat").alias("centre_lat"),
            F.avg("lon").alias("centre_lon"),
        )
        .withColumn("group_no", F.row_number().over(rep_window))
    )
    return lookup(assignments, clusters, ["rep_id", "index"], "inner").select(
        *customers.columns, "group_no", "centre_lat", "centre_lon"
    )


def _collect_points(points: DataFrame) -> DataFrame:
    """Collect a bounded set of weighted points into one row per rep, sorted for determinism."""
    sorted_points = F.sort_array(F.collect_list(F.struct("lat", "lon", "weight")))
    return spread(points, "rep_id").groupBy("rep_id").agg(sorted_points.alias("points"))


def _aggregate_by_cell(customers: DataFrame, *cell_keys: Column) -> DataFrame:
    """Aggregate customers to one mean position per rep and cell, weighted by customer count."""
    return customers.groupBy("rep_id", *cell_keys).agg(
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.count("*").alias("weight"),
    )


def _geometric_median() -> Column:
    """Return the [lat, lon] that minimises the weighted mean distance to `points`."""

    @F.pandas_udf("array<double>")
    def median_udf(lats: pd.Series, lons: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series([spherical_median(*row) for row in zip(lats, lons, weights)])

    return median_udf("points.lat", "points.lon", "points.weight")


def _kmeans_centres() -> Column:
    """Return the k-means centres of `points` as [lat, lon] pairs, initialised from `centres`."""

    def fit(
        lat: np.ndarray, lon: np.ndarray, weight: np.ndarray, seeds: np.ndarray
    ) -> list:
        return fit_kmeans(np.column_stack([lat, lon]), weight, np.stack(seeds)).tolist()

    @F.pandas_udf("array<array<double>>")
    def kmeans_udf(
        lats: pd.Series, lons: pd.Series, weights: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series([fit(*row) for row in zip(lats, lons, weights, seeds)])

    return kmeans_udf("points.lat", "points.lon", "points.weight", "centres")


def _seed_centres(customers: DataFrame, num_clusters: int) -> DataFrame:
    """Pick up to `num_clusters` distinct positions per rep by k-means++ over all their customers.

    Each iteration samples one position by taking the smallest weighted exponential key. Keys are
    derived from hashes so that the result is deterministic.
    """
    centres = None
    position = F.array("lat", "lon").alias("place")
    for iteration in range(num_clusters):
        sample_key = -F.log(
            (salt(2**50, "customer_key", F.lit(iteration)) + 0.5) / 2**50
        )
        if centres is None:
            candidates = customers.withColumn(
                "centres", F.array().cast("array<array<double>>")
            )
        else:
            candidates = lookup(customers, centres, "rep_id", "inner")
            sample_key = F.try_divide(sample_key, _centres_by_distance()[0]["gap"])
        new_centre = F.min(
            F.when(sample_key.isNotNull(), F.struct(sample_key, position))
        )["place"]
        updated_centres = F.array_compact(
            F.array_append(F.any_value("centres"), new_centre)
        )
        centres = materialize(
            candidates.groupBy("rep_id").agg(updated_centres.alias("centres"))
        )
    return centres


def _centres_by_distance() -> Column:
    """Return `centres` as (`gap`, `index`), sorted by squared distance `gap` to the customer."""

    def distance_struct(centre: Column, index: Column) -> Column:
        dlat = F.col("lat") - centre[0]
        dlon = F.col("lon") - centre[1]
        return F.struct((dlat * dlat + dlon * dlon).alias("gap"), index.alias("index"))

    return F.sort_array(F.transform("centres", distance_struct))


def _refine_bases(customers: DataFrame, bases: DataFrame) -> DataFrame:
    """Refine each rep's base point until the exact mean customer distance stops decreasing.

    Cells form a fine polar grid around the base. Distance is linear along a radius, so a cell's
    weighted mean point closely approximates its customers' effect on the geometric median.
    """
    endpoints = (F.col("base")[0], F.col("base")[1], "lat", "lon")
    km = distance_km(*endpoints)
    # Cells span half a degree of bearing and 1/8 of their distance, and never cross the antimeridian.
    cell_keys = [
        F.floor(bearing(*endpoints) * 2),
        F.floor(F.log(km + PRECISION_KM) * 8),
        F.floor("lon"),
    ]

    def score_bases(candidates: DataFrame) -> DataFrame:
        joined = lookup(customers, candidates, "rep_id", "inner")
        return joined.groupBy("rep_id").agg(
            F.max("base").alias("base"), F.avg(km).alias("km")
        )

    history = improved = materialize(score_bases(bases))
    while not improved.isEmpty():
        cell_points = _collect_points(
            _aggregate_by_cell(
                lookup(customers, improved, "rep_id", "inner"), *cell_keys
            )
        )
        improved = materialize(
            score_bases(
                materialize(
                    cell_points.select("rep_id", _geometric_median().alias("base"))
                )
            )
            .join(improved.select("rep_id", F.col("km").alias("best_km")), "rep_id")
            .where(F.col("km") < F.col("best_km") - PRECISION_KM / 10)
            .drop("best_km")
        )
        history = history.unionByName(improved)
    return history.groupBy("rep_id").agg(F.min_by("base", "km").alias("base"))


def _refine_centres(customers: DataFrame, centres: DataFrame) -> DataFrame:
    """Refine the reps' centres until each is the mean of the customers nearest to it.

    No cell spans two clusters, so an iteration improves at least as much as one exact k-means step.
    Cells are finer near cluster boundaries, so it is usually equivalent to many steps.
    """
    nearest = F.col("nearness")[0]
    second_nearest = F.get("nearness", 1)
    centre = F.col("centres")[nearest["index"]]
    # Bin customers by their two nearest centres, the distance margin and the angle to the nearest.
    cell_keys = [
        nearest["index"],
        second_nearest["index"],
        F.floor(F.log(second_nearest["gap"] - nearest["gap"] + 1e-12) * 4),
        F.floor(F.atan2(F.col("lat") - centre[0], F.col("lon") - centre[1]) * 8),
    ]
    shifts = F.zip_with(
        F.flatten("centres"), F.flatten("next"), lambda old, new: F.abs(new - old)
    )
    has_moved = F.array_max(shifts) > CONVERGENCE_TOLERANCE
    converged_dfs = []
    while not converged_dfs or not centres.isEmpty():
        joined = lookup(customers, centres, "rep_id", "inner")
        joined = joined.withColumn("nearness", _centres_by_distance())
        updated = materialize(
            _collect_points(_aggregate_by_cell(joined, *cell_keys))
            .join(centres, "rep_id")
            .select("rep_id", "centres", _kmeans_centres().alias("next"))
        )
        converged_dfs.append(updated.where(~has_moved).drop("next"))
        centres = updated.where(has_moved).select(
            "rep_id", F.col("next").alias("centres")
        )
    return reduce(DataFrame.union, converged_dfs)
