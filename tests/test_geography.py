"""Tests of spatial searches and centres against brute force, including large-input code paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldbook.functions.geo import chord_km, to_cartesian
from fieldbook.operators import centres, coordinates, nearest, neighbourhoods
from fieldbook.operators.components import connected_components
from tests.geometry import make_candidate_clusters, pairwise_distances, haversine
from tests.rows import customer, make_dataframe, values

# Covers a dense town, a sparse rural area, the antimeridian, a pole and the whole globe.
SAMPLE_REGIONS = [
    (-21.5, -47.5, 0.003),
    (-21, -47, 0.2),
    (10, 180, 0.01),
    (89.99, 0, 0.02),
    (0, 0, 60),
]
LOCATIONS = make_candidate_clusters(
    *[(role, 120, *region) for region in SAMPLE_REGIONS for role in ("point", "site")]
)
POINTS, SITES = (LOCATIONS[LOCATIONS["rep_id"] == role] for role in ("point", "site"))

REPS = make_candidate_clusters(
    *[("towns", 150, -21 - i / 3, -47 + i % 3 / 2, 0.05) for i in range(7)],
    ("towns", 5, 21, 47, 1),
    ("blob", 900, -21, -47, 0.3),
    ("one", 1, -21, -47, 0),
    ("stacked", 40, -21, -47, 0),
    ("stacked", 39, -22, -48, 0),
    ("stacked", 1, 22, -48, 0),
    ("date line", 60, -17, 180, 0.5),
    ("globe", 80, 0, 0, 100),
)


def get_nearest_candidate_distances(spark, search_fn) -> pd.Series:
    """Return the distance in km from each point to its nearest candidate site."""
    points = spark.createDataFrame(POINTS).select(
        "customer_key", to_cartesian().alias("point")
    )
    sites = spark.createDataFrame(SITES).select(to_cartesian().alias("site"))
    min_km = 2 * 6371 * F.asin(F.min(chord_km("point", "site")) / (2 * 6371))
    return pd.Series(
        dict(search_fn(points, sites).groupBy("customer_key").agg(min_km).collect())
    )


def get_brute_force_nearest_distances() -> pd.Series:
    return pd.Series(
        pairwise_distances(POINTS, SITES).min(axis=1), POINTS["customer_key"].to_list()
    )


@pytest.mark.parametrize("landmarks", [3, 100, 10_000])
def test_finds_nearest_site_with_any_number_of_landmarks(spark, landmarks):
    actual = get_nearest_candidate_distances(
        spark, lambda p, s: nearest.shortlist_anywhere(p, s, landmarks)
    )
    assert actual.to_dict() == pytest.approx(
        get_brute_force_nearest_distances().to_dict(), abs=1e-8
    )


def test_finds_nearest_site_within_radius(spark):
    actual = get_nearest_candidate_distances(
        spark, lambda p, s: nearest.shortlist_within(p, s, 2)
    )
    expected = get_brute_force_nearest_distances()
    assert actual[actual <= 2].to_dict() == pytest.approx(
        expected[expected <= 2].to_dict(), abs=1e-8
    )


def test_dense_cell_is_sharded_without_enumerating_all_pairs(spark):
    def search_single_cell(points, sites):
        single_cell_dfs = (df.withColumn("cell", F.lit(0)) for df in (points, sites))
        candidates = nearest.shortlist_in_cells(
            *single_cell_dfs, ["cell"], rows_per_shard=200
        )
        assert candidates.count() < len(POINTS) * len(SITES) / 50
        return candidates

    actual = get_nearest_candidate_distances(spark, search_single_cell)
    assert actual.to_dict() == pytest.approx(
        get_brute_force_nearest_distances().to_dict(), abs=1e-8
    )


def test_repairs_coordinate_entry_errors(spark):
    raw_coords = {
        "sign": ("21,51", "-47.52"),
        "swapped": ("-47.52", "-21.51"),
        "decimal_point": ("-21510000", "-47.52"),
        "elsewhere": ("-3.1", "-60.0"),
        "junk": ("n/d", "-47.52"),
    }
    rows = [
        customer(code, latitude=lat, longitude=lon)
        for code, (lat, lon) in raw_coords.items()
    ]
    rows += [customer(str(i)) for i in range(5)]
    rows += [customer("alone", city="Hamlet", latitude="21.5")]
    repairs = coordinates.repair_coordinates(make_dataframe(spark, "customers", rows))
    expected = [
        (error, error, -21.51, -47.52) for error in ("decimal_point", "sign", "swapped")
    ]
    assert values(repairs, "customer_id", "slip", "new_lat", "new_lon") == expected


def test_connected_components_of_long_chains_with_random_node_ids(
    spark, many_partitions
):
    chains = np.random.default_rng(0).permutation(600).reshape(3, -1)
    edges = pd.DataFrame({"a": chains[:, :-1].ravel(), "b": chains[:, 1:].ravel()})
    expected = sorted((node, chain.min()) for chain in chains for node in chain)
    assert values(connected_components(spark.createDataFrame(edges))) == expected


def test_neighbourhoods_match_brute_force(spark, many_partitions):
    suburb = ("r", 300, -5, -40, 0.025)
    colocated = ("s", 9, 1, 1, 0)
    customers = make_candidate_clusters(
        *[("r", 300, *region) for region in SAMPLE_REGIONS], suburb, colocated
    )
    adjacency = pairwise_distances(customers, customers) <= 0.5
    labels = np.arange(len(customers))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(labels)).min(axis=1),
            labels,
        )
    keys = customers["customer_key"]
    actual = neighbourhoods.cluster_neighbourhoods(
        spark.createDataFrame(customers), 0.5
    )
    expected = list(zip(keys, keys[labels], np.bincount(labels)[labels]))
    assert (
        values(actual, "customer_key", "neighbourhood_key", "customer_count")
        == expected
    )


def test_day_group_clustering_converges(spark):
    result = centres.cluster_day_groups(spark.createDataFrame(REPS), 5).toPandas()
    assert sorted(result["customer_key"]) == sorted(REPS["customer_key"])
    for _, rep_rows in result.groupby("rep_id"):
        points = rep_rows[["lat", "lon"]]
        groups = rep_rows.groupby("group_no")
        assert list(groups.groups) == list(
            range(1, min(5, len(points.drop_duplicates())) + 1)
        )
        assert groups["customer_key"].min().is_monotonic_increasing
        centroids = groups[["lat", "lon"]].mean().to_numpy()
        assert np.allclose(
            rep_rows[["centre_lat", "centre_lon"]],
            centroids[rep_rows["group_no"] - 1],
            rtol=0,
        )
        distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
        assert (
            distances[range(len(rep_rows)), rep_rows["group_no"] - 1]
            <= distances.min(axis=1) + 1e-6
        ).all()


def test_base_point_minimizes_mean_distance(spark):
    result = centres.compute_base_points(spark.createDataFrame(REPS)).collect()
    assert len(result) == REPS["rep_id"].nunique()
    for rep in result:
        rep_rows = REPS[REPS["rep_id"] == rep.rep_id]
        base = (rep.base_lat, rep.base_lon)
        mean_km = haversine(*base, rep_rows["lat"], rep_rows["lon"]).mean()
        assert rep.base_km == pytest.approx(mean_km, abs=1e-6)
        assert rep.centroid_lat == pytest.approx(rep_rows["lat"].mean())
        assert rep.customer_count == len(rep_rows)
        samples = make_candidate_clusters(
            *[("", 400, *base, 10.0**scale) for scale in range(-4, 3)]
        )
        candidates = pd.concat([rep_rows, samples])
        assert (
            rep.base_km
            <= pairwise_distances(candidates, rep_rows).mean(axis=1).min() + 0.01
        )
