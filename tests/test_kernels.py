"""Properties of the in-task routines, on generated inputs that include ties and extremes."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbook.kernels import cells, tours
from fieldbook.kernels.baskets import add_partner_counts, count_partners
from fieldbook.kernels.centres import fit_kmeans, spherical_median
from fieldbook.kernels.graph import label_partition
from fieldbook.kernels.sphere import chord_km, to_cartesian
from fieldbook.kernels.tours import nearest_first, reorder_days, two_opt
from tests.geometry import make_candidate_clusters, pairwise_distances, haversine

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

global_coordinates = st.tuples(st.integers(-9000, 9000), st.integers(-18000, 18000))
local_coordinates = st.tuples(st.integers(-2153, -2147), st.integers(-4753, -4747))
positions = st.one_of(
    st.lists(kind, min_size=2, max_size=14)
    for kind in (local_coordinates, local_coordinates | global_coordinates)
).map(
    lambda hundredths: pd.DataFrame(np.array(hundredths) / 100, columns=["lat", "lon"])
)


def to_single_day_batch(points: pd.DataFrame) -> np.ndarray:
    return to_cartesian(*points.to_numpy().T[:, None])


@deterministic_settings
@given(positions)
def test_nearest_first_never_skips_a_nearer_stop(points):
    (order,) = nearest_first(to_single_day_batch(points))
    km = pairwise_distances(points, points)
    assert sorted(order) == list(range(len(points))) and order[0] == 0
    for step in range(1, len(order)):
        remaining = np.sort(order[step:])
        away = km[order[step - 1], remaining]
        assert km[order[step - 1], order[step]] <= away.min() + 1e-3
        assert order[step] <= remaining[away.argmin()]


@deterministic_settings
@given(positions)
def test_no_reversal_shortens_a_two_opt_order(points):
    km = pairwise_distances(points, points)
    order = two_opt(to_single_day_batch(points))[0].tolist()

    def length(path: list[int]) -> float:
        return km[path[:-1], path[1:]].sum()

    assert sorted(order) == list(range(len(points))) and order[0] == 0
    assert length(order) <= length(sorted(order))
    for first, end in combinations(range(1, len(order) + 1), 2):
        assert (
            length(order[:first] + order[first:end][::-1] + order[end:])
            >= length(order) - 1e-3
        )


def test_merging_the_repeated_places_of_a_long_day_changes_nothing():
    day = make_candidate_clusters(("", 40, -21, -47, 0.1)).sample(
        300, replace=True, random_state=0
    )
    lats, lons = (pd.Series([day[axis].to_numpy()]) for axis in ("lat", "lon"))
    (plain,) = nearest_first(to_single_day_batch(day[["lat", "lon"]]))
    assert list(reorder_days(lats, lons, nearest_first)["order"][0]) == list(plain[1:])
    order = [0, *reorder_days(lats, lons, two_opt)["order"][0]]
    (again,) = two_opt(to_single_day_batch(day[["lat", "lon"]].iloc[order]))
    assert sorted(order) == list(again) == list(range(len(day)))


LARGE_ROUTE_CASES = {
    "towns": make_candidate_clusters(
        ("", 500, -21, -47, 0.02), ("", 300, -23, -46, 0.5), ("", 33, 40, 170, 3)
    ),
    "grid": pd.DataFrame(
        np.argwhere(np.ones((25, 25))) / 100 - 0.12, columns=["lat", "lon"]
    ),
}


@pytest.mark.parametrize("name", LARGE_ROUTE_CASES)
def test_pruning_hides_no_nearer_stop_and_no_useful_reversal(name):
    points = LARGE_ROUTE_CASES[name][["lat", "lon"]].sample(frac=1, random_state=0)
    km = pairwise_distances(points, points)
    expected = [0]
    while len(expected) < len(points):
        away = km[expected[-1]].copy()
        away[expected] = np.inf
        expected.append(np.argmax(away <= away.min() + 1e-9))
    assert nearest_first(to_single_day_batch(points))[0].tolist() == expected

    (order,) = two_opt(to_single_day_batch(points))
    km = np.pad(km[np.ix_(order, order)], (0, 1))
    legs = np.diag(km, 1)
    assert sorted(order) == list(range(len(points))) and order[0] == 0
    assert np.triu(legs[:, None] + legs - km[:-1, :-1] - km[1:, 1:], 2).max() <= 1e-3


def test_a_day_is_ordered_alike_alone_and_among_others():
    paths = to_cartesian(*np.random.default_rng(0).normal(-21, 0.1, (2, 30, 70)))
    alone = [two_opt(paths[:, [day]])[0] for day in range(30)]
    assert np.array_equal(two_opt(paths), alone)


def test_a_long_day_measures_few_of_its_pairs(monkeypatch):
    measured = []

    def counting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        km = chord_km(a, b)
        measured.append(km.size)
        return km

    for module in (cells, tours):
        monkeypatch.setattr(module, "chord_km", counting)
    two_opt(to_cartesian(*np.random.default_rng(0).uniform(-22, -21, (2, 1, 8000))))
    assert sum(measured) < 8000**2 / 2


@deterministic_settings
@given(positions)
def test_k_means_settles_with_no_empty_group(points):
    plane = points.to_numpy()
    weights = np.ones(len(points))
    centres = fit_kmeans(plane, weights, np.unique(plane, axis=0)[:5])
    groups = ((plane[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert len(set(groups)) == min(5, len(points.drop_duplicates()))
    assert np.allclose(points.groupby(groups).mean(), centres, rtol=0)


@deterministic_settings
@given(positions)
def test_the_spherical_median_is_the_best_point_on_the_globe(points):
    lat, lon = points.to_numpy().T
    base = spherical_median(lat, lon, np.ones(len(points)))
    rivals = pd.concat(
        [
            points,
            make_candidate_clusters(
                *[("", 500, *base, 10.0**scale) for scale in range(-4, 3)]
            ),
        ]
    )
    assert (
        haversine(*base, lat, lon).mean()
        <= pairwise_distances(rivals, points).mean(axis=1).min() + 0.01
    )


@deterministic_settings
@given(positions)
def test_repeating_every_stop_does_not_change_the_order_of_places(points):
    def places(day: pd.DataFrame) -> list:
        lats, lons = (pd.Series([day[axis].to_numpy()]) for axis in ("lat", "lon"))
        (order,) = reorder_days(lats, lons, two_opt)["order"]
        return day.iloc[order].drop_duplicates().values.tolist()

    assert places(pd.concat([points[:1], *[points[1:]] * 120])) == places(points)


def test_baskets_counted_in_parts_add_up():
    batches = [pa.record_batch({"basket": [[1, 2, 3], [2, 3]]})] * 3
    parts = [
        part.to_pandas() for part in count_partners(iter(batches), bytes_at_once=1)
    ]
    (pairs,) = add_partner_counts([pd.concat(parts).sort_values("a")], minimum=3)
    assert len(parts) == 3 and pairs.values.tolist() == [
        [1, 2, 3],
        [1, 3, 3],
        [2, 3, 6],
    ]


def test_edges_are_contracted_a_bounded_number_at_a_time():
    batches = [
        pa.record_batch({"a": [1, 2], "b": [2, 3]}),
        pa.record_batch({"a": [3], "b": [4]}),
    ]
    parts = [
        part.to_pydict() for part in label_partition(iter(batches), edges_at_once=2)
    ]
    assert parts == [
        {"node": [1, 2, 3], "root": [1, 1, 1]},
        {"node": [3, 4], "root": [3, 3]},
    ]
