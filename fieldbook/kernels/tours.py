"""Routing heuristics for ordering each day's stops.

A path is open: it starts at home (point 0) and does not return. Days with the same number of stops
are batched into one array of shape (3, days, points), and memory is linear in the number of stops.
Both searches use `Cells` to prune cells that cannot contain a better candidate. Pruning is exact,
and each step costs about O(sqrt(n)) for a day with n locations.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd

from fieldbook.kernels.cells import Cells
from fieldbook.kernels.sphere import TIE_TOLERANCE_KM, arc_km, chord_km, to_cartesian

# A 2-opt move that saves less than this is not worth applying.
MIN_SAVING_KM = 1e-4
MAX_DISTANCES_PER_BATCH = 1 << 20


def reorder_days(
    lats: pd.Series, lons: pd.Series, method: Callable[[np.ndarray], np.ndarray]
) -> pd.DataFrame:
    """Return each day's stop order from `method`, leg distances, and old and new route lengths.

    `method` orders a day's distinct locations. Stops at the same location are made consecutively.
    """
    days = [pd.factorize(lat[1:] + 1j * lon[1:]) for lat, lon in zip(lats, lons)]
    homes = np.array([lat[0] + 1j * lon[0] for lat, lon in zip(lats, lons)])
    sizes = np.array([len(locations) for _, locations in days])
    results = [None] * len(days)
    for size in np.unique(sizes):
        indices = np.flatnonzero(sizes == size)
        locations = np.column_stack([homes[indices], [days[day][1] for day in indices]])
        paths = to_cartesian(locations.real, locations.imag)
        for day, path, positions in zip(
            indices, paths.swapaxes(0, 1), method(paths).argsort(axis=1)
        ):
            old_route = np.append(0, days[day][0] + 1)
            order = np.argsort(positions[old_route], kind="stable")
            old_legs, new_legs = _leg_distances(path[:, [old_route, old_route[order]]])
            results[day] = (
                order[1:].astype(np.int32),
                new_legs,
                old_legs.sum(),
                new_legs.sum(),
            )
    return pd.DataFrame(results, columns=["order", "legs", "stored_km", "new_km"])


def nearest_first(paths: np.ndarray) -> np.ndarray:
    """Order stops with the nearest-neighbour heuristic, breaking ties by lowest index."""
    _, day_count, size = paths.shape
    days = np.arange(day_count)
    cells = Cells.of(paths)
    cell_by_stop = np.empty((day_count, size), np.intp)
    cell_by_stop[days[:, None, None], cells.members] = np.arange(
        cells.members.shape[1]
    )[:, None]
    unvisited = np.tile(np.arange(size) > 0, (day_count, 1))
    unvisited_counts = (cells.members > 0).sum(axis=2)
    order = np.zeros((day_count, size), dtype=np.int32)

    def compute_distances(
        current: np.ndarray, day: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        km = chord_km(current[:, day, None], cells.points[:, day, cell])
        return np.where(unvisited[day[:, None], cells.members[day, cell]], km, np.inf)

    for step in range(1, size):
        current = paths[:, days, order[:, step - 1]]
        lower_bounds = np.where(
            unvisited_counts > 0, cells.gaps_km(slice(None), current), np.inf
        )
        upper_bound = compute_distances(current, days, lower_bounds.argmin(axis=1)).min(
            axis=1, keepdims=True
        )
        day, cell = np.nonzero(lower_bounds <= upper_bound + TIE_TOLERANCE_KM)
        km, day_offsets = compute_distances(current, day, cell), day.searchsorted(days)
        tied = (
            km
            <= np.minimum.reduceat(km.min(axis=1), day_offsets)[day, None]
            + TIE_TOLERANCE_KM
        )
        nearest = np.where(tied, cells.members[day, cell], size).min(axis=1)
        order[:, step] = next_stops = np.minimum.reduceat(nearest, day_offsets)
        unvisited[days, next_stops] = False
        unvisited_counts[days, cell_by_stop[days, next_stops]] -= 1
    return order


def two_opt(paths: np.ndarray) -> np.ndarray:
    """Apply 2-opt segment reversals until none shortens the route (Croes, 1958).

    The search starts from the input order, or from the nearest-neighbour order if that is shorter.
    """
    greedy = nearest_first(paths)
    cells = Cells.of(paths)
    saving = _leg_distances(paths).sum(axis=1) - _leg_distances(
        _reorder_paths(paths, greedy)
    ).sum(axis=1)
    order = np.where(saving[:, None] > MIN_SAVING_KM, greedy, np.sort(greedy))
    active = np.ones(order.shape, bool)
    while active.any():
        days, endpoints = _find_two_opt_moves(paths, order, cells, active)
        order = _apply_two_opt_moves(order, days, endpoints)
        # Recheck only the endpoints of those moves. Once they yield none, rescan the whole day.
        needs_full_scan = active.any(axis=1) & ~active.all(axis=1)
        needs_full_scan[days] = False
        active[:] = needs_full_scan[:, None]
        active[days[:, None], endpoints % order.shape[1]] = True
    return order


def _find_two_opt_moves(
    paths: np.ndarray, order: np.ndarray, cells: Cells, active: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the day and endpoints of each `active` location's best move, largest saving first.

    The endpoints are the segment's predecessor, first stop, last stop and successor. A reversal
    saves distance only if it gives an outer endpoint a nearer neighbour, so each location's search
    radius is limited to its longer adjacent leg.
    """
    size = order.shape[1]
    points = _reorder_paths(paths, order)
    positions = order.argsort(axis=1)
    # legs[day, pos] is the leg arriving at that position: zero for home and past the last stop.
    legs = np.pad(_leg_distances(points), ((0, 0), (1, 1)))
    queries = np.argwhere(active)
    batch_size = max(1, MAX_DISTANCES_PER_BATCH // size)
    moves, savings = [], []
    for start in range(0, len(queries), batch_size):
        day, location = queries[start : start + batch_size].T
        pos = positions[day, location]
        radius = np.maximum(legs[day, pos], legs[day, pos + 1])
        query_ids, neighbours = cells.within(day, paths[:, day, location], radius)
        day, pos, other_pos = (
            day[query_ids],
            pos[query_ids],
            positions[day[query_ids], neighbours],
        )
        first, last = np.where(
            other_pos > pos, [pos + 1, other_pos], [other_pos, pos - 1]
        )
        successor = np.minimum(last + 1, size - 1)
        saving = legs[day, first] + legs[day, last + 1]
        saving -= arc_km(points[:, day, first - 1], points[:, day, last])
        saving -= arc_km(points[:, day, first], points[:, day, successor]) * (
            successor > last
        )
        improving = np.flatnonzero(
            (0 < first) & (first < last) & (saving > MIN_SAVING_KM)
        )
        improving = improving[np.argsort(-saving[improving], kind="stable")]
        best = improving[np.unique(query_ids[improving], return_index=True)[1]]
        moves.append(np.column_stack([day, first - 1, first, last, last + 1])[best])
        savings.append(saving[best])
    ranked = np.concatenate(moves)[np.argsort(-np.concatenate(savings), kind="stable")]
    return ranked[:, 0], _append_dummy_stop(order)[ranked[:, :1], ranked[:, 1:]]


def _apply_two_opt_moves(
    order: np.ndarray, days: np.ndarray, endpoints: np.ndarray
) -> np.ndarray:
    """Apply 2-opt moves sequentially, skipping any that an earlier move invalidated.

    A move stays valid while both of its boundary legs still exist and have the same direction.
    """
    order = _append_dummy_stop(order)
    positions = order.argsort(axis=1)
    for day, locations in zip(days, endpoints):
        a, b, c, d = positions[day, locations].tolist()
        if b - a == d - c and abs(b - a) == 1:
            start, stop = sorted((max(a, b), max(c, d)))
            order[day, start:stop] = order[day, start:stop][::-1]
            positions[day, order[day, start:stop]] = np.arange(start, stop)
    return order[:, :-1]


def _append_dummy_stop(order: np.ndarray) -> np.ndarray:
    """Append a zero-cost dummy stop to the end of each route."""
    return np.pad(order, ((0, 0), (0, 1)), constant_values=order.shape[1])


def _reorder_paths(paths: np.ndarray, order: np.ndarray) -> np.ndarray:
    return np.take_along_axis(paths, order[None], axis=2)


def _leg_distances(paths: np.ndarray) -> np.ndarray:
    return arc_km(paths[..., :-1], paths[..., 1:])
