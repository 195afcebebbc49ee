"""Spatial index over several days' locations, used to prune distant locations from searches."""

from typing import NamedTuple

import numpy as np

from fieldbook.kernels.sphere import chord_km


class Cells(NamedTuple):
    """Each day's n locations split into about sqrt(n) equal-size cells with bounding boxes.

    `members` has shape (days, cells, cell size) and holds location indices, padded with index 0.
    `points` holds their coordinates, and `low` and `high` are each cell's bounding box corners.
    """

    members: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray) -> "Cells":
        """Index points of shape (3, days, locations) by bisecting cells on their longest axis."""
        _, day_count, location_count = paths.shape
        days = np.arange(day_count)[:, None, None]
        depth = (location_count.bit_length() - 1) // 2
        padded_indices = np.pad(
            np.arange(location_count), (0, -location_count % 2**depth)
        )
        members = np.tile(padded_indices, (day_count, 1, 1))
        for _ in range(depth):
            split_axis = np.ptp(paths[:, days, members], axis=3).argmax(axis=0)
            sort_order = paths[split_axis[..., None], days, members].argsort(
                axis=2, kind="stable"
            )
            members = np.take_along_axis(members, sort_order, axis=2)
            members = members.reshape(day_count, 2 * members.shape[1], -1)
        points = paths[:, days, members]
        return cls(members, points, points.min(axis=3), points.max(axis=3))

    def gaps_km(self, days: np.ndarray | slice, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on each point's distance to the members of every cell of its day."""
        points = points[..., None]
        axis_gaps = np.maximum(self.low[:, days] - points, points - self.high[:, days])
        return np.sqrt((np.maximum(axis_gaps, 0) ** 2).sum(axis=0))

    def within(
        self, days: np.ndarray, points: np.ndarray, reach_km: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return same-day (point, location) index pairs with a chord distance below `reach_km`."""
        point_idx, cell_idx = np.nonzero(self.gaps_km(days, points) < reach_km[:, None])
        distances_km = chord_km(
            points[:, point_idx, None], self.points[:, days[point_idx], cell_idx]
        )
        pair_idx, member_idx = np.nonzero(distances_km < reach_km[point_idx, None])
        return (
            point_idx[pair_idx],
            self.members[days[point_idx[pair_idx]], cell_idx[pair_idx], member_idx],
        )
