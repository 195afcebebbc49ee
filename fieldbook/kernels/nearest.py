"""Exact nearest-neighbour search over the points within a single task."""

import numpy as np
import pyarrow as pa

from fieldbook.kernels.sphere import TIE_TOLERANCE_KM, chord_km

# Up to this many pairwise distances, brute force is faster than splitting further.
LEAF_DISTANCES = 16_384


def points_from_arrow(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of x, y, z structs to a 3 x n array of points."""
    return np.stack([np.asarray(axis) for axis in column.flatten()])


def find_nearest_pairs(
    points: np.ndarray, sites: np.ndarray, radii: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each point and its nearest site, with one pair per tied site.

    A site with a radius represents a ball, and is also paired with every point to which some part
    of that ball is no farther than the nearest site. The points are bisected recursively, and each
    half prunes the sites that the triangle inequality rules out for all of its points.
    """
    slack = np.broadcast_to(radii, sites.shape[1]) + TIE_TOLERANCE_KM
    pairs = [np.empty((2, 0), dtype=np.int64)]
    pending = [(np.arange(points.shape[1]), np.arange(sites.shape[1]))]
    while pending:
        point_ids, site_ids = pending.pop()
        if not len(point_ids) or not len(site_ids):
            continue
        node_points = points[:, point_ids]
        if len(point_ids) == 1 or len(point_ids) * len(site_ids) <= LEAF_DISTANCES:
            km = chord_km(node_points[:, :, None], sites[:, None, site_ids])
            rows, columns = np.nonzero(
                km - slack[site_ids] <= km.min(axis=1, keepdims=True)
            )
            pairs.append(np.stack([point_ids[rows], site_ids[columns]]))
            continue
        bbox_min = node_points.min(axis=1)
        bbox_max = node_points.max(axis=1)
        km = chord_km((bbox_min + bbox_max) / 2, sites[:, site_ids])
        site_ids = site_ids[
            km - slack[site_ids] <= km.min() + chord_km(bbox_min, bbox_max)
        ]
        sorted_ids = point_ids[np.argsort(node_points[np.argmax(bbox_max - bbox_min)])]
        pending += [(half, site_ids) for half in np.array_split(sorted_ids, 2)]
    point_indices, site_indices = np.concatenate(pairs, axis=1)
    return point_indices, site_indices
