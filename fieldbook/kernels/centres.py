"""K-means centroids and geometric medians for a bounded set of weighted points."""

import numpy as np

from fieldbook.kernels.sphere import EARTH_RADIUS_KM, arc_km, to_degrees, to_cartesian

# The median's mean distance is accurate to about twice this tolerance.
PRECISION_KM = 1e-3
QUARTER_TURN_KM = EARTH_RADIUS_KM * np.pi / 2
STEP_FRACTIONS = 0.5 ** np.arange(28)
SEARCH_DEGREES = 20


def fit_kmeans(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run weighted planar k-means from the initial `centroids` until convergence (Lloyd, 1982)."""
    labels = None
    while True:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        new_labels = squared_distances.argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        member_weights = (labels == np.arange(len(centroids))[:, None]) * weights
        cluster_weights = member_weights.sum(axis=1)
        centroids = member_weights @ points / np.maximum(cluster_weights, 1)[:, None]
        if not cluster_weights.all():
            centroids[cluster_weights == 0] = points[
                squared_distances.min(axis=1).argmax()
            ]
            labels = None
    return centroids


def spherical_median(
    lat: np.ndarray, lon: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the latitude and longitude minimizing the weighted mean great-circle distance.

    The mean distance has a single minimum when all points are within 90 degrees of arc. Only when
    that cannot be shown does a global search for other local minima run, starting from a regular
    grid and from every occupied one-degree cell.
    """
    points = to_cartesian(lat, lon)
    norm_weights = weights / weights.sum()

    def mean_distance_km(location: np.ndarray) -> float:
        return arc_km(location, points) @ norm_weights

    best = _minimize_mean_distance(
        to_cartesian(lat @ norm_weights, lon @ norm_weights), points, norm_weights
    )
    if arc_km(best, points).max() + 2 * mean_distance_km(best) > QUARTER_TURN_KM:
        step = SEARCH_DEGREES
        grid = np.meshgrid(np.arange(step / 2 - 90, 90, step), np.arange(0, 360, step))
        weight_order = np.argsort(-norm_weights, kind="stable")
        first_per_cell = np.unique(
            np.floor([lat, lon])[:, weight_order], axis=1, return_index=True
        )[1]
        starts = [
            *to_cartesian(*grid).reshape(3, -1).T,
            *points.T[weight_order[first_per_cell]],
        ]
        for start in sorted(starts, key=mean_distance_km):
            # The gradient is zero at a minimum, so a start within one step is only slightly worse.
            if (
                mean_distance_km(start)
                > mean_distance_km(best) + EARTH_RADIUS_KM * np.radians(step) ** 2 / 2
            ):
                break
            best = min(
                best,
                _minimize_mean_distance(start, points, norm_weights),
                key=mean_distance_km,
            )
    return to_degrees(best)


def _minimize_mean_distance(
    estimate: np.ndarray, points: np.ndarray, norm_weights: np.ndarray
) -> np.ndarray:
    """Run Newton's method with a line search on distances smoothed to be differentiable at zero."""
    while True:
        distances_km = arc_km(estimate, points)
        smoothed_km = np.hypot(distances_km, PRECISION_KM)
        cost = smoothed_km @ norm_weights
        tangents = points - np.outer(estimate, estimate @ points) / EARTH_RADIUS_KM**2
        point_neg_grads = (
            tangents
            / np.maximum(np.linalg.norm(tangents, axis=0), 1e-12)
            * (distances_km / smoothed_km)
        )
        neg_grad = point_neg_grads @ norm_weights
        # Any better point is at most twice the mean distance away, which bounds the remaining gain.
        if np.linalg.norm(neg_grad) * 2 * cost <= PRECISION_KM:
            break
        hessian_weights = norm_weights / smoothed_km
        hessian = (
            np.eye(3) * hessian_weights.sum() * (1 + 1e-9)
            - (point_neg_grads * hessian_weights) @ point_neg_grads.T
        )
        newton_step = np.linalg.solve(hessian, neg_grad)
        step_sizes = 2 * cost * STEP_FRACTIONS
        search_steps = [
            np.outer(direction / np.linalg.norm(direction), step_sizes)
            for direction in (newton_step, neg_grad)
        ]
        candidates = estimate[:, None] + np.column_stack([newton_step, *search_steps])
        candidates *= EARTH_RADIUS_KM / np.linalg.norm(candidates, axis=0)
        costs = (
            np.hypot(arc_km(candidates[:, :, None], points[:, None]), PRECISION_KM)
            @ norm_weights
        )
        if costs.min() >= cost * (1 - 1e-14):
            break
        estimate = candidates[:, costs.argmin()]
    return estimate
