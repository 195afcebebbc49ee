"""Reference distance functions and test points for brute-force checks of the spatial operators."""

import numpy as np
import pandas as pd


def haversine(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    """Return great-circle distances in kilometres, with NumPy broadcasting."""
    lat_a, lon_a, lat_b, lon_b = (
        np.radians(np.asarray(v)) for v in (lat_a, lon_a, lat_b, lon_b)
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term, 1)))
    )


def pairwise_distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Return the distance matrix in kilometres between two tables with `lat` and `lon` columns."""
    return haversine(a[["lat"]], a[["lon"]], b["lat"], b["lon"])


def make_candidate_clusters(
    *specs: tuple[str, int, float, float, float]
) -> pd.DataFrame:
    """Generate a Gaussian cluster of candidate stops per `(rep_id, size, lat, lon, stddev)`."""
    rng = np.random.default_rng(0)
    clusters = [
        pd.DataFrame(
            rng.normal([lat, lon], stddev, (size, 2)), columns=["lat", "lon"]
        ).assign(rep_id=rep_id)
        for rep_id, size, lat, lon, stddev in specs
    ]
    points = pd.concat(clusters, ignore_index=True)
    return points.assign(
        lat=points["lat"].clip(-90, 90),
        lon=(points["lon"] + 180) % 360 - 180,
        customer_key=[f"k{index:05d}" for index in points.index],
        in_range=True,
        monthly_revenue=rng.integers(1, 2000, len(points)),
        sales_class=rng.choice(["A", "B", "C", ""], len(points)),
        service_minutes=rng.integers(20, 100, len(points)),
    )
