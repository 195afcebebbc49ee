"""Spherical geometry on arrays of Cartesian points, whose first axis is x, y, z in kilometres."""

import numpy as np

EARTH_RADIUS_KM = 6371.0

# Distances within this tolerance differ only by floating-point error and count as ties.
TIE_TOLERANCE_KM = 1e-9


def to_cartesian(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert latitude and longitude in degrees to Cartesian points."""
    lat, lon = np.radians(lat), np.radians(lon)
    directions = [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    return EARTH_RADIUS_KM * np.stack(directions)


def to_degrees(point: np.ndarray) -> np.ndarray:
    """Convert a Cartesian point to latitude and longitude in degrees."""
    x, y, z = point
    return np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])


def chord_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances, with NumPy broadcasting."""
    return np.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2)


def arc_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute great-circle distances, with NumPy broadcasting."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * np.arcsin(np.minimum(chord_km(a, b) / diameter, 1))
