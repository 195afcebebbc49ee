"""Spatial clustering of customers within walking distance of one another."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import geo
from fieldbook.kernels.sphere import EARTH_RADIUS_KM
from fieldbook.operators import nearest
from fieldbook.operators.components import connected_components
from fieldbook.operators.skew import lookup
from fieldbook.sources.workspace import materialize


def cluster_neighbourhoods(candidates: DataFrame, walk_km: float) -> DataFrame:
    """Cluster customers that are transitively connected by hops of at most `walk_km`.

    Space is partitioned into cubes small enough that all customers in a cube are neighbours. The
    cubes are the graph's nodes, which bounds node degree regardless of customer density.
    """
    max_chord_km = geo.arc_to_chord_km(walk_km)
    side_km = max_chord_km / math.sqrt(3)
    customer_nodes = materialize(
        candidates.filter("in_range")
        .select("customer_key", "rep_id", geo.to_cartesian().alias("point"))
        .withColumn("node", _cube_id("point", side_km))
    )
    candidate_links = materialize(
        _find_candidate_links(customer_nodes, side_km, max_chord_km)
    )
    components = connected_components(
        materialize(_verify_links(candidate_links, customer_nodes, max_chord_km))
    )
    members = materialize(
        lookup(customer_nodes, components, "node").select(
            "customer_key", "rep_id", F.coalesce("component", "node").alias("component")
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("customer_key").alias("neighbourhood_key"),
        F.count("*").alias("customer_count"),
        F.count_distinct("rep_id").alias("rep_count"),
    )
    return lookup(members, component_stats, "component", "inner").drop("component")


def _cube_id(point_column: str, side_km: float) -> Column:
    """Return the row-major ID of a point's grid cube, so cubes in one slice have nearby IDs."""
    cubes_per_axis = math.ceil(2 * EARTH_RADIUS_KM / side_km) + 3
    cube = geo.grid_cell(point_column, side_km)
    return (cube[0] * cubes_per_axis + cube[1]) * cubes_per_axis + cube[2]


def _find_candidate_links(
    customer_nodes: DataFrame, side_km: float, max_chord_km: float
) -> DataFrame:
    """Return cube pairs (`a`, `b`) whose customer bounding boxes are within `max_chord_km`.

    A link is flagged `certain` if the two cubes' sample customers are within that distance.
    """
    point = F.col("point")
    min_corner, max_corner = (
        F.struct(*[agg_fn(point[axis]).alias(axis) for axis in geo.AXES])
        for agg_fn in (F.min, F.max)
    )
    summary = F.struct(
        "node",
        F.min(point).alias("sample"),
        min_corner.alias("low"),
        max_corner.alias("high"),
    )
    cubes = customer_nodes.groupBy("node").agg(summary.alias("cube"))
    # On each axis, the minimum corners of linked cubes differ by at most side_km + max_chord_km.
    block_size_km = 2 * (side_km + max_chord_km)
    left = cubes.select("cube", geo.grid_cell("cube.low", block_size_km)).toDF(
        "a", "block"
    )
    right = cubes.select(
        "cube", F.explode(geo.neighbouring_cells("cube.low", block_size_km))
    ).toDF("b", "block")
    a, b = F.col("a"), F.col("b")
    axis_gaps = [
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in geo.AXES
    ]
    return (
        left.join(right, "block")
        .filter(
            (a["node"] < b["node"])
            & (F.sqrt(sum(gap**2 for gap in axis_gaps)) <= max_chord_km)
        )
        .select(
            "a.node", "b.node", geo.chord_km("a.sample", "b.sample") <= max_chord_km
        )
        .toDF("a", "b", "certain")
    )


def _verify_links(
    candidate_links: DataFrame, customer_nodes: DataFrame, max_chord_km: float
) -> DataFrame:
    """Return the links that are flagged `certain` or confirmed by a nearest-neighbour search."""
    distinct_points = customer_nodes.select("node", "point").distinct()
    probes = distinct_points.toDF("a", "point").join(
        candidate_links.filter("NOT certain"), "a"
    )
    confirmed_links = (
        nearest.shortlist_in_cells(probes, distinct_points.toDF("b", "site"), ["b"])
        .filter(geo.chord_km("point", "site") <= max_chord_km)
        .select("a", "b")
        .distinct()
    )
    return candidate_links.filter("certain").select("a", "b").union(confirmed_links)
