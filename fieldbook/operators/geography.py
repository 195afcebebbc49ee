"""Nearest-neighbour searches from customers to reps' homes and planned stops."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import geo
from fieldbook.operators import nearest
from fieldbook.operators.routes import filter_routes_by_month
from fieldbook.operators.skew import first_per_group
from fieldbook.operators.territory import with_home
from fieldbook.sources.workspace import materialize


def find_nearest_rep_home(candidates: DataFrame, homes: DataFrame) -> DataFrame:
    """Return the rep who lives nearest to each customer, and the distance to its owner's home.

    The default home is ignored. Ties are broken by the smallest rep id.
    """
    customers = candidates.filter("in_range").select(
        "customer_key", "rep_id", "lat", "lon"
    )
    homes = materialize(homes.filter("has_home"))
    sites = (
        homes.groupBy("home_lat", "home_lon")
        .agg(F.min("rep_id").alias("nearest_rep_id"))
        .withColumn("site", geo.to_cartesian("home_lat", "home_lon"))
    )
    points = customers.drop("rep_id").withColumn("point", geo.to_cartesian())
    home_km = geo.distance_km("lat", "lon", "home_lat", "home_lon")
    nearest_reps = (
        nearest.shortlist_anywhere(points, sites)
        .select("customer_key", "nearest_rep_id", home_km.alias("nearest_km"))
        .transform(first_per_group, ["customer_key"], ["nearest_km", "nearest_rep_id"])
    )
    return with_home(
        customers.join(nearest_reps, "customer_key", "left"), homes
    ).select(
        "customer_key",
        "rep_id",
        "nearest_rep_id",
        "nearest_km",
        home_km.alias("owner_km"),
    )


def find_nearby_unplanned_customers(
    candidates: DataFrame, stops: DataFrame, as_of: date, max_km: float
) -> DataFrame:
    """Return this month's unplanned customers within `max_km` of their rep's remaining stops.

    The anchor is the nearest remaining stop. Ties are broken by the earliest stop.
    """
    planned = filter_routes_by_month(stops, as_of)
    join_keys = ["rep_id", "customer_key"]
    unplanned = materialize(
        candidates.filter("in_range")
        .join(planned.select(*join_keys).distinct(), join_keys, "left_anti")
        .select(
            *join_keys,
            "lat",
            "lon",
            "monthly_revenue",
            geo.to_cartesian().alias("point")
        )
    )
    stop_order = ["route_date", "stop_no"]
    anchors = (
        planned.filter((F.col("route_date") >= as_of) & geo.in_range())
        .transform(first_per_group, ["rep_id", "lat", "lon"], stop_order)
        .withColumns(
            {
                "anchor": F.struct("customer_key", "lat", "lon"),
                "site": geo.to_cartesian(),
            }
        )
        .select("rep_id", *stop_order, "anchor", "site")
    )
    return (
        nearest.shortlist_within(unplanned, anchors, max_km, same=["rep_id"])
        .withColumn("km", geo.distance_km("lat", "lon", "anchor.lat", "anchor.lon"))
        .filter(F.col("km") <= max_km)
        .transform(first_per_group, ["customer_key"], ["km", *stop_order])
        .withColumn("anchor_key", F.col("anchor.customer_key"))
        .select(
            "customer_key", "rep_id", *stop_order, "anchor_key", "km", "monthly_revenue"
        )
    )
