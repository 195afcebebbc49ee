"""Validate customer coordinates against their city's centre and repair data entry errors.

A city's centre is the median position of its customers, which is robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.geo import distance_km, in_range
from fieldbook.functions.numbers import parse_number
from fieldbook.operators.erp import get_latest_records
from fieldbook.operators.portfolio import is_geocoded
from fieldbook.operators.skew import exact_medians, lookup
from fieldbook.rules import CUSTOMER_KEY_COLUMNS
from fieldbook.sources.workspace import materialize

# Minimum customer count for a reliable city centre, and maximum valid distance from that centre.
MIN_CITY_CUSTOMERS = 3
CITY_RADIUS_KM = 50


def audit_coordinates(customers: DataFrame) -> DataFrame:
    """Return each current customer's position, distance from its city's centre and `status`.

    The status is the first match among 'missing', 'unreadable', 'zero', 'out_of_range' and
    'far_from_city', otherwise 'ok'.
    """
    return _classify_coordinates(customers).select(
        *CUSTOMER_KEY_COLUMNS, "lat", "lon", "status", "city_km"
    )


def get_valid_customer_positions(customers: DataFrame) -> DataFrame:
    """Return the position and upper-cased city of every customer whose audit status is 'ok'."""
    return (
        _classify_coordinates(customers)
        .filter("status = 'ok'")
        .select(*CUSTOMER_KEY_COLUMNS, "city", "lat", "lon")
    )


def repair_coordinates(customers: DataFrame) -> DataFrame:
    """Return corrected positions where fixing a typo puts a misplaced customer back in its city.

    `slip` is the error type: 'swapped' coordinates, a missing 'decimal_point' or a missing 'sign'.
    """

    def fix_sign_and_scale(value_col: str, centre_col: str) -> Column:
        exponent = F.round(F.log10(F.abs(value_col)) - F.log10(F.abs(centre_col)))
        return (
            F.signum(centre_col)
            * F.abs(value_col)
            / F.pow(10, F.greatest(exponent, F.lit(0)))
        )

    def build_repair(lat_col: str, lon_col: str, error_type: Column) -> Column:
        new_lat = fix_sign_and_scale(lat_col, "city_lat")
        new_lon = fix_sign_and_scale(lon_col, "city_lon")
        return F.struct(
            distance_km(new_lat, new_lon, "city_lat", "city_lon").alias("new_city_km"),
            error_type.alias("slip"),
            new_lat.alias("new_lat"),
            new_lon.alias("new_lon"),
        )

    unswapped = build_repair(
        "lat", "lon", F.when(in_range(), "sign").otherwise("decimal_point")
    )
    best_repair = F.least(unswapped, build_repair("lon", "lat", F.lit("swapped")))
    return (
        _classify_coordinates(customers)
        .filter(F.col("status").isin("out_of_range", "far_from_city"))
        .select(*CUSTOMER_KEY_COLUMNS, "lat", "lon", F.inline(F.array(best_repair)))
        .filter(
            (F.col("new_city_km") <= CITY_RADIUS_KM) & in_range("new_lat", "new_lon")
        )
        .select(
            *CUSTOMER_KEY_COLUMNS,
            "lat",
            "lon",
            "slip",
            "new_lat",
            "new_lon",
            "new_city_km"
        )
    )


def _classify_coordinates(customers: DataFrame) -> DataFrame:
    error = (
        F.when(~is_geocoded(), "missing")
        .when(F.isnull("lat") | F.isnull("lon"), "unreadable")
        .when((F.col("lat") == 0) | (F.col("lon") == 0), "zero")
        .when(~in_range(), "out_of_range")
    )
    positions = materialize(
        get_latest_records(customers, "customers")
        .withColumns(
            {"lat": parse_number("latitude"), "lon": parse_number("longitude")}
        )
        .select(
            *CUSTOMER_KEY_COLUMNS,
            "lat",
            "lon",
            error.alias("fault"),
            F.upper("city").alias("city")
        )
    )
    centres = (
        exact_medians(
            positions.filter("fault IS NULL AND city != ''"), ["city"], ["lat", "lon"]
        )
        .filter(F.col("row_count") >= MIN_CITY_CUSTOMERS)
        .withColumnsRenamed({"lat": "city_lat", "lon": "city_lon"})
    )
    centre_km = distance_km("lat", "lon", "city_lat", "city_lon")
    distance_status = F.when(
        F.col("city_km") > CITY_RADIUS_KM, "far_from_city"
    ).otherwise("ok")
    return (
        lookup(positions, centres, "city")
        .withColumn("city_km", F.when(F.isnull("fault"), centre_km))
        .withColumn("status", F.coalesce("fault", distance_status))
    )
