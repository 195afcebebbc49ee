"""Analyse the visit log to match sheets to reps and measure their travel times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.dates import (
    MICROS_PER_MINUTE,
    epoch_micros,
    micros_between,
    month_key,
)
from fieldbook.functions.geo import distance_km
from fieldbook.functions.text import customer_key, null_to_empty
from fieldbook.operators.skew import exact_medians, lookup, sequence_in_bands
from fieldbook.rules import CUSTOMER_KEY_COLUMNS, ROUTE_DAY_COLUMNS
from fieldbook.sources.workspace import materialize

CITY_PAIR_KEY = ["from_city", "to_city"]
WORK_METRICS = ["visit_count", "own_visits", "micros"]


def extract_trips(visit_log: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the trips between a sheet's consecutive visits, with both cities, `minutes` and `km`.

    `visit_log` must hold all decoded rows, since a gap that contains a lunch entry is not a trip.
    The visits must be to two different `locations`, and the trip must end on the day it began.
    """
    timed_entries = materialize(
        visit_log.dropna(subset=["check_in", "check_out"]).select(
            "sheet", "row_no", *CUSTOMER_KEY_COLUMNS, "check_in", "check_out", "status"
        )
    )
    hour_bucket = F.floor(epoch_micros("check_in") / (60 * MICROS_PER_MINUTE))
    sort_key = F.struct("check_in", "check_out", "row_no")
    lag_columns = [*CUSTOMER_KEY_COLUMNS, "check_out", "status"]
    origin_keys = [f"from_{name}" for name in CUSTOMER_KEY_COLUMNS]
    locations = locations.select(*CUSTOMER_KEY_COLUMNS, F.struct("city", "lat", "lon"))
    gap_micros = micros_between("previous.check_out", "check_in")
    return (
        sequence_in_bands(
            timed_entries, ["sheet"], hour_bucket, sort_key, F.struct(*lag_columns)
        )
        .filter("status = 'ok' AND previous.status = 'ok'")
        .filter((gap_micros > 0) & F.expr("date(previous.check_out) = date(check_in)"))
        .withColumns(
            {f"from_{name}": F.col("previous")[name] for name in CUSTOMER_KEY_COLUMNS}
        )
        .filter(F.array(*origin_keys) != F.array(*CUSTOMER_KEY_COLUMNS))
        .transform(lookup, locations.toDF(*origin_keys, "start"), origin_keys, "inner")
        .transform(
            lookup,
            locations.toDF(*CUSTOMER_KEY_COLUMNS, "end"),
            CUSTOMER_KEY_COLUMNS,
            "inner",
        )
        .select(
            null_to_empty("start.city").alias("from_city"),
            null_to_empty("end.city").alias("to_city"),
            (gap_micros / MICROS_PER_MINUTE).alias("minutes"),
            distance_km("start.lat", "start.lon", "end.lat", "end.lon").alias("km"),
        )
    )


def summarise_city_travel_times(trips: DataFrame) -> DataFrame:
    """Return the count, median minutes and overall speed of materialized `trips` per city pair."""
    speeds = trips.groupBy(*CITY_PAIR_KEY).agg(
        (60 * F.sum("km") / F.sum("minutes")).alias("speed")
    )
    stats = exact_medians(trips, CITY_PAIR_KEY, ["minutes"]).join(speeds, CITY_PAIR_KEY)
    return stats.toDF(*CITY_PAIR_KEY, "trip_count", "median_minutes", "km_per_hour")


def attribute_visits_to_owners(visits: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate visits by sheet, customer and day, and add that day's `owner` (null if none).

    The calendar bounds the number of ownership periods per customer, so the join stays small.
    """
    visit_date = F.col("check_in").cast("date").alias("route_date")
    period_list = F.collect_list(F.struct("valid_from", "valid_to", "rep_id")).alias(
        "periods"
    )
    owners = (
        periods.filter(F.col("rep_id") != "")
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(period_list)
    )
    active_periods = F.filter(
        "periods", lambda p: F.col("route_date").between(p.valid_from, p.valid_to)
    )
    return (
        visits.groupBy("sheet", *CUSTOMER_KEY_COLUMNS, visit_date)
        .agg(F.count("*").alias("visit_count"), F.sum("micros").alias("micros"))
        .transform(lookup, owners, CUSTOMER_KEY_COLUMNS)
        .withColumn("owner", F.get(active_periods, 0)["rep_id"])
        .drop("periods")
    )


def sheet_reps(attributed_visits: DataFrame) -> DataFrame:
    """Match each sheet to the rep who owns the most visits (smallest id on a tie, '' if none)."""
    visit_count = F.col("visit_count")
    sort_key = F.struct((-visit_count).alias("rank"), "owner", visit_count)
    top_owner = F.min(F.when(F.isnotnull("owner"), sort_key))
    return (
        attributed_visits.groupBy("sheet", "owner")
        .agg(F.sum(visit_count).alias("visit_count"))
        .groupBy("sheet")
        .agg(
            null_to_empty(top_owner["owner"]).alias("rep_id"),
            F.sum(visit_count).alias("visit_count"),
            F.zeroifnull(top_owner["visit_count"]).alias("own_visits"),
        )
    )


def summarise_monthly_field_work(
    attributed_visits: DataFrame, sheets: DataFrame, stops: DataFrame
) -> DataFrame:
    """Summarise actual visits, planned stops and completed planned stops by rep and month."""
    join_keys = [*ROUTE_DAY_COLUMNS, "customer_key"]
    own_visits = F.when(F.col("owner") == F.col("rep_id"), F.col("visit_count"))
    actual_visits = (
        lookup(attributed_visits, sheets.select("sheet", "rep_id"), "sheet", "inner")
        .withColumns({"customer_key": customer_key(), "own_visits": own_visits})
        .groupBy(*join_keys)
        .agg(*[F.sum(name).alias(name) for name in WORK_METRICS])
    )
    return (
        actual_visits.join(stops.groupBy(*join_keys).count(), join_keys, "full")
        .fillna(0)
        .groupBy("rep_id", month_key("route_date").alias("month"))
        .agg(
            F.sum("visit_count").alias("visit_count"),
            F.sum("own_visits").alias("own_visits"),
            (F.sum("micros") / MICROS_PER_MINUTE).alias("visit_minutes"),
            F.sum("count").alias("planned_stops"),
            F.sum(F.col("count") * (F.col("visit_count") > 0).cast("int")).alias(
                "kept_stops"
            ),
        )
    )
