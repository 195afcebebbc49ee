"""Saved route operators: stop ordering, legs, totals, printable sheets and export documents."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import ColumnOrName, labels
from fieldbook.functions.dates import month_key
from fieldbook.functions.geo import distance_km, in_range
from fieldbook.functions.numbers import null_to_zero
from fieldbook.operators.skew import lookup, number_in_bands, sequence_in_bands
from fieldbook.operators.territory import with_home
from fieldbook.rules import ROUTE_DAY_COLUMNS, month_end

# Customer attributes snapshotted when a stop is added.
STOP_DETAILS = [
    "customer_name",
    "city",
    "lat",
    "lon",
    "monthly_revenue",
    "sales_class",
    "mix",
]

# Mappings from column names to export field names, for the document summary and its stops.
EXPORT_SUMMARY_FIELDS = {
    "label": "setor",
    "month": "mes",
    "exported_at": "exportadoEm",
    "total_days": "totalDias",
    "total_visits": "totalVisitas",
}
EXPORT_STOP_FIELDS = {
    "position": "ordem",
    "customer_key": "id",
    "customer_name": "nome",
    "city": "cidade",
    "lat": "lat",
    "lon": "lon",
    "monthly_revenue": "fatMediaMes",
    "mix": "mix",
    "sales_class": "cls",
}
# A day's stops share an export block if their `stop_no` differs only in this many low-order bits.
EXPORT_BLOCK_BITS = 10


def stop_band(stop_no: ColumnOrName = "stop_no") -> Column:
    """Return a stop's band ID. Stop numbers are unique per day, so a band has at most 65,536 stops."""
    return F.shiftright(stop_no, 16)


def filter_routes_by_month(stops: DataFrame, month: date) -> DataFrame:
    """Filter to rows whose `route_date` is in the calendar month containing the date `month`."""
    return stops.filter(
        F.col("route_date").between(month.replace(day=1), month_end(month))
    )


def sort_routes(stops: DataFrame) -> DataFrame:
    """Sort stops by rep, route date and visit order."""
    return stops.orderBy(*ROUTE_DAY_COLUMNS, "stop_no")


def number_stops(stops: DataFrame) -> DataFrame:
    """Add `position`, a 1-based row number per route day that, unlike `stop_no`, has no gaps."""
    numbered = number_in_bands(
        stops, ROUTE_DAY_COLUMNS, stop_band(), ["stop_no"], "position"
    )
    return numbered.withColumn("position", F.col("position").cast("int"))


def compute_route_day_totals(stops: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `stop_count`, total `monthly_revenue` and any `extra_aggs` per route day."""
    return stops.groupBy(*ROUTE_DAY_COLUMNS).agg(
        F.count("*").alias("stop_count"),
        null_to_zero(F.sum("monthly_revenue")).alias("monthly_revenue"),
        *extra_aggs,
    )


def compute_route_month_totals(stops: DataFrame) -> DataFrame:
    """Aggregate planned days, visits, distinct customers and revenue per rep and month.

    Days are counted with a bitmask to avoid a second distinct aggregation.
    """
    planned_days_mask = F.bit_or(F.expr("shiftleft(1L, dayofmonth(route_date))"))
    return stops.groupBy("rep_id", month_key("route_date").alias("month")).agg(
        F.bit_count(planned_days_mask).cast("bigint").alias("total_days"),
        F.count("*").alias("total_visits"),
        F.count_distinct("customer_key").alias("customer_count"),
        F.sum("monthly_revenue").alias("monthly_revenue"),
    )


def with_leg(
    stops: DataFrame, homes: DataFrame, default_home: tuple = (None, None)
) -> DataFrame:
    """Add each stop's `position` and inbound leg: `previous` stop, `from_lat`, `from_lon` and `km`.

    Only a day's first leg starts at home, which is `default_home` for a rep missing from `homes`.
    `km` is null if either endpoint has missing or out-of-range coordinates.
    """

    def origin_coordinate(axis: str, default: float | None) -> Column:
        home = F.coalesce(f"home_{axis}", F.lit(default))
        return F.when(F.isnull("previous"), home).otherwise(F.col("previous")[axis])

    stop = F.struct("customer_key", "city", "lat", "lon")
    has_valid_coords = in_range("from_lat", "from_lon") & in_range()
    return (
        sequence_in_bands(stops, ROUTE_DAY_COLUMNS, stop_band(), "stop_no", stop)
        .transform(with_home, homes)
        .withColumn("from_lat", origin_coordinate("lat", default_home[0]))
        .withColumn("from_lon", origin_coordinate("lon", default_home[1]))
        .withColumn(
            "km",
            F.when(has_valid_coords, distance_km("from_lat", "from_lon", "lat", "lon")),
        )
    )


def build_route_legs(
    stops: DataFrame, homes: DataFrame, default_home: tuple[float, float]
) -> DataFrame:
    """Build each route's numbered legs from home through its stops, excluding the return trip."""
    return with_leg(stops, homes, default_home).select(
        *ROUTE_DAY_COLUMNS,
        F.col("position").cast("int").alias("leg_no"),
        F.col("previous.customer_key").alias("from_key"),
        F.col("customer_key").alias("to_key"),
        "from_lat",
        "from_lon",
        F.col("lat").alias("to_lat"),
        F.col("lon").alias("to_lon"),
        "km",
    )


def compute_route_day_workload(
    stops: DataFrame, homes: DataFrame, service_times: DataFrame
) -> DataFrame:
    """Aggregate stops, revenue, service time and distance per route day, with missing-value counts."""
    return compute_route_day_totals(
        lookup(with_leg(stops, homes), service_times, "customer_key"),
        null_to_zero(F.sum("service_minutes")).alias("service_minutes"),
        F.count_if(F.isnull("service_minutes")).alias("untimed_stops"),
        null_to_zero(F.sum("km")).alias("km"),
        F.count_if(F.isnull("km")).alias("unmeasured_legs"),
    )


def build_route_sheet(stops: DataFrame) -> DataFrame:
    """Build the printable route sheet: one formatted row per stop, including the day's totals."""
    day_totals = compute_route_day_totals(stops).select(
        *ROUTE_DAY_COLUMNS,
        F.col("stop_count").alias("day_stop_count"),
        labels.grouped_digits("monthly_revenue").alias("day_revenue_label"),
        labels.day_label("route_date").alias("day_label"),
    )
    return lookup(number_stops(stops), day_totals, ROUTE_DAY_COLUMNS, "inner").select(
        *ROUTE_DAY_COLUMNS,
        "position",
        "day_label",
        labels.name_label("customer_name").alias("name_label"),
        "city",
        labels.class_label("sales_class").alias("class_label"),
        labels.revenue_label("monthly_revenue").alias("revenue_label"),
        "day_stop_count",
        "day_revenue_label",
    )


def nest_routes(
    stops: DataFrame, homes: DataFrame, month: date, exported_at: str
) -> DataFrame:
    """Build an export document per rep with stops in `month`, as blocks of each day's sorted `stops`.

    A document is never collected into a single value. Each block includes its document's `meta`,
    and `part` orders the blocks within a day. Positions and totals are derived from block sizes,
    so no window function runs over individual stops.
    """
    block_id = F.expr(f"shiftright(stop_no, {EXPORT_BLOCK_BITS}) AS part")
    stops_by_block = filter_routes_by_month(stops, month).groupBy(
        *ROUTE_DAY_COLUMNS, block_id
    )
    rep_window = "OVER (PARTITION BY rep_id)"
    block_stats = stops_by_block.count().selectExpr(
        "*",
        f"sum(count) {rep_window} AS total_visits",
        f"bigint(bit_count(bit_or(shiftleft(1L, day(route_date))) {rep_window})) AS total_days",
        "sum(count) OVER (PARTITION BY rep_id, route_date ORDER BY part) - count AS earlier",
    )
    summary_sql = _build_alias_sql(
        EXPORT_SUMMARY_FIELDS | {"struct(home_lat AS lat, home_lon AS lon)": "home"}
    )
    block_metadata = (
        block_stats.join(homes, "rep_id")
        .withColumns(
            {"month": month_key("route_date"), "exported_at": F.lit(exported_at)}
        )
        .selectExpr(
            *ROUTE_DAY_COLUMNS, "part", "earlier", f"struct({summary_sql}) AS meta"
        )
    )
    stop_columns_sql = ", ".join(["stop_no", "customer_key", *STOP_DETAILS])
    stop_fields = {
        "int(earlier + index + 1)" if name == "position" else f"stop.{name}": field
        for name, field in EXPORT_STOP_FIELDS.items()
    }
    numbered_stops_sql = f"transform(stops, (stop, index) -> struct({_build_alias_sql(stop_fields)})) AS stops"
    return (
        stops_by_block.agg(
            F.expr(f"sort_array(collect_list(struct({stop_columns_sql}))) AS stops")
        )
        .join(block_metadata, [*ROUTE_DAY_COLUMNS, "part"])
        .selectExpr(*ROUTE_DAY_COLUMNS, "part", "meta", numbered_stops_sql)
    )


def unnest_routes(blocks: DataFrame) -> DataFrame:
    """Flatten export blocks to one row per stop, including the document's summary fields."""
    return blocks.withColumn("stop", F.explode("stops")).selectExpr(
        "rep_id",
        *[f"meta.{field} AS {name}" for name, field in EXPORT_SUMMARY_FIELDS.items()],
        "meta.home.lat AS home_lat",
        "meta.home.lon AS home_lon",
        "route_date",
        *[f"stop.{field} AS {name}" for name, field in EXPORT_STOP_FIELDS.items()],
    )


def _build_alias_sql(fields: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {alias}" for expr, alias in fields.items())
