"""Generate a monthly visit plan for every rep.

Scheduling is sequential within a rep. Spark sorts each rep's customers and streams them through the
planner, which keeps only the scheduled ones in memory.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.geo import distance_km
from fieldbook.kernels.planning import PlanningConstraints, plan_months
from fieldbook.operators.centres import compute_base_points
from fieldbook.operators.routes import STOP_DETAILS
from fieldbook.operators.skew import lookup, spread, top_per_group
from fieldbook.operators.territory import resolve_rep_homes, with_home
from fieldbook.operators.workdays import to_date_array
from fieldbook.rules import ROUTE_DAY_COLUMNS, MIN_VISIT_MINUTES
from fieldbook.sources.workspace import materialize


@dataclass(frozen=True)
class VisitPolicy:
    """Monthly visit frequency per sales class (once if unlisted) and daily capacity.

    `evenness` is the extra driving, in minutes, accepted to use a day with one minute less load.
    Higher values balance the workload across days; lower values reduce trips from home.
    """

    visits_by_class: Mapping[str, int] = field(default_factory=lambda: {"A": 4, "B": 2})
    day_minutes: int = 480
    km_per_hour: float = 50.0
    evenness: float = 0.05

    @property
    def minutes_per_km(self) -> float:
        """The driving time per kilometre of straight-line distance."""
        return 60 / self.km_per_hour

    def visits_due(self) -> Column:
        """Return the number of monthly visits required for a customer's `sales_class`."""
        cases = [
            F.when(F.col("sales_class") == c, n)
            for c, n in self.visits_by_class.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def get_starting_points(candidates: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each rep's starting point: their home, or their customers' base point if unknown."""
    homes = materialize(
        resolve_rep_homes(candidates, sectors)
        .where("has_home")
        .select("rep_id", "home_lat", "home_lon")
    )
    without_rep_home = lookup(candidates, homes, "rep_id", "left_anti")
    return homes.union(
        compute_base_points(without_rep_home).select("rep_id", "base_lat", "base_lon")
    )


def draft_month_plan(
    candidates: DataFrame, days: Sequence[date], budget_minutes: int
) -> DataFrame:
    """Fill each rep's working days in order, city by city, up to a daily budget of service time.

    `candidates` must include `service_minutes`. Travel time is ignored. Customers that do not fit
    get a null `route_date` and `position`. Days are filled strictly in order, so customers ranked
    beyond the month's maximum visit count can never be scheduled.
    """

    def append_slot(slots: Column, minutes: Column) -> Column:
        last_slot = F.element_at(slots, -1)
        used_minutes = last_slot["used"] + minutes
        same_day = _slot(last_slot["day"], last_slot["position"] + 1, used_minutes)
        next_day = _slot(last_slot["day"] + 1, F.lit(1), minutes)
        slot = F.when(used_minutes <= budget_minutes, same_day).otherwise(next_day)
        return F.concat(slots, F.array(slot))

    order_by = [F.upper("city"), F.desc("monthly_revenue"), "customer_key"]
    customers = materialize(
        candidates.select(
            "customer_key", "rep_id", "service_minutes", "city", "monthly_revenue"
        )
    )
    queue = F.sort_array(
        F.collect_list(F.struct("turn", "customer_key", "service_minutes"))
    )
    initial_slot = _slot(F.lit(0), F.lit(0), F.lit(0).cast("bigint"))
    slot = F.get("slots", "turn")
    assignments = (
        top_per_group(
            customers,
            ["rep_id"],
            order_by,
            _max_monthly_visits(days, budget_minutes),
            "turn",
        )
        .groupBy("rep_id")
        .agg(queue.alias("queue"))
        .withColumn(
            "slots",
            F.aggregate("queue.service_minutes", F.array(initial_slot), append_slot),
        )
        .select("slots", F.inline("queue"))
        .select(
            "customer_key",
            F.get(to_date_array(days), slot["day"]).alias("route_date"),
            F.when(slot["day"] < len(days), slot["position"]).alias("position"),
        )
    )
    return customers.drop("city", "monthly_revenue").join(
        assignments, "customer_key", "left"
    )


def optimise_month_plan(
    candidates: DataFrame, homes: DataFrame, days: Sequence[date], policy: VisitPolicy
) -> DataFrame:
    """Return one row per visit required by the policy, scheduled on a short route where possible.

    Daily service and driving time, including the drive home, never exceeds the policy's limit.
    `arrival_minute` is measured from leaving home. `status` is 'planned' or the failure reason:
    'bad_position', 'too_far' to serve in one day, or 'no_room' (no capacity near the due date).
    """
    round_trip_minutes = (
        2 * distance_km("home_lat", "home_lon", "lat", "lon") * policy.minutes_per_km
    )
    rejection_reason = F.when(~F.col("in_range"), "bad_position").when(
        round_trip_minutes + F.col("service_minutes") > policy.day_minutes, "too_far"
    )
    customers = materialize(
        with_home(candidates, homes)
        .withColumns({"due": policy.visits_due(), "obstacle": rejection_reason})
        .where(F.col("due") > 0)
    )
    scheduled = _assign_days(customers.where(F.isnull("obstacle")), days, policy)
    status = F.coalesce(
        "obstacle", F.when(F.isnull("route_date"), "no_room"), F.lit("planned")
    )
    return (
        customers.withColumn("visit_no", F.explode(F.sequence(F.lit(1), "due")))
        .join(scheduled, ["customer_key", "visit_no"], "left")
        .select(
            "rep_id",
            *scheduled.columns,
            "service_minutes",
            "sales_class",
            status.alias("status")
        )
    )


def plan_to_stops(plan: DataFrame, candidates: DataFrame) -> DataFrame:
    """Convert the scheduled visits of a draft or optimised plan to rows for the route store."""
    planned = plan.where("route_date IS NOT NULL").withColumnRenamed(
        "position", "stop_no"
    )
    return (
        planned.select(*ROUTE_DAY_COLUMNS, "stop_no", "customer_key")
        .join(candidates.drop("rep_id"), "customer_key")
        .select(*ROUTE_DAY_COLUMNS, "stop_no", "customer_key", *STOP_DETAILS)
    )


def _max_monthly_visits(days: Sequence[date], day_minutes: int) -> int:
    """Return an upper bound on a rep's monthly visits, assuming the minimum visit duration."""
    return len(days) * max(1, day_minutes // MIN_VISIT_MINUTES)


def _slot(day: Column, position: Column, used_minutes: Column) -> Column:
    return F.struct(
        day.alias("day"), position.alias("position"), used_minutes.alias("used")
    )


def _assign_days(
    customers: DataFrame, days: Sequence[date], policy: VisitPolicy
) -> DataFrame:
    """Schedule the visits that fit, returning each one's date, route position and inbound leg."""
    constraints = PlanningConstraints(
        len(days), policy.day_minutes, policy.minutes_per_km, policy.evenness
    )
    coordinate_columns = ["lat", "lon", "home_lat", "home_lon"]
    visit_window = Window.partitionBy("customer_key").orderBy("day")
    return (
        spread(customers.where(F.lit(len(days) > 0)), "rep_id")
        .sortWithinPartitions(
            "rep_id", F.desc("due"), F.desc("monthly_revenue"), "customer_key"
        )
        .select(
            "rep_id",
            "customer_key",
            "due",
            F.col("service_minutes").alias("minutes"),
            *coordinate_columns
        )
        .mapInPandas(
            partial(plan_months, limits=constraints),
            "customer_key string, day int, position int, leg_km double, arrival_minute double",
        )
        .select(
            "customer_key",
            F.row_number().over(visit_window).alias("visit_no"),
            F.get(to_date_array(days), "day").alias("route_date"),
            "position",
            "leg_km",
            "arrival_minute",
        )
    )
