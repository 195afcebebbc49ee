"""Monthly visit planning based on each rep's manually planned routes.

Reps visit their customers in their own rotation, which determines both the daily grouping and the
visit order. The latest cycle best predicts the next, so customers are ordered by their last planned
visit, oldest first. Customers who have never been planned come last, ordered by city.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.operators.skew import lookup, number_rows
from fieldbook.operators.workdays import to_date_array
from fieldbook.sources.workspace import materialize

REP_CUSTOMER_KEY = ["rep_id", "customer_key"]


def plan_from_habits(
    candidates: DataFrame, past_stops: DataFrame, workdays: Sequence[date]
) -> DataFrame:
    """Assign each candidate a date and position per `method`: 'habits' and the baseline 'by_city'.

    Each rep gets up to `day_limit` stops per day: their daily mean in `past_stops` or the number
    needed to cover all candidates, whichever is greater. Dates and positions are null if
    `workdays` is empty.
    """
    required_daily_stops = candidates.groupBy("rep_id").agg(
        (F.count("*") / max(len(workdays), 1)).alias("needed")
    )
    mean_daily_stops = past_stops.groupBy("rep_id").agg(
        (F.count("*") / F.count_distinct("route_date")).alias("usual")
    )
    day_limit = F.ceil(F.greatest("needed", "usual")).alias("day_limit")
    rep_limits = required_daily_stops.join(mean_daily_stops, "rep_id", "left").select(
        "rep_id", day_limit
    )
    latest_stops = past_stops.groupBy(*REP_CUSTOMER_KEY).agg(
        F.max(F.struct("route_date", "stop_no")).alias("last")
    )
    queue = materialize(
        lookup(
            candidates.join(latest_stops, REP_CUSTOMER_KEY, "left"),
            rep_limits,
            "rep_id",
            "inner",
        )
    )

    def build_plan(method: str, *order_by: Column) -> DataFrame:
        ranked = number_rows(
            queue, ["rep_id"], [*order_by, F.upper("city"), "customer_key"], "turn"
        )
        route_date = F.get(
            to_date_array(workdays), F.expr("(turn - 1) div day_limit").cast("int")
        )
        position = F.when(
            route_date.isNotNull(), (F.col("turn") - 1) % F.col("day_limit") + 1
        )
        return ranked.select(
            F.lit(method).alias("method"),
            "customer_key",
            "rep_id",
            "day_limit",
            route_date.alias("route_date"),
            position.cast("int").alias("position"),
        )

    return build_plan("habits", F.asc_nulls_last("last")).union(build_plan("by_city"))


def with_confirmation(plans: DataFrame, held_out_stops: DataFrame) -> DataFrame:
    """Add `confirmed`: whether a stop's predecessor also precedes it on any held-out day of the rep.

    The flag is null for the first stop of a day. `plans` is read several times, so it should be
    materialized.
    """
    stop_key = ["method", "rep_id", "route_date", "position"]
    previous_stops = plans.withColumn("position", F.col("position") + 1)
    stop_pairs = plans.join(
        previous_stops.select(*stop_key, F.col("customer_key").alias("before")),
        stop_key,
    )
    # One row per rep, customer and date bounds the join fan-out, even with repeated stops.
    stop_ranges = held_out_stops.groupBy(*REP_CUSTOMER_KEY, "route_date").agg(
        F.min("stop_no"), F.max("stop_no")
    )
    matches = (
        stop_pairs.join(
            stop_ranges.toDF("rep_id", "before", "day", "first", "_"),
            ["rep_id", "before"],
        )
        .join(
            stop_ranges.toDF(*REP_CUSTOMER_KEY, "day", "_", "last"),
            [*REP_CUSTOMER_KEY, "day"],
        )
        .filter(F.col("first") < F.col("last"))
        .select(*stop_key, F.lit(True).alias("seen"))
        .distinct()
    )
    is_confirmed = F.when(F.col("position") > 1, F.isnotnull("seen"))
    return plans.join(matches, stop_key, "left").select(
        *plans.columns, is_confirmed.alias("confirmed")
    )


def confirmed_stops(plans: DataFrame) -> DataFrame:
    """Count the model and baseline stops confirmed by the reps' held-out routes."""
    is_model = F.col("method") == "habits"
    is_confirmed = F.col("confirmed")
    return plans.agg(
        F.count_if(is_model & is_confirmed.isNotNull()).alias("test_rows"),
        F.count_if(is_model & is_confirmed).alias("model"),
        F.count_if(~is_model & is_confirmed).alias("baseline"),
    )
