"""Infer how each rep groups and orders visits from their manually created plans.

Habits are measured against a random baseline over the same stops, so that a rep whose customers
are all in one city is not classified as grouping by city.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.geo import AXES, distance_km, in_range, to_cartesian
from fieldbook.functions.numbers import fraction_matching
from fieldbook.functions.text import clean_text
from fieldbook.operators.routes import with_leg
from fieldbook.rules import ROUTE_DAY_COLUMNS

FRIDAY = 4

# Minimum number of stops for a day's ordering metrics to be meaningful.
MIN_ORDERED_STOPS = 3
# Minimum strength of a mean correlation, and maximum ratio to the baseline, to report a habit.
TREND_THRESHOLD = 0.4
RATIO_THRESHOLD = 0.8


def summarise_routing_habits(stops: DataFrame, homes: DataFrame) -> DataFrame:
    """Return one row per rep with metrics for reproducing their style, ignoring invalid positions.

    Volume: `planned_days`, `stops_per_day`, `cities_per_day` and the median `km_per_day`.
    Cadence: the mean `revisit_days` between two visits to a customer, the `same_weekday_share` of
    those, and `friday_home_ratio`, the distance from home on Fridays relative to other days.
    Ratios to the random baseline (lower is more deliberate): `city_mix_ratio` for mixing cities in
    a day, `city_change_ratio` for city changes within a day, and `leg_ratio` for leg length.
    Ordering: how often a day starts at its nearest or farthest stop, and the correlations of stop
    position with distance from home (`outward_trend`) and with revenue (`revenue_trend`).
    `grouping_style` and `ordering_style` label the dominant habits.

    For a rep missing from `homes`, all home-based metrics are null and days have no first leg.
    """
    valid_stops = stops.filter(in_range()).withColumn(
        "city", F.upper(clean_text("city"))
    )
    return (
        _summarise_typical_day(_compute_daily_stats(valid_stops, homes))
        .join(_compute_city_stats(valid_stops), "rep_id")
        .join(_compute_revisit_stats(valid_stops), "rep_id")
        .withColumn("city_change_ratio", F.try_divide("city_changes", "chance_changes"))
        .drop("city_changes", "chance_changes")
        .withColumns(
            {"grouping_style": _grouping_style(), "ordering_style": _ordering_style()}
        )
    )


def _compute_daily_stats(stops: DataFrame, homes: DataFrame) -> DataFrame:
    def corr_with_position(column: str) -> Column:
        stddev_product = F.stddev_pop("position") * F.stddev_pop(column)
        return F.try_divide(F.covar_pop("position", column), stddev_product)

    is_after_first = F.col("position") > 1
    first_km = F.max(F.when(~is_after_first, F.col("home_km")))
    # In a random order, the mean squared leg length is twice the variance of the stop coordinates.
    expected_squared_leg = 2 * sum(F.var_samp(f"point.{axis}") for axis in AXES)
    mean_squared_leg = F.avg(F.when(is_after_first, F.col("km") ** 2))
    return (
        with_leg(stops, homes)
        .withColumn("home_km", distance_km("home_lat", "home_lon", "lat", "lon"))
        .withColumn("point", to_cartesian())
        .groupBy(*ROUTE_DAY_COLUMNS)
        .agg(
            F.count("*").alias("stops"),
            F.count_if(F.col("city") != F.col("previous.city")).alias("city_changes"),
            F.sum("km").alias("km"),
            F.avg("home_km").alias("home_km"),
            (first_km == F.min("home_km")).alias("nearest_first_share"),
            (first_km == F.max("home_km")).alias("farthest_first_share"),
            corr_with_position("home_km").alias("outward_trend"),
            corr_with_position("monthly_revenue").alias("revenue_trend"),
            F.sqrt(F.try_divide(mean_squared_leg, expected_squared_leg)).alias(
                "leg_ratio"
            ),
        )
    )


def _summarise_typical_day(daily_stats: DataFrame) -> DataFrame:
    def median_home_km(condition: Column) -> Column:
        return F.median(F.when(condition, F.col("home_km")))

    is_friday = F.weekday("route_date") == FRIDAY
    has_min_stops = F.col("stops") >= MIN_ORDERED_STOPS
    ordering_metrics = daily_stats.drop(
        *ROUTE_DAY_COLUMNS, "stops", "city_changes", "km", "home_km"
    ).columns
    return daily_stats.groupBy("rep_id").agg(
        F.count("*").alias("planned_days"),
        F.avg("stops").alias("stops_per_day"),
        F.median("km").alias("km_per_day"),
        F.try_divide(median_home_km(is_friday), median_home_km(~is_friday)).alias(
            "friday_home_ratio"
        ),
        F.sum("city_changes").alias("city_changes"),
        *[
            F.avg(F.when(has_min_stops, F.col(name).cast("double"))).alias(name)
            for name in ordering_metrics
        ],
    )


def _compute_city_stats(stops: DataFrame) -> DataFrame:
    """Compute each rep's cities per day, expected city changes and city mix ratio.

    A random order of n stops, with m in each city, has n - sum(m^2) / n city changes on average.
    """
    stop_count = F.sum("count")
    expected_changes = stop_count - F.sum(F.col("count") ** 2) / stop_count
    city_counts = stops.groupBy(*ROUTE_DAY_COLUMNS, "city").count()
    baseline = (
        city_counts.groupBy("rep_id", "city")
        .agg(stop_count.alias("count"))
        .groupBy("rep_id")
        .agg(F.try_divide(expected_changes, stop_count - 1).alias("chance_per_leg"))
    )
    mix_ratio = F.try_divide("chance_changes", F.col("legs") * F.col("chance_per_leg"))
    return (
        city_counts.groupBy(*ROUTE_DAY_COLUMNS)
        .agg(
            F.count("*").alias("cities"),
            expected_changes.alias("changes"),
            stop_count.alias("stops"),
        )
        .groupBy("rep_id")
        .agg(
            F.avg("cities").alias("cities_per_day"),
            F.sum("changes").alias("chance_changes"),
            F.sum(F.col("stops") - 1).alias("legs"),
        )
        .join(baseline, "rep_id")
        .select(
            "rep_id",
            "cities_per_day",
            "chance_changes",
            mix_ratio.alias("city_mix_ratio"),
        )
    )


def _compute_revisit_stats(stops: DataFrame) -> DataFrame:
    visit_window = Window.partitionBy("rep_id", "customer_key").orderBy("route_date")
    return (
        stops.select(*ROUTE_DAY_COLUMNS, "customer_key")
        .distinct()
        .withColumn(
            "gap", F.datediff("route_date", F.lag("route_date").over(visit_window))
        )
        .groupBy("rep_id")
        .agg(
            F.avg("gap").alias("revisit_days"),
            fraction_matching(F.col("gap") % 7 == 0).alias("same_weekday_share"),
        )
    )


def _grouping_style() -> Column:
    return (
        F.when(F.col("same_weekday_share") > 0.5, "fixed_weekdays")
        .when(F.col("city_mix_ratio") <= RATIO_THRESHOLD, "by_city")
        .otherwise("no_clear_grouping")
    )


def _ordering_style() -> Column:
    outward_trend = F.col("outward_trend")
    revenue_trend = F.col("revenue_trend")
    return (
        F.when(
            -revenue_trend >= F.greatest(F.abs(outward_trend), F.lit(TREND_THRESHOLD)),
            "best_customers_first",
        )
        .when(outward_trend <= -TREND_THRESHOLD, "farthest_first")
        .when(F.col("leg_ratio") <= RATIO_THRESHOLD, "nearest_next")
        .when(outward_trend >= TREND_THRESHOLD, "outward_from_home")
        .when(F.col("city_change_ratio") <= RATIO_THRESHOLD, "city_by_city")
        .otherwise("no_clear_order")
    )
