"""Route optimization: reorder each saved day's stops to reduce driving distance.

The heuristics are sequential, so the route day is the unit of parallelism. Only coordinates are
sent to the pandas UDF, with many days per batch. Stops with invalid coordinates are excluded.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.geo import in_range
from fieldbook.kernels.tours import nearest_first, reorder_days, two_opt
from fieldbook.operators.skew import spread
from fieldbook.operators.territory import with_home
from fieldbook.rules import ROUTE_DAY_COLUMNS


def order_by_proximity(stops: DataFrame, homes: DataFrame) -> DataFrame:
    """Reorder each day's stops with the nearest-neighbour heuristic, starting from home.

    Returns each stop's new `position`, its inbound `leg_km`, and the day's total distance before
    (`stored_km`) and after (`new_km`) reordering. Ties are broken by the lowest `stop_no`.
    """
    return _reorder(stops, homes, nearest_first)


def shorten_routes(stops: DataFrame, homes: DataFrame) -> DataFrame:
    """Apply 2-opt to each day's route until no segment reversal shortens it.

    The output schema matches `order_by_proximity`. A route's distance never increases.
    """
    return _reorder(stops, homes, two_opt)


def _reorder(
    stops: DataFrame, homes: DataFrame, heuristic: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @F.pandas_udf(
        "order array<int>, legs array<double>, stored_km double, new_km double"
    )
    def plan_tours(lats: pd.Series, lons: pd.Series) -> pd.DataFrame:
        return reorder_days(lats, lons, heuristic)

    stop_struct = F.struct("stop_no", "customer_key", "lat", "lon")
    route_coords = [
        F.array_prepend(f"stops.{axis}", F.col(f"home_{axis}"))
        for axis in ("lat", "lon")
    ]
    stop = F.element_at("stops", F.col("stored_place"))
    # Tours are never empty, but plain `posexplode` adds a non-empty check that runs the UDF twice.
    return (
        stops.where(in_range())
        .groupBy(*ROUTE_DAY_COLUMNS)
        .agg(F.sort_array(F.collect_list(stop_struct)).alias("stops"))
        .transform(with_home, homes)
        .transform(spread, F.xxhash64(*ROUTE_DAY_COLUMNS))
        .select(*ROUTE_DAY_COLUMNS, "stops", plan_tours(*route_coords).alias("tour"))
        .select("*", F.posexplode_outer("tour.order").alias("index", "stored_place"))
        .select(
            *ROUTE_DAY_COLUMNS,
            stop["stop_no"].alias("stop_no"),
            stop["customer_key"].alias("customer_key"),
            (F.col("index") + 1).alias("position"),
            F.get("tour.legs", "index").alias("leg_km"),
            "tour.stored_km",
            "tour.new_km",
        )
    )
