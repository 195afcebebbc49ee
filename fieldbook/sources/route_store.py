"""The table of all reps' saved routes."""

from pyspark.sql import SparkSession

from fieldbook.functions.dates import month_key
from fieldbook.sources.partitioned import PartitionedTable
from fieldbook.sources.schemas import SCHEMAS


def open_route_store(spark: SparkSession, root: str) -> PartitionedTable:
    """Open the route store at `root`: one row per saved stop, partitioned by month (`yyyy-MM`)."""
    return PartitionedTable(
        spark, root, SCHEMAS["route_stops"], "month", month_key("route_date")
    )
