"""Incremental updates to mean visit durations from incoming workbook rows."""

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators.visits import (
    compute_mean_service_minutes,
    extract_valid_visits,
)
from fieldbook.rules import CUSTOMER_KEY_COLUMNS
from fieldbook.sources.keyed import KeyedTable
from fieldbook.streaming.runner import for_each_batch, read_inbox

SERVICE_TIMES_SCHEMA = """
    customer_id string, store_id string, visit_count bigint, service_minutes bigint,
    last_check_in timestamp_ntz"""


def update_service_times(spark: SparkSession, *, inbox: str, output: str) -> DataFrame:
    """Upsert each visited customer's mean visit duration, computed from a running count and sum."""
    service_times_table = KeyedTable(
        spark, f"{output}/service_times", SERVICE_TIMES_SCHEMA, CUSTOMER_KEY_COLUMNS
    )
    visits_df = extract_valid_visits(read_inbox(spark, inbox, "visit_rows"))
    for_each_batch(
        compute_mean_service_minutes(visits_df), output, service_times_table.upsert
    )
    return service_times_table.read()
