"""Monitor sign-in attempts for bursts of denials that suggest a brute-force attack."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.dates import floor_to_interval
from fieldbook.operators import access
from fieldbook.operators.portfolio import get_portfolio_members
from fieldbook.operators.skew import first_per_group
from fieldbook.operators.territory import build_rep_directory
from fieldbook.sources.batch_log import BatchLog
from fieldbook.sources.keyed import KeyedTable
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import materialize
from fieldbook.streaming.runner import (
    for_each_batch,
    filter_to_affected_slots,
    read_inbox,
)

DECISIONS_SCHEMA = """
    request_id bigint, rep_id string, slot timestamp_ntz, outcome string, batch_id bigint"""
ALERTS_SCHEMA = """
    rep_id string, window_start timestamp_ntz, denied_count bigint, attempt_count bigint"""

# A burst is at least this many denied sign-ins for one rep in a tumbling window of this length.
BURST_DENIAL_THRESHOLD = 5
BURST_WINDOW_MINUTES = 10


def update_access_alerts(
    spark: SparkSession, source: Source, *, inbox: str, output: str, as_of: date
) -> DataFrame:
    """Upsert one alert per rep and window in which too many sign-ins to their sector were denied.

    Each attempt is evaluated on arrival and logged without its access code. The windows affected by
    a batch are then recomputed from the log. Counts only increase, so alerts are never retracted.
    """
    tables = open_tables(spark, source)
    rep_directory = build_rep_directory(
        get_portfolio_members(tables, as_of), tables["sectors"]
    )
    access_rules = materialize(
        access.build_sector_access_rules(rep_directory, tables["sectors"])
    )
    viewers_by_digest = access.get_viewers_by_digest(tables["viewers"])
    decision_log = BatchLog(spark, f"{output}/decisions", DECISIONS_SCHEMA)
    alerts = KeyedTable(
        spark, f"{output}/alerts", ALERTS_SCHEMA, ["rep_id", "window_start"]
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        decisions = access.authorize_attempts(
            access.build_sign_in_attempts(requests), viewers_by_digest, access_rules
        ).select(
            "request_id",
            "rep_id",
            floor_to_interval("requested_at", BURST_WINDOW_MINUTES).alias("slot"),
            "outcome",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        new_decisions = decision_log.append(decisions, batch_id)
        alerts.upsert(
            _detect_denial_bursts(
                filter_to_affected_slots(decision_log.read(), new_decisions)
            ),
            batch_id,
        )

    requests = read_inbox(spark, inbox, "access_requests")
    for_each_batch(
        requests.filter(F.col("kind") == access.SECTOR_LOGIN), output, process_batch
    )
    return alerts.read()


def _detect_denial_bursts(decisions: DataFrame) -> DataFrame:
    """Return each rep's windows that reach the denial threshold.

    Redelivered requests are deduplicated, keeping the decision from the earliest batch.
    """
    return (
        first_per_group(decisions, ["request_id"], ["batch_id"])
        .groupBy("rep_id", F.col("slot").alias("window_start"))
        .agg(
            F.count_if(F.col("outcome") == "denied").alias("denied_count"),
            F.count("*").alias("attempt_count"),
        )
        .filter(F.col("denied_count") >= BURST_DENIAL_THRESHOLD)
    )
