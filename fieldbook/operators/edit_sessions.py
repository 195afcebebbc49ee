"""Group each rep's editor actions into planning sessions.

Edits are pre-aggregated into time slots as long as the session inactivity gap. A slot therefore
never spans two sessions, and a rep has at most one row per slot regardless of edit volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.dates import minutes_between, floor_to_interval
from fieldbook.operators.route_edits import DRAFT_OPS

SESSION_GAP_MINUTES = 30


def assign_edit_slots(edits: DataFrame) -> DataFrame:
    """Return the edits with a non-null `rep_id`, each with the start time of its `slot`."""
    slot_start = floor_to_interval("edited_at", SESSION_GAP_MINUTES)
    return edits.filter(F.isnotnull("rep_id")).select(
        "seq", "rep_id", "edited_at", "route_date", "op", slot_start.alias("slot")
    )


def summarise_edit_slots(slotted_edits: DataFrame) -> DataFrame:
    """Deduplicate the output of `assign_edit_slots` and aggregate it by rep and slot."""
    return (
        slotted_edits.distinct()
        .groupBy("rep_id", "slot")
        .agg(
            F.min("edited_at").alias("first_edit"),
            F.max("edited_at").alias("last_edit"),
            F.count("*").alias("edit_count"),
            F.count_if(F.col("op") == "save").alias("save_count"),
            F.collect_set("route_date").alias("days"),
            F.max("seq").alias("last_seq"),
            F.max(F.when(F.col("op").isin(DRAFT_OPS), F.col("seq"))).alias(
                "last_draft_seq"
            ),
        )
    )


def build_edit_sessions(slots: DataFrame) -> DataFrame:
    """Merge slot summaries into sessions; `ended_unsaved` means the last edit changed a draft."""
    rep_window = Window.partitionBy("rep_id").orderBy("slot")
    gap_minutes = minutes_between(F.lag("last_edit").over(rep_window), "first_edit")
    return (
        slots.withColumn("after_pause", gap_minutes > SESSION_GAP_MINUTES)
        .withColumn("session", F.count_if("after_pause").over(rep_window))
        .groupBy("rep_id", "session")
        .agg(
            F.min("first_edit").alias("session_start"),
            F.max("last_edit").alias("session_end"),
            F.sum("edit_count").alias("edit_count"),
            F.size(F.array_distinct(F.flatten(F.collect_list("days"))))
            .cast("bigint")
            .alias("day_count"),
            F.sum("save_count").alias("save_count"),
            F.max("last_seq")
            .eqNullSafe(F.max("last_draft_seq"))
            .alias("ended_unsaved"),
        )
        .drop("session")
    )
