"""Batch replay of the route editor's log against all reps' saved routes.

Edits are applied in `seq` order, and duplicate deliveries of an edit are applied only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldbook.functions.dates import month_key
from fieldbook.functions.numbers import null_to_zero
from fieldbook.kernels.editor import SAVED_STOPS_SCHEMA, EDIT_COLUMNS, replay_partition
from fieldbook.operators.routes import STOP_DETAILS, stop_band
from fieldbook.operators.skew import first_per_group, lookup, number_in_bands
from fieldbook.rules import ROUTE_DAY_COLUMNS

# Draft ops change only the day's draft. After a draft-ending op, the draft and saved route match.
DRAFT_OPS = ["toggle", "remove", "move"]
DRAFT_ENDING_OPS = ["save", "discard", "leave", "clear", "replace"]
CLEAR_MONTH = "clear_month"

REP_MONTH_KEY = ["rep_id", "month"]
DAY_CUSTOMER_KEY = [*ROUTE_DAY_COLUMNS, "customer_key"]


def filter_usable_edits(edits: DataFrame, *ops: str) -> DataFrame:
    """Filter to edits with an op in `ops` (default: any known op) and non-null required fields."""
    op = F.col("op")
    return edits.where(
        op.isin(list(ops) or [*DRAFT_OPS, *DRAFT_ENDING_OPS, CLEAR_MONTH])
        & F.isnotnull("rep_id")
        & F.isnotnull("route_date")
        & ((op != "toggle") | F.isnotnull("customer_key"))
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add a `month` column derived from `route_date`."""
    return df.withColumn("month", month_key("route_date"))


def get_edited_days(edits: DataFrame) -> DataFrame:
    """Return the edited dates per rep and month, and whether the whole month was cleared."""
    return (
        with_month(edits)
        .groupBy(*REP_MONTH_KEY)
        .agg(
            F.collect_set("route_date").alias("days"),
            F.bool_or(F.col("op") == CLEAR_MONTH).alias("whole_month"),
        )
    )


def mark_edited(df: DataFrame, edited_days: DataFrame) -> DataFrame:
    """Add an `edited` flag, true where the output of `get_edited_days` covers the rep and date."""
    is_edited = F.col("whole_month") | F.array_contains("days", F.col("route_date"))
    joined = lookup(with_month(df), edited_days, REP_MONTH_KEY)
    return joined.select(
        *df.columns, F.coalesce(is_edited, F.lit(False)).alias("edited")
    )


def replay_route_edits(stops: DataFrame, edits: DataFrame) -> DataFrame:
    """Replay the edit log and return each day's saved customers with their `position`.

    Unedited days are preserved, and existing stops carry their `stored_stop_no`. Joins first prune
    rows that cannot affect the result: everything before a month's last 'clear_month' or a day's
    last 'clear' or 'replace', and draft edits after a day's last draft-ending op. Days are then
    independent and are replayed in parallel.
    """
    op, seq = F.col("op"), F.col("seq")
    month_clears = _get_latest_month_clears(edits)
    day_edits = filter_usable_edits(edits, *DRAFT_OPS, *DRAFT_ENDING_OPS)
    seq_bounds = (
        filter_usable_edits(edits, *DRAFT_ENDING_OPS)
        .groupBy(*ROUTE_DAY_COLUMNS)
        .agg(
            F.max(F.when(op.isin("clear", "replace"), seq)).alias("reset_seq"),
            F.max(seq).alias("settled_seq"),
        )
    )
    stored_stops = (
        with_month(stops)
        .transform(lookup, month_clears, REP_MONTH_KEY, "left_anti")
        .transform(
            lookup,
            seq_bounds.dropna(subset="reset_seq"),
            ROUTE_DAY_COLUMNS,
            "left_anti",
        )
    )
    # Expand each 'replace' upload into one 'load' step per customer.
    customer_keys = F.when(op == "replace", _uploaded_keys()).otherwise(
        F.array("customer_key")
    )
    steps = (
        with_month(day_edits.drop("edited_at").distinct())
        .transform(lookup, month_clears, REP_MONTH_KEY)
        .transform(lookup, seq_bounds, ROUTE_DAY_COLUMNS, "inner")
        .where(
            seq.between(
                F.greatest("cleared_seq", "reset_seq", seq), F.col("settled_seq")
            )
        )
        .where(op != "clear")
        .select(
            *ROUTE_DAY_COLUMNS,
            "seq",
            F.when(op == "replace", "load").otherwise(op).alias("op"),
            F.posexplode(customer_keys).alias("step", "customer_key"),
            "from_index",
            "to_index",
        )
    )
    return _replay(stored_stops, steps)


def get_added_customers(replayed_stops: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the customers added by a replay, with `details` from `candidates` where available."""
    added_keys = (
        replayed_stops.where(F.isnull("stored_stop_no"))
        .select("customer_key")
        .distinct()
    )
    candidate_details = candidates.select(
        "customer_key", F.struct(*STOP_DETAILS).alias("details")
    )
    return added_keys.join(candidate_details, "customer_key", "left")


def with_latest_stop_details(customers: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each customer key with the `details` of its latest stop, or null if it has none."""
    customer_keys = customers.select("customer_key")
    latest_details = F.max_by(
        F.struct(*STOP_DETAILS), F.struct("route_date", "rep_id", "stop_no")
    )
    customer_stops = lookup(stops, customer_keys, "customer_key", "left_semi")
    customer_details = customer_stops.groupBy("customer_key").agg(
        latest_details.alias("details")
    )
    return customer_keys.join(customer_details, "customer_key", "left")


def with_stop_details(
    replayed_stops: DataFrame, stops: DataFrame, customers: DataFrame
) -> DataFrame:
    """Convert the result of replaying edits on `stops` back to the stops schema.

    Existing stops keep their stored details. New stops look theirs up in `customers` and get
    nulls if none are available.
    """
    join_keys = [*ROUTE_DAY_COLUMNS, "stored_stop_no"]
    stored_details = stops.select(
        *ROUTE_DAY_COLUMNS, "stop_no", F.struct(*STOP_DETAILS)
    ).toDF(*join_keys, "stored")
    return (
        lookup(
            replayed_stops.join(stored_details, join_keys, "left"),
            customers,
            "customer_key",
        )
        .withColumn("details", F.coalesce("stored", "details"))
        .select(
            *ROUTE_DAY_COLUMNS,
            F.col("position").alias("stop_no"),
            "customer_key",
            "details.*",
        )
    )


def toggle_stops(stops: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply 'toggle' edits and return the stops of the affected days.

    A toggle removes its customer if present and appends it otherwise. No replay is needed: a
    customer's first toggles remove its stored stops in order, and the rest alternate between
    adding and removing. It is `added` by its last toggle only if that remaining count is odd.
    """
    toggle_counts = (
        filter_usable_edits(edits, "toggle")
        .groupBy(*DAY_CUSTOMER_KEY)
        .agg(F.count_distinct("seq").alias("toggles"), F.max("seq").alias("last_seq"))
    )
    occurrence_window = Window.partitionBy(*DAY_CUSTOMER_KEY).orderBy("stop_no")
    stored_stops = lookup(
        stops,
        toggle_counts.select(*ROUTE_DAY_COLUMNS).distinct(),
        ROUTE_DAY_COLUMNS,
        "left_semi",
    ).select(
        *DAY_CUSTOMER_KEY,
        "stop_no",
        F.row_number().over(occurrence_window).alias("occurrence"),
        F.lead("stop_no").over(occurrence_window).alias("next_occurrence"),
    )
    excess_toggles = null_to_zero("toggles") - null_to_zero("occurrence")
    remaining_stops = (
        stored_stops.join(toggle_counts, DAY_CUSTOMER_KEY, "full")
        .withColumn(
            "added",
            F.isnull("next_occurrence")
            & (excess_toggles > 0)
            & (excess_toggles % 2 == 1),
        )
        .where(F.col("added") | (excess_toggles < 0))
        .withColumn(
            "turn",
            F.when(F.col("added"), F.col("last_seq")).otherwise(F.col("stop_no")),
        )
    )
    band = F.struct("added", stop_band("turn"))
    return number_in_bands(
        remaining_stops, ROUTE_DAY_COLUMNS, band, ["turn"], "position"
    ).select(*ROUTE_DAY_COLUMNS, F.col("position").cast("int"), "customer_key", "added")


def rearrange_stops(stops: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply only 'remove' and 'move' edits and return the stops of the affected days.

    Each remaining stop has its new `position` and its `stored_stop_no`.
    """
    edit_steps = filter_usable_edits(edits, "remove", "move").select(
        *ROUTE_DAY_COLUMNS,
        "seq",
        F.lit(0).alias("step"),
        "op",
        "from_index",
        "to_index",
    )
    save_steps = edit_steps.groupBy(*ROUTE_DAY_COLUMNS).agg(
        F.max("seq").alias("seq"), F.lit(1).alias("step"), F.lit("save").alias("op")
    )
    stored_stops = lookup(
        stops, save_steps.select(*ROUTE_DAY_COLUMNS), ROUTE_DAY_COLUMNS, "left_semi"
    )
    steps = edit_steps.distinct().unionByName(save_steps, allowMissingColumns=True)
    return _replay(stored_stops, steps)


def save_route_days(
    stops: DataFrame, edits: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return `stops` with each uploaded day overwritten by its latest 'replace' edit.

    Only the rep's own `candidates` are accepted. An upload with none of them deletes the day.
    """
    uploads = filter_usable_edits(edits, "replace")
    valid_stops = (
        first_per_group(uploads, ROUTE_DAY_COLUMNS, [F.desc("seq")])
        .select(
            *ROUTE_DAY_COLUMNS,
            F.posexplode(_uploaded_keys()).alias("stop_no", "customer_key"),
        )
        .join(candidates, ["rep_id", "customer_key"])
    )
    # Each uploaded day arrived as a single row, so it fits in one window partition.
    new_stop_no = F.row_number().over(
        Window.partitionBy(*ROUTE_DAY_COLUMNS).orderBy("stop_no")
    )
    uploaded_stops = valid_stops.withColumn("stop_no", new_stop_no).select(
        *stops.columns
    )
    return drop_replaced_days(stops, edits).unionByName(uploaded_stops)


def drop_replaced_days(stops: DataFrame, edits: DataFrame) -> DataFrame:
    """Drop the stops of days that have a 'replace' edit."""
    replaced_days = (
        filter_usable_edits(edits, "replace").select(*ROUTE_DAY_COLUMNS).distinct()
    )
    return lookup(stops, replaced_days, ROUTE_DAY_COLUMNS, "left_anti")


def clear_routes(stops: DataFrame, edits: DataFrame) -> DataFrame:
    """Drop stops whose day has a 'clear' edit or whose month has a 'clear_month' edit."""
    cleared_days = (
        filter_usable_edits(edits, "clear").select(*ROUTE_DAY_COLUMNS).distinct()
    )
    return (
        with_month(stops)
        .transform(lookup, _get_latest_month_clears(edits), REP_MONTH_KEY, "left_anti")
        .transform(lookup, cleared_days, ROUTE_DAY_COLUMNS, "left_anti")
        .select(*stops.columns)
    )


def _uploaded_keys() -> Column:
    return F.array_distinct(F.array_compact(F.coalesce("customer_keys", F.array())))


def _get_latest_month_clears(edits: DataFrame) -> DataFrame:
    month_clears = with_month(filter_usable_edits(edits, CLEAR_MONTH))
    return month_clears.groupBy(*REP_MONTH_KEY).agg(F.max("seq").alias("cleared_seq"))


def _replay(stored_stops: DataFrame, steps: DataFrame) -> DataFrame:
    """Load each day's stored stops, then apply its edit steps in order.

    Indices refer to the list produced by the previous edit, so each day must run sequentially.
    Spark sorts the steps, spilling to disk if needed, and streams them in batches, so a day's log
    is never collected into a single value.
    """
    load_steps = stored_stops.select(
        *ROUTE_DAY_COLUMNS, "customer_key", "stop_no", "stop_no", F.lit("load")
    )
    return (
        load_steps.toDF(
            *ROUTE_DAY_COLUMNS, "customer_key", "stored_stop_no", "step", "op"
        )
        .unionByName(steps, allowMissingColumns=True)
        .fillna(-1, ["from_index", "to_index"])
        .repartition(*ROUTE_DAY_COLUMNS)
        .sortWithinPartitions(*ROUTE_DAY_COLUMNS, F.asc_nulls_first("seq"), "step")
        .select(*ROUTE_DAY_COLUMNS, *EDIT_COLUMNS)
        .mapInArrow(replay_partition, from_arrow_schema(SAVED_STOPS_SCHEMA))
    )
