"""Update the route store. Each job rewrites only the month partitions affected by its edits.

Each edited month has three side tables: `base` (the stops before the first edit), `log` (the edits
since then) and `set_aside` (stops quarantined because their customer details are missing).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.operators import route_edits
from fieldbook.sources.partitioned import PartitionedTable
from fieldbook.sources.schemas import SCHEMAS
from fieldbook.sources.workspace import materialize


def apply_edit_log(
    store: PartitionedTable, edits_df: DataFrame, candidates_df: DataFrame
) -> None:
    """Apply unprocessed edits to the store. `candidates_df` provides details for added stops.

    A late-arriving edit changes the effect of all later ones, so each affected day is replayed from
    its base. The result equals a single replay in `seq` order, however the log is split over runs.
    Edits are journaled in the same commit as the updated days, so none is applied twice.
    """
    # The lower bound on seq lets the scan skip older journal files.
    applied_df = store.read_journal("seq long").filter(
        F.col("seq") >= edits_df.agg(F.min("seq")).scalar()
    )
    pending_df = materialize(
        route_edits.filter_usable_edits(edits_df).join(applied_df, "seq", "left_anti")
    )
    months = store.partitions_of(pending_df)
    if not months:
        return
    edited_days_df = materialize(route_edits.get_edited_days(pending_df))

    def drop_edited_days(stops_df: DataFrame) -> DataFrame:
        return (
            route_edits.mark_edited(stops_df, edited_days_df)
            .filter("NOT edited")
            .drop("edited")
        )

    base_df = _read_base_stops(store, months)
    log_df = store.read_side("log", months, SCHEMAS["route_edits"]).unionByName(
        pending_df
    )
    clears_month = F.col("op") == route_edits.CLEAR_MONTH
    replay_log_df = route_edits.mark_edited(log_df, edited_days_df).filter(
        F.col("edited") | clears_month
    )
    replay_base_df = route_edits.mark_edited(base_df, edited_days_df).filter("edited")
    replayed_df = materialize(
        route_edits.replay_route_edits(replay_base_df, materialize(replay_log_df))
    )
    customers_df = _fill_missing_details(
        store, route_edits.get_added_customers(replayed_df, candidates_df)
    )
    enriched_df = materialize(
        route_edits.with_stop_details(replayed_df, base_df, customers_df)
    )
    has_location = F.isnotnull("lat")
    store.replace(
        drop_edited_days(store.read(months)).unionByName(
            enriched_df.filter(has_location)
        ),
        months,
        journal=pending_df.select("seq"),
        base=base_df,
        log=log_df,
        set_aside=drop_edited_days(store.read_side("set_aside", months)).unionByName(
            enriched_df.filter(~has_location)
        ),
    )


def apply_uploads(
    store: PartitionedTable, edits_df: DataFrame, candidates_df: DataFrame
) -> None:
    """Upsert or delete whole days from 'replace' edits. The result is those months' new base."""
    months = store.partitions_of(route_edits.filter_usable_edits(edits_df, "replace"))
    store.replace(
        route_edits.save_route_days(store.read(months), edits_df, candidates_df),
        months,
        set_aside=route_edits.drop_replaced_days(
            store.read_side("set_aside", months), edits_df
        ),
    )


def apply_clears(store: PartitionedTable, edits_df: DataFrame) -> None:
    """Delete the days and months in 'clear' and 'clear_month' edits. The result is the new base."""
    months = store.partitions_of(
        route_edits.filter_usable_edits(edits_df, "clear", route_edits.CLEAR_MONTH)
    )
    store.replace(
        route_edits.clear_routes(store.read(months), edits_df),
        months,
        set_aside=route_edits.clear_routes(
            store.read_side("set_aside", months), edits_df
        ),
    )


def _fill_missing_details(
    store: PartitionedTable, customers_df: DataFrame
) -> DataFrame:
    """Fill null `details` from each customer's latest base stop.

    Months are scanned newest first in batches that double in size, stopping once no details are
    missing. Usually every added customer is a candidate, so no month partition is read.
    """
    months = sorted({*store.partitions(), *store.partitions("base")}, reverse=True)
    result_dfs = [materialize(customers_df)]
    batch_size = 1
    while (
        months
        and not (missing_df := result_dfs[-1].filter(F.isnull("details"))).isEmpty()
    ):
        result_dfs.append(
            materialize(
                route_edits.with_latest_stop_details(
                    missing_df, _read_base_stops(store, months[:batch_size])
                )
            )
        )
        months = months[batch_size:]
        batch_size = 2 * batch_size
    return reduce(DataFrame.union, result_dfs).filter(F.isnotnull("details"))


def _read_base_stops(store: PartitionedTable, months: list[str]) -> DataFrame:
    """Read the stops for `months` as they were before any logged edits."""
    unedited_months = set(months) - set(store.partitions("log"))
    return store.read(unedited_months).unionByName(store.read_side("base", months))
