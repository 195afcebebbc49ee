"""Tests that streaming results match batch results despite out-of-order data and restarts."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fieldbook.sources.keyed import KeyedTable
from fieldbook.sources.partitioned import PartitionedTable
from fieldbook.sources.publication import EmptyResultError, Publication
from fieldbook.sources.versions import VersionedFolder
from fieldbook.streaming import access, edits, sales, visits
from tests import rows
from tests.awkward import digest
from tests.rows import (
    TODAY,
    customer,
    make_edit,
    header,
    item,
    rep,
    stop,
    values,
    make_visit,
    write_tables,
)

NINE_AM = datetime(2026, 7, 1, 9)


@pytest.fixture
def deliver(tmp_path) -> Callable[..., str]:
    """Write records to a new file in a table's inbox directory and return the directory path."""
    file_ids = count()

    def write(table: str, *records: dict) -> str:
        rows.write_file(tmp_path / table / f"{next(file_ids)}.parquet", table, records)
        return str(tmp_path / table)

    return write


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def crash(monkeypatch) -> Callable[..., None]:
    """Run a stream with a failure injected just before or after its first table write."""

    def run(stream: Callable, *, committed: bool) -> None:
        def inject_failure(write: Callable) -> Callable:
            def failing_write(*args) -> None:
                if committed:
                    write(*args)
                raise RuntimeError("stopped on purpose")

            return failing_write

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", inject_failure(KeyedTable.upsert))
            patch.setattr(
                PartitionedTable, "replace", inject_failure(PartitionedTable.replace)
            )
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                stream()

    return run


def test_order_split_across_runs_is_counted_once(spark, deliver, output, tmp_path):
    source = write_tables(
        tmp_path / "source",
        order_headers=[header("1")],
        customers=[customer()],
        reps=[rep()],
    )
    inbox = deliver("order_items", item("1", invoice_no=None))
    run = partial(
        sales.refresh_portfolio,
        spark,
        source,
        inbox=inbox,
        output=output,
        as_of=TODAY,
        stamp="now",
    )
    with pytest.raises(EmptyResultError):
        run()
    assert "customers" not in Publication(spark, output)
    deliver("order_items", item("1", 10))
    assert values(run(), "revenue_12m", "order_count", "avg_mix") == [(10, 1, 1)]
    deliver("order_items", item("1", 5, product_id="q"))
    assert values(run(), "revenue_12m", "order_count", "avg_mix") == [(15, 1, 2)]


@pytest.mark.parametrize("committed", [False, True])
def test_daily_revenue_joins_late_headers_and_items(
    spark, deliver, output, crash, committed
):
    inboxes = {
        "headers_inbox": deliver(
            "order_headers", header("1"), header("2", rep_id=None)
        ),
        "items_inbox": deliver(
            "order_items", item("1", 10), item("3", 100), item("orphan")
        ),
    }
    run = partial(
        sales.update_daily_revenue, spark, **inboxes, output=output, as_of=TODAY
    )
    columns = ["rep_id", "revenue", "line_count", "order_count"]
    assert values(run(), *columns) == [("r", 10, 1, 1)]
    deliver(
        "order_headers", header("1"), header("3"), header("3", order_date="20200101")
    )
    deliver("order_items", item("1", 1), item("2", -7))
    crash(run, committed=committed)
    assert values(run(), *columns) == [("", -7, 1, 1), ("r", 122, 5, 2)]


def test_customer_master_ignores_stale_and_deleted_records(spark, deliver, output):
    older = customer(city="Old")
    newer = customer(city=None)
    inbox = deliver("customers", newer, customer("d", city="First"))
    sales.update_customer_master(spark, inbox=inbox, output=output)
    deliver("customers", older, customer(deleted="*"), customer("d ", city="Second"))
    master = sales.update_customer_master(spark, inbox=inbox, output=output)
    assert values(master, "customer_id", "city") == [("c", None), ("d", "Second")]


@pytest.mark.parametrize("committed", [False, True])
def test_service_time_mean_is_weighted_by_visit_count(
    spark, deliver, output, crash, committed
):
    inbox = deliver("visit_rows", make_visit(), make_visit(), make_visit())
    run = partial(visits.update_service_times, spark, inbox=inbox, output=output)
    crash(run, committed=committed)
    assert values(run(), "visit_count", "service_minutes") == [(3, 60)]
    deliver(
        "visit_rows",
        make_visit("1/1/2020 9:00", "1/1/2020 9:30"),
        make_visit(activity="ALMOCO"),
    )
    assert values(run()) == [("c", "0001", 4, 52, datetime(2026, 7, 20, 9))]


def test_edits_are_deduplicated_and_replayed_in_order(spark, deliver, output, tmp_path):
    tomorrow = TODAY + timedelta(days=1)
    stops = [stop("a"), stop("x", route_date=tomorrow), stop("z", rep_id="other")]
    source = write_tables(tmp_path / "source", route_stops=stops)
    log = [make_edit("clear_month", route_date=TODAY.replace(day=1))]
    log += [make_edit("toggle", "b"), make_edit("toggle", "c"), make_edit("save")]

    def process_edits(*indexes: int) -> str:
        inbox = deliver("route_edits", *[log[index] for index in indexes])
        saved = edits.update_saved_routes(spark, source, inbox=inbox, output=output)
        return "".join(row[-1] for row in values(saved))

    assert process_edits(2) == "zax"
    assert process_edits(3, 2, 1) == "zabcx"
    assert process_edits(0, 1) == "zbc"


def test_late_edit_merges_two_sessions(spark, deliver, output, crash):
    def edit_at(minutes: float, op: str | None, **overrides) -> dict:
        return make_edit(
            op, edited_at=NINE_AM + timedelta(minutes=minutes), **overrides
        )

    first = edit_at(0, "save")
    late = edit_at(30, None, route_date=None)
    last = edit_at(60, "move")
    inbox = deliver(
        "route_edits",
        first,
        last,
        edit_at(90.01, "save"),
        edit_at(0, "save", rep_id=None),
    )
    run = partial(edits.update_edit_sessions, spark, inbox=inbox, output=output)
    assert values(run(), "edit_count") == [1, 1, 1]
    deliver("route_edits", late, first)
    crash(run, committed=True)
    columns = ["edit_count", "day_count", "save_count", "ended_unsaved"]
    assert values(run(), *columns) == [(1, 1, 1, False), (3, 1, 1, True)]


def test_access_alerts_deduplicate_requests(spark, deliver, output, tmp_path):
    # The access codes are dummy test values.
    source = write_tables(
        tmp_path / "source",
        order_headers=[header("1")],
        order_items=[item("1")],
        customers=[customer()],
        reps=[rep()],
        sectors=[{"sector": "NORTH", "digest": digest("right")}],
    )

    def make_login(minutes: int, code: str = "wrong") -> dict:
        timestamp = NINE_AM + timedelta(minutes=minutes)
        return rows.make_request(
            "sector_login", rep_id="r", access_code=code, requested_at=timestamp
        )

    failed_logins = [make_login(minutes) for minutes in range(4)]
    inbox = deliver(
        "access_requests",
        *failed_logins,
        failed_logins[0],
        make_login(5, "right"),
        make_login(10),
    )
    folders = {"inbox": inbox, "output": output}
    run = partial(access.update_access_alerts, spark, source, **folders, as_of=TODAY)
    assert run().isEmpty()
    deliver("access_requests", *failed_logins, make_login(9))
    assert values(run()) == [("r", NINE_AM, 5, 6)]


def test_daily_revenue_skips_unchanged_month_partitions(spark, deliver, output):
    inboxes = {
        "headers_inbox": deliver(
            "order_headers", header("1", order_date="20260601"), header("2")
        ),
        "items_inbox": deliver("order_items", item("1", 10)),
    }
    run = partial(
        sales.update_daily_revenue, spark, **inboxes, output=output, as_of=TODAY
    )
    run()
    # Corrupt the June orders partition so that any attempt to reread it fails.
    june_partition = (
        VersionedFolder(spark, f"{output}/orders").current().parts["month=2026-06"]
    )
    for file in Path(june_partition).glob("*.parquet"):
        file.write_bytes(b"unreadable")
    deliver("order_items", item("2", 5))
    assert values(run(), "revenue") == [5, 10]


def test_skewed_order_headers_are_distributed_across_state_partitions(
    spark, deliver, output
):
    rep_ids = [f"r{number:03d}" for number in range(400)]
    days = ["20260601", "20260701", "20260701"]
    headers = [
        header("1", rep_id=rep_id, order_date=day) for rep_id in rep_ids for day in days
    ]
    inboxes = {
        "headers_inbox": deliver("order_headers", *headers[::2]),
        "items_inbox": deliver("order_items", item("1", 10)),
    }
    run = partial(
        sales.update_daily_revenue, spark, **inboxes, output=output, as_of=TODAY
    )
    run()
    deliver("order_headers", *headers[1::2])
    deliver("order_items", item("1", 1))
    assert values(run(), "rep_id", "revenue", "line_count", "order_count") == [
        (rep_id, 11 * copies, 2 * copies, 1) for rep_id in rep_ids for copies in (1, 2)
    ]
    state = spark.read.format("statestore").load(f"{output}/checkpoint")
    partition_sizes = values(state.groupBy("partition_id").count(), "count")
    assert sum(partition_sizes) == 2 * len(rep_ids) + 1
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_state_partition_count_scales_with_order_backlog(
    spark, deliver, output, monkeypatch
):
    monkeypatch.setattr("fieldbook.sources.sizing.BYTES_PER_TASK", 500)
    inboxes = {
        "headers_inbox": deliver(
            "order_headers", *[header(str(n)) for n in range(200)]
        ),
        "items_inbox": deliver("order_items", *[item(str(n), 1) for n in range(200)]),
    }
    revenue = sales.update_daily_revenue(spark, **inboxes, output=output, as_of=TODAY)
    assert values(revenue, "revenue", "order_count") == [(200, 200)]
    state = spark.read.format("statestore").load(f"{output}/checkpoint")
    partition_count = state.select("partition_id").distinct().count()
    assert partition_count > int(spark.conf.get("spark.sql.shuffle.partitions"))
