"""Tests for route edit semantics and exactly-once application of the edit log to the store."""

from collections import ChainMap
from datetime import date
from random import Random

import pytest

from fieldbook.jobs.publish import read_published_months
from fieldbook.jobs.route_updates import apply_edit_log
from fieldbook.operators import route_edits
from fieldbook.plans import edits as plans
from fieldbook.plans import edits_sql, routes
from fieldbook.sources.publication import Publication
from fieldbook.sources.route_store import open_route_store
from fieldbook.sources.tables import open_tables
from tests.compare import assert_matches_sql
from tests.rows import (
    TODAY,
    customer,
    make_edit,
    make_dataframe,
    header,
    item,
    rep,
    stop,
    values,
    write_tables,
)

SAVE = ("save", {})


def toggles(keys: str) -> list:
    return [("toggle", {"customer_key": key}) for key in keys]


def move(from_index: int | None, to_index: int | None) -> tuple:
    return "move", {"from_index": from_index, "to_index": to_index}


# Case name -> (stored stops for the day, edits, expected saved stops).
CASES = {
    "toggle adds and drops": ("", [*toggles("abcaa"), SAVE], "bca"),
    "toggle drops the first repeat": ("aba", [*toggles("a"), SAVE], "ba"),
    "move forwards": ("abcd", [move(0, 2), SAVE], "bcad"),
    "move backwards": ("abcd", [move(3, 1), SAVE], "adbc"),
    "bad indexes": (
        "ab",
        [move(0, 2), move(-1, 0), move(0, None), ("remove", {}), SAVE],
        "ab",
    ),
    "unsaved draft": ("a", toggles("b"), "a"),
    "leave keeps an emptied day": ("a", [*toggles("a"), ("leave", {}), SAVE], "a"),
    "leave saves": ("a", [*toggles("b"), ("leave", {})], "ab"),
    "save deletes an emptied day": ("a", [*toggles("a"), SAVE], ""),
    "discard": ("a", [*toggles("b"), ("discard", {}), SAVE], "a"),
    "replace": ("a", [("replace", {"customer_keys": ["c", None, "b", "c"]})], "cb"),
    "replace by null": ("a", [("replace", {})], ""),
    "clear month": (
        "a",
        [
            *toggles("b"),
            ("clear_month", {"route_date": date(2026, 7, 1)}),
            *toggles("c"),
            SAVE,
        ],
        "c",
    ),
    "clear another month": (
        "a",
        [("clear_month", {"route_date": date(2025, 7, 20)})],
        "a",
    ),
}


def test_replay_route_edits_applies_each_operation(spark):
    stops = [
        stop(key, rep_id=name)
        for name, (stored, _, _) in CASES.items()
        for key in stored
    ]
    log = [
        make_edit(op, rep_id=name, **args)
        for name in CASES
        for op, args in CASES[name][1]
    ]
    replayed = route_edits.replay_route_edits(
        make_dataframe(spark, "route_stops", stops),
        make_dataframe(spark, "route_edits", log[::-1] * 2),
    )
    saved = dict.fromkeys(CASES, "")
    for name, _, key in values(replayed, "rep_id", "position", "customer_key"):
        saved[name] += key
    assert saved == {name: expected for name, (_, _, expected) in CASES.items()}


def test_apply_edit_log_is_idempotent_and_preserves_unsaved_draft(spark, tmp_path):
    store = open_route_store(spark, str(tmp_path))
    june = date(2026, 6, 1)
    june_stops = [
        stop("c", city=city, route_date=june) for city in ("Older", "Last planned")
    ]
    store.replace(
        make_dataframe(spark, "route_stops", [stop("a", city="As stored"), *june_stops])
    )
    candidates = make_dataframe(
        spark, "route_stops", [stop(key, city="Current") for key in "ab"]
    )
    log = [
        make_edit("toggle", "b"),
        make_edit("save"),
        make_edit("toggle", "unknown"),
        make_edit("toggle", "c"),
    ]
    for _ in range(2):
        apply_edit_log(store, make_dataframe(spark, "route_edits", log), candidates)
        assert values(store.read(["2026-07"]), "stop_no", "customer_key") == [
            (1, "a"),
            (2, "b"),
        ]
    apply_edit_log(
        store, make_dataframe(spark, "route_edits", [make_edit("save")]), candidates
    )
    expected = [(1, "As stored"), (2, "Current"), (4, "Last planned")]
    assert values(store.read(["2026-07"]), "stop_no", "city") == expected
    assert values(store.read_side("set_aside"), "stop_no", "customer_key") == [
        (3, "unknown")
    ]


def test_apply_edit_log_reads_only_required_month_partitions(spark, tmp_path):
    store = open_route_store(spark, str(tmp_path))
    stops = [
        stop(f"seen in {month}", route_date=date(2026, month, 1))
        for month in range(1, 8)
    ]
    store.replace(make_dataframe(spark, "route_stops", stops))
    candidates = make_dataframe(spark, "route_stops", [stop("candidate")])

    def corrupt_partitions_and_add_stop(month_glob: str, key: str) -> None:
        for path in tmp_path.glob(f"data/*/month=2026-0{month_glob}/*.parquet"):
            path.write_text("corrupted on purpose")
        log = [make_edit(op, key, rep_id=key) for op in ("toggle", "save")]
        apply_edit_log(store, make_dataframe(spark, "route_edits", log), candidates)

    corrupt_partitions_and_add_stop("[1-4]", "seen in 5")
    corrupt_partitions_and_add_stop("[5-6]", "candidate")
    july_keys = values(store.read(["2026-07"]), "customer_key")
    assert july_keys == ["candidate", "seen in 5", "seen in 7"]
    with pytest.raises(Exception, match="month=2026-0[56]"):
        corrupt_partitions_and_add_stop("[5-6]", "seen in 1")


def test_out_of_order_batches_match_full_replay_by_seq(spark, awkward, tmp_path):
    tables = open_tables(spark, awkward)
    for bucket in (0, 1):
        batch = tables["route_edits"].filter(f"pmod(hash(seq), 2) = {bucket}")
        source = ChainMap({"route_edits": batch}, tables)
        result = plans.replay_route_edits(spark, source, output=str(tmp_path))
    assert_matches_sql(result, awkward, edits_sql.REPLAY_ROUTE_EDITS)


def test_toggle_and_rearrange_stops_match_python_list_operations(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(0)
    stops = []
    log = []
    expected_toggled = []
    expected_moved = []
    for rep_id in map(str, range(10, 70)):
        stored = rng.choices("abcd", k=rng.randint(1, 5))
        stops += [
            stop(key, rep_id=rep_id, stop_no=stop_no)
            for stop_no, key in enumerate(stored)
        ]
        toggled, moved = [(key, False) for key in stored], list(enumerate(stored))
        for _ in range(6):
            key, op = rng.choice("abcde"), rng.choice(["move", "move", "remove"])
            from_index = rng.randint(-1, 4)
            to_index = rng.randint(-1, 4)
            log.append(make_edit("toggle", key, rep_id=rep_id))
            log.append(
                make_edit(op, rep_id=rep_id, from_index=from_index, to_index=to_index)
            )
            if matches := [entry for entry in toggled if entry[0] == key]:
                toggled.remove(matches[0])
            else:
                toggled.append((key, True))
            if from_index in range(len(moved)) and op == "remove":
                del moved[from_index]
            elif from_index in range(len(moved)) and to_index in range(len(moved)):
                moved.insert(to_index, moved.pop(from_index))
        expected_toggled += [
            (rep_id, TODAY, pos, *entry) for pos, entry in enumerate(toggled, 1)
        ]
        expected_moved += [
            (rep_id, TODAY, pos, *entry) for pos, entry in enumerate(moved, 1)
        ]
    tables = make_dataframe(spark, "route_stops", stops), make_dataframe(
        spark, "route_edits", log[::-1] * 2
    )
    assert values(route_edits.toggle_stops(*tables)) == expected_toggled
    assert values(route_edits.rearrange_stops(*tables)) == expected_moved


def test_saved_edits_appear_in_calendar_and_monthly_exports(spark, tmp_path):
    august = date(2026, 8, 3)
    store = f"{tmp_path}/store"
    output = f"{tmp_path}/out"
    source = write_tables(
        tmp_path / "in",
        order_headers=[header("1")],
        order_items=[item("1", 120)],
        customers=[customer()],
        reps=[rep()],
        route_stops=[stop("a")],
        route_edits=[
            make_edit("toggle", "c_0001"),
            make_edit("save"),
            make_edit("replace", route_date=august, customer_keys=["unknown", "a"]),
        ],
    )
    plans.publish_edited_plans(
        spark, source, store=store, output=output, months=[TODAY]
    )
    calendar = routes.route_calendar(spark, source, store=store).filter(
        "stop_count > 0"
    )
    assert values(calendar, "route_date", "stop_count", "monthly_revenue") == [
        (TODAY, 2, 11)
    ]
    exported = routes.route_export(
        spark, source, store=store, output=output, month=august
    )
    assert values(exported, "position", "customer_key") == [(1, "a")]
    july_stops = read_published_months(Publication(spark, output), [TODAY]).filter(
        "position > 0"
    )
    expected = [(1, "a", 2, 2), (2, "c_0001", 2, 2)]
    assert (
        values(july_stops, "position", "customer_key", "day_stops", "total_visits")
        == expected
    )


def test_save_route_days_and_clear_routes_are_idempotent(spark, awkward, tmp_path):
    for query, statement in [
        (plans.save_route_days, edits_sql.SAVE_ROUTE_DAYS),
        (plans.clear_routes, edits_sql.CLEAR_ROUTES),
    ]:
        output = f"{tmp_path}/{query.__name__}"
        query(spark, awkward, output=output)
        assert_matches_sql(query(spark, awkward, output=output), awkward, statement)
