"""Visit log tests with hand-computed results."""

from datetime import date, datetime

import pytest

from fieldbook.plans import visits
from fieldbook.sources.publication import Publication
from tests.geometry import haversine
from tests.rows import customer, header, item, rep, values, make_visit, write_tables

SHOP, KIOSK = "00004321", "00000007"
STORE_CODE_CASES = {
    " 1 ": "0001",
    "2.5": "0002",
    "3.50": "0004",
    ".5": "0000",
    "-0.4": "0000",
    "-1.6": "00-2",
    "+7.": "0007",
    "99999.5": "100000",
    "0.5000000000000000001": "0001",
    "123456789012345678901.0": "123456789012345678901",
    "1.2.3": "1.2.3",
    "": "0000",
}
TIMESTAMP_CASES = {
    "46223.375": datetime(2026, 7, 20, 9),
    "5/7/2026 9:05:30": datetime(2026, 7, 5, 9, 5, 30),
    " 2026-07-05T09:05 ": datetime(2026, 7, 5, 9, 5),
    "5/7/2026": datetime(2026, 7, 5),
    "31/06/2026": None,
    "100000": None,
    "-1": None,
}


def call(
    row_no: int, day: int, start: str, end: str, customer_id: str, **overrides
) -> dict:
    timestamps = (f"{day}/07/2026 {time}" for time in (start, end))
    return make_visit(*timestamps, code=customer_id, **overrides) | {"row_no": row_no}


@pytest.fixture(scope="module")
def log(tmp_path_factory) -> str:
    """Write tables where rep q owns the kiosk and takes over r's shop with a sale on 13 July."""
    return write_tables(
        tmp_path_factory.mktemp("log"),
        order_headers=[
            header("1", customer_id=SHOP),
            header("2", customer_id=SHOP, order_date="20260713", rep_id="q"),
            header("3", customer_id=KIOSK, rep_id="q"),
            header("4", customer_id="unvisited"),
        ],
        order_items=[item("1"), item("2", 5), item("3"), item("4")],
        customers=[
            customer(SHOP),
            customer(KIOSK, city=" são josé ", latitude="-21.6"),
            customer("unvisited"),
            customer("closed", deleted="*"),
        ],
        reps=[rep(), rep("q")],
        visit_rows=[
            call(1, 10, "9:00", "9:30", SHOP),
            call(2, 10, "9:00", "9:30", SHOP),
            call(3, 10, "9:50", "10:00", KIOSK),
            call(4, 10, "12:00", "13:00", "", activity="ALMOÇO"),
            call(5, 10, "14:00", "15:00", SHOP),
            call(6, 9, "9:00", "9:20", SHOP),
            call(7, 9, "10:00", "10:15", KIOSK),
            call(1, 21, "9:00", "10:00", SHOP, sheet="t"),
            call(2, 14, "9:00", "10:40", "4321.0", sheet="t"),
            call(3, 14, "10:30", "11:00", "closed", sheet="t"),
            call(4, 14, "11:00", "11:30", "99", sheet="t"),
        ],
        route_stops=[
            {
                "rep_id": rep_id,
                "route_date": date(2026, 7, day),
                "customer_key": f"{SHOP}_0001",
            }
            for rep_id, day in [("r", 10), ("r", 11), ("r", 21), ("q", 10)]
        ],
    )


def test_parses_store_codes_and_timestamps(spark, tmp_path):
    rows = [make_visit(store=store) for store in STORE_CODE_CASES] + [
        make_visit(time) for time in TIMESTAMP_CASES
    ]
    parsed = visits.parse_visits(spark, write_tables(tmp_path, visit_rows=rows))
    parsed = parsed.orderBy("row_no").collect()
    assert [row.store_id for row in parsed[: len(STORE_CODE_CASES)]] == list(
        STORE_CODE_CASES.values()
    )
    assert [row.check_in for row in parsed[len(STORE_CODE_CASES) :]] == list(
        TIMESTAMP_CASES.values()
    )


def test_visit_status_reports_first_failed_check(spark, tmp_path):
    cases = [
        (make_visit("junk", activity=" VISITA", code=""), "not_visit"),
        (make_visit("junk", code=" "), "no_customer"),
        (make_visit("junk"), "no_time"),
        (make_visit(check_out="20/07/2026 9:04:59"), "too_short"),
        (make_visit(check_out="20/07/2026 9:05", activity="visita técnica"), "ok"),
        (make_visit(check_out="20/07/2026 12:00"), "ok"),
        (make_visit(check_out="20/07/2026 12:00:01"), "too_long"),
    ]
    skipped_rows = [make_visit() | {"row_no": 0}, make_visit() | {"cells": ["", None]}]
    source_dir = write_tables(
        tmp_path, visit_rows=[row for row, _ in cases] + skipped_rows
    )
    expected = [(row["row_no"], status) for row, status in cases]
    assert (
        values(visits.parse_visits(spark, source_dir), "row_no", "status") == expected
    )


def test_portfolio_summary_excludes_duplicate_and_future_visits(spark, log):
    assert values(visits.portfolio_visits(spark, log).drop("store_id")) == [
        (KIOSK, "q", 2, 25, date(2026, 7, 10), 10),
        (SHOP, "q", 3, 110, date(2026, 7, 10), 10),
        ("unvisited", "r", 0, 0, None, None),
    ]


def test_unmatched_visits_include_reason(spark, log):
    assert values(visits.unmatched_visits(spark, log).drop("store_id")) == [
        ("4321.0", 1, SHOP, "mangled_code"),
        ("99", 1, "00000099", "unknown"),
        ("closed", 1, "closed", "outside_portfolio"),
    ]


def test_mean_service_times_include_repaired_codes_and_round_half_even(spark, log):
    expected = [
        (f"{KIOSK}_0001", 12),
        (f"{SHOP}_0001", (30 + 30 + 60 + 20 + 60 + 100) // 6),
    ]
    assert values(visits.repaired_service_times(spark, log)) == expected


def test_adjacent_visits_do_not_overlap(spark, log):
    expected = [("s", 1, 2, 30, True), ("t", 2, 3, 10, False)]
    assert values(visits.overlapping_visits(spark, log)) == expected


def test_visit_converts_when_order_follows_within_three_days(spark, log):
    result_df = visits.visit_conversion(spark, log).filter("row_no IN (1, 4, 6)")
    first_order_date = date(2026, 7, 1)
    second_order_date = date(2026, 7, 13)
    assert values(result_df.drop("customer_id", "store_id", "visit_date")) == [
        ("s", 1, first_order_date, second_order_date, True, 5),
        ("s", 6, first_order_date, second_order_date, False, 0),
        ("t", 1, second_order_date, None, False, 0),
        ("t", 4, None, None, False, 0),
    ]


def test_travel_times_use_only_uninterrupted_same_day_gaps(spark, log):
    speed = pytest.approx(2 * haversine(-21.5, -47.5, -21.6, -47.5))
    assert values(visits.city_travel_times(spark, log)) == [
        ("TOWN", "SÃO JOSÉ", 2, 30, speed)
    ]


def test_sheet_is_attributed_to_owner_with_most_visits(spark, log, tmp_path):
    assert values(visits.credit_visits_to_reps(spark, log, output=str(tmp_path))) == [
        ("", "2026-07", 3, 0, 160, 0, 0),
        ("q", "2026-07", 0, 0, 0, 1, 0),
        ("r", "2026-07", 6, 4, 165, 2, 1),
    ]
    sheet_reps_df = Publication(spark, str(tmp_path)).read("sheet_reps")
    assert values(sheet_reps_df) == [("s", "r", 6, 4), ("t", "", 3, 0)]
