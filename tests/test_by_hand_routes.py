"""Route and geography tests with hand-computed results. All points lie on one meridian."""

import math
from datetime import date

import pytest

from fieldbook.plans import geography, routes
from tests.rows import (
    TODAY,
    customer,
    header,
    item,
    rep,
    stop,
    values,
    make_visit,
    write_tables,
)

SATURDAY = date(2026, 7, 25)


def km(degrees: float):
    return pytest.approx(6371 * math.radians(degrees), abs=1e-6)


def make_customer_at(customer_id: str, lat: object, **overrides) -> dict:
    return customer(customer_id, latitude=str(lat), longitude="-47.5", **overrides)


@pytest.fixture(scope="module")
def plan(tmp_path_factory) -> str:
    """Write tables where rep r (home latitude -21.0) owns a, b and c, and rep q (-21.4) owns d."""
    return write_tables(
        tmp_path_factory.mktemp("plan"),
        order_headers=[
            header("a", customer_id="a", order_date="20260322"),
            header("b", customer_id="b", order_date="20260422"),
            header("c", customer_id="c", order_date="20260421"),
            header("d", customer_id="d", rep_id="q"),
        ],
        order_items=[item(order_id, 120) for order_id in "abcd"],
        customers=[
            make_customer_at("a", -21.1, sales_class="A"),
            make_customer_at("b", -21.31, sales_class="A"),
            make_customer_at("c", -21.12),
            make_customer_at("d", -21.3),
        ],
        reps=[rep(), rep("q")],
        sectors=[
            {"sector": "N", "rep_ids": ["r"], "home_lat": -21.0, "home_lon": -47.5},
            {"sector": "q", "home_lat": -21.4, "home_lon": -47.5},
        ],
        route_stops=[
            stop(
                "d_0001",
                stop_no=9,
                lat=-21.3,
                monthly_revenue=999,
                customer_name="n" * 27,
            ),
            stop("a_0001", stop_no=4, lat=-21.1, monthly_revenue=1250, sales_class="A"),
            stop("x", stop_no=1, lat=-99.0, monthly_revenue=-1500, route_date=SATURDAY),
        ],
        visit_rows=[make_visit(code="a"), make_visit(code="a"), make_visit(code="c")],
    )


def test_route_legs_start_at_home_and_omit_return_leg(spark, plan):
    legs_df = routes.route_legs(spark, plan).drop("rep_id", "from_lon", "to_lon")
    assert values(legs_df) == [
        (TODAY, 1, None, "a_0001", -21.0, -21.1, km(0.1)),
        (TODAY, 2, "a_0001", "d_0001", -21.1, -21.3, km(0.2)),
        (SATURDAY, 1, None, "x", -21.0, -99.0, None),
    ]


def test_only_first_leg_starts_at_home(spark, tmp_path):
    source_dir = write_tables(
        tmp_path, route_stops=[stop("a", lat=None, lon=None), stop("b")]
    )
    legs_df = routes.route_legs(spark, source_dir)
    assert values(legs_df, "leg_no", "from_lat", "km") == [
        (1, -20.5386, None),
        (2, None, None),
    ]


def test_route_sheet_truncates_names_and_abbreviates_amounts(spark, plan):
    assert values(routes.route_sheet(spark, plan).drop("rep_id", "city")) == [
        (TODAY, 1, "Seg 20/07", "Shop", "A", "R$1.3k", 2, "2.249"),
        (TODAY, 2, "Seg 20/07", "n" * 25 + "…", "?", "R$999", 2, "2.249"),
        (SATURDAY, 1, "Sáb 25/07", "Shop", "?", "R$-1500", 1, "-1.500"),
    ]


def test_day_totals_include_weekends(spark, plan):
    expected = [("r", TODAY, 2, 2249), ("r", SATURDAY, 1, -1500)]
    assert values(routes.route_day_totals(spark, plan)) == expected


def test_workload_counts_legs_with_unknown_distance(spark, plan):
    assert values(routes.route_day_workload(spark, plan)) == [
        ("r", TODAY, 2, 2249, 60, 1, km(0.3), 0),
        ("r", SATURDAY, 1, -1500, 0, 1, 0, 1),
    ]


def test_plan_coverage_ignores_stops_by_non_owners(spark, plan):
    assert values(routes.plan_coverage(spark, plan)) == [
        ("q", "", 1, 0, 0, 10, 0),
        ("r", "", 1, 0, 0, 10, 0),
        ("r", "A", 2, 1, 1, 10, 0.5),
    ]


def test_flags_customers_within_thirty_days_of_lapsing(spark, plan):
    assert values(routes.lapsing_customers(spark, plan).drop("store_id", "rep_id")) == [
        ("a", 10, TODAY, 0, TODAY, True),
        ("c", 10, date(2026, 8, 19), 30, None, False),
    ]


def test_stale_stops_report_every_applicable_problem(spark, plan):
    assert values(
        routes.stale_stops(spark, plan), "customer_key", "problem", "owner_rep_id"
    ) == [
        ("d_0001", "other_owner", "q"),
        ("x", "bad_position", None),
        ("x", "non_working_day", None),
        ("x", "not_in_portfolio", None),
    ]


def test_plan_adherence_classifies_kept_missed_and_unplanned(spark, plan):
    assert values(routes.plan_adherence(spark, plan)) == [
        ("a_0001", TODAY, 1, 2, 120, "kept"),
        ("c_0001", TODAY, 0, 1, 60, "unplanned"),
        ("d_0001", TODAY, 1, 0, 0, "missed"),
    ]


def test_nearest_rep_can_differ_from_owner(spark, plan):
    assert values(geography.nearest_rep_home(spark, plan)) == [
        ("a_0001", "r", "r", km(0.1), km(0.1)),
        ("b_0001", "r", "q", km(0.09), km(0.31)),
        ("c_0001", "r", "r", km(0.12), km(0.12)),
        ("d_0001", "q", "q", km(0.1), km(0.1)),
    ]


def test_finds_unplanned_customers_within_two_km_of_stop(spark, plan):
    expected = [("b_0001", "r", TODAY, 9, "d_0001", km(0.01), 10)]
    assert values(geography.nearby_unplanned_customers(spark, plan)) == expected


def test_coordinate_audit_reports_first_failed_check(spark, tmp_path):
    cases = [
        ("0", "missing", None),
        ("n/d", "unreadable", None),
        ("0,0", "zero", None),
        ("-90.1", "out_of_range", None),
        ("-21,0", "ok", km(0.2)),
        ("-21.1", "ok", km(0.1)),
        ("-21.3", "ok", km(0.1)),
        ("-22", "far_from_city", km(0.8)),
    ]
    rows = [make_customer_at(str(i), case[0]) for i, case in enumerate(cases)]
    source_dir = write_tables(
        tmp_path, customers=[*rows, make_customer_at("alone", 5, city="Hamlet")]
    )
    audit_df = geography.coordinate_audit(spark, source_dir)
    assert values(audit_df, "customer_id", "status", "city_km") == [
        *[(str(i), *case[1:]) for i, case in enumerate(cases)],
        ("alone", "ok", None),
    ]
