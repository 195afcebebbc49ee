"""Tests for the portfolio business rules, using hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from fieldbook.operators.portfolio import (
    build_portfolio,
    filter_by_rep,
    get_portfolio_members,
    sort_portfolio,
)
from fieldbook.operators.products import sort_products
from fieldbook.operators.routes import number_stops, sort_routes
from fieldbook.plans import portfolio, products, sales
from fieldbook.sources.tables import open_tables
from tests.rows import TODAY, customer, header, item, product, rep, values, write_tables


def test_metrics_and_latest_seller_windows_have_inclusive_bounds(spark, tmp_path):
    days = ["20250719", "20250720", "20260321", "20260322", "20260720", "20260721"]
    source = write_tables(
        tmp_path,
        order_headers=[header(day, customer_id=day, order_date=day) for day in days],
        order_items=[item(day) for day in days],
    )
    assert values(sales.customer_metrics(spark, source), "customer_id") == days[1:5]
    assert values(sales.latest_seller(spark, source), "customer_id") == days[3:5]


def test_metrics_count_only_invoiced_lines_and_distinct_products(spark, tmp_path):
    source = write_tables(
        tmp_path,
        order_headers=[header("1"), header("2")],
        order_items=[
            *[item("1", 30, product_id=code) for code in "aab"],
            item("2", 30, product_id="a"),
            item("2", 50, product_id="b", invoice_no="  "),
            item("2", 25, product_id="c", invoice_no=None),
        ],
    )
    metrics_df = sales.customer_metrics(spark, source)
    actual = values(
        metrics_df, "revenue_12m", "avg_monthly_revenue", "avg_mix", "order_count"
    )
    assert actual == [(120, 10, Decimal("1.5"), 2)]


def test_highest_order_id_breaks_same_day_tie(spark, tmp_path):
    source = write_tables(
        tmp_path,
        order_headers=[header("000011", rep_id="a"), header("000010", rep_id="b")],
        order_items=[item("000010", 5), item("000011", 7)],
        customers=[customer()],
        reps=[rep("a"), rep("b")],
    )
    portfolio_df = portfolio.customer_portfolio(spark, source)
    assert values(portfolio_df, "rep_id", "revenue_12m") == [("a", 12)]


def test_ownership_does_not_fall_back_to_an_earlier_seller(spark, tmp_path):
    source = write_tables(
        tmp_path,
        order_headers=[header("1", rep_id="allowed"), header("2", rep_id="excluded")],
        order_items=[item("1"), item("2")],
        customers=[customer()],
        reps=[rep("allowed"), rep("excluded", sector="EXPORT ")],
        exclusions=[{"kind": "sector", "sector": "EXPORT"}],
    )
    assert portfolio.customer_portfolio(spark, source).isEmpty()
    assert values(portfolio.portfolio_dropouts(spark, source), "reason") == [
        "excluded_sector"
    ]


def test_coordinates_are_validated_as_strings_then_as_numbers(spark, tmp_path):
    latitudes = dict(zip("abcdefg", [None, "", " 0 ", "0.0", "x", "-21,5", "-215"]))
    source = write_tables(
        tmp_path,
        order_headers=[header(code, customer_id=code) for code in latitudes],
        order_items=[item(code) for code in latitudes],
        customers=[
            customer(code, latitude=raw_lat) for code, raw_lat in latitudes.items()
        ],
        reps=[rep()],
    )
    assert values(portfolio.customer_portfolio(spark, source), "customer_id") == list(
        "defg"
    )
    stops_df = portfolio.stop_candidates(spark, source)
    assert values(stops_df, "lat", "in_range") == [(-215, False), (-21.5, True)]


def test_sales_of_soft_deleted_product_are_retained(spark, tmp_path):
    source = write_tables(
        tmp_path,
        order_headers=[header("1")],
        order_items=[item("1", 24, product_id="gone"), item("1", 12, product_id="p")],
        products=[
            product("gone", deleted="*"),
            product("p"),
            product("p ", description="Newer"),
        ],
    )
    products_df = products.customer_products(spark, source)
    assert values(products_df, "product_rank", "description") == [(1, ""), (2, "Newer")]


def test_ownership_period_splits_when_order_gap_exceeds_121_days(spark, tmp_path):
    orders = [
        ("20250101", "a"),
        ("20250502", "a"),
        ("20250901", "a"),
        ("20251001", None),
    ]
    source = write_tables(
        tmp_path,
        order_headers=[
            header(day, order_date=day, rep_id=rep_id) for day, rep_id in orders
        ],
        order_items=[item(day) for day, _ in orders],
    )
    assert values(
        sales.ownership_periods(spark, source), "valid_from", "valid_to", "ended_by"
    ) == [
        (date(2025, 1, 1), date(2025, 8, 30), "lapsed"),
        (date(2025, 9, 1), date(2025, 9, 30), "reassigned"),
        (date(2025, 10, 1), date(2026, 1, 29), "lapsed"),
    ]


def test_sorted_results_are_in_rank_order(spark, awkward):
    portfolio_df = portfolio.customer_portfolio(spark, awkward)
    products_df = sort_products(products.customer_products(spark, awkward))
    stops_df = sort_routes(number_stops(open_tables(spark, awkward)["route_stops"]))
    for sorted_df in (
        sort_portfolio(portfolio_df).select("rep_id", "rank_in_rep"),
        products_df.select("customer_id", "store_id", "product_rank"),
        stops_df.select("rep_id", "route_date", "position"),
    ):
        assert sorted_df.collect() == values(sorted_df)
    assert set(values(filter_by_rep(portfolio_df, "000001"), "rep_id")) == {"000001"}


def test_get_portfolio_members_matches_full_portfolio(spark, awkward):
    tables = open_tables(spark, awkward)
    members_df = get_portfolio_members(tables, TODAY)
    assert values(members_df) == values(
        build_portfolio(tables, TODAY), *members_df.columns
    )
