"""Tests for the month-partitioned sales history and exact revenue bridge reconciliation."""

from collections import ChainMap
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from fieldbook.jobs.sales_history import SalesHistory, read_trailing_year_lines
from fieldbook.operators.sales import materialise_sales_totals
from fieldbook.plans import (
    products,
    products_sql,
    refresh,
    refresh_sql,
    sales,
    sales_sql,
)
from fieldbook.sources.tables import open_tables
from fieldbook.sources.versions import VersionedFolder
from tests.compare import assert_matches_sql
from tests.rows import TODAY, make_dataframe, header, item, values, write_tables


def get_scanned_month_partitions(df) -> list[str]:
    return sorted(
        {Path(file).parent.name.removeprefix("month=") for file in df.inputFiles()}
    )


@pytest.fixture(scope="module")
def history(spark, awkward, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("history"))
    sales.sales_history(spark, awkward, output=folder)
    return folder


def test_revenue_bridge_matches_hand_calculated_values(spark, tmp_path):
    # Each order line is (period, product, amount, quantity).
    lines_by_customer = {
        "dearer": [
            ("old", "p", "100", 10),
            ("new", "p", "72", 6),
            ("new", "p", "72", 6),
        ],
        "swapped": [("old", "p", "30", 1), ("new", None, "5", 1), ("new", " ", "6", 1)],
        "half up": [("old", "p", "0.01", 2), ("new", "p", "1", 1)],
        "half down": [("old", "p", "-0.01", 2), ("new", "p", "1", 1)],
        "nearly half": [
            ("old", "p", "0.01", 20_000_001),
            ("new", "p", "1", 10_000_000),
        ],
        "returned": [
            ("old", "p", "9", 3),
            ("old", "p", "-9", -3),
            ("new", "p", "4", 1),
        ],
        "elsewhen": [("between", "p", "1", 1)],
    }
    date_by_period = {"old": "20250401", "between": "20250701", "new": "20260630"}
    source = write_tables(
        tmp_path,
        order_headers=[
            header(f"{name} {period}", customer_id=name, order_date=day)
            for name in lines_by_customer
            for period, day in date_by_period.items()
        ],
        order_items=[
            item(
                f"{name} {period}",
                amount,
                product_id=product,
                quantity=Decimal(quantity),
            )
            for name, lines in lines_by_customer.items()
            for period, product, amount, quantity in lines
        ],
    )
    bridge = values(sales.revenue_bridge(spark, source))
    assert {row[0]: " ".join(map(str, row[2:])) for row in bridge} == {
        "dearer": "100.00 0.00 0.00 24.00 20.00 144.00",
        "swapped": "30.00 11.00 30.00 0.00 0.00 11.00",
        "half up": "0.01 0.00 0.00 0.99 0.00 1.00",
        "half down": "-0.01 0.00 0.00 1.01 0.00 1.00",
        "nearly half": "0.01 0.00 0.00 1.00 -0.01 1.00",
        "returned": "0.00 0.00 0.00 0.00 4.00 4.00",
    }


def test_revenue_bridge_scans_only_compared_month_partitions(spark, small):
    old_period = (date(2025, 2, 15), date(2025, 3, 1))
    new_period = (date(2026, 3, 31),) * 2
    bridge = sales.revenue_bridge(
        spark, small, old_period=old_period, new_period=new_period
    )
    assert get_scanned_month_partitions(bridge) == ["2025-02", "2025-03", "2026-03"]
    with pytest.raises(ValueError, match="first and its last day"):
        sales.revenue_bridge(spark, small, old_period=old_period[::-1])


def test_reload_is_idempotent_and_preserves_closed_months(spark, tmp_path):
    def load_history(amounts: dict[str, int], **options) -> list:
        headers = [header(day, order_date=day) for day in amounts]
        tables = {
            "order_headers": make_dataframe(spark, "order_headers", headers),
            "order_items": make_dataframe(
                spark, "order_items", [item(*sale) for sale in amounts.items()]
            ),
        }
        totals = sales.sales_history(spark, tables, output=str(tmp_path), **options)
        return values(totals, "month", "revenue")

    with pytest.raises(FileNotFoundError, match="No sales history"):
        SalesHistory(spark, str(tmp_path)).between(TODAY, TODAY)
    initial = {"20190101": 1, "20260501": 2, "20260601": 3, "20270101": 4}
    may = date(2026, 5, 20)
    assert (
        load_history(initial, since=may)
        == load_history(initial)
        == [("2019-01", 1), ("2026-05", 2), ("2026-06", 3)]
    )
    closed_partition = (
        VersionedFolder(spark, str(tmp_path)).current().parts["month=2019-01"]
    )
    reloaded = load_history({"20190101": 9, "20260501": 5, "20260701": 6}, since=may)
    assert reloaded == [("2019-01", 1), ("2026-05", 5), ("2026-07", 6)]
    assert (
        VersionedFolder(spark, str(tmp_path)).current().parts["month=2019-01"]
        == closed_partition
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            sales.invoiced_lines, sales_sql.INVOICED_LINES, id="invoiced_lines"
        ),
        pytest.param(
            products.product_gaps, products_sql.PRODUCT_GAPS, id="product_gaps"
        ),
        pytest.param(
            refresh.daily_refresh, refresh_sql.DAILY_REFRESH, id="daily_refresh"
        ),
    ],
)
def test_job_with_history_does_not_read_order_tables(
    spark, awkward, history, query, statement
):
    source = ChainMap(
        {"order_headers": None, "order_items": None}, open_tables(spark, awkward)
    )
    assert_matches_sql(query(spark, source, history=history), awkward, statement)


def test_materialise_sales_totals_stores_only_aggregates(spark):
    items = [
        item(order, product_id=product) for order in "12" for product in ("p", "", None)
    ] * 500
    tables = {
        "order_headers": make_dataframe(
            spark, "order_headers", [header("1"), header("2"), header("2")]
        ),
        "order_items": make_dataframe(spark, "order_items", items),
    }
    totals = materialise_sales_totals(read_trailing_year_lines(spark, tables, TODAY))
    orders = values(totals.orders, "order_id", "amount", "product_count")
    assert orders == [("1", 18_000, 2), ("2", 36_000, 2)]
    assert values(totals.products, "product_id", "amount") == [
        ("", 36_000),
        ("p", 18_000),
    ]
    leaf_node = (
        totals.orders._jdf.queryExecution().optimizedPlan().collectLeaves().head()
    )
    assert leaf_node.rdd().count() == 4
