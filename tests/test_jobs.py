"""Tests that jobs commit atomically and are safe to rerun."""

import json
from datetime import date
from pathlib import Path

import pytest

from fieldbook import cli
from fieldbook.jobs import extract, history
from fieldbook.operators.routes import nest_routes
from fieldbook.operators.territory import resolve_rep_homes
from fieldbook.plans import portfolio, refresh, routes, sales, visits
from fieldbook.plans.portfolio_sql import CUSTOMER_PORTFOLIO
from fieldbook.sources.publication import EmptyResultError, Publication
from fieldbook.sources.run_log import read_run_log
from fieldbook.sources.tables import open_tables
from fieldbook.sources.versions import VersionedFolder
from tests.compare import assert_matches_sql
from tests.rows import (
    TODAY,
    customer,
    header,
    item,
    product,
    rep,
    stop,
    values,
    write_tables,
)


@pytest.fixture
def source(tmp_path) -> str:
    """Write two customers: 'old' ordered in March and lapsed by July; 'c' first ordered in July."""
    return write_tables(
        tmp_path / "source",
        order_headers=[
            header("1"),
            header("2", customer_id="old", order_date="20260301"),
            header("3", order_date="20260231"),
        ],
        order_items=[item("1", 120), item("1", 240, product_id="q"), item("2")],
        customers=[
            customer(customer_name='\tZé "A\\B"\n2', latitude="-21,5"),
            customer("old"),
        ],
        reps=[rep(rep_name="Outdated"), rep()],
        products=[product()],
        route_stops=[
            stop("b", stop_no=7),
            stop("a", stop_no=3),
            stop("z", route_date=date(2026, 7, 4)),
        ],
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def read_published_text(spark, output: str, dataset: str) -> str:
    folder = VersionedFolder(spark, output).current().parts[dataset]
    return "".join(path.read_text() for path in Path(folder).glob("part-*"))


def test_refresh_is_idempotent_and_failed_runs_preserve_output(
    spark, source, output, tmp_path
):
    for _ in range(2):
        counts = refresh.daily_refresh(spark, source, output=output)
        assert values(counts) == [(TODAY, "20/07/2026 06:00", 1, 1, 1, 2, 2, 360)]
    customers_json = read_published_text(spark, output, "customers")
    assert (
        '"avg_monthly_revenue":30.00,"avg_mix":2.00,"revenue_12m":360.00'
        in customers_json
    )
    assert json.loads(customers_json)["customer_name"] == "Zé 'A\\B'\n2"
    assert json.loads(read_published_text(spark, output, "reps"))["rep_name"] == "Rep"
    profile_json = (
        '[{"p":"q","d":"","v":20.00,"q":0.08},{"p":"p","d":"Thing","v":10.00,"q":0.08}]'
    )
    assert profile_json in read_published_text(spark, output, "product_profiles")

    published_version = VersionedFolder(spark, output).current()
    with pytest.raises(EmptyResultError):
        refresh.daily_refresh(spark, source, output=output, as_of=date(2020, 1, 1))
    (tmp_path / "source" / "products.parquet").write_text("corrupted on purpose")
    with pytest.raises(Exception, match="products.parquet"):
        refresh.daily_refresh(spark, source, output=output, as_of=date(2026, 4, 1))
    assert VersionedFolder(spark, output).current() == published_version

    log = read_run_log(spark, output).orderBy("run_id", "entry_no").collect()
    expected_events = ["started", "published", "succeeded"] * 2 + [
        "started",
        "failed",
    ] * 2
    assert [entry.event for entry in log] == expected_events
    assert log[1].details["customer_count"] == "1"
    assert "portfolio of 2020-01-01 is empty" in log[7].details["error"]


def test_service_times_include_only_published_customers(
    spark, source, output, tmp_path
):
    portfolio.publish_portfolio(spark, source, output=output, as_of=date(2026, 4, 1))
    end_times = [("old", "09:52"), ("old", "09:53"), ("c", "09:30")]
    lines = [
        f",,,,,,1/7/2026 9:00,1/7/2026 {end},VISITA,,,,,,,{code},1.0"
        for code, end in end_times
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(["header", *lines]))
    times = visits.service_times(
        spark, source, output=output, exports=f"{tmp_path}/sheet.csv"
    )
    assert values(times) == [("old_0001", 52)]
    assert values(Publication(spark, output).read("customers"), "customer_id") == [
        "old"
    ]
    details = read_run_log(spark, output).filter("event = 'published'").first().details
    assert details == {"covered_customers": "1", "portfolio_customers": "1"}


def test_route_export_writes_one_ordered_document_per_rep(spark, source, output):
    routes.route_export(spark, source, output=output)
    assert routes.route_export(
        spark, source, output=output, month=date(2026, 1, 1)
    ).isEmpty()
    document = json.loads(read_published_text(spark, output, "route_plans-2026-07"))
    assert document["meta"] == {
        "setor": "r",
        "mes": "2026-07",
        "exportadoEm": "2026-07-20T09:00:00.000Z",
        "totalDias": 2,
        "totalVisitas": 3,
        "home": {"lat": -20.5386, "lon": -47.4005},
    }
    assert list(document["rotas"]) == ["2026-07-04", "2026-07-20"]
    last_day_stops = [
        (s["ordem"], s["id"], s["cls"]) for s in document["rotas"]["2026-07-20"]
    ]
    assert last_day_stops == [(1, "a", None), (2, "b", None)]


def test_large_document_is_written_in_bounded_blocks(spark, tmp_path):
    stops = [
        stop(str(n), route_date=TODAY.replace(day=1 + n % 2)) for n in range(30_000)
    ]
    source = write_tables(tmp_path, route_stops=[*stops, stop("x", rep_id="other")])
    tables = open_tables(spark, source)
    homes = resolve_rep_homes(tables["route_stops"], tables["sectors"])
    blocks = nest_routes(tables["route_stops"], homes, TODAY, "stamp")
    assert blocks.selectExpr("max(size(stops))").first()[0] <= 1024
    exported = routes.route_export(spark, source).filter(
        "rep_id = 'r' AND total_visits = 30000"
    )
    assert exported.filter("position = int(customer_key) div 2 + 1").count() == len(
        stops
    )


def test_extract_quarantines_invalid_rows_and_preserves_output_on_failure(
    spark, source, output, tmp_path
):
    counts = values(sales.extract_erp_tables(spark, source, output=output))
    valid_headers = extract.read_extract(spark, output)["order_headers"]
    assert values(valid_headers, "order_date") == [date(2026, 3, 1), date(2026, 7, 1)]
    invalid_headers = extract.read_extract(spark, output, "invalid")["order_headers"]
    assert values(invalid_headers, "order_id", "reason") == [
        ("3", "order_date '20260231' is not a date")
    ]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sales.extract_erp_tables(spark, f"{tmp_path}/absent", output=output)
    assert values(extract.count_extract_rows(spark, output)) == counts


def test_portfolio_from_extract_matches_original_source(spark, awkward, output):
    sales.extract_erp_tables(spark, awkward, output=output)
    source = extract.read_extract_as_source(spark, output, open_tables(spark, awkward))
    assert_matches_sql(
        portfolio.customer_portfolio(spark, source), awkward, CUSTOMER_PORTFOLIO
    )


def test_backfill_overwrites_only_requested_dates(spark, source, output, tmp_path):
    april, may = date(2026, 4, 30), date(2026, 5, 31)
    portfolio.portfolio_history(
        spark, source, output=output, dates=[april, may, TODAY, TODAY]
    )
    empty_source = write_tables(tmp_path / "emptied")
    table = portfolio.portfolio_history(spark, empty_source, output=output, dates=[may])
    assert values(table, "as_of", "customer_id") == [(april, "old"), (TODAY, "c")]


def test_merge_is_idempotent_and_rejects_empty_portfolio(spark, source, output):
    changes = portfolio.merge_portfolio_changes(spark, source, output=output)
    assert values(changes, "customer_id", "change") == [
        ("c", "entered"),
        ("old", "left"),
    ]
    assert portfolio.merge_portfolio_changes(spark, source, output=output).isEmpty()
    with pytest.raises(EmptyResultError):
        portfolio.merge_portfolio_changes(
            spark, source, output=output, as_of=date(2020, 1, 1)
        )
    assert values(
        history.open_stored_portfolio(spark, output).read(), "customer_id"
    ) == ["c"]


def test_merged_table_matches_new_portfolio(spark, awkward, output):
    portfolio.merge_portfolio_changes(spark, awkward, output=output)
    unranked_sql = f"SELECT * EXCLUDE (rank_in_rep) FROM ({CUSTOMER_PORTFOLIO})"
    assert_matches_sql(
        history.open_stored_portfolio(spark, output).read(), awkward, unranked_sql
    )


def test_cli_passes_options_and_reports_failure(spark, source, output):
    path_args = ["--source", source, "--output", output]
    date_args = ["--dates", "2026-04-30", "2026-05-31"]
    assert (
        cli.main(
            ["portfolio-history", *path_args, *date_args, "--save", f"{output}/copy"]
        )
        == 0
    )
    assert values(spark.read.parquet(f"{output}/copy"), "customer_id") == ["old", "old"]
    assert cli.main(["daily-refresh", *path_args, "--as-of", "2020-01-01"]) == 1
    with pytest.raises(SystemExit, match="2"):
        cli.main(["daily-refresh", *path_args])
