"""Tests that the portfolio reflects updates and deletes in any arrival order and across restarts."""

from datetime import date
from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fieldbook.plans.portfolio_sql import CUSTOMER_PORTFOLIO
from fieldbook.sources.publication import EmptyResultError, Publication
from fieldbook.sources.schemas import ORDER_CHANGES
from fieldbook.streaming.sales import apply_order_changes
from tests.compare import assert_matches_sql
from tests.rows import TODAY, customer, header, item, rep, values, write_tables


def version(version_no: int, record: dict, **overrides) -> dict:
    table = "order_headers" if "order_date" in record else "order_items"
    return record | overrides | {"source_table": table, "version": version_no}


@pytest.fixture
def run(spark, configure, tmp_path):
    """Provide a helper that ingests changes as one file and returns the summary for `as_of`."""
    configure({"spark.sql.shuffle.partitions": "2"})
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    apply_changes = partial(
        apply_order_changes, inbox=str(inbox), output=f"{tmp_path}/out", stamp="now"
    )

    def ingest_changes(source: str, *changes: dict, as_of: date = TODAY):
        if changes:
            table = pa.Table.from_pylist(list(changes), to_arrow_schema(ORDER_CHANGES))
            pq.write_table(table, inbox / f"{len(list(inbox.iterdir()))}.parquet")
        return (
            apply_changes(spark, source, as_of=as_of)
            .where(f"as_of = '{as_of}'")
            .drop("as_of")
        )

    return ingest_changes


@pytest.fixture
def masters(tmp_path) -> str:
    return write_tables(
        tmp_path / "source",
        customers=[customer(), customer("d")],
        reps=[rep(), rep("s")],
    )


def collect_summary_metrics(summary_df) -> list:
    return values(
        summary_df, "customer_id", "rep_id", "revenue_12m", "order_count", "avg_mix"
    )


def test_superseded_records_are_retracted(spark, run, masters, tmp_path):
    june_order = header("1", order_date="20260601")
    july_order = header("2", rep_id="s")
    same_product_lines = [item("1", 10), item("1", 20)]
    other_line = item("1", 40, product_id="q")
    open_line = item("2", 80, invoice_no=None)
    inserts = [
        version(1, record)
        for record in (
            june_order,
            july_order,
            *same_product_lines,
            other_line,
            open_line,
        )
    ]
    assert collect_summary_metrics(run(masters, *inserts)) == [("c", "r", 70, 1, 2)]

    # Corrupt the files containing order lines to verify that they are never read again.
    line_files = [
        *tmp_path.glob("inbox/*"),
        *tmp_path.glob("out/records/rows/*order_items/*/*.parquet"),
    ]
    assert len(line_files) > 1
    for path in [*line_files, Path(masters, "order_items.parquet")]:
        path.write_text("corrupted on purpose")
    invoiced = version(2, open_line, invoice_no="7")
    deleted = version(2, same_product_lines[0], deleted="*")
    assert collect_summary_metrics(run(masters, invoiced, deleted, *inserts)) == [
        ("c", "s", 140, 2, 1.5)
    ]
    updates = [
        version(3, other_line, order_id="2"),
        version(2, july_order, customer_id="d"),
        version(2, other_line),
    ]
    assert collect_summary_metrics(run(masters, *updates)) == [
        ("c", "r", 20, 1, 1),
        ("d", "s", 120, 1, 2),
    ]
    assert collect_summary_metrics(run(masters, as_of=date(2026, 10, 1))) == [
        ("d", "s", 120, 1, 2)
    ]

    with pytest.raises(EmptyResultError):
        run(masters, version(3, july_order, deleted="*"), as_of=date(2026, 10, 2))
    publication = Publication(spark, f"{tmp_path}/out")
    assert values(publication.read("customers"), "customer_id") == ["d"]
    assert "portfolio_summary-2026-10-02" not in publication


def test_batch_replay_after_restart_is_idempotent(run, masters, tmp_path):
    with pytest.raises(EmptyResultError):
        run(masters)
    line = item("1", 10)
    run(masters, version(1, header("1")), version(1, line))
    # Delete the checkpoint commits to simulate the stream stopping right after writing a batch.
    commits = list(tmp_path.glob("out/*/checkpoint/commits/*"))
    assert commits
    for path in commits:
        path.unlink()
    assert collect_summary_metrics(run(masters, version(2, line, amount=25))) == [
        ("c", "r", 25, 1, 1)
    ]


def test_out_of_order_and_duplicate_changes_converge_to_batch_portfolio(run, awkward):
    rng, changes = Random(0), []
    for table in ("order_headers", "order_items"):
        records = pq.read_table(f"{awkward}/{table}.parquet").to_pylist()
        for record in records:
            prior_versions = enumerate(rng.choices(records, k=rng.randint(0, 2)), 1)
            changes += [
                version(n, prior, rec_no=record["rec_no"])
                for n, prior in prior_versions
            ]
            changes += [version(3, record)] * rng.randint(1, 2)
    rng.shuffle(changes)
    run(awkward, *changes[::2])
    summary_df = run(awkward, *changes[1::2])
    batch_sql = f"SELECT {', '.join(summary_df.columns)} FROM ({CUSTOMER_PORTFOLIO})"
    assert_matches_sql(summary_df, awkward, batch_sql)


def test_order_lines_are_emitted_per_page_not_per_record(spark, run, masters, tmp_path):
    lines = [
        item("1", 1, rec_no=rec_no, product_id=str(rec_no % 3))
        for rec_no in range(20_000)
    ]
    Random(0).shuffle(lines)
    inserts = [version(1, record) for record in (header("1", rec_no=0), *lines)]
    assert collect_summary_metrics(run(masters, *inserts)) == [("c", "r", 20_000, 1, 3)]
    assert spark.read.parquet(f"{tmp_path}/out/records/rows").count() < 10


def test_version_tie_break_is_independent_of_arrival_order(run, masters):
    headers = [version(1, header("1")), version(1, header("2", customer_id="d"))]
    first_line = item("1", 10)
    second_line = item("2", 20)
    run(masters, *headers, version(1, first_line), version(1, second_line))
    summary_df = run(
        masters, version(1, first_line, amount=20), version(1, second_line, amount=10)
    )
    assert values(summary_df, "revenue_12m") == [20, 20]
