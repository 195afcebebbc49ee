"""Factories for small input tables. Rows have valid defaults that tests override as needed."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fieldbook.sources.schemas import SCHEMAS

TODAY = date(2026, 7, 20)

_serial = count(1)


def header(order_id: str | None, **overrides) -> dict:
    defaults = {
        "customer_id": "c",
        "store_id": "0001",
        "rep_id": "r",
        "order_date": "20260701",
    }
    return _make_erp_row("01") | defaults | {"order_id": order_id} | overrides


def item(order_id: str | None, amount: str | int | None = 12, **overrides) -> dict:
    defaults = {"product_id": "p", "quantity": Decimal(1), "invoice_no": "1"}
    value = None if amount is None else Decimal(amount)
    return (
        _make_erp_row("01")
        | defaults
        | {"order_id": order_id, "amount": value}
        | overrides
    )


def customer(customer_id: str | None = "c", **overrides) -> dict:
    defaults = {
        "store_id": "0001",
        "customer_name": "Shop",
        "city": "Town",
        "blocked": "2",
    }
    coordinates = {"latitude": "-21.5", "longitude": "-47.5"}
    return (
        _make_erp_row("  ")
        | defaults
        | coordinates
        | {"customer_id": customer_id}
        | overrides
    )


def rep(rep_id: str | None = "r", **overrides) -> dict:
    return (
        _make_erp_row("  ")
        | {"rep_id": rep_id, "rep_name": "Rep", "sector": "NORTH"}
        | overrides
    )


def product(product_id: str | None = "p", **overrides) -> dict:
    return (
        _make_erp_row("  ")
        | {"product_id": product_id, "description": "Thing"}
        | overrides
    )


def make_visit(
    check_in="20/07/2026 09:00", check_out="20/07/2026 10:00", **overrides
) -> dict:
    fields = {"sheet": "s", "activity": "VISITA", "code": "c", "store": "1"} | overrides
    cells = [""] * 6 + [check_in, check_out, fields["activity"]] + [""] * 6
    cells += [fields["code"], fields["store"]]
    return {"sheet": fields["sheet"], "row_no": next(_serial), "cells": cells}


def stop(customer_key: str, **overrides) -> dict:
    location = {"customer_name": "Shop", "city": "Town", "lat": -21.5, "lon": -47.5}
    defaults = {
        "rep_id": "r",
        "route_date": TODAY,
        "stop_no": next(_serial),
        "monthly_revenue": 1,
    }
    return defaults | location | {"customer_key": customer_key} | overrides


def make_edit(op: str | None, customer_key: str | None = None, **overrides) -> dict:
    defaults = {"seq": next(_serial), "edited_at": datetime(2026, 7, 1), "rep_id": "r"}
    return (
        defaults
        | {"route_date": TODAY, "op": op, "customer_key": customer_key}
        | overrides
    )


def make_request(kind: str | None, **overrides) -> dict:
    defaults = {"request_id": next(_serial), "requested_at": datetime(2026, 7, 1)}
    return defaults | {"kind": kind} | overrides


def make_dataframe(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from rows using the table's declared schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def write_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every source table to a folder. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in sorted order as tuples, or as scalars for a single column."""
    selected_df = df.select(*(columns or df.columns))
    rows = [row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=_nulls_first_sort_key)


def _nulls_first_sort_key(row: object) -> list:
    return [
        (value is not None, value)
        for value in (row if isinstance(row, tuple) else [row])
    ]


def _make_erp_row(branch: str) -> dict:
    return {"rec_no": next(_serial), "branch": branch, "deleted": " "}


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
