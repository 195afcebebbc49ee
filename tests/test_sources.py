"""Tests for reading CSV exports, snapshots, lookup tables and JDBC sources."""

import csv
import gzip
import json
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldbook.jobs.imports import import_visit_exports, read_snapshot_archive
from fieldbook.sources import snapshots
from fieldbook.sources.schemas import SchemaError
from fieldbook.sources.tables import Database, open_tables
from fieldbook.sources.visit_exports import read_visit_exports
from tests.awkward import NAMES
from tests.rows import make_dataframe, rep, values

UPDATED_AT_LINE = "window.DADOS_ATUALIZADOS_EM = '20/05/2026 06:00';"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_export_import_maps_columns_by_position_and_preserves_values(
    spark, tmp_path, line_end
):
    texts = [
        "007",
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "back\\slash\\",
        '\\"',
        '""',
        "é",
    ]
    texts += ["windows\r\nlines", "ends a line\r\n"]
    exports = {
        "first": [["x"] * 8 + [text] + [""] * 6 + [text, "01"] for text in texts],
        "second": [[""] * 17, ["short"], [""] * 15 + ["long", "2", "extra"], ["short"]],
        "only header": [],
    }
    (tmp_path / "in").mkdir()
    for name, records in exports.items():
        with open(
            tmp_path / "in" / f"{name}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows([[name] * 17, *records])
    for _ in range(2):
        table = import_visit_exports(
            spark, folder=f"{tmp_path}/in", output=f"{tmp_path}/out"
        )
    expected = (
        [(text, text, "01") for text in texts]
        + [("", "", "")] * 2
        + [("", "long", "2")]
    )
    assert values(table, "activity", "customer_code", "store_code") == sorted(expected)


def test_large_export_is_split_across_partitions_and_scanned_once(spark, tmp_path):
    notes = ["plain", 'say "hi"', "two\nlines,", '\n"a",\n', "ends in\r", "é\0"]
    records = [
        [""] * 8 + [notes[n % 5]] + [""] * 6 + [str(n), notes[n % 6]]
        for n in range(20_000)
    ]
    with open(tmp_path / "sheet.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["a header\nof two lines"] * 17, *records])
    df = read_visit_exports(spark, str(tmp_path), range_bytes=10_007)
    expected = sorted((record[8], record[15], record[16]) for record in records)
    assert values(df, "activity", "customer_code", "store_code") == expected
    assert (
        max(values(df.groupBy(F.spark_partition_id()).count(), "count"))
        < len(records) / 3
    )
    assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_reads_gzipped_export_with_unescaped_quotes(spark, tmp_path):
    lines = ["header", *[f',,,,,,,,{n}" nail,,,,,,,"7\n",1' for n in range(500)]]
    (tmp_path / "sheet.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    df = read_visit_exports(spark, str(tmp_path), range_bytes=100)
    assert values(df, "activity") == sorted(f'{n}" nail' for n in range(500))


def test_large_snapshot_is_parsed_across_multiple_partitions(spark, tmp_path):
    records = [{"n": n, "name": f'{n}"}},{{\\' * 10} for n in range(100_000)]
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.js").write_text(
        f"{UPDATED_AT_LINE}\nwindow.ROWS = {json.dumps(records)} ;"
    )
    (tmp_path / "old" / "_SUCCESS").touch()
    df = snapshots.read_snapshot_records(
        spark, str(tmp_path), "ROWS", "n int, name string"
    )
    table = df.withColumn("task", F.spark_partition_id()).toArrow().sort_by("n")
    assert table.select(["n", "name"]).to_pylist() == records
    assert len(table["task"].unique()) > 1


def test_snapshots_preserve_customer_names_and_use_embedded_timestamp(spark, tmp_path):
    records = [
        {"customer_id": "01", "customer_name": name, "revenue_12m": 0.1}
        for name in NAMES
    ]
    lines = [
        "// window.CLIENTES_DATA = [{}];",
        f"window.CLIENTES_DATA = {json.dumps(records, ensure_ascii=False)};",
        'window.VENDEDORES_DATA = [{"rep_id": "r"}];',
        UPDATED_AT_LINE,
    ]
    (tmp_path / "2001-01-01.js").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "none.js").write_bytes(
        f"window.CLIENTES_DATA = [];\n{UPDATED_AT_LINE}".encode("utf-8-sig")
    )
    archive = read_snapshot_archive(spark, folder=str(tmp_path)).collect()
    assert [row.customer_name for row in archive] == NAMES
    assert {(row.snapshot_date, row.revenue_12m) for row in archive} == {
        (date(2026, 5, 20), Decimal("0.10"))
    }


@pytest.mark.parametrize(
    "script",
    [
        # These scripts are intentionally malformed.
        UPDATED_AT_LINE,
        "window.CLIENTES_DATA = [{}];",
        "window.CLIENTES_DATA = [];",
        f'window.CLIENTES_DATA = [{{"customer_id": "1"}}, {{"customer_id": ;\n{UPDATED_AT_LINE}',
        f'window.CLIENTES_DATA = [{{"revenue_12m": "much"}}];\n{UPDATED_AT_LINE}',
        f'window.CLIENTES_DATA = [{{"another_field": "1"}}];\n{UPDATED_AT_LINE}',
        "",
    ],
)
def test_malformed_snapshot_error_includes_file_name(spark, tmp_path, script):
    (tmp_path / "broken.js").write_text(script)
    with pytest.raises(Exception, match="missing or malformed in .*broken.js"):
        read_snapshot_archive(spark, folder=str(tmp_path)).collect()


def test_read_snapshot_map_returns_one_row_per_entry(spark, tmp_path):
    (tmp_path / "times.js").write_text(
        '// minutes\nwindow.TEMPO_CLIENTE = {"a_1":52,"b_1":7};'
    )
    variable = snapshots.SERVICE_TIMES_VARIABLE
    times = snapshots.read_snapshot_map(
        spark, str(tmp_path), variable, "int", block_bytes=1
    )
    assert values(times, "key", "value") == [("a_1", 52), ("b_1", 7)]


def test_reads_lookup_tables_from_multiline_json(spark, tmp_path):
    records_by_table = {
        "sectors": [{"sector": "NORTH", "rep_ids": ["000001"], "home_lat": -21}],
        "exclusions": [{"kind": "holiday", "holiday": "2026-07-09"}],
        "viewers": [{"viewer_id": "one"}],
    }
    for name, records in records_by_table.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(records, indent=2))
    lookups = open_tables(spark, str(tmp_path))
    assert values(lookups["sectors"], "rep_ids", "home_lat") == [(["000001"], -21.0)]
    assert values(lookups["exclusions"], "holiday") == [date(2026, 7, 9)]
    with pytest.raises(Exception, match="viewers.json"):
        lookups["viewers"].collect()


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(pa.table({"rec_no": [1], "rep_id": [7]}), tmp_path / "reps.parquet")
    message = "reps: column branch is missing; column rep_id is bigint"
    with pytest.raises(SchemaError, match=message):
        open_tables(spark, str(tmp_path), check=True)["reps"]


def test_jdbc_read_is_partitioned_by_record_number(spark):
    load_calls = []

    def fake_load(**options):
        load_calls.append(options)
        return (
            spark.sql("SELECT 10, 99")
            if "query" in options
            else make_dataframe(spark, "reps", [rep()])
        )

    # The URL and password are dummy values; no connection is made.
    options = {"url": "jdbc:example://erp", "password": "made-up"}
    database = Database(options, "lookups", {"reps": "sales_reps"}, connections=4)
    tables = open_tables(
        SimpleNamespace(read=SimpleNamespace(load=fake_load)), database
    )
    assert values(tables["reps"], "rep_id") == ["r"]
    partitioning = {
        "partitionColumn": "rec_no",
        "lowerBound": 10,
        "upperBound": 100,
        "numPartitions": 4,
    }
    assert (
        load_calls[-1].items()
        >= (options | partitioning | {"dbtable": "sales_reps"}).items()
    )
    assert "made-up" not in repr(database)
