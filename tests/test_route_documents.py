"""Tests that exported plans stay intact across file settings and retries, with bounded row sizes."""

import json
import subprocess
import sys
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.formats.json_documents import DocumentWriter
from fieldbook.formats.storage import Storage
from fieldbook.operators.routes import nest_routes, unnest_routes
from fieldbook.operators.territory import resolve_rep_homes
from fieldbook.plans import edits, edits_sql, routes, routes_sql
from fieldbook.sources.large_json import write_documents
from fieldbook.sources.publication import Publication
from fieldbook.sources.route_documents import RouteDocuments, write_route_documents
from tests.compare import assert_matches_sql
from tests.rows import TODAY, make_dataframe, stop, values


def read_documents_by_file(folder: str | Path) -> list[list[dict]]:
    return [
        [json.loads(line) for line in path.read_bytes().splitlines()]
        for path in sorted(Path(folder).glob("part-*"))
    ]


def create_numbered_blocks_df(spark, num_documents: int) -> DataFrame:
    """Create documents that each contain one list of the numbers 0 to 9, one number per block."""
    return spark.range(10 * num_documents, numPartitions=4).selectExpr(
        f"string(id % {num_documents}) AS document",
        f"to_json(named_struct('id', id % {num_documents})) AS head",
        "'numbers' AS section",
        f"id div {num_documents} AS part",
        f"to_json(array(id div {num_documents})) AS items",
    )


def assert_all_numbered(folder: Path, num_documents: int) -> None:
    actual = sorted(
        (doc for file in read_documents_by_file(folder) for doc in file), key=str
    )
    expected = [
        {"id": n, "lists": {"numbers": list(range(10))}} for n in range(num_documents)
    ]
    assert actual == sorted(expected, key=str)


@pytest.mark.parametrize(
    ("query", "sql", "limit"),
    [
        (routes.route_export, routes_sql.ROUTE_EXPORT, 2),
        (edits.publish_edited_plans, edits_sql.PUBLISH_EDITED_PLANS, 10),
    ],
    ids=["route_export", "publish_edited_plans"],
)
def test_files_roll_over_only_at_document_boundaries(
    spark, configure, small, tmp_path, query, sql, limit
):
    configure({"spark.sql.files.maxRecordsPerFile": str(limit)})
    assert_matches_sql(query(spark, small, output=str(tmp_path)), small, sql)
    files = read_documents_by_file(
        Publication(spark, str(tmp_path)).folder("route_plans-2026-07")
    )
    assert max(map(len, files)) <= limit
    for document in (doc for file in files for doc in file):
        assert document["meta"]["totalVisitas"] == sum(
            map(len, document["rotas"].values())
        )


def test_files_roll_over_at_size_limit(spark, tmp_path):
    write_documents(
        create_numbered_blocks_df(spark, 20),
        f"{tmp_path}/odd name%20",
        "lists",
        file_bytes=60,
    )
    assert {len(file) for file in read_documents_by_file(tmp_path / "odd name%20")} <= {
        1,
        2,
    }
    assert_all_numbered(tmp_path / "odd name%20", 20)


def test_retried_task_commits_exactly_once_and_aborted_job_leaves_no_output(
    spark, tmp_path
):
    batches = (
        create_numbered_blocks_df(spark, 5)
        .orderBy("document", "part")
        .toArrow()
        .to_batches(7)
    )

    def yield_batches_then_fail() -> Iterator[pa.RecordBatch]:
        yield from batches[:4]
        raise ConnectionError

    def create_writer_with_failed_attempt(name: str) -> DocumentWriter:
        writer = DocumentWriter(
            Storage("file:", "/"), f"file:{tmp_path}/{name}", "lists", 100, 0
        )
        with pytest.raises(ConnectionError):
            writer.write(yield_batches_then_fail())
        return writer

    retry_writer = create_writer_with_failed_attempt("retried")
    commit_messages = [retry_writer.write(iter(batches)) for _ in range(2)]
    assert not read_documents_by_file(tmp_path / "retried")
    retry_writer.commit(commit_messages[:1])
    assert_all_numbered(tmp_path / "retried", 5)
    assert [path.name for path in (tmp_path / "retried").glob("_*")] == ["_SUCCESS"]

    create_writer_with_failed_attempt("failed").abort([None])
    assert not list((tmp_path / "failed").iterdir())


def test_worker_crash_mid_document_leaves_no_partial_output(tmp_path):
    folder = tmp_path / "plans"
    crash_marker_dir = tmp_path / "deaths"
    crash_marker_dir.mkdir()
    command = [
        sys.executable,
        "-m",
        "tests.dying_writer",
        str(folder),
        str(crash_marker_dir),
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert len(list(crash_marker_dir.iterdir())) == 4
    assert_all_numbered(folder, 20)
    assert [path.name for path in folder.glob("_*")] == ["_SUCCESS"]


def test_million_stop_document_round_trips_with_bounded_row_size(spark, tmp_path):
    num_stops = 1_000_000
    folder = str(tmp_path / "plans")
    stops_df = spark.range(num_stops, numPartitions=8).withColumns(
        {
            name: F.lit(value)
            for name, value in stop("", sales_class="A", mix=1.5).items()
        }
        | {
            "route_date": F.date_add(F.lit(TODAY), (F.col("id") % 2).cast("int")),
            "stop_no": (3 * F.col("id") - 5000).cast("int"),
            "customer_key": F.col("id").cast("string"),
        }
    )
    blocks_df = nest_routes(
        stops_df,
        resolve_rep_homes(stops_df, make_dataframe(spark, "sectors", [])),
        TODAY,
        "stamp",
    )
    write_route_documents(blocks_df, folder)
    (path,) = Path(folder).glob("part-*")
    assert path.stat().st_size > 100 * num_stops

    documents = RouteDocuments(spark, folder)
    assert values(documents.summaries(), "meta.totalDias", "meta.totalVisitas") == [
        (2, num_stops)
    ]
    correctly_ordered_stops = F.filter(
        "stops", lambda s: s.ordem == F.floor(s.id.cast("int") / 2) + 1
    )
    max_block_size, num_correct, num_tasks = (
        documents.blocks()
        .withColumn("task", F.spark_partition_id())
        .agg(
            F.max(F.size("stops")),
            F.sum(F.size(correctly_ordered_stops)),
            F.count_distinct("task"),
        )
        .first()
    )
    assert (max_block_size < 3000, num_correct, num_tasks > 4) == (
        True,
        num_stops,
        True,
    )


@pytest.mark.parametrize(
    "line",
    [
        # These documents are intentionally malformed.
        '{"rep_id":"r","rotas":{"2026-07-01":[{"ordem":1}',
        '{"rep_id":"r","rotas":{"2026-07-01":[{"ordem":"first"}]}}',
        '{"rep_id":"r","rotas":{"2026-07-01":[{"ordem":1},]}}',
        '{"rep_id":"r","rotas":{"someday":[{"ordem":1}]}}',
        '{"rep_id":"r"}',
    ],
)
def test_malformed_document_error_includes_file_name(spark, tmp_path, line):
    (tmp_path / "broken.json").write_text(line)
    with pytest.raises(Exception, match="malformed in .*broken.json"):
        unnest_routes(
            RouteDocuments(spark, str(tmp_path), block_bytes=1).blocks()
        ).collect()
