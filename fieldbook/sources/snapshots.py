"""Read snapshots published as JavaScript files, with one `window.NAME = value;` per line.

Each line holds an entire dataset, so its records are read in blocks rather than as a single row.
"""

import re

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from fieldbook.formats.json_outlines import BLOCK_BYTES, ExcludedContainers
from fieldbook.sources import files
from fieldbook.sources.large_json import JsonLines, require_not_null

# JavaScript variable names in portfolio and service-time snapshots, and the timestamp format.
CUSTOMERS_VARIABLE = "CLIENTES_DATA"
REPS_VARIABLE = "VENDEDORES_DATA"
TIMESTAMP_VARIABLE = "DADOS_ATUALIZADOS_EM"
SERVICE_TIMES_VARIABLE = "TEMPO_CLIENTE"
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
MALFORMED_MESSAGE = "window.{} is missing or malformed in "


def read_snapshot_records(
    spark: SparkSession,
    folder: str,
    variable: str,
    record_schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per object in the array that each file assigns to `variable`.

    `snapshot_date` comes from the timestamp in the same file. `record_schema` is a DDL column list.
    The job fails with the file name if the array or timestamp is missing or malformed, or if a
    record has none of the declared fields.
    """
    error_message = MALFORMED_MESSAGE.format(variable)
    reader = JsonLines(
        spark, folder, ExcludedContainers(0, b"[{", block_bytes), error_message
    )
    snapshot_date = F.try_to_date(
        F.btrim(_extract_assigned_value(TIMESTAMP_VARIABLE), F.lit("'\"")),
        TIMESTAMP_FORMAT,
    )
    array_offsets = _group_outlines_by_file(spark, folder, reader).agg(
        _get_split_offsets(variable, "[", "]"),
        require_not_null(
            snapshot_date, MALFORMED_MESSAGE.format(TIMESTAMP_VARIABLE)
        ).alias("snapshot_date"),
    )
    has_invalid_record = F.exists(
        "items", lambda record: F.isnull(record) | (F.to_json(record) == "{}")
    )
    return reader.blocks(array_offsets, f"array<struct<{record_schema}>>").select(
        "snapshot_date",
        F.inline(
            require_not_null(F.when(~has_invalid_record, F.col("items")), error_message)
        ),
    )


def read_snapshot_map(
    spark: SparkSession,
    folder: str,
    variable: str,
    value_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row (`file`, `key`, `value`) per entry of each file's `variable` object."""
    reader = JsonLines(
        spark,
        folder,
        ExcludedContainers(0, b"[{", block_bytes),
        MALFORMED_MESSAGE.format(variable),
    )
    object_offsets = _group_outlines_by_file(spark, folder, reader).agg(
        _get_split_offsets(variable, "{", "}")
    )
    return reader.blocks(object_offsets, f"map<string, {value_type}>").select(
        "file", F.explode("items")
    )


def _group_outlines_by_file(
    spark: SparkSession, folder: str, reader: JsonLines
) -> GroupedData:
    """Group outlines by file, including zero-byte files so that they are reported as malformed."""
    empty_files = files.list_empty_files(spark, folder)
    return (
        reader.outlines()
        .unionByName(empty_files, allowMissingColumns=True)
        .groupBy("file")
    )


def _extract_assigned_value(variable: str) -> Column:
    """Extract the right-hand side of a file's first assignment to `variable`."""
    assignment_pattern = (
        rf"(?s)\Awindow\.{re.escape(variable)}[ \t]*=[ \t]*(.*?)[ \t]*;\z"
    )
    assignment_line_no = F.when(
        F.col("outline").rlike(assignment_pattern), F.col("line_no")
    )
    return F.min_by(
        F.regexp_extract("outline", assignment_pattern, 1), assignment_line_no
    )


def _get_split_offsets(variable: str, open_bracket: str, close_bracket: str) -> Column:
    offsets_csv = F.regexp_extract(
        _extract_assigned_value(variable),
        rf"\A\{open_bracket}([0-9,]+)\{close_bracket}\z",
        1,
    )
    offsets = F.split(F.nullif(offsets_csv, F.lit("")), ",").cast("array<bigint>")
    return require_not_null(offsets, MALFORMED_MESSAGE.format(variable)).alias("cuts")
