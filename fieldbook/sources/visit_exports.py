"""Read the visit workbook, exported as one CSV file per sheet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.formats.csv_ranges import read_ranges
from fieldbook.functions.text import null_to_empty
from fieldbook.operators.skew import spread
from fieldbook.sources import files

# Workbook layout: the column count and the zero-based positions of the columns that are used.
CELL_COUNT = 17
CELL_POSITIONS = {
    "check_in": 6,
    "check_out": 7,
    "activity": 8,
    "customer_code": 15,
    "store_code": 16,
}

RANGE_BYTES = 64 << 20
# A few times the maximum size of a spreadsheet row with this many columns.
MAX_RECORD_BYTES = 8 << 20


def read_visit_exports(
    spark: SparkSession,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the `CELL_POSITIONS` columns of every non-empty CSV record in `folder` as raw strings.

    Columns are selected by position because the agents rename headers. Notes may contain line
    breaks, and Spark's multiline CSV reader would assign a whole file to one task. Instead, tasks
    extract records from splits of `range_bytes` in a single pass, and Spark parses those records.
    Lines may end in LF or CRLF. A record larger than `max_record_bytes` indicates an unclosed quote
    and fails the job with the file name.
    """
    cell_columns = [f"cell_{position}" for position in range(CELL_COUNT)]
    start_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(range_bytes)
    )
    byte_ranges = files.list_files(spark, folder).select(
        "file", F.explode(start_offsets).alias("start")
    )
    read_records = partial(
        read_ranges, files.resolve_storage(spark, folder), max_record_bytes
    )
    parsed_record = F.from_csv(
        "record",
        ", ".join(f"{column} string" for column in cell_columns),
        {"escape": '"', "multiLine": "true"},
    )
    return (
        spread(byte_ranges.withColumn("end", F.col("start") + range_bytes))
        .mapInArrow(read_records, "record string")
        # Use a generator expression so Spark does not reparse the record for each filtered column.
        .select(F.inline(F.array(parsed_record)))
        .filter(F.concat_ws("", *cell_columns) != "")
        .select(
            *[
                null_to_empty(cell_columns[position]).alias(name)
                for name, position in CELL_POSITIONS.items()
            ]
        )
    )
