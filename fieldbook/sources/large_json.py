"""Read and write JSON Lines records that may exceed task memory, using one row per block of items.

Blocks are serialised, located and parsed in parallel across executors. Only copying the serialised
bytes into an output line is sequential.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldbook.formats.json_documents import DocumentBlock, JsonDocuments
from fieldbook.formats.json_outlines import (
    MAX_TEXT_BYTES,
    OUTLINE_PARTS_SCHEMA,
    FETCH_BYTES,
    RANGE_STATS_SCHEMA,
    TEXT_LIMIT_MESSAGE,
    ExcludedContainers,
    ParserState,
    fetch_blocks,
    outline_range,
    scan_ranges,
    survey_range,
)
from fieldbook.operators.skew import spread
from fieldbook.sources import files

FILE_BYTES = 128 << 20
RANGE_BYTES = 64 << 20
PADDING_CHARS = " \t\r\n\N{ZERO WIDTH NO-BREAK SPACE}"


def write_documents(
    blocks: DataFrame, folder: str, field: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write one JSON line per `document`, with its `head` and each `section` array under `field`.

    `head` is a serialised JSON object and `items` a serialised array. Blocks are sorted in
    ascending order by `section`, then `part`. Files roll over only between documents, after
    reaching `file_bytes` bytes or `spark.sql.files.maxRecordsPerFile` documents.
    """
    spark = blocks.sparkSession
    storage = files.resolve_storage(spark, folder)
    _register_writer(spark)
    sorted_df = blocks.repartition("document").sortWithinPartitions(
        "document", "section", "part"
    )
    sorted_df.select(*DocumentBlock._fields).write.save(
        format=JsonDocuments.name(),
        mode="append",
        folder=files.qualify_path(spark, folder),
        prefix=storage.prefix,
        root=storage.root,
        field=field,
        file_bytes=file_bytes,
        file_documents=spark.conf.get("spark.sql.files.maxRecordsPerFile"),
    )


class JsonLines:
    """Reader for a folder of JSON Lines files. `problem` is the error prefix for malformed ones."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lists: ExcludedContainers,
        problem: str,
        range_bytes: int = RANGE_BYTES,
    ) -> None:
        self._files = files.list_files(spark, folder)
        self._lists = lists
        self._problem = problem
        self._storage = files.resolve_storage(spark, folder)
        self._range_bytes = range_bytes

    def outlines(self) -> DataFrame:
        """Return each line's `file`, `line_no` and `outline` (items replaced by block offsets)."""
        line_key = ["file", "line_no"]
        within_limit = (
            F.sum("text_bytes").over(Window.partitionBy(line_key)) <= MAX_TEXT_BYTES
        )
        text = require_not_null(
            F.when(within_limit, F.col("text")), f"{TEXT_LIMIT_MESSAGE} in "
        )
        outline = F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "text")))["text"], ""
        )
        parts = self.outline_parts().withColumn("text", text)
        return parts.groupBy(line_key).agg(
            F.btrim(outline, F.lit(PADDING_CHARS)).alias("outline")
        )

    def outline_parts(self) -> DataFrame:
        """Return the outline `text` fragments produced by the byte range at each `start` offset."""
        first_ranges = self._files.withColumn("start", F.lit(0).cast("bigint"))
        later_ranges = spread(self._later_ranges(), "file", "start")
        return self._scan(
            first_ranges.unionByName(later_ranges, allowMissingColumns=True),
            outline_range,
            OUTLINE_PARTS_SCHEMA,
        )

    def blocks(self, lists: DataFrame, kind: str) -> DataFrame:
        """Expand each container's `cuts` (byte offsets in `file`) into one `items` row per block.

        `kind` is the container's Spark SQL type, an array or a map. Other columns are repeated.
        """
        storage = self._storage

        @F.arrow_udf("string")
        def fetch(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            yield from fetch_blocks(storage, batches)

        num_blocks = F.size("cuts") - 1
        bounds = [
            F.slice("cuts", 1, num_blocks).alias("_start"),
            F.slice("cuts", 2, num_blocks).alias("_end"),
        ]
        spans = lists.select(
            "*", (num_blocks > 1).alias("_several"), F.inline(F.arrays_zip(*bounds))
        )
        spans = spread(
            spans.drop("cuts"), "file", F.floor(F.col("_start") / FETCH_BYTES)
        )
        open_bracket, close_bracket = map(
            F.lit, "{}" if kind.startswith("map") else "[]"
        )
        text = F.concat(open_bracket, fetch("file", "_start", "_end"), close_bracket)
        # An empty block in a multi-block container indicates an extra comma, which is invalid JSON.
        items = F.when(~F.col("_several") | (F.size("items") > 0), F.col("items"))
        return self.parse(spans, text, "items", kind).select(
            *lists.drop("cuts").columns,
            require_not_null(items, self._problem).alias("items"),
        )

    def parse(self, df: DataFrame, text: Column, name: str, kind: str) -> DataFrame:
        """Parse JSON `text` into a new column `name` of type `kind`.

        Any schema mismatch fails the job and reports the row's `file`. The text is parsed as a
        field of a wrapper object, because Spark reports partially parsed values only in that case.
        """
        parsed = F.from_json(
            F.concat(F.lit(f'{{"{name}":'), text, F.lit("}")),
            f"{name} {kind}, _malformed string",
            {"columnNameOfCorruptRecord": "_malformed"},
        )
        validated = require_not_null(
            F.when(F.isnull("_malformed"), F.col(name)), self._problem
        )
        return df.select("*", F.inline(F.array(parsed))).select(
            *df.columns, validated.alias(name)
        )

    def _later_ranges(self) -> DataFrame:
        """Return each byte range after a file's first, with its initial parser state in `place`.

        A range scanned in isolation may or may not start inside a string, so its statistics cover
        both cases. The parity of the preceding quotes on the line selects the correct one. The
        window functions process only one narrow row per range.
        """
        step = self._range_bytes
        starts = F.sequence(
            F.lit(0).cast("bigint"), F.col("size") - step - 1, F.lit(step)
        )
        preceding_ranges = self._files.where(F.col("size") > step).withColumn(
            "start", F.explode(starts)
        )
        range_stats = self._scan(
            spread(preceding_ranges, "file", "start"), survey_range, RANGE_STATS_SCHEMA
        )
        file_window = Window.partitionBy("file").orderBy("start")
        line_window = Window.partitionBy("file", "line_no").orderBy("start")
        quote_count = F.sum("quotes").over(line_window)
        return (
            range_stats.withColumn(
                "line_no", 1 + F.sum("line_breaks").over(file_window)
            )
            .withColumns(
                {
                    "case": (quote_count - F.col("quotes")) % 2,
                    "in_string": quote_count % 2 == 1,
                }
            )
            .withColumn(
                "depth", F.sum(F.col("depths")[F.col("case")]).over(line_window)
            )
            .withColumn("lists", F.sum(F.col("lists")[F.col("case")]).over(line_window))
            .withColumns(
                {
                    "start": F.col("start") + step,
                    "place": F.struct(*ParserState._fields),
                }
            )
            .select("file", "size", "start", "place")
        )

    def _scan(
        self, ranges: DataFrame, scan_fn: Callable, schema: pa.Schema
    ) -> DataFrame:
        spans = ranges.withColumn(
            "end", F.least(F.col("start") + self._range_bytes, "size")
        )
        scan_partition = partial(
            scan_ranges, scan_fn, schema, self._storage, self._lists
        )
        return spans.mapInArrow(scan_partition, from_arrow_schema(schema))


def require_not_null(value: Column, problem: str) -> Column:
    """Return `value`, failing the job on null with the message `problem` plus the row's `file`."""
    return F.coalesce(value, F.raise_error(F.concat(F.lit(problem), "file")))


def _register_writer(spark: SparkSession) -> None:
    """Activate the session and register the `JsonDocuments` data source.

    Spark resolves Python data sources from the calling thread's active session.
    """
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    try:
        spark.dataSource.register(JsonDocuments)
    except AnalysisException as error:
        if error.getCondition() != "DATA_SOURCE_ALREADY_EXISTS":
            raise
