"""Exported route plans: one JSON line per rep, with `rep_id`, `meta` and the stops by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.formats.json_outlines import BLOCK_BYTES, ExcludedContainers
from fieldbook.sources.large_json import JsonLines, require_not_null, write_documents

# Downstream consumers of the documents depend on these field names.
DAYS_FIELD = "rotas"
META_SCHEMA = """struct<setor: string, mes: string, exportadoEm: string, totalDias: bigint,
                 totalVisitas: bigint, home: struct<lat: double, lon: double>>"""
STOPS_SCHEMA = """array<struct<ordem: int, id: string, nome: string, cidade: string, lat: double,
                        lon: double, fatMediaMes: bigint, mix: double, cls: string>>"""

MALFORMED_MESSAGE = "A plan document is malformed in "


def write_route_documents(blocks: DataFrame, folder: str) -> None:
    """Write the blocks from `nest_routes`, serializing them to JSON before grouping by rep."""
    json_options = {"ignoreNullFields": "false"}
    serialized_blocks = blocks.select(
        F.col("rep_id").alias("document"),
        F.to_json(F.struct("rep_id", "meta"), json_options).alias("head"),
        F.col("route_date").cast("string").alias("section"),
        "part",
        F.to_json("stops", json_options).alias("items"),
    )
    write_documents(serialized_blocks, folder, DAYS_FIELD)


class RouteDocuments:
    """Reader for a folder of route documents. A malformed one fails the job with its file name."""

    def __init__(
        self, spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
    ) -> None:
        self._lines = JsonLines(
            spark, folder, ExcludedContainers(2, b"[", block_bytes), MALFORMED_MESSAGE
        )

    def summaries(self) -> DataFrame:
        """Return each document's `rep_id` and `meta` without parsing its stops."""
        return self._outlines().select("rep_id", "meta")

    def blocks(self) -> DataFrame:
        """Return the `stops` per `route_date` in rows of bounded size, with `rep_id` and `meta`."""
        route_days = self._outlines().select(
            "file",
            "rep_id",
            "meta",
            F.explode(require_not_null(F.col(DAYS_FIELD), MALFORMED_MESSAGE)).alias(
                "day", "cuts"
            ),
        )
        route_date = require_not_null(
            F.col("day").try_cast("date"), MALFORMED_MESSAGE
        ).alias("route_date")
        stops = F.col("items").alias("stops")
        return self._lines.blocks(route_days, STOPS_SCHEMA).select(
            "rep_id", "meta", route_date, stops
        )

    def _outlines(self) -> DataFrame:
        outlines = self._lines.outlines().filter("outline != ''")
        outline_schema = f"struct<rep_id: string, meta: {META_SCHEMA}, {DAYS_FIELD}: map<string, array<bigint>>>"
        return self._lines.parse(
            outlines, F.col("outline"), "plan", outline_schema
        ).select("file", "plan.*")
