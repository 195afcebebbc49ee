"""Extract the raw ERP tables into typed, trimmed tables, retaining rejected rows for auditing."""

from collections import ChainMap
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.erp import classify_rows
from fieldbook.sources.run_log import RunLog
from fieldbook.sources.schemas import ERP_SCHEMAS
from fieldbook.sources.tables import Tables
from fieldbook.sources.versions import VersionedFolder


def extract_tables(spark: SparkSession, tables: Tables, output: str) -> None:
    """Overwrite the extract with the five ERP tables, each partitioned by status.

    The `status=kept` partition holds the clean rows, and the others hold rejected rows. All source
    tables are opened before any is written, and the outputs are committed atomically.
    """
    folder = VersionedFolder(spark, output)
    base_version = folder.current()
    with RunLog(spark, output, "extract_erp_tables"):
        classified_dfs = {
            name: classify_rows(tables[name], name) for name in ERP_SCHEMAS
        }
        paths = {name: folder.new_folder(name) for name in classified_dfs}
        for name, df in classified_dfs.items():
            df.write.partitionBy("status").parquet(paths[name])
        schemas = {name: df.schema.toDDL() for name, df in classified_dfs.items()}
        folder.commit(base_version, paths, schemas=schemas)


def read_extract(
    spark: SparkSession, output: str, status: str | None = "kept"
) -> Tables:
    """Read the extracted tables filtered by `status`: clean rows by default, all rows if None."""
    version = VersionedFolder(spark, output).current()
    if not version.number:
        raise FileNotFoundError(f"There is no extract in {output}")
    status_filter = F.lit(True) if status is None else F.col("status") == status
    return {
        name: spark.read.schema(version.notes["schemas"][name])
        .parquet(path)
        .filter(status_filter)
        for name, path in version.parts.items()
    }


def read_extract_as_source(spark: SparkSession, output: str, tables: Tables) -> Tables:
    """Return `tables` with the ERP tables overridden by the extract, to avoid querying the ERP."""
    clean_dfs = dict(read_extract(spark, output))
    erp_date = F.date_format("order_date", "yyyyMMdd")
    clean_dfs["order_headers"] = clean_dfs["order_headers"].withColumn(
        "order_date", erp_date
    )
    return ChainMap(
        {name: clean_dfs[name].select(ERP_SCHEMAS[name].names) for name in clean_dfs},
        tables,
    )


def count_extract_rows(spark: SparkSession, output: str) -> DataFrame:
    """Count the rows in the stored extract by source table and status."""
    status_dfs = [
        df.select(F.lit(name).alias("source_table"), "status")
        for name, df in read_extract(spark, output, status=None).items()
    ]
    combined_df = reduce(DataFrame.union, status_dfs)
    return combined_df.groupBy("source_table", "status").agg(
        F.count("*").alias("row_count")
    )
