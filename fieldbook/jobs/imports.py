"""Ingest files produced manually or by legacy tools."""

from pyspark.sql import DataFrame, SparkSession

from fieldbook.sources.snapshots import CUSTOMERS_VARIABLE, read_snapshot_records
from fieldbook.sources.versions import VersionedFolder
from fieldbook.sources.visit_exports import read_visit_exports

ARCHIVED_CUSTOMER_SCHEMA = """
    customer_id string, store_id string, rep_id string, customer_name string,
    revenue_12m decimal(18,2)"""


def import_visit_exports(spark: SparkSession, *, folder: str, output: str) -> DataFrame:
    """Load all CSV exports in a folder into one stored table and return that table.

    The table is fully overwritten, so re-importing the same folder is idempotent.
    """
    visits_df = read_visit_exports(spark, folder)
    table = VersionedFolder(spark, output)
    table.commit(table.current(), {"visits": table.write_parquet("visits", visits_df)})
    return table.read_parquet(table.current().folders("visits"), visits_df.schema)


def read_snapshot_archive(
    spark: SparkSession,
    *,
    folder: str,
    variable: str = CUSTOMERS_VARIABLE,
    record_schema: str = ARCHIVED_CUSTOMER_SCHEMA,
) -> DataFrame:
    """Read the records of all archived script-file snapshots, each with its snapshot date."""
    return read_snapshot_records(spark, folder, variable, record_schema)
