"""Entry point for the daily refresh job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldbook.jobs import publish
from fieldbook.plans.defaults import REPORT_DATE, get_refresh_timestamp
from fieldbook.sources.tables import Source, open_tables
from fieldbook.sources.workspace import resolve_output_folder


def daily_refresh(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    history: str | None = None,
    as_of: date = REPORT_DATE,
    stamp: str | None = None,
) -> DataFrame:
    """Publish customers, reps and product profiles for `as_of` together and return their counts.

    If a sales `history` is provided, read the trailing year from it instead of the order tables.
    """
    tables = open_tables(spark, source, check=True)
    output = resolve_output_folder(spark, output)
    stamp = stamp or get_refresh_timestamp(as_of)
    return publish.daily_refresh(spark, tables, output, as_of, stamp, history)
