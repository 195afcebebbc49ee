"""Bucket the order header and line tables so that daily jobs avoid repeating the same shuffle.

Every sales job joins or groups the two order tables by order ID, which is its largest shuffle.
Reading copies bucketed by order ID eliminates that shuffle.
"""

from collections import ChainMap

from pyspark.sql import SparkSession

from fieldbook.operators.erp import ORDER_KEY_COLUMNS, TRIMMED, trim_text
from fieldbook.sources.tables import Tables


def bucket_orders(tables: Tables, prefix: str, buckets: int) -> None:
    """Save both order tables to the catalog as new bucketed tables named `<prefix>_<table>`.

    Each bucket is read by one task, so use about one bucket per 256 MB of order lines.
    """
    for name in ORDER_KEY_COLUMNS:
        trimmed_df = trim_text(tables[name]).withMetadata("order_id", {TRIMMED: True})
        partitioned_df = trimmed_df.filter("order_id IS NOT NULL").repartition(
            buckets, "order_id"
        )
        writer = partitioned_df.write.bucketBy(buckets, "order_id").sortBy("order_id")
        writer.saveAsTable(f"{prefix}_{name}", format="parquet")


def read_bucketed_source(spark: SparkSession, prefix: str, tables: Tables) -> Tables:
    """Return `tables` with the order tables overridden by those saved by `bucket_orders`."""
    return ChainMap(
        {name: spark.table(f"{prefix}_{name}") for name in ORDER_KEY_COLUMNS}, tables
    )
