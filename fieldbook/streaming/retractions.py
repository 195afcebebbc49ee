"""Convert a CDC feed of record versions into additive deltas (insertions and retractions)."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.state import GroupStateTimeout

from fieldbook.functions.numbers import MONEY_TYPE, null_to_zero
from fieldbook.kernels import ledger
from fieldbook.operators.erp import is_usable
from fieldbook.operators.skew import lookup
from fieldbook.rules import CUSTOMER_KEY_COLUMNS

RECORD_BUCKET_BITS = 13
# Orders whose IDs differ only in this many trailing characters share a state bucket.
ORDER_BUCKET_CHARS = 3
# Spark limits Arrow batches by row count, and a single row here can hold an entire bucket.
SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 2000}

HEADER_FIELDS = [
    "order_id",
    "branch",
    *CUSTOMER_KEY_COLUMNS,
    "rep_id",
    "order_date",
    "deleted",
]
SIGNED_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_FIELDS, pa.string())
    | {"copies": pa.int64(), "parcel": pa.binary()}
)
PAYLOAD_SCHEMA = "page long, parcel binary"


def to_signed_records(change_feed: DataFrame) -> DataFrame:
    """Emit new order record versions with `copies` of +1, and retract superseded ones with -1.

    Records are keyed by `source_table` and `rec_no`, and only the highest `version` is kept.
    Duplicate and stale versions emit nothing. Conflicting deliveries of a version are resolved
    deterministically, regardless of arrival order. Rows with a null key or version are dropped.
    Each state bucket (`page`) covers a fixed range of record numbers, so its size stays bounded.

    Headers are emitted as rows. Line items are reduced to their contribution to the order and
    emitted as one binary payload (`parcel`) per bucket, for `compute_order_deltas` to consume.
    """

    def pack_table_versions(table: str, *value_columns: Column) -> DataFrame:
        records = change_feed.where(F.col("source_table") == table).dropna(
            subset=["rec_no", "version"]
        )
        bucket = F.shiftright("rec_no", RECORD_BUCKET_BITS).alias("page")
        versions = records.select(
            bucket, F.col("rec_no").alias("number"), "version", *value_columns
        )
        is_line = F.lit(table == "order_items")
        return versions.mapInArrow(ledger.pack_versions, PAYLOAD_SCHEMA).withColumn(
            "is_line", is_line
        )

    is_invoiced = is_usable("order_items") & (F.trim("invoice_no") != "")
    headers = pack_table_versions(
        "order_headers", *[F.trim(name).alias(name) for name in HEADER_FIELDS]
    )
    line_items = pack_table_versions(
        "order_items",
        F.when(is_invoiced, F.trim("order_id")).alias("order_id"),
        F.trim("product_id").alias("product_id"),
        (null_to_zero("amount") * 100).cast("bigint").alias("cents"),
    )
    signed_payloads = (
        line_items.union(headers)
        .groupBy("is_line", "page")
        .applyInPandasWithState(
            ledger.replace_records,
            "is_line boolean, parcel binary",
            ledger.PAGE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    unpack_headers = partial(ledger.unpack_headers, schema=SIGNED_RECORDS_SCHEMA)
    return signed_payloads.mapInArrow(
        unpack_headers, from_arrow_schema(SIGNED_RECORDS_SCHEMA)
    ).withColumn(
        "source_table",
        F.when(F.isnull("parcel"), "order_headers").otherwise("order_items"),
    )


def compute_order_deltas(signed_items: DataFrame) -> DataFrame:
    """Compute per-order deltas of invoiced `lines`, `cents` and `products` from item payloads."""
    combine_lines = partial(ledger.combine_lines, characters=ORDER_BUCKET_CHARS)
    bucketed_payloads = signed_items.select("parcel").mapInArrow(
        combine_lines, "page string, parcel binary"
    )
    return bucketed_payloads.groupBy("page").applyInPandasWithState(
        ledger.tally_orders,
        from_arrow_schema(ledger.ORDER_CHANGES_SCHEMA),
        ledger.PAGE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def net_invoiced_orders(signed_orders: DataFrame, order_deltas: DataFrame) -> DataFrame:
    """Sum signed headers and order deltas into net orders, as in `build_invoiced_orders`."""
    headers = signed_orders.groupBy(
        "order_id", *CUSTOMER_KEY_COLUMNS, "rep_id", "order_date"
    ).agg(F.sum("copies").alias("copies"))
    order_totals = order_deltas.groupBy("order_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.col("cents").cast("decimal(19,0)")).alias("cents"),
        F.sum("products").alias("product_count"),
    )
    return (
        lookup(
            headers.where("copies > 0"),
            order_totals.where("line_count > 0"),
            "order_id",
            "inner",
        )
        .withColumn("amount", (F.col("cents") * F.col("copies") / 100).cast(MONEY_TYPE))
        .drop("cents", "copies")
    )
