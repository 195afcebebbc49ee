"""The declared schema of every input table."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_erp_schema(**columns: DataType) -> StructType:
    """Add the common ERP columns: record number (higher is newer), branch and soft-delete flag."""
    return _table(rec_no=LongType(), branch=TEXT, **columns, deleted=TEXT)


ERP_SCHEMAS = {
    "order_headers": _build_erp_schema(
        order_id=TEXT, customer_id=TEXT, store_id=TEXT, rep_id=TEXT, order_date=TEXT
    ),
    "order_items": _build_erp_schema(
        order_id=TEXT,
        product_id=TEXT,
        amount=DecimalType(18, 2),
        quantity=DecimalType(18, 2),
        invoice_no=TEXT,
    ),
    "customers": _build_erp_schema(
        customer_id=TEXT,
        store_id=TEXT,
        customer_name=TEXT,
        city=TEXT,
        latitude=TEXT,
        longitude=TEXT,
        sales_class=TEXT,
        customer_type=TEXT,
        tax_id=TEXT,
        listed_rep_id=TEXT,
        blocked=TEXT,
    ),
    "reps": _build_erp_schema(rep_id=TEXT, rep_name=TEXT, sector=TEXT),
    "products": _build_erp_schema(product_id=TEXT, description=TEXT),
}

# CDC schema: each row is a record version from either order table. Columns specific to the other
# table are null.
ORDER_CHANGES = _table(
    source_table=TEXT,
    version=LongType(),
    **{
        f.name: f.dataType
        for f in [*ERP_SCHEMAS["order_headers"], *ERP_SCHEMAS["order_items"]]
    },
)

LOOKUP_SCHEMAS = {
    "sectors": _table(
        sector=TEXT,
        rep_ids=TEXT_ARRAY,
        region=TEXT,
        display_name=TEXT,
        home_lat=DoubleType(),
        home_lon=DoubleType(),
        digest=TEXT,
        alias_digests=TEXT_ARRAY,
    ),
    "exclusions": _table(
        kind=TEXT, customer_id=TEXT, store_id=TEXT, sector=TEXT, holiday=DateType()
    ),
    "viewers": _table(
        viewer_id=LongType(),
        role=TEXT,
        viewer_name=TEXT,
        region=TEXT,
        rep_id=TEXT,
        digest=TEXT,
    ),
}

FIELD_SCHEMAS = {
    "visit_rows": _table(sheet=TEXT, row_no=IntegerType(), cells=TEXT_ARRAY),
    "route_stops": _table(
        rep_id=TEXT,
        route_date=DateType(),
        stop_no=IntegerType(),
        customer_key=TEXT,
        customer_name=TEXT,
        city=TEXT,
        lat=DoubleType(),
        lon=DoubleType(),
        monthly_revenue=LongType(),
        sales_class=TEXT,
        mix=DoubleType(),
    ),
    "route_edits": _table(
        seq=LongType(),
        edited_at=TimestampNTZType(),
        rep_id=TEXT,
        route_date=DateType(),
        op=TEXT,
        customer_key=TEXT,
        from_index=IntegerType(),
        to_index=IntegerType(),
        customer_keys=TEXT_ARRAY,
    ),
    "access_requests": _table(
        request_id=LongType(),
        requested_at=TimestampNTZType(),
        kind=TEXT,
        rep_id=TEXT,
        sector=TEXT,
        access_code=TEXT,
    ),
}

SCHEMAS = ERP_SCHEMAS | LOOKUP_SCHEMAS | FIELD_SCHEMAS


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise a `SchemaError` listing every declared column that is missing or of the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")
