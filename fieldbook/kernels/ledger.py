"""Processing steps for stateful streams that store their state in pages.

A page is a small table of adjacent keys, stored as a single state value. Spark loads only the pages
that a micro-batch touches, and calls Python once per page instead of once per row. Rows are passed
to and from their page in the `parcel` column, whose payloads are also small compressed tables.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.streaming.state import GroupState

PAGE_SCHEMA = "page binary"
BYTES_PER_BATCH = 32 * 2**20
LINE_COUNTS_SCHEMA = pa.schema(
    {"order_id": pa.string(), "product_id": pa.string(), "lines": pa.int64()}
)
LINE_CHANGES_SCHEMA = LINE_COUNTS_SCHEMA.append(pa.field("cents", pa.int64()))
ORDER_CHANGES_SCHEMA = pa.schema(
    {
        "order_id": pa.string(),
        "lines": pa.int64(),
        "cents": pa.int64(),
        "products": pa.int64(),
    }
)


def pack_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group record versions by `page` and serialize each group into a `parcel`."""
    for table in _coalesce_tables(map(pa.table, batches)):
        yield from _serialize_by_page(table)


def replace_records(
    page: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert the highest `version` of each `number`, and emit the changes as signed `copies`.

    Version ties are broken by record content. A record with a null `order_id` still replaces older
    versions but is not emitted, since it contributes to no aggregate.
    """
    tables = (
        _deserialize_table(payload) for pdf in arrivals for payload in pdf["parcel"]
    )
    previous = latest = None
    for incoming in _coalesce_tables(tables):
        if previous is None:
            previous = _load_state(state, incoming.schema)
            latest = _add_multiplicity(previous, 0)
        combined = pa.concat_tables(
            [latest, _add_multiplicity(incoming, 1)]
        ).combine_chunks()
        # The sort is stable, so a redelivered duplicate sorts after the stored record.
        order = pc.sort_indices(
            combined, [(name, "descending") for name in incoming.column_names]
        )
        first_indices = np.unique(combined["number"].take(order), return_index=True)[1]
        latest = combined.take(order.take(first_indices))
    upserted = latest.filter(pc.equal(latest["copies"], 1))
    if len(upserted):
        _save_state(state, latest.drop_columns("copies"))
        replaced = previous.filter(pc.is_in(previous["number"], upserted["number"]))
        changes = pa.concat_tables([upserted, _add_multiplicity(replaced, -1)])
        changes = changes.drop_columns(["number", "version"]).filter(
            changes["order_id"].is_valid()
        )
        yield pd.DataFrame(
            {"is_line": [page[0]], "parcel": [_serialize_table(changes)]}
        )


def unpack_headers(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Deserialize header payloads and pass line payloads through, aligning both to `schema`."""

    def align_to_schema(table: pa.Table) -> list[pa.RecordBatch]:
        aligned = pa.concat_tables(
            [schema.empty_table(), table], promote_options="default"
        )
        return [
            batch for batch in aligned.select(schema.names).to_batches() if len(batch)
        ]

    for batch in batches:
        yield from align_to_schema(pa.table(batch.filter(batch["is_line"])))
        for payload in batch["parcel"].filter(pc.invert(batch["is_line"])):
            yield from align_to_schema(_deserialize_table(payload.as_py()))


def combine_lines(
    batches: Iterator[pa.RecordBatch], characters: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate signed order lines into `LINE_CHANGES_SCHEMA` payloads, grouped by `page`.

    This map-side combine reduces shuffle volume for orders with many lines. The page key is the
    `order_id` with a suffix of length `characters` removed.
    """
    tables = (
        _deserialize_table(payload.as_py())
        for batch in batches
        for payload in batch["parcel"]
    )
    for table in _coalesce_tables(tables):
        cents = pc.multiply(table["cents"], table["copies"])
        columns = [table["order_id"], table["product_id"], table["copies"], cents]
        changes = _aggregate_net_changes(
            [pa.table(columns, schema=LINE_CHANGES_SCHEMA)], LINE_CHANGES_SCHEMA
        )
        page = pc.utf8_slice_codeunits(changes["order_id"], 0, -characters)
        yield from _serialize_by_page(changes.append_column("page", page))


def tally_orders(
    page: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Aggregate `LINE_CHANGES_SCHEMA` payloads into `ORDER_CHANGES_SCHEMA` rows.

    Lines and cents are additive. An order's distinct product count changes only when a product's
    first line is added or its last is removed, so the state counts lines per order and product.
    """
    old_counts = _load_state(state, LINE_COUNTS_SCHEMA)
    changes = LINE_CHANGES_SCHEMA.empty_table()
    tables = (
        _deserialize_table(payload) for pdf in arrivals for payload in pdf["parcel"]
    )
    for incoming in _coalesce_tables(tables):
        changes = (
            _aggregate_net_changes([changes, incoming], LINE_CHANGES_SCHEMA)
            if len(changes)
            else incoming
        )
    new_counts = _aggregate_net_changes(
        [old_counts, changes.drop_null()], LINE_COUNTS_SCHEMA
    )
    _save_state(state, new_counts)
    product_deltas = [
        _select_key_with_constant(new_counts, "order_id", "products", 1),
        _select_key_with_constant(old_counts, "order_id", "products", -1),
    ]
    yield _aggregate_net_changes(
        [changes, *product_deltas], ORDER_CHANGES_SCHEMA
    ).to_pandas()


def _aggregate_net_changes(tables: list[pa.Table], schema: pa.Schema) -> pa.Table:
    """Group by the schema's string columns, sum the rest, and drop rows whose sums are all zero."""
    keys = [field.name for field in schema if field.type == pa.string()]
    measures = schema.names[len(keys) :]
    grouped = pa.concat_tables(tables, promote_options="default").group_by(
        keys, use_threads=False
    )
    sum_options = pc.ScalarAggregateOptions(min_count=0)
    sums = grouped.aggregate(
        [(name, "sum", sum_options) for name in measures]
    ).rename_columns(schema.names)
    return sums.filter(np.any([sums[name].to_numpy() for name in measures], axis=0))


def _select_key_with_constant(
    table: pa.Table, key: str, name: str, value: int
) -> pa.Table:
    return pa.table({key: table[key], name: pa.repeat(value, len(table))})


def _add_multiplicity(table: pa.Table, multiplicity: int) -> pa.Table:
    return table.append_column("copies", pa.repeat(multiplicity, len(table)))


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small tables into tables of roughly `BYTES_PER_BATCH` bytes."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= BYTES_PER_BATCH:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _serialize_by_page(table: pa.Table) -> list[pa.RecordBatch]:
    """Return one row per `page`, with the remaining columns serialized into `parcel`."""
    indexed = pa.table({"page": table["page"], "row": np.arange(len(table))})
    pages = indexed.group_by("page", use_threads=False).aggregate([("row", "list")])
    content = table.drop_columns("page").combine_chunks()
    payloads = [
        _serialize_table(content.take(indices.values)) for indices in pages["row_list"]
    ]
    return pa.table(
        {"page": pages["page"], "parcel": pa.array(payloads, pa.binary())}
    ).to_batches()


def _load_state(state: GroupState, schema: pa.Schema) -> pa.Table:
    return _deserialize_table(state.get[0]) if state.exists else schema.empty_table()


def _save_state(state: GroupState, table: pa.Table) -> None:
    state.update((_serialize_table(table),))


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
