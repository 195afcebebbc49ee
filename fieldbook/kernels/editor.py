"""Replay route editor operations against each day's draft and saved stops."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fieldbook.kernels.indexed_list import IndexedList

EDIT_COLUMNS = ["op", "customer_key", "stored_stop_no", "from_index", "to_index"]
SAVED_STOPS_SCHEMA = pa.schema(
    {
        "rep_id": pa.string(),
        "route_date": pa.date32(),
        "position": pa.int32(),
        "stored_stop_no": pa.int32(),
        "customer_key": pa.string(),
    }
)


class DayDraft:
    """One day's draft route with an undo log back to the last save, so saving needs no copy.

    A stop is a (customer key, stored stop number) pair. The number is None if an edit added it.
    """

    def __init__(self) -> None:
        self.stops, self.undo = IndexedList(), []

    def apply(self, op: str, key: str | None, from_index: int, to_index: int) -> None:
        """Apply one edit. An edit with an out-of-range index is a no-op."""
        size = len(self.stops)
        match op:
            case "toggle" if (index := self.stops.find(key)) is not None:
                self._take(index)
            case "toggle":
                self._put(size, (key, None))
            case "remove" if 0 <= from_index < size:
                self._take(from_index)
            case "move" if 0 <= from_index < size and 0 <= to_index < size:
                self._put(to_index, self._take(from_index))
            case "save":
                self.undo.clear()
            case "leave" if size:
                self.undo.clear()
            case "leave" | "discard":
                self.discard()

    def discard(self) -> None:
        """Roll back all unsaved edits."""
        while self.undo:
            index, removed_stop = self.undo.pop()
            if removed_stop:
                self.stops.insert(index, *removed_stop)
            else:
                self.stops.pop(index)

    def _put(self, index: int, stop: tuple[str, int | None]) -> None:
        self.stops.insert(index, *stop)
        self.undo.append((index, None))

    def _take(self, index: int) -> tuple[str, int | None]:
        stop = self.stops.pop(index)
        self.undo.append((index, stop))
        return stop


def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay a partition's edits and yield the saved stops for each day.

    Rows must be sorted by day and edit order, with each day's 'load' rows first. Those are loaded
    in bulk from column slices; only actual edits are applied row by row.
    """
    drafts = {}
    for batch in batches:
        rep_ids, dates = batch["rep_id"], batch["route_date"]
        ops, keys, stop_numbers, from_indices, to_indices = (
            batch[name].to_pylist() for name in EDIT_COLUMNS
        )
        changes = [
            np.diff(column.dictionary_encode().indices) for column in (rep_ids, dates)
        ]
        for start, end in pairwise(
            [0, *np.flatnonzero(changes[0] | changes[1]) + 1, len(batch)]
        ):
            draft = drafts.setdefault(
                (rep_ids[start].as_py(), dates[start].as_py()), DayDraft()
            )
            load_end = start + ops[start:end].count("load")
            draft.stops.extend(keys[start:load_end], stop_numbers[start:load_end])
            for i in range(load_end, end):
                draft.apply(ops[i], keys[i], from_indices[i], to_indices[i])
        pending_drafts = dict([drafts.popitem()])
        yield _build_saved_stops_batch(drafts)
        drafts = pending_drafts
    yield _build_saved_stops_batch(drafts)


def _build_saved_stops_batch(drafts: dict[tuple, DayDraft]) -> pa.RecordBatch:
    columns = [[] for _ in SAVED_STOPS_SCHEMA]
    for (rep_id, route_date), draft in drafts.items():
        draft.discard()
        size = len(draft.stops)
        stop_numbers = draft.stops.values()
        keys = draft.stops.keys()
        day_columns = (
            [rep_id] * size,
            [route_date] * size,
            range(1, size + 1),
            stop_numbers,
            keys,
        )
        for column, values in zip(columns, day_columns):
            column += values
    return pa.record_batch(columns, SAVED_STOPS_SCHEMA)
