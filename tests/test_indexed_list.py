"""Tests that the route editor's IndexedList matches a built-in list, with sublinear edit cost."""

import time
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbook.kernels.editor import DayDraft
from fieldbook.kernels.indexed_list import IndexedList

KEYS = "abcdef"
EDIT_OPERATIONS = st.tuples(
    st.sampled_from(["insert", "insert", "pop", "pop", "extend"]),
    st.integers(0, 1000),
    st.text(KEYS, min_size=1, max_size=9),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDIT_OPERATIONS, max_size=80), st.integers(1, 4))
def test_matches_builtin_list(operations, block_size):
    actual, expected = IndexedList(block_size), []
    for value, (op, position, keys) in enumerate(operations):
        if op == "extend":
            actual.extend(list(keys), [value] * len(keys))
            expected += [(key, value) for key in keys]
        elif op == "insert":
            actual.insert(position % (len(expected) + 1), keys[0], value)
            expected.insert(position % (len(expected) + 1), (keys[0], value))
        elif expected:
            assert actual.pop(position % len(expected)) == expected.pop(
                position % len(expected)
            )
        expected_keys = [key for key, _ in expected]
        assert (len(actual), list(zip(actual.keys(), actual.values()))) == (
            len(expected),
            expected,
        )
        for key in KEYS:
            assert actual.find(key) == (
                expected_keys.index(key) if key in expected_keys else None
            )


def measure_seconds_per_edit(num_stops: int, num_edits: int = 20_000) -> float:
    """Return mean CPU seconds per edit when one customer has a third of the stops and toggles."""
    rng, draft = Random(0), DayDraft()
    keys = [str(i * (i % 3 > 0)) for i in range(num_stops)]
    draft.stops.extend(keys, list(range(num_stops)))
    ops = rng.choices(
        ["toggle", "move", "remove", "save", "discard"], [4, 4, 1, 1, 1], k=num_edits
    )
    edits = [
        (op, rng.choice(keys), *rng.choices(range(num_stops // 2), k=2)) for op in ops
    ]
    start = time.process_time()
    for edit in edits:
        draft.apply(*edit)
    return (time.process_time() - start) / num_edits


def test_edit_time_scales_sublinearly_with_stop_count():
    assert measure_seconds_per_edit(500_000) < 8 * measure_seconds_per_edit(10_000)
