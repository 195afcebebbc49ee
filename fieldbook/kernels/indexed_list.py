"""A list with key lookup and positional insert and delete that avoid full scans and shifts."""

from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from itertools import accumulate, chain
from operator import attrgetter

BLOCK_SIZE = 512


@dataclass(eq=False)
class Block:
    """A chunk of consecutive entries, whose `rank` is its index in the block list."""

    keys: list
    values: list
    rank: int = 0


class IndexedList:
    """A list of key-value entries stored in blocks, with a Fenwick tree over the block sizes.

    Each operation touches one block and O(log n) tree nodes. An insert rebuilds the tree only when
    a block reaches twice the block size and is split. Duplicate keys are allowed.
    """

    def __init__(self, block_size: int = BLOCK_SIZE) -> None:
        self._block_size, self._size = block_size, 0
        self._blocks, self._tree = [Block([], [])], [0, 0]
        self._holders: dict[Hashable, dict[Block, int]] = {}

    def __len__(self) -> int:
        return self._size

    def keys(self) -> Iterable:
        """Iterate over the keys in list order."""
        return chain.from_iterable(block.keys for block in self._blocks)

    def values(self) -> Iterable:
        """Iterate over the values in list order."""
        return chain.from_iterable(block.values for block in self._blocks)

    def extend(self, keys: list, values: list) -> None:
        """Append entries in bulk."""
        for start in range(0, len(keys), self._block_size):
            chunk = slice(start, start + self._block_size)
            self._blocks.append(Block(keys[chunk], values[chunk]))
            self._hold(self._blocks[-1], keys[chunk], 1)
        if keys:
            self._size += len(keys)
            self._rebuild()

    def find(self, key: Hashable) -> int | None:
        """Return the index of the first entry with `key`, or None if there is none."""
        if key not in self._holders:
            return None
        block = min(self._holders[key], key=attrgetter("rank"))
        index, node = block.keys.index(key), block.rank
        while node:
            index = index + self._tree[node]
            node = node & (node - 1)
        return index

    def insert(self, index: int, key: Hashable, value: object) -> None:
        """Insert an entry at `index`, where `0 <= index <= len(self)`."""
        block, offset = self._locate(index)
        block.keys.insert(offset, key)
        block.values.insert(offset, value)
        self._count(block, key, 1)
        if len(block.keys) == 2 * self._block_size:
            self._split(block)

    def pop(self, index: int) -> tuple:
        """Remove and return the key and value at `index`, where `0 <= index < len(self)`."""
        block, offset = self._locate(index)
        self._count(block, block.keys[offset], -1)
        return block.keys.pop(offset), block.values.pop(offset)

    def _locate(self, index: int) -> tuple[Block, int]:
        """Return the last block starting at or before `index`, and the offset within it."""
        rank, max_rank = 0, len(self._blocks) - 1
        for level in reversed(range(max_rank.bit_length())):
            node = rank + (1 << level)
            if node <= max_rank and self._tree[node] <= index:
                rank, index = node, index - self._tree[node]
        return self._blocks[rank], index

    def _count(self, block: Block, key: Hashable, delta: int) -> None:
        self._size += delta
        self._hold(block, [key], delta)
        node = block.rank + 1
        while node < len(self._tree):
            self._tree[node] += delta
            node += node & -node

    def _hold(self, block: Block, keys: list, delta: int) -> None:
        for key in keys:
            counts_by_block = self._holders.setdefault(key, {})
            if count := counts_by_block.pop(block, 0) + delta:
                counts_by_block[block] = count
            elif not counts_by_block:
                del self._holders[key]

    def _split(self, block: Block) -> None:
        midpoint = self._block_size
        new_block = Block(block.keys[midpoint:], block.values[midpoint:])
        del block.keys[midpoint:], block.values[midpoint:]
        self._hold(block, new_block.keys, -1)
        self._hold(new_block, new_block.keys, 1)
        self._blocks.insert(block.rank + 1, new_block)
        self._rebuild()

    def _rebuild(self) -> None:
        self._blocks = [block for block in self._blocks if block.keys]
        for rank, block in enumerate(self._blocks):
            block.rank = rank
        offsets = [0, *accumulate(len(block.keys) for block in self._blocks)]
        self._tree = [
            total - offsets[node & (node - 1)] for node, total in enumerate(offsets)
        ]
