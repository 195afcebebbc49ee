"""All-to-all exchange of packed records, with a row count linear in the number of nodes.

A message (see `Letters`) is the data that one node sends to another. One row per message would be
quadratic in the number of nodes, so messages are batched into rows called parcels and routed over a
few hops. Each hop resolves one more digit of the target id, as in a butterfly network, and the
fan-out limits how many parcels a node sends per hop.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fieldbook.llm.arrays import sizes_to_offsets, run_start_mask
from fieldbook.llm.texts import Texts

FAN_OUT = 512
MIN_COMPRESSED_BYTES = 1024
PARCELS_SCHEMA = "topic string, node long, envelopes binary, contents binary"
ENVELOPE_DTYPE = np.dtype([("source", "<u4"), ("target", "<u4"), ("size", "<u4")])


class Letters(NamedTuple):
    """A batch of messages, each with a source node, a target node and a binary payload."""

    sources: np.ndarray
    targets: np.ndarray
    contents: Texts

    @classmethod
    def unpack(cls, parcels: pa.Table, topic: str) -> "Letters":
        """Deserialize the messages for `topic` from `parcels`, sorted by source node."""
        topic_parcels = parcels.filter(pc.equal(parcels["topic"], topic))
        envelopes, envelope_offsets = Texts.of(topic_parcels["envelopes"])
        envelopes = envelopes.view(ENVELOPE_DTYPE)
        payload_offsets = sizes_to_offsets(envelopes["size"])
        raw_sizes = np.diff(
            payload_offsets[envelope_offsets // ENVELOPE_DTYPE.itemsize]
        ).tolist()
        data = b"".join(
            map(_maybe_decompress, topic_parcels["contents"].to_pylist(), raw_sizes)
        )
        payloads = Texts(np.frombuffer(data, np.uint8), payload_offsets)
        return cls(envelopes["source"], envelopes["target"], payloads).by(
            envelopes["source"]
        )

    def by(self, keys: np.ndarray) -> "Letters":
        """Return the messages stably sorted by `keys`."""
        order = np.argsort(keys, kind="stable")
        payloads = Texts.of(self.contents.to_arrow().take(order))
        return Letters(self.sources[order], self.targets[order], payloads)

    def pack(self, topic: str, next_hops: np.ndarray) -> pa.Table:
        """Serialize the messages into one parcel per next-hop node."""
        messages = self.by(next_hops)
        next_hops = np.sort(next_hops).astype(np.int64)
        data, payload_offsets = messages.contents
        envelopes = (
            np.column_stack([*messages[:2], np.diff(payload_offsets)])
            .astype("<u4")
            .ravel()
        )
        parcel_offsets = np.append(
            np.flatnonzero(run_start_mask(next_hops)), len(next_hops)
        )
        parcels = {
            "topic": pa.repeat(topic, len(parcel_offsets) - 1),
            "node": next_hops[parcel_offsets[:-1]],
            "envelopes": Texts(
                envelopes.view(np.uint8), parcel_offsets * ENVELOPE_DTYPE.itemsize
            ).to_arrow(),
            "contents": pa.array(
                map(
                    _maybe_compress,
                    np.split(data, payload_offsets[parcel_offsets])[1:-1],
                ),
                pa.binary(),
            ),
        }
        return pa.table(parcels)


class Routes(NamedTuple):
    """Butterfly routing between nodes whose ids have `hops` digits in base `radix`."""

    radix: int
    hops: int

    @classmethod
    def between(cls, num_nodes: int, fan_out: int = FAN_OUT) -> "Routes":
        """Choose the fewest hops that `fan_out` allows, then the smallest sufficient radix."""
        if fan_out < 2:
            raise ValueError("A node must be able to send at least two parcels")
        hops = next(hops for hops in count(1) if fan_out**hops >= num_nodes)
        return cls(next(radix for radix in count(1) if radix**hops >= num_nodes), hops)

    def post(self, topic: str, messages: Letters, hop: int = 1) -> pa.Table:
        """Route messages for the given hop and pack them into parcels."""
        stride = self.radix ** (self.hops - hop)
        next_hops = messages.targets // stride * stride + messages.sources % stride
        return messages.pack(topic, next_hops)

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Forward first-hop parcels until their `node` is the target of their messages."""

        def forward(df: DataFrame, hop: int) -> DataFrame:
            def repack(incoming: pa.Table) -> pa.Table:
                topic = incoming["topic"][0].as_py()
                return self.post(topic, Letters.unpack(incoming, topic), hop)

            return df.groupBy("topic", "node").applyInArrow(repack, PARCELS_SCHEMA)

        for hop in range(2, self.hops + 1):
            parcels = forward(parcels, hop)
        return parcels


def _maybe_compress(data: np.ndarray) -> bytes:
    """Compress large payloads with zstd if it saves space. Spark's codec gains little on prose."""
    raw = data.tobytes()
    if len(raw) < MIN_COMPRESSED_BYTES:
        return raw
    return min(raw, pa.compress(raw, "zstd", asbytes=True), key=len)


def _maybe_decompress(data: bytes, size: int) -> bytes:
    return (
        data if len(data) == size else pa.decompress(data, size, "zstd", asbytes=True)
    )
