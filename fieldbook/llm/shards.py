"""Group large numbers of small records, such as one per word, without a Spark row for each.

Documents are shuffled once into shards of bounded size. Each shard packs requests for its distinct
keys into arrays, which `parcels` routes to the node that owns the key range. The responses are then
cogrouped with the shard. Deduplicating keys per shard limits skew: even a passage that makes up a
third of the corpus sends only one record per shard to its key range.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import run_start_mask
from fieldbook.llm.parcels import FAN_OUT, PARCELS_SCHEMA, Letters, Routes
from fieldbook.llm.texts import Texts

SHARD_BYTES = 3 << 20
SHARDS_PER_TASK = 6
STATE_PREFIX = "note "
FAN_OUT_CONFIG_KEY = "spark.fieldbook.shards.fanOut"


class Topic(NamedTuple):
    """A request type. Its first field is `key`, a uniformly distributed unsigned 64-bit integer.

    `solve` receives all requests in a key range, ordered by shard, and returns one response per
    request. It also receives that range's records for the optional `enclosed` topic, a side input
    that gets no responses.
    """

    name: str
    question: np.dtype
    answer: np.dtype | None = None
    solve: Callable[..., np.ndarray] | None = None
    enclosed: "Topic | None" = None

    def reply(self, messages: pa.Table) -> Letters:
        """Compute the responses to the requests for one key range."""
        requesters, node, (data, offsets) = Letters.unpack(messages, self.name)
        records = [data.view(self.question)]
        if self.enclosed:
            side_input = Letters.unpack(messages, self.enclosed.name).contents.data
            records.append(side_input.view(self.enclosed.question))
        responses = (
            np.asarray(self.solve(*records), self.answer.base).ravel().view(np.uint8)
        )
        offsets = offsets // self.question.itemsize * self.answer.itemsize
        return Letters(node, requesters, Texts(responses, offsets))


def make_duplicate_key_topic(name: str) -> Topic:
    """Create a topic that flags keys `repeated` within a shard or present in multiple shards."""

    def flag_duplicates(requests: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(
            requests["key"], return_inverse=True, return_counts=True
        )
        return requests["repeated"] | (counts[inverse] > 1)

    return Topic(
        name,
        np.dtype([("key", "<u8"), ("repeated", "?")]),
        np.dtype("?"),
        flag_duplicates,
    )


class Shard(NamedTuple):
    """A task's view of one of `count` shards: documents sorted by id, and received messages."""

    number: int
    count: int
    routes: Routes
    docs: pa.Table
    parcels: pa.Table | None

    def ask(self, topic: Topic, **fields: np.ndarray) -> pa.Table:
        """Build request messages, partitioned by key range. Keys must be in ascending order."""
        requests = np.empty(len(fields["key"]), topic.question)
        for name, values in fields.items():
            requests[name] = values
        nodes = ((fields["key"] >> 32) * np.uint64(self.count) >> 32).astype(np.int64)
        starts = np.flatnonzero(run_start_mask(nodes))
        return self._post(topic.name, nodes[starts], requests, starts)

    def answers(self, topic: Topic) -> np.ndarray:
        """Return the responses to this shard's requests, in request order."""
        return self._received(topic.name, topic.answer)

    def note(self, name: str, records: np.ndarray) -> pa.Table:
        """Build a state message that returns with the responses, byte-shuffled for compression."""
        byte_planes = records.view(np.uint8).reshape(-1, records.itemsize).T.ravel()
        return self._post(
            STATE_PREFIX + name, np.array([self.number]), byte_planes, np.array([0])
        )

    def noted(self, name: str, dtype: np.dtype) -> np.ndarray:
        """Return the state this shard saved with `note` in the previous request round."""
        byte_planes = self._received(STATE_PREFIX + name, np.uint8).reshape(
            np.dtype(dtype).itemsize, -1
        )
        return byte_planes.T.ravel().view(dtype)

    def _post(
        self, topic: str, targets: np.ndarray, records: np.ndarray, starts: np.ndarray
    ) -> pa.Table:
        payloads = Texts(
            records.view(np.uint8), np.append(starts, len(records)) * records.itemsize
        )
        sources = np.full_like(targets, self.number)
        return self.routes.post(topic, Letters(sources, targets, payloads))

    def _received(self, topic: str, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(Letters.unpack(self.parcels, topic).contents.data, dtype)


class ShardedCorpus:
    """A sharded corpus with `doc_id`, `text` and the pass-through `carry` columns in struct `rest`.

    Rows with a null id are dropped. All steps of a query reuse a single shuffle of the texts.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        carry: Sequence[str] = (),
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        total_bytes = (
            docs_df.agg(
                F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
            ).first()[0]
            or 0
        )
        parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
        self.count = max(parallelism, total_bytes // shard_bytes + 1)
        self.tasks = max(2 * parallelism, self.count // SHARDS_PER_TASK)
        fan_out = docs_df.sparkSession.conf.get(FAN_OUT_CONFIG_KEY, str(FAN_OUT))
        self.routes = Routes.between(self.count, int(fan_out))
        doc_id = F.col("doc_id").cast("long")
        self.rows = (
            docs_df.filter(doc_id.isNotNull())
            .select(
                F.pmod(F.xxhash64(doc_id), F.lit(self.count)).alias("shard"),
                doc_id.alias("doc_id"),
                "text",
                *([F.struct(*carry).alias("rest")] if carry else []),
            )
            .repartition(self.tasks, "shard")
        )

    def apply(
        self,
        func: Callable[[Shard], pa.Table],
        schema: str,
        messages_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each shard, cogrouped with any messages addressed to it."""
        num_shards, routes = self.count, self.routes

        def process_shard(docs: pa.Table, messages: pa.Table | None) -> pa.Table:
            shard_id = docs["shard"][0].as_py()
            return func(
                Shard(shard_id, num_shards, routes, docs.sort_by("doc_id"), messages)
            )

        shards = self.rows.groupBy("shard")
        if messages_df is None:
            return shards.applyInArrow(lambda docs: process_shard(docs, None), schema)
        return shards.cogroup(messages_df.groupBy("node")).applyInArrow(
            process_shard, schema
        )

    def consult(
        self,
        build_requests: Callable[[Shard], Sequence[pa.Table]],
        topics: Sequence[Topic],
        messages_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run one request-response round across all shards and return the response messages."""
        routes = self.routes

        def handle_requests(messages: pa.Table) -> pa.Table:
            requested = set(messages["topic"].unique().to_pylist())
            responses = [
                routes.post(t.name, t.reply(messages))
                for t in topics
                if t.name in requested
            ]
            state_messages = messages.filter(
                pc.starts_with(messages["topic"], STATE_PREFIX)
            )
            return pa.concat_tables([state_messages, *responses])

        requests_df = self.apply(
            lambda shard: pa.concat_tables(build_requests(shard)),
            PARCELS_SCHEMA,
            messages_df,
        )
        by_node = (
            routes.deliver(requests_df).repartition(self.tasks, "node").groupBy("node")
        )
        return routes.deliver(by_node.applyInArrow(handle_requests, PARCELS_SCHEMA))
