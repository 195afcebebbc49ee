"""Detect and redact personal data (PII) with a skip-chain conditional random field (CRF).

Regex patterns match unambiguous emails, IP addresses, card numbers and phone numbers. Their tokens
are passed to the CRF as known labels, and it labels the rest: names, street addresses, identifiers,
secrets and less regular forms of the first four. Skip edges link repeated and similar tokens at any
distance, so a name identified once by its context is also detected elsewhere in the text.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import (
    sizes_to_offsets,
    distinct,
    offsets_to_row_indices,
    to_lists,
)
from fieldbook.llm.personal_examples import Example, generate_synthetic_examples
from fieldbook.llm.personal_patterns import KINDS, LABELS
from fieldbook.llm.personal_tokens import (
    LINK_KIND_COUNT,
    SHAPE_COUNT,
    SIMILAR,
    Tokens,
    feature_count,
)
from fieldbook.llm.skip_chain import Field, SkipChainGraph, train
from fieldbook.llm.texts import iter_text_slices

SPANS_SCHEMA = "array<struct<kind string, start long, end long, by_pattern boolean>>"
PASSAGE_CHARS = 600
EXAMPLES_PER_BATCH = 60
MIN_WORD_EXAMPLES = 6
# Initial log-odds against any PII label, and in favour of agreeing with a linked mention.
RARITY, AGREEMENT = 12.0, 12.0
BATCH_BYTES = 1 << 18


class Tagger(NamedTuple):
    """A trained CRF and its vocabulary: the hashes of the words that have their own features."""

    vocabulary: np.ndarray
    field: Field

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "Tagger":
        """Build the vocabulary and train the CRF on labelled examples."""
        batches = list(
            batched(Random(0).sample(examples, len(examples)), EXAMPLES_PER_BATCH)
        )
        tokens = Tokens.of(pa.array([example.text for example in examples]))
        distinct_idx, _ = distinct(
            tokens.hashes, offsets_to_row_indices(tokens.places.bounds)
        )
        word_hashes, doc_freqs = np.unique(
            tokens.hashes[distinct_idx], return_counts=True
        )
        vocabulary = word_hashes[doc_freqs >= MIN_WORD_EXAMPLES]
        graphs = [_build_labelled_graph(batch, vocabulary) for batch in batches]
        return cls(vocabulary, train(_init_random_field(vocabulary), graphs))

    def __call__(self, column: pa.Array) -> pa.Array:
        """Return the PII spans of each text as `SPANS_SCHEMA`."""
        tokens = Tokens.of(column)
        graph, (data, offsets) = tokens.graph(self.vocabulary), tokens.texts
        crf_spans = tokens.spans(self.field.decode(graph) * (graph.known == 0))
        labels, starts, ends = np.concatenate([tokens.matches, crf_spans], axis=1)
        rows = offsets.searchsorted(starts, "right") - 1
        positions = np.stack([offsets[rows], starts, ends])
        positions -= np.flatnonzero(data & 0xC0 == 0x80).searchsorted(positions)
        by_pattern = np.arange(len(rows)) < tokens.matches.shape[1]
        fields = [
            pa.array(KINDS).take(labels - 1),
            *(positions[1:] - positions[0]),
            by_pattern,
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["kind", "start", "end", "by_pattern"]
        )
        sorted_spans = spans.take(np.lexsort([starts, labels, rows]))
        return to_lists(
            sorted_spans, sizes_to_offsets(np.bincount(rows, minlength=len(column)))
        )


class PersonalDataModel(NamedTuple):
    """The arrays of a `Tagger`, broadcast to the executors. The training set bounds their size."""

    arrays: Broadcast

    @property
    def tagger(self) -> Tagger:
        """The tagger, rebuilt from the broadcast arrays on the driver or an executor."""
        vocabulary, *crf_params = self.arrays.value
        return Tagger(vocabulary, Field(*crf_params))

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in the full text, sorted by kind (in `KINDS` order), then by start.

        Offsets are in code points, with an exclusive end. Spans found `by_pattern` may overlap if
        they differ in kind; CRF spans never overlap another span. Null and empty texts have no
        spans. The result depends only on the text, so duplicate rows get the same spans, and a
        token with tied label scores stays unlabelled.
        """

        @F.arrow_udf(SPANS_SCHEMA)
        def personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from (
                    self.tagger(batch[row_slice])
                    for row_slice in iter_text_slices(batch, BATCH_BYTES)
                )

        return personal_data(text)


def fit_personal_data(
    docs: DataFrame, annotated: Sequence[Example] = (), max_passages: int = 4000
) -> PersonalDataModel:
    """Train on synthetic PII injected into at most `max_passages` short passages from `text`.

    Manually `annotated` examples are added to the training set. Passages are sampled by content
    hash, so duplicate rows count once and partitioning has no effect. Null and empty texts are
    skipped, other columns are ignored, and synthetic text supplements a small or empty corpus.
    """
    examples = [
        *generate_synthetic_examples(_passages(docs, max_passages), max_passages),
        *annotated,
    ]
    vocabulary, crf = Tagger.fit(examples)
    return PersonalDataModel(
        docs.sparkSession.sparkContext.broadcast((vocabulary, *crf))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[kind]`. Null text stays null."""

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(
            text, (acc.end + 1).cast("int"), (span.start - acc.end).cast("int")
        )
        chunk = F.when(
            span.start >= acc.end, F.format_string("%s[%s]", preceding_text, span.kind)
        )
        masked = F.concat_ws("", acc.masked, chunk).alias("masked")
        return F.struct(masked, F.greatest(acc.end, span.end).alias("end"))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.masked, F.substr(text, (acc.end + 1).cast("int")))

    sorted_spans = F.array_sort(
        spans, lambda left, right: F.sign(left.start - right.start).cast("int")
    )
    initial = F.struct(F.lit("").alias("masked"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(sorted_spans, initial, mask_span, append_remainder)


def _passages(docs: DataFrame, count: int) -> list[str]:
    """Sample up to `count` passages, prefiltering by hash so no task sends its own top `count`."""
    text_hash = F.xxhash64("text")
    texts = docs.select("text")
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    passages = (
        texts.filter(
            F.shiftright(text_hash, 16) % max(texts.count() // (2 * count), 1) == 0
        )
        .filter(F.col("text") != "")
        .select(F.substring("text", start, PASSAGE_CHARS).alias("passage"))
        .distinct()
    )
    return [
        row.passage
        for row in passages.orderBy(F.xxhash64("passage"), "passage").take(count)
    ]


def _build_labelled_graph(
    examples: Sequence[Example], vocabulary: np.ndarray
) -> tuple[SkipChainGraph, np.ndarray]:
    tokens = Tokens.of(pa.array([example.text for example in examples]))
    spans = [
        (
            LABELS[kind],
            *(text_offset + len(text[:position].encode()) for position in endpoints),
        )
        for (text, annotations), text_offset in zip(examples, tokens.texts.bounds)
        for kind, *endpoints in annotations
    ]
    graph = tokens.graph(vocabulary)
    labels = tokens.labelled(np.array(spans, int).reshape(-1, 3).T)
    return graph, np.where(graph.known, graph.known, labels)


def _init_random_field(vocabulary: np.ndarray) -> Field:
    """Initialize a CRF in which a PII label is unlikely unless a linked mention shares it."""
    is_pii = np.arange(len(KINDS) + 1) > 0
    weights = np.zeros((feature_count(vocabulary), len(is_pii)))
    weights[:SHAPE_COUNT] = -RARITY * is_pii
    potentials = np.zeros((LINK_KIND_COUNT, len(is_pii), len(is_pii)))
    potentials[SIMILAR:] = AGREEMENT * np.diag(is_pii)
    return Field(weights, potentials)
