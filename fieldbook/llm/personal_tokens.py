"""Tokenize texts and build the features and edges of a skip-chain CRF graph."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldbook.llm.arrays import offsets_to_row_indices, concat_ranges, run_start_mask
from fieldbook.llm.personal_patterns import LABELS, find_pattern_spans
from fieldbook.llm.skip_chain import SkipChainGraph
from fieldbook.llm.texts import (
    NON_WHITE_SPACE_CLASSES,
    LOW_BYTE_MASKS,
    Texts,
    WordOffsets,
)

# A token is a run of alphanumeric characters, or a run of a single symbol.
TOKEN_CLASS_TABLE = bytes(
    (
        1
        if byte >= 0x80 or chr(byte).isalnum()
        else max(byte, 2) * NON_WHITE_SPACE_CLASSES[byte]
    )
    for byte in range(256)
)
LOWER_CASE_TABLE = bytes(range(256)).lower()
SMALL = 1
CAPITAL = 2
DIGIT = 4
LINE_BREAK = 8
AT_SIGN = 16
CHAR_FLAGS_TABLE = bytes(
    SMALL * (byte >= 0x80 or chr(byte).islower())
    | CAPITAL * bytes([byte]).isupper()
    | DIGIT * bytes([byte]).isdigit()
    | {"\n": LINE_BREAK, "@": AT_SIGN}.get(chr(byte), 0)
    for byte in range(256)
)
SIZE_CLASSES = np.searchsorted([1, 2, 3, 4, 7, 12, 19], np.arange(21))
# Separator types between a token and the previous one, also used as the type of their edge.
GLUED, SPACED, NEW_LINE = range(3)
# Skip edge types: to the next similar token, and to the next REACH mentions of the same token.
SIMILAR, SAME, REACH = 3, 4, 2
LINK_KIND_COUNT = SAME + REACH
MIN_MENTION_BYTES, STEM_BYTES = 3, 5

SHAPE_COUNT = 3 * 128
# A token's features are the shapes and words at these relative offsets. Its own shape comes first.
SHAPE_OFFSETS = (0, -2, -1, 1, 2)
WORD_OFFSETS = range(-4, 3)
MARGIN = 4


class Tokens(NamedTuple):
    """A batch of tokenized texts, with pattern `matches` stored as label, start and end rows."""

    texts: Texts
    places: WordOffsets
    hashes: np.ndarray
    stems: np.ndarray
    shapes: np.ndarray
    linkable: np.ndarray
    matches: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Tokens":
        """Tokenize each text in full. Hashes and stems are case-insensitive for ASCII letters."""
        texts = Texts.of(column)
        normalized = texts.with_ascii_symbols()
        offsets = normalized.words(TOKEN_CLASS_TABLE)
        lowered = Texts(normalized.classes(LOWER_CASE_TABLE), texts.bounds)
        starts = offsets.starts
        sizes = offsets.ends - offsets.starts
        flags = np.bitwise_or.reduceat(normalized.classes(CHAR_FLAGS_TABLE), starts)
        separators = np.where(
            np.roll(flags, 1) & LINE_BREAK, NEW_LINE, starts > np.roll(offsets.ends, 1)
        )
        separators[offsets.bounds[:-1][np.diff(offsets.bounds) > 0]] = NEW_LINE
        capitalized = np.strings.isupper(
            normalized.code_points(starts).astype("<u4").view("<U1")
        )
        size_classes = SIZE_CLASSES.take(sizes, mode="clip")
        shapes = (
            separators << 7
            | size_classes << 4
            | capitalized * (8 | CAPITAL)
            | flags & 7
        )
        linkable = (capitalized | (flags & DIGIT > 0)) & (sizes >= MIN_MENTION_BYTES)
        stems = lowered.eights()[starts] & LOW_BYTE_MASKS[STEM_BYTES] * (
            capitalized & (sizes >= STEM_BYTES)
        )
        candidates = np.flatnonzero(flags & (DIGIT | AT_SIGN))
        matches = _find_pattern_matches(
            texts, np.unique(offsets.bounds.searchsorted(candidates, "right") - 1)
        )
        return cls(
            texts, offsets, lowered.hashes(offsets), stems, shapes, linkable, matches
        )

    def labelled(self, spans: np.ndarray) -> np.ndarray:
        """Return each token's label from the last span that overlaps it, or 0 if none does."""
        span_labels, starts, ends = spans
        first = self.places.ends.searchsorted(starts, "right")
        counts = self.places.starts.searchsorted(ends) - first
        labels = np.zeros(len(self.hashes), np.int64)
        labels[concat_ranges(first, counts)] = np.repeat(span_labels, counts)
        return labels

    def spans(self, labels: np.ndarray) -> np.ndarray:
        """Return (label, start, end) for each same-label run in a line, except symbol-only runs."""
        is_start = run_start_mask(labels) | (self.shapes >> 7 == NEW_LINE)
        first, last = (
            np.flatnonzero(mask & (labels > 0))
            for mask in (is_start, np.roll(is_start, -1))
        )
        spans = np.stack(
            [labels[first], self.places.starts[first], self.places.ends[last]]
        )
        flags = self.shapes * (labels > 0) & (SMALL | CAPITAL | DIGIT)
        return spans[:, np.bitwise_or.reduceat(flags, first) > 0]

    def graph(self, vocabulary: np.ndarray) -> SkipChainGraph:
        """Build a graph linking adjacent tokens and repeated names or numbers within each text.

        Skip edges connect a mention to the next few that are the `SAME` token (case-insensitive)
        or a `SIMILAR` capitalized token with the same prefix. Tokens in an email address get no
        skip edges, so the email label does not propagate. Consecutive identical tokens are not
        treated as adjacent and share the context of the whole run; otherwise a long run of one
        word would reinforce its own label.
        """
        text_ids = offsets_to_row_indices(self.places.bounds)
        known_labels = self.labelled(self.matches)
        is_run_start = run_start_mask(self.hashes, text_ids)
        targets = np.flatnonzero(is_run_start & ~run_start_mask(text_ids))
        separators = self.shapes[targets] >> 7
        edges = [
            targets[separators == sep] + [[-1], [0]]
            for sep in (GLUED, SPACED, NEW_LINE)
        ]
        mentions = np.flatnonzero(self.linkable & (known_labels != LABELS["email"]))
        same_edges = _link_successors(mentions, text_ids, self.hashes, REACH)
        first_mentions = np.setdiff1d(
            mentions[self.stems[mentions] > 0], same_edges[0][1], assume_unique=True
        )
        edges += _link_successors(first_mentions, text_ids, self.stems, 1) + same_edges

        word_ids = (
            np.asarray(pc.index_in(self.hashes, pa.array(vocabulary)).fill_null(-1)) + 1
        )
        features = []
        base_index = 0
        positions = np.cumsum(is_run_start) - 1 + MARGIN * (text_ids + 1)
        for values, cardinality, offsets in (
            (self.shapes, SHAPE_COUNT, SHAPE_OFFSETS),
            (word_ids, len(vocabulary) + 1, WORD_OFFSETS),
        ):
            padded = np.zeros(
                len(text_ids) + MARGIN * len(self.places.bounds), np.int32
            )
            padded[positions[is_run_start]] = values[is_run_start]
            for offset in offsets:
                features.append(padded.take(positions + offset) + base_index)
                base_index += cardinality
        return SkipChainGraph(np.stack(features), known_labels, edges, SIMILAR)


def feature_count(vocabulary: np.ndarray) -> int:
    """Return the size of the feature space for graphs built with the given vocabulary."""
    return len(SHAPE_OFFSETS) * SHAPE_COUNT + len(WORD_OFFSETS) * (len(vocabulary) + 1)


def _link_successors(
    tokens: np.ndarray, text_ids: np.ndarray, keys: np.ndarray, max_steps: int
) -> list:
    """Link each of the ascending `tokens` to the next `max_steps` with the same text and key."""
    tokens = tokens[np.lexsort([keys[tokens], text_ids[tokens]])]
    groups = np.cumsum(run_start_mask(keys[tokens], text_ids[tokens]))
    return [
        tokens[np.flatnonzero(groups[:-step] == groups[step:]) + [[0], [step]]]
        for step in range(1, max_steps + 1)
    ]


def _find_pattern_matches(texts: Texts, candidate_rows: np.ndarray) -> np.ndarray:
    matches = [
        (label, text_start + start, text_start + end)
        for text_start, text_end in zip(
            texts.bounds[candidate_rows], texts.bounds[candidate_rows + 1], strict=True
        )
        for label, start, end in find_pattern_spans(
            texts.data[text_start:text_end].tobytes()
        )
    ]
    return np.array(matches, np.int64).reshape(-1, 3).T
