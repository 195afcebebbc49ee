"""Tokenize with a `tokenizers` file, caching by word so that cost scales with distinct words."""

import json
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fieldbook.llm.arrays import from_lists
from fieldbook.llm.texts import ChunkCache, Texts, split_batches, iter_text_slices

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZE_BATCH_BYTES = 6 << 20
BYTES_PER_CALL = 1 << 13
PLAIN_WORD_PATTERN = r"\A[ \n]\pL+\z"
# How byte-level vocabularies represent a space and a newline.
BYTE_LEVEL_SPACES = ("Ġ", "Ċ")
# Pre-tokenization regex used by vocabularies with an end-of-word suffix.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class BroadcastTokenizer:
    """A tokenizer read once on the driver and broadcast, so executors do not need the file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text("utf-8")
        self.ids = _get_vocab_size(json.loads(definition))
        self.shared = spark.sparkContext.broadcast({"definition": definition})

    def documents(
        self, batches: Iterator[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield size-bounded batches with token ids and row offsets, appending `end_id` per text.

        The encoder is stored in the broadcast value so workers reuse its word cache across tasks.
        """
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        for batch in split_batches(batches, TOKENIZE_BATCH_BYTES):
            ids, offsets = state["encoder"](batch["text"])
            yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )


class Encoder:
    """A caching encoder whose output matches `tokenizers` with `add_special_tokens=False`."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.stops = _get_safe_delimiters(config)
        # Each word has one boundary token: the last (suffix) or else the first (whitespace prefix).
        self.suffix = config["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marked[list(vocabulary.values())] = [
            (
                token.endswith(self.suffix)
                if self.suffix
                else token.startswith(BYTE_LEVEL_SPACES)
            )
            for token in vocabulary
        ]
        self.cache = ChunkCache(self._encode)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return untruncated token ids and their row offsets. Null texts produce no tokens."""
        texts = Texts.of(column)
        packed = self.cache(
            texts, _find_word_ends(texts, self.stops) if self.stops else texts.bounds
        )
        return (
            packed.data.view(TOKEN_ID_DTYPE),
            packed.bounds // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode(self, chunks: pa.Array) -> pa.Array:
        is_word = np.asarray(
            pc.match_substring_regex(chunks.view(pa.string()), PLAIN_WORD_PATTERN)
        )
        is_word = is_word & bool(self.stops)
        strategies = (chunks.filter(~is_word), self._each), (
            chunks.filter(is_word),
            self._all,
        )
        encoded = [
            pack_ids(*encode(subset[rows]))
            for subset, encode in strategies
            for rows in iter_text_slices(subset, BYTES_PER_CALL)
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(is_word, kind="stable").argsort()
        )

    def _each(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = [chunk.decode(errors="replace") for chunk in np.asarray(chunks)]
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return from_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )

    def _all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as one string, which is much faster, then split at boundary tokens."""
        ids, _ = self._each(pa.array([Texts.of(words).data.tobytes()]))
        boundaries = np.flatnonzero(self.marked[ids])
        if len(boundaries) != len(words):
            return self._each(words)
        return ids, (
            np.append(0, boundaries + 1)
            if self.suffix
            else np.append(boundaries, len(ids))
        )


def pack_ids(
    ids: np.ndarray, offsets: np.ndarray, kind: np.dtype = TOKEN_ID_DTYPE
) -> pa.Array:
    """Pack each row's token ids into a binary column, as little-endian uint32 by default."""
    return Texts(
        ids.astype(kind, copy=False).view(np.uint8), offsets * kind.itemsize
    ).to_arrow()


def _get_vocab_size(definition: dict) -> int:
    """Return the max token id + 1 without building the tokenizer, which would retain tens of MB."""
    vocabulary = definition["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max([*ids, *(token["id"] for token in definition["added_tokens"])]) + 1


def _get_safe_delimiters(definition: dict) -> bytes:
    """Return the punctuation that is safe to split on, or empty bytes if tokens can span words."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    collapse_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    first = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    is_byte_level = first.get("use_regex") and not first.get("add_prefix_space")
    uses_word_pattern = (
        first.get("pattern") == {"Regex": WORD_PATTERN}
        and first["behavior"] == "Removed"
    )
    added_tokens = definition["added_tokens"]
    reserved_chars = set("".join(token["content"] for token in added_tokens))
    can_split = (
        (is_byte_level or uses_word_pattern)
        and all(
            step["type"] in ("NFC", "Lowercase") or step == collapse_spaces
            for step in steps
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and reserved_chars.isdisjoint(" \n")
    )
    return (
        "".join(sorted(set(string.punctuation) - reserved_chars)).encode()
        if can_split
        else b""
    )


def _find_word_ends(texts: Texts, delimiters: bytes) -> np.ndarray:
    """Find offsets of spaces or newlines after a word, and of delimiters after an ASCII letter."""
    # The low flag bits mark the boundary types a byte can start; the high bits, those it can precede.
    groups = [b" \n", delimiters, range(33, 256), string.ascii_letters.encode()]
    table = bytes(
        sum((byte in x) << bit for bit, x in enumerate(groups)) for byte in range(256)
    )
    flags = texts.classes(table)
    ends = np.flatnonzero(flags[:-1] >> 2 & flags[1:] != 0) + 1
    multibyte = np.flatnonzero(texts.data[ends - 1] >= 0x80)
    return np.delete(
        ends, multibyte[np.isin(texts.data[ends[multibyte] - 2], UNICODE_SPACE_BYTES)]
    )
