"""A SentencePiece model file as arrays that tasks can use."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

# Field numbers and values of the model file's protocol buffer.
TRAINER, NORMALIZER = 2, 3
MODEL_TYPE, UNIGRAM, BPE = 3, 1, 2
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES = 2, 3, 4


class PieceModel(NamedTuple):
    """The vocabulary. Spaces stand in the place of the space mark throughout.

    `matchable` are the ids of the pieces that text can match, and `spellings` their code points,
    padded with -1. `surfaces` is what each id decodes to. For a merge-based model, `timelines`
    holds how each piece is put together: the score of the next merge, and its outermost parts.
    """

    matchable: np.ndarray
    spellings: np.ndarray
    scores: np.ndarray
    surfaces: list[bytes]
    byte_ids: np.ndarray
    unknown: int
    merge_based: bool
    joins: np.ndarray
    join_scores: np.ndarray
    timelines: np.ndarray

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves two adjacent pieces as they are.

        Their merges are replayed in order of score, leftmost first. The pair stands unless a merge
        of the two parts that touch comes first at some point.
        """
        stands = np.ones(len(left), bool)
        going = np.arange(len(left))
        done_left = np.zeros_like(left)
        done_right = np.zeros_like(right)
        while len(going):
            one = self.timelines[left[going], done_left[going]]
            other = self.timelines[right[going], done_right[going]]
            touching = one["last"].astype(np.int64) * len(self.scores) + other["first"]
            place = np.minimum(self.joins.searchsorted(touching), len(self.joins) - 1)
            across = np.where(
                self.joins[place] == touching, self.join_scores[place], -np.inf
            )
            stands[going] = (across <= one["next"]) | (across < other["next"])
            done_left[going] += one["next"] >= other["next"]
            done_right[going] += one["next"] < other["next"]
            going = going[
                stands[going] & (np.maximum(one["next"], other["next"]) > -np.inf)
            ]
        return stands


def load_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model with byte fallback that leaves text as it is."""
    serialized = Path(path).read_bytes()
    library = SentencePieceProcessor(model_proto=serialized)
    trainer, normalizer = (
        dict(
            _fields(
                b"".join(
                    value for number, value in _fields(serialized) if number == part
                )
            )
        )
        for part in (TRAINER, NORMALIZER)
    )
    ids = list(range(len(library)))
    spelled = [piece.replace(SPACE_MARK, " ") for piece in library.id_to_piece(ids)]
    scores = np.array(library.get_score(ids), np.float32)
    byte_ids = np.flatnonzero(library.is_byte(ids))
    kinds = library.is_control, library.is_unknown, library.is_unused, library.is_byte
    pieces = {
        spelled[id_]: int(id_)
        for id_ in np.flatnonzero(~np.any([k(ids) for k in kinds], 0))
    }
    kind = trainer.get(MODEL_TYPE, UNIGRAM)
    if (
        kind not in (UNIGRAM, BPE)
        or len(byte_ids) != 256
        or normalizer.get(CHARACTER_MAP)
        or normalizer.get(SQUEEZE_SPACES, 1)
        or not normalizer.get(DUMMY_PREFIX, 1)
        or any(" " in piece.lstrip(" ") for piece in pieces)
    ):
        raise ValueError(
            f"{path} is not a word-splitting model that encodes text without loss"
        )

    surfaces = [
        piece.encode() * (pieces.get(piece) == id_) for id_, piece in enumerate(spelled)
    ]
    surfaces[library.unk_id()] = UNKNOWN_TEXT.encode()
    for byte, id_ in enumerate(byte_ids):
        surfaces[id_] = bytes([byte])
    scores[library.unk_id()] = scores[list(pieces.values())].min() - UNKNOWN_PENALTY
    longest = max(map(len, pieces))
    timelines = np.empty(
        (len(ids), longest), [("next", "f4"), ("first", "i4"), ("last", "i4")]
    )
    timelines[:] = -np.inf, library.unk_id(), library.unk_id()
    joins, matchable = {-1: -np.inf}, dict(pieces)
    if kind == BPE:
        score_of = {piece: float(scores[id_]) for piece, id_ in pieces.items()}
        for piece, id_ in pieces.items():
            merges = _trace_merges(piece, score_of)
            steps = [
                (score, pieces.get(a, -1), pieces.get(b, -1)) for score, a, b in merges
            ]
            timelines[id_, : len(steps)] = steps
            if steps[-1][1] != id_:
                del matchable[piece]
            elif len(steps) > 1:
                score, first, last = steps[-2]
                joins[first * len(ids) + last] = score
    spellings = np.full((len(matchable), longest), -1, np.int32)
    for row, piece in zip(spellings, matchable, strict=True):
        row[: len(piece)] = list(map(ord, piece))
    keys, values = (
        np.array(column) for column in zip(*sorted(joins.items()), strict=True)
    )
    return PieceModel(
        np.array(list(matchable.values())),
        spellings,
        scores,
        surfaces,
        byte_ids,
        library.unk_id(),
        kind == BPE,
        keys,
        values,
        timelines,
    )


def _trace_merges(
    piece: str, scores: dict[str, float]
) -> Iterator[tuple[float, str, str]]:
    """Before each merge of a piece's characters, and after the last: its score and outer parts."""
    parts = list(piece)
    while True:
        offers = [
            scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)
        ]
        best = max(offers, default=-np.inf)
        yield best, parts[0], parts[-1]
        if best == -np.inf:
            return
        place = offers.index(best)
        parts[place : place + 2] = [parts[place] + parts[place + 1]]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The number and value of each field of a protocol buffer."""
    at = 0

    def varint() -> int:
        nonlocal at
        at += 1
        byte = message[at - 1]
        return byte if byte < 0x80 else byte & 0x7F | varint() << 7

    while at < len(message):
        number, wire_type = divmod(varint(), 8)
        if wire_type == 0:
            yield number, varint()
        else:
            size = varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield number, message[at : at + size]
            at += size
