"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first normalised by `deobfuscation`, then scored by a logistic regression over cues: words
and word prefixes that predict toxicity in the labelled sample. Each cue has a presence feature and
a density feature, both with non-negative weights. The text is the model's only input.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import distinct, mix, offsets_to_row_indices
from fieldbook.llm.deobfuscation import Deobfuscator, learn_character_model
from fieldbook.llm.documents import labelled_sample
from fieldbook.llm.learning import Adam, prior_log_odds, sigmoid
from fieldbook.llm.texts import (
    LETTER_CLASSES,
    LOW_BYTE_MASKS,
    Texts,
    split_batches,
    iter_text_slices,
)
from fieldbook.sources.workspace import materialize

STEM_BYTES = (3, 4, 5, 6)
SHORT_TEXT_BYTES = 500
MIN_TOXIC_DOCUMENTS = 2
MIN_PRECISION = 0.3
MIN_EVIDENCE = 8.0
STEPS, LEARNING_RATE, RIDGE = 400, 0.1, 0.25
FILTER_BITS = 20
RESTORE_BATCH_BYTES = 4 << 20


class ToxicityModel(NamedTuple):
    """A fitted model: the broadcast character model, sorted cue hashes, weights and bias."""

    characters: Broadcast
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def restore(self, text: Column | str) -> Column:
        """Deobfuscate the full text. Nulls become empty strings."""

        @F.arrow_udf("string")
        def deobfuscate_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self._restored(columns)

        return deobfuscate_batches(text)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""

        @F.arrow_udf("double")
        def score_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in self._restored(columns):
                for row_slice in iter_text_slices(column):
                    rows, features, values = extract_cue_features(
                        column[row_slice], self.cues
                    )
                    weighted_sums = np.bincount(
                        rows, values * self.weights[features], len(column[row_slice])
                    )
                    yield pa.array(sigmoid(self.bias + weighted_sums))

        return score_batches(text)

    def _restored(self, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(self.characters.value)
        for column in columns:
            for row_slice in iter_text_slices(column, RESTORE_BATCH_BYTES):
                yield deobfuscator(column[row_slice])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all `docs` and the classifier on at most `max_labelled` of them.

    Rows with a null id or label are excluded from the training sample, ids are deduplicated, and
    other columns are ignored. If no cue is selected, every text gets the smoothed positive rate.
    """
    char_model = docs.sparkSession.sparkContext.broadcast(learn_character_model(docs))
    model = ToxicityModel(char_model, np.zeros(0, np.uint64), np.zeros(0), 0.0)
    sample = labelled_sample(docs, labels, label, max_labelled)
    sample = materialize(
        sample.select(
            F.col("doc_id").cast("long"), "label", model.restore("text").alias("text")
        )
    )
    metadata = sample.select("doc_id", "label", F.octet_length("text").alias("size"))
    doc_ids, targets, sizes = (
        c.to_numpy() for c in metadata.toArrow().sort_by("doc_id").columns
    )
    cues = _select_cues(sample, (sizes[targets == 1].sum() + 1) / (sizes.sum() + 2))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, features, values = extract_cue_features(batch["text"], cues)
            doc_id = batch["doc_id"].take(rows)
            yield pa.record_batch(
                {"doc_id": doc_id, "cue": features, "strength": values}
            )

    feature_table = sample.mapInArrow(
        extract_features, "doc_id long, cue long, strength double"
    ).toArrow()
    feature_table = feature_table.sort_by(
        [("doc_id", "ascending"), ("cue", "ascending")]
    )
    doc_id, features, values = (column.to_numpy() for column in feature_table.columns)
    params = _fit_weights(
        doc_ids.searchsorted(doc_id), features, values, targets, 2 * len(cues)
    )
    return ToxicityModel(char_model, cues, *params)


def extract_cue_features(
    column: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO text-by-feature matrix: presence of each sorted cue, then densities."""
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    prefilter[cues >> (64 - FILTER_BITS)] = True
    rows, hashes = _extract_candidate_cues(column)
    candidates = np.flatnonzero(
        prefilter.take((hashes >> (64 - FILTER_BITS)).view(np.int64))
    )
    cue_idx = cues.searchsorted(hashes[candidates])
    is_match = cues.take(cue_idx, mode="clip") == hashes[candidates]
    rows = rows[candidates[is_match]]
    cue_idx = cue_idx[is_match]
    first_idx, group_ids = distinct(rows, cue_idx)
    rows = rows[first_idx]
    cue_idx = cue_idx[first_idx]
    tf = _dampen_counts(np.bincount(group_ids))
    density = tf / np.sqrt(
        1 + np.asarray(pc.binary_length(column))[rows] / SHORT_TEXT_BYTES
    )
    return (
        np.tile(rows, 2),
        np.append(cue_idx, cue_idx + len(cues)),
        np.append(tf**0.5, density),
    )


def _dampen_counts(counts: np.ndarray) -> np.ndarray:
    """Return sublinear term frequencies, rounded to 1/256 so that sums are exact in any order."""
    return np.rint(256 * (1 + np.log(counts))) / 256


def _extract_candidate_cues(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased word and word prefix."""
    texts = Texts.of(pc.utf8_lower(column)).with_ascii_symbols()
    words = texts.words(LETTER_CLASSES)
    word_rows = offsets_to_row_indices(words.bounds)
    prefixes = texts.eights()[words.starts]
    rows, hashes = [word_rows], [texts.hashes(words)]
    for prefix_length in STEM_BYTES:
        eligible = np.flatnonzero(words.ends - words.starts >= prefix_length)
        rows.append(word_rows[eligible])
        hashes.append(mix(prefixes[eligible] & LOW_BYTE_MASKS[prefix_length]))
    return np.concatenate(rows), np.concatenate(hashes)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows, hashes = _extract_candidate_cues(batch["text"])
        cues, cue_idx = np.unique(hashes.view(np.int64), return_inverse=True)
        pair_keys, tf = np.unique(cue_idx * len(batch) + rows, return_counts=True)
        cue_idx, rows = np.divmod(pair_keys, len(batch))
        is_toxic, tf = np.asarray(batch["label"])[rows], _dampen_counts(tf)
        sums = [
            np.bincount(cue_idx, x).astype(float) for x in (is_toxic, is_toxic * tf, tf)
        ]
        yield pa.record_batch([cues, *sums], ["cue", "documents", "toxic", "uses"])


def _select_cues(sample: DataFrame, base_rate: float) -> np.ndarray:
    """Select cues overrepresented in the sample's toxic texts by binomial log-likelihood ratio."""
    toxic_tf, total_tf = F.col("toxic"), F.col("uses")
    nontoxic_tf = total_tf - toxic_tf
    llr = toxic_tf * F.log(toxic_tf / total_tf / float(base_rate)) + F.coalesce(
        nontoxic_tf * F.log(nontoxic_tf / total_tf / float(1 - base_rate)), F.lit(0)
    )
    selected_cues = (
        sample.mapInArrow(
            _count_cues, "cue long, documents double, toxic double, uses double"
        )
        .groupBy("cue")
        .agg(*[F.sum(name).alias(name) for name in ("documents", "toxic", "uses")])
        .filter(toxic_tf > float(max(MIN_PRECISION, base_rate)) * total_tf)
        .filter((F.col("documents") >= MIN_TOXIC_DOCUMENTS) & (llr >= MIN_EVIDENCE))
        .select("cue")
    )
    return np.sort(selected_cues.toArrow()["cue"].to_numpy().view(np.uint64))


def _fit_weights(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression with non-negative weights on a sparse matrix."""
    weights = np.zeros(n_features)
    bias = np.array([prior_log_odds(labels)])
    optimiser = Adam([weights, bias], LEARNING_RATE)
    for _ in range(STEPS if n_features else 0):
        errors = (
            sigmoid(bias + np.bincount(rows, values * weights[features], len(labels)))
            - labels
        )
        gradients = (
            np.bincount(features, values * errors[rows], n_features) + RIDGE * weights
        )
        optimiser.step([gradients, errors.sum(keepdims=True)])
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
