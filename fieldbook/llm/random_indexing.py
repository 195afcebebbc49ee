"""Random-indexing word embeddings and pooled document features.

Each word has a sparse random index vector of +1 and -1 entries, derived from its hash. Its
embedding is the sum of its neighbours' index vectors across the corpus, so words with similar
contexts get similar embeddings. Hashing words into `BUCKETS` rows keeps the table size fixed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import offsets_to_row_indices, run_start_mask
from fieldbook.llm.texts import LETTER_DIGIT_SYMBOL_CLASSES, Texts, split_batches

BUCKETS = 1 << 16
DIMENSIONS = 32
NON_ZEROS = 2
POOLED_SIZE = 2 * DIMENSIONS + 3
WORDS_PER_BATCH = 4096
AXIS_COLUMNS = [f"axis_{dim}" for dim in range(DIMENSIONS)]


def learn_word_vectors(docs_df: DataFrame) -> np.ndarray:
    """Learn a unit vector per word bucket from the `text` column. Unseen buckets get zeros."""
    schema = ", ".join(f"{name} long" for name in ["bucket", *AXIS_COLUMNS])
    sums = (
        docs_df.select("text")
        .mapInArrow(_sum_context_vectors, schema)
        .groupBy("bucket")
        .agg(*[F.sum(name).alias(name) for name in AXIS_COLUMNS])
        .toArrow()
    )
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    vectors[sums["bucket"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in AXIS_COLUMNS]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1)).astype(np.float32)


def pool_word_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return `POOLED_SIZE` features per text, or all zeros for a text with no words.

    The features are the mean and standard deviation of the word vectors, the norm of the mean,
    the mean cosine similarity of adjacent words, and a saturating function of the word count.
    """
    hashes, offsets = _word_hashes(column)
    buckets = (hashes % BUCKETS).astype(np.int64)
    row_indices = offsets_to_row_indices(offsets)
    prev_buckets = np.roll(buckets, 1)
    is_first_word = run_start_mask(row_indices)
    sums = np.zeros((len(column), 2 * DIMENSIONS + 1))
    for row in range(len(column)):
        for start in range(offsets[row], offsets[row + 1], WORDS_PER_BATCH):
            batch = slice(start, min(start + WORDS_PER_BATCH, offsets[row + 1]))
            current = vectors.take(buckets[batch], 0)
            previous = vectors.take(prev_buckets[batch], 0)
            previous[0] *= not is_first_word[start]
            sums[row, :DIMENSIONS] += np.einsum("ij->j", current)
            sums[row, DIMENSIONS:-1] += np.einsum("ij,ij->j", current, current)
            sums[row, -1] += np.einsum("ij,ij->", current, previous)
    word_counts = np.diff(offsets)
    means = sums / np.maximum(word_counts, 1)[:, None]
    mean, mean_square, adjacent_cosine = np.split(
        means, [DIMENSIONS, 2 * DIMENSIONS], axis=1
    )
    std = np.sqrt(np.maximum(mean_square - mean**2, 0))
    length_feature = 1 - 1 / np.sqrt(word_counts + 1)
    return np.column_stack(
        [mean, std, np.linalg.norm(mean, axis=1), adjacent_cosine, length_feature]
    )


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(pc.ascii_lower(column))
    words = texts.words(LETTER_DIGIT_SYMBOL_CLASSES)
    return texts.hashes(words), words.bounds


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one partition's context vectors, reversing left neighbours' vectors to encode order."""
    sums = np.zeros(BUCKETS * DIMENSIONS, np.int64)
    for batch in split_batches(batches):
        hashes, offsets = _word_hashes(batch["text"])
        hashes = hashes.view(np.int64)
        row_starts = (hashes & (BUCKETS - 1)) * DIMENSIONS
        same_doc = ~run_start_mask(offsets_to_row_indices(offsets))[1:]
        for entry in range(NON_ZEROS):
            bits = hashes >> (32 + 8 * entry)
            dim = (bits >> 1) & (DIMENSIONS - 1)
            sign = 2 * (bits & 1) - 1
            np.add.at(sums, row_starts[:-1] + dim[1:], sign[1:] * same_doc)
            np.add.at(
                sums, row_starts[1:] + (DIMENSIONS - 1 - dim[:-1]), sign[:-1] * same_doc
            )
    table = sums.reshape(BUCKETS, DIMENSIONS)
    nonzero_buckets = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch(
        [nonzero_buckets, *table[nonzero_buckets].T], ["bucket", *AXIS_COLUMNS]
    )
