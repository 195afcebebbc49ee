"""Vectorized operations on the product sets within one task. Product IDs are 64-bit integers."""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa

ROWS_PER_BATCH = 256
BASKET_BYTES_PER_BATCH = 4 << 20
SCORE_DECIMALS = 4


def count_partners(
    batches: Iterator[pa.RecordBatch], bytes_at_once: int = BASKET_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for the upper triangle of the co-occurrence matrix as sparse rows.

    Each `basket` must be sorted. An output row holds a product `a`, its `partners` and their
    `counts`. Baskets are processed in bounded chunks, so a product may have several rows.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch["basket"])
        if sum(baskets.nbytes for baskets in buffer) >= bytes_at_once:
            yield from _build_cooccurrence_rows(pa.concat_arrays(buffer))
            buffer = []
    if buffer:
        yield from _build_cooccurrence_rows(pa.concat_arrays(buffer))


def _build_cooccurrence_rows(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    products, product_indices = np.unique(baskets.flatten(), return_inverse=True)
    sizes = np.asarray(baskets.value_lengths())
    basket_end = np.repeat(sizes.cumsum(), sizes)
    positions_by_product = np.split(
        np.argsort(product_indices), np.bincount(product_indices).cumsum()[:-1]
    )

    def build_row(product: int, positions: np.ndarray) -> tuple:
        lengths = basket_end[positions] - positions - 1
        partner_positions = np.arange(lengths.sum()) + np.repeat(
            basket_end[positions] - lengths.cumsum(), lengths
        )
        counts = np.bincount(product_indices[partner_positions])
        partners = np.flatnonzero(counts)
        return product, products[partners], counts[partners]

    for rows in batched(map(build_row, products, positions_by_product), ROWS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(c) for c in zip(*rows)], ["a", "partners", "counts"]
        )


def add_partner_counts(
    batches: Iterator[pd.DataFrame], minimum: int
) -> Iterator[pd.DataFrame]:
    """Sum `count_partners` rows, pre-sorted by `a`, and keep pairs with a count >= `minimum`."""

    def sum_counts(product: int, rows: Iterator[tuple]) -> np.ndarray:
        partners = counts = np.empty(0, dtype=np.int64)
        for chunk in batched(rows, ROWS_PER_BATCH):
            all_partners = np.concatenate([partners, *(row.partners for row in chunk)])
            partners, inverse = np.unique(all_partners, return_inverse=True)
            sums = np.bincount(
                inverse, np.concatenate([counts, *(row.counts for row in chunk)])
            )
            counts = sums.astype(np.int64)
        pairs = np.column_stack([np.full_like(partners, product), partners, counts])
        return pairs[counts >= minimum]

    rows = (row for batch in batches for row in batch.itertuples(index=False))
    totals = (
        sum_counts(*product_rows) for product_rows in groupby(rows, attrgetter("a"))
    )
    for chunk in batched(totals, ROWS_PER_BATCH):
        yield pd.DataFrame(np.concatenate(chunk), columns=["a", "b", "pair_orders"])


def minhash_bands(sets: pd.Series, band_count: int, band_size: int) -> pd.Series:
    """Compute one LSH key per MinHash band for each non-empty set of hashes (Broder, 1997)."""
    hashes = np.concatenate(sets.to_list()).view(np.uint64)
    sizes = sets.map(len).to_numpy()
    offsets = sizes.cumsum() - sizes
    rng = np.random.default_rng(0)
    multipliers = rng.integers(2**64, size=(band_count, band_size), dtype=np.uint64) | 1
    band_keys = [
        sum(np.minimum.reduceat(hashes * multiplier, offsets) for multiplier in band)
        for band in multipliers
    ]
    return pd.Series(list(np.column_stack(band_keys).view(np.int64)))


def parity_bitmaps(sets: pd.Series, word_count: int) -> pd.DataFrame:
    """Build an XOR bitmap for each set of hashes, flipping one bit per element.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., 2020).
    """
    bits = np.concatenate(sets.to_list()) % (64 * word_count)
    rows = np.repeat(np.arange(len(sets)), sets.map(len))
    bitmaps = np.zeros((len(sets), word_count), dtype=np.int64)
    np.bitwise_xor.at(bitmaps, (rows, bits // 64), 1 << bits % 64)
    return pd.DataFrame(bitmaps)


def recommend_new_products(
    users: pd.DataFrame, items: pd.DataFrame, top_k: int
) -> pd.DataFrame:
    """Return each user's `top_k` items not in `bought`, ranked by the dot product of `features`.

    Scores are rounded so that ties are broken by the lowest item ID, not by floating-point noise.
    """
    items = items.sort_values("item")
    item_ids, results = items["item"].to_numpy(), []
    for start in range(0, len(users) if len(items) else 0, ROWS_PER_BATCH):
        user_batch = users.iloc[start : start + ROWS_PER_BATCH]
        affinity = np.stack(user_batch["features"]) @ np.stack(items["features"]).T
        scores = affinity.round(SCORE_DECIMALS)
        for user_scores, bought in zip(scores, user_batch["bought"]):
            user_scores[item_ids.searchsorted([] if bought is None else bought)] = (
                -np.inf
            )
        top_indices = np.argsort(-scores, kind="stable")[:, :top_k]
        recommendations = {
            "user": user_batch["user"].to_numpy().repeat(top_indices.shape[1]),
            "method": user_batch["method"].iloc[0],
            "item": item_ids[top_indices].ravel(),
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
        results.append(
            pd.DataFrame(recommendations)[recommendations["score"] > -np.inf]
        )
    return pd.concat(results) if results else pd.DataFrame()
