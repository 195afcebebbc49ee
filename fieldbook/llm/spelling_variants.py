"""Map rare spelling variants to a more frequent word at edit distance one.

Two words at edit distance one share either their first or second half, so Spark shards each word by
its halves and every shard searches its own `fm_index`. Oversized groups are split recursively on
the remaining part of the word. No task loads the whole vocabulary, and word pairs are never
materialized as rows.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.fm_index import BidirectionalIndex
from fieldbook.operators.skew import lookup, spread
from fieldbook.sources.workspace import materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
SHARD_SYMBOLS = 1 << 19
NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_latin_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """Return `doc_id` and `word` for each run of at least `min_length` Latin letters, lowercasing A-Z.

    Null and empty texts produce no rows, input rows are not deduplicated, and other columns are ignored.
    """
    lower_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    matches = F.regexp_extract_all(
        lower_text, F.lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", F.explode(matches).alias("word"))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Return each `word` and its row count `n`, filtered by `min_length` and `min_count`."""
    counts = words.filter(F.length("word") >= min_length).groupBy("word").count()
    return counts.toDF("word", "n").filter(F.col("n") >= min_count)


def group_variants(
    counts: DataFrame, dominance: int = 5, shard_symbols: int = SHARD_SYMBOLS
) -> DataFrame:
    """Return each vocabulary `word` with its `form`, `root`, count `n`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's `form` is its most frequent neighbour, with ties broken by code-point order, provided that
    neighbour is at least `dominance` times as frequent. Its `root` is the end of the chain of forms,
    or the word itself if it has no form.

    Counts for duplicate words are summed. Rows without a word or a positive count are dropped,
    other columns are ignored, and empty input returns no rows. Words may be of any length.
    `shard_symbols` only affects task size.
    """
    if dominance < 2:
        raise ValueError(
            "A form must be at least twice as frequent, or forms could run in circles"
        )
    valid_counts = counts.filter((F.col("word") != "") & (F.col("n") > 0))
    vocabulary = materialize(
        valid_counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )
    best = F.min(F.struct((-F.col("best_n")).alias("rarity"), "best", "best_n"))
    neighbours = (
        _find_neighbours(vocabulary, shard_symbols)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            best["best"].alias("best"),
            best["best_n"].alias("best_n"),
        )
    )
    is_variant = F.col("best_n") >= dominance * F.col("n")
    words = materialize(
        vocabulary.join(neighbours, "word", "left").select(
            "word",
            F.when(is_variant, F.col("best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("best_n")).alias("form_n"),
        )
    )
    return words.join(_resolve_roots(words, dominance), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def build_candidate_groups(
    vocabulary: DataFrame, shard_symbols: int = SHARD_SYMBOLS
) -> DataFrame:
    """Group candidate neighbours under a blocking `key`.

    Each group covers one word length `size` and an edit position in [`low`, `high`). It contains
    the words of length `size` or `size + 1` that share the prefix and suffix outside that range.
    Groups that cannot produce a match are dropped.
    """
    word, size, low, high = map(F.col, ("word", "size", "low", "high"))
    length = F.length(word)
    middle = F.shiftright(low + high, 1)
    half_ranges = ((low, middle), (middle, high))
    halves = F.inline(
        F.array(*[F.struct(a.alias("low"), b.alias("high")) for a, b in half_ranges])
    )
    key = F.xxhash64(size, low, high, F.left(word, low), F.right(word, size - high))
    is_oversized = (F.sum(length + 1) - 2 * F.max(length) > shard_symbols) & (
        F.max(high - low) > 1
    )

    pending = vocabulary.withColumn("size", F.explode(F.array(length, length - 1)))
    pending = pending.withColumns({"low": F.lit(0), "high": size + 1})
    finalized = []
    while not finalized or not pending.isEmpty():
        pending = (
            pending.select("word", "n", "size", halves)
            .filter(low < high)
            .withColumn("key", key)
        )
        groups = pending.groupBy("key").agg(
            is_oversized.alias("crowded"),
            ((F.count("*") > 1) & F.bool_or(length == size)).alias("open"),
        )
        pending = materialize(
            lookup(pending, groups.filter("open").drop("open"), "key", "inner")
        )
        finalized.append(pending.filter("NOT crowded").drop("crowded"))
        pending = pending.filter("crowded")
    return reduce(DataFrame.union, finalized)


def _find_neighbours(vocabulary: DataFrame, shard_symbols: int) -> DataFrame:
    candidates = build_candidate_groups(vocabulary, shard_symbols)
    n_symbols = candidates.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    sharded = candidates.withColumn(
        "shard", F.pmod("key", F.lit(n_symbols // shard_symbols + 1))
    )
    return (
        spread(sharded.drop("key"), "shard")
        .groupBy("shard")
        .applyInArrow(_search_shard, NEIGHBOURS_SCHEMA)
    )


def _search_shard(shard: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word matched in a shard."""
    words = shard.group_by(["word", "n"], use_threads=False).aggregate([])
    words = words.sort_by([("n", "descending"), ("word", "ascending")])
    queries = shard.filter(pc.equal(pc.utf8_length(shard["word"]), shard["size"]))
    query_columns = (
        pc.index_in(queries["word"], words["word"]),
        queries["low"],
        queries["high"],
    )
    index = BidirectionalIndex(words["word"].to_pylist())
    n_neighbours = np.zeros(len(words), np.int64)
    best_idx = np.full(len(words), len(words))
    for pairs in index.near_pairs(*(column.to_numpy() for column in query_columns)):
        for word_idx, neighbour_idx in (pairs, pairs[::-1]):
            np.add.at(n_neighbours, word_idx, 1)
            np.minimum.at(best_idx, word_idx, neighbour_idx)
    matched = np.flatnonzero(n_neighbours)
    columns = [
        words["word"].take(matched),
        n_neighbours[matched],
        *words.take(best_idx[matched]).columns,
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _resolve_roots(words: DataFrame, dominance: int) -> DataFrame:
    """Resolve the `root` of each word that has a form, using pointer doubling.

    Each hop multiplies the count by at least `dominance`, so the maximum count bounds the chain length.
    """
    pointers = words.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    max_count = words.agg(F.max("form_n")).first()[0] or 0
    hops = 1
    while dominance ** (hops + 1) <= max_count:
        joined = lookup(pointers, pointers.toDF("root", "further"), "root")
        pointers = materialize(
            joined.select("word", F.coalesce("further", "root").alias("root"))
        )
        hops *= 2
    return pointers
