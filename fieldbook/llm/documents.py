"""Shared Spark helpers for text expressions and for filtering and sampling documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_IDS = 2_000_000


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces, with one at each end. Null is treated as empty."""
    padded = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    return F.regexp_replace(padded, r"\s(?:\s+|(?<! ))", " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` uses it inside array functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `docs` against materialized `doc_id`s.

    Small id sets are broadcast to avoid shuffling the text.
    """
    ids = ids.select(F.col("doc_id").alias("listed"))
    condition = F.col("doc_id") == ids["listed"]
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, condition, how
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning `doc_id`, `text` and a 0/1 `label`.

    Null labels are ignored. Duplicate ids resolve to their maximum label and text.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
