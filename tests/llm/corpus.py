"""Small synthetic corpora and brute-force reference helpers for verifying results."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "shard",
    "size",
    "ids",
    "label",
    "words",
    "rest",
    "start",
    "document",
]
# Another operator column, plus names that Spark only parses correctly when quoted.
CONFLICTING_COLUMNS += ["listed", "document.text", "two words"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "two  words ",
    "É \N{NO-BREAK SPACE} é\N{EM SPACE} \n x́ 梦🙂\0 it's 12.5, <|endoftext|>",
    "a" * 3000,
    "la " * 700,
]


def prose(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words, about a third of which are common stop words."""
    rng = Random(seed)
    syllables = ["an", "be", "do", "el", "in", "ka", "mo", "or", "ri", "st", "tu", "ve"]
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    """Return the words from `prose` joined by single spaces."""
    return " ".join(prose(seed, num_words))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    lang: Sequence[str | None] | None = None,
    source: Sequence[str | None] | None = None,
) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns to test name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(lang or ["en"] * len(texts), pa.string()),
            "source": pa.array(source or [None] * len(texts), pa.string()),
            "n_chars": pa.array(
                [len(doc_text or "") for doc_text in texts], pa.int64()
            ),
        }
    )
    df = spark.createDataFrame(table).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
