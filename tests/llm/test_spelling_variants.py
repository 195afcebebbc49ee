"""Check that the index finds exactly the words at edit distance 1, regardless of partitioning."""

from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldbook.llm import queries, queries_sql
from fieldbook.llm.fm_index import BidirectionalIndex
from fieldbook.llm.spelling_variants import (
    count_words,
    build_candidate_groups,
    group_variants,
    extract_latin_words,
)
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def group_variants_brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    parents = {
        w: other
        for w, other in top_neighbors.items()
        if other and counts[other] >= 5 * counts[w]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def vocabulary(spark, rows):
    words_df = spark.createDataFrame(list(rows), "word string, n long")
    return words_df.withColumns(
        dict.fromkeys(["key", "size", "low", "form", "root"], F.lit("extra"))
    )


def collect_variant_groups(words_df, **options) -> list[tuple]:
    return sorted(map(tuple, group_variants(words_df, **options).collect()))


@settings(max_examples=200, deadline=None)
@given(
    st.sampled_from(["a", "ab", "ab \0é🙂"]).flatmap(
        lambda alphabet: st.lists(
            st.text(alphabet, min_size=1, max_size=6), min_size=1, unique=True
        )
    ),
    st.randoms(),
)
def test_finds_each_near_pair_once_for_any_word_split(words, rng):
    searches = [
        (word_id, *span)
        for word_id, size in enumerate(map(len, words))
        for span in pairwise(sorted({0, size + 1, *rng.choices(range(size + 1), k=2)}))
    ]
    pairs = BidirectionalIndex(words).near_pairs(*np.transpose(searches))
    actual = sorted(tuple(sorted(pair)) for batch in pairs for pair in zip(*batch))
    all_pairs = combinations(range(len(words)), 2)
    assert actual == [
        (a, b) for a, b in all_pairs if is_one_edit_apart(words[a], words[b])
    ]


def test_resolves_forms_and_roots_with_ties_and_invalid_rows(spark):
    chain = {"chain" + "s" * steps: 5**steps for steps in range(12)}
    counts = chain | {
        "color": 10,
        "colour": 50,
        "colér": 50,
        "dolor": 11,
        "alone": 7,
        "a": 1,
    }
    counts |= {"b": 5, "x" * 1500 + "y" + "x" * 500: 1, "x" * 2000: 5}
    rows = [
        *counts.items(),
        ("alone", 2),
        (None, 9),
        ("", 9),
        ("colors", None),
        ("colon", 0),
    ]
    result = collect_variant_groups(vocabulary(spark, rows))
    assert result == group_variants_brute_force(counts | {"alone": 9})
    assert ("color", "colour", "colour", 10, 3, 50) in result
    assert ("chain", "chains", "chain" + "s" * 11, 1, 1, 5) in result
    assert collect_variant_groups(vocabulary(spark, [])) == []
    with pytest.raises(ValueError, match="circles"):
        collect_variant_groups(vocabulary(spark, rows), dominance=1)


def test_splits_skewed_prefix_and_suffix_groups_without_losing_variants(spark):
    rng = Random(0)
    affixes = [
        "".join(letters) for size in (3, 4) for letters in product("abcd", repeat=size)
    ]
    words = [f"common{affix}" for affix in affixes] + [
        f"{affix}shared" for affix in affixes[:100]
    ]
    counts = {word: rng.choice([1, 5, 25, 200]) for word in words}
    candidates_df = build_candidate_groups(
        vocabulary(spark, counts.items()), shard_symbols=500
    )
    assert candidates_df.groupBy("key").count().agg(F.max("count")).first()[0] <= 50
    assert collect_variant_groups(
        vocabulary(spark, counts.items()), shard_symbols=500
    ) == group_variants_brute_force(counts)


def test_counts_words_in_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "filler " * 50_000 + "ÉCLAIR,éclair2Short×long ĀBCDEFG five5",
    ] * 2
    counts = count_words(
        extract_latin_words(documents(spark, texts, [None] * len(texts))), min_count=2
    )
    expected = Counter(
        ["a" * 3000, "endoftext", "Éclair", "éclair", "short×long", "bcdefg"] * 2
    )
    assert dict(counts.collect()) == {**expected, "filler": 100_000}


def test_query_matches_reference_sql(spark, medium):
    result = queries.spelling_variants(spark, medium)
    assert not result.filter("form != root").isEmpty()
    assert_matches_sql(result, medium, queries_sql.SPELLING_VARIANTS)
