"""Tests for PII patterns, belief propagation and the trained tagger. All PII here is synthetic."""

import hashlib
import pickle
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldbook.llm import queries
from fieldbook.llm.personal_data import (
    PersonalDataModel,
    Tagger,
    fit_personal_data,
    redact,
)
from fieldbook.llm.personal_examples import generate_synthetic_examples
from fieldbook.llm.personal_tokens import SIMILAR
from fieldbook.llm.skip_chain import Field, SkipChainGraph
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.+- ()a019é—\n",
    "255.",
    "256",
    "a@b.c",
    "1.2.",
    "4111 1111-",
    "11111111",
    "+1 555 0100",
]


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(char) for char in matched_text if char.isdigit()]
    luhn = sum(
        sum(divmod(digit << pos % 2, 10)) for pos, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(body: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, body)
        if is_valid_match(kind, match[0])
    ]


def extract_spans(
    tagger: Tagger, texts: list[str], by_pattern: bool
) -> list[list[tuple]]:
    rows = tagger(pa.array(texts, pa.string())).to_pylist()
    return [
        [tuple(s.values())[:3] for s in row if s["by_pattern"] == by_pattern]
        for row in rows
    ]


def added(tagger: Tagger, body: str) -> list[str]:
    return [
        body[start:end] for _, start, end in extract_spans(tagger, [body], False)[0]
    ]


def without_skip_links(tagger: Tagger) -> Tagger:
    potentials = tagger.field.potentials.copy()
    potentials[SIMILAR:] = 0
    return tagger._replace(field=Field(tagger.field.weights, potentials))


@pytest.fixture(scope="module")
def model(spark) -> PersonalDataModel:
    corpus = [
        f"{text(seed, 30)}. {text(900 + seed, 30).capitalize()}" for seed in range(900)
    ]
    return fit_personal_data(documents(spark, corpus + EDGE_CASE_TEXTS))


@pytest.fixture(scope="module")
def tagger(model) -> Tagger:
    return model.tagger


def test_marginals_and_gradients_match_brute_force_on_tree():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(5, 3))
    potentials = rng.normal(size=(2, 3, 3))
    weights[:, 0] = potentials[:, 0] = potentials[:, :, 0] = 0
    edges = [np.array([[0, 1, 3], [1, 2, 4]]), np.array([[1], [3]])]
    graph = SkipChainGraph(np.arange(5)[None], np.zeros(5, int), edges, first_skip=2)

    def count_features(labels) -> np.ndarray:
        one_hot = np.eye(3)[list(labels)]
        return np.append(
            one_hot,
            [one_hot[endpoints[0]].T @ one_hot[endpoints[1]] for endpoints in edges],
        )

    all_counts = np.array(
        [count_features(labels) for labels in product(range(3), repeat=5)]
    )
    exp_scores = np.exp(all_counts @ np.append(weights, potentials))
    expected = exp_scores @ all_counts / exp_scores.sum()
    true_labels = np.array([1, 0, 2, 2, 1])
    gradients = Field(weights, potentials).slopes(graph, true_labels, tolerance=0)
    assert np.append(*gradients) == pytest.approx(
        expected - count_features(true_labels), abs=1e-5
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_pattern_spans_match_reference_regexes(tagger, texts):
    assert extract_spans(tagger, texts, True) == [plain_spans(body) for body in texts]


def test_name_with_title_is_tagged_at_every_mention(tagger):
    mentions = ["Okonkwo"] * 20 + ["OKONKWO", "Okonkwos"]
    body = " ".join(f"{text(seed, 300)} {name}" for seed, name in enumerate(mentions))
    body_with_title = f"{body} and then Dr. Okonkwo left"
    assert added(tagger, body_with_title) == [*mentions, "Okonkwo"]
    assert added(without_skip_links(tagger), body_with_title) == ["Okonkwo"]
    assert extract_spans(tagger, [body_with_title, f"{body} " * 20], False)[1] == []


def test_tags_partial_repeat_of_matched_number(tagger):
    partial_mention = f"{text(1, 200)} 7946 0958 {text(2, 9)}"
    assert added(tagger, f"on +44 20 7946 0958 {partial_mention}") == ["7946 0958"]
    assert added(tagger, partial_mention) == []


def test_repeated_word_is_tagged_only_if_mentioned_with_title(tagger):
    for word in ("Okonkwo", "Street", "A", "at"):
        assert added(tagger, f"{text(1, 20)} {f'{word} ' * 40}{text(2, 20)}") == []
    repeated_name = " ".join(["Okonkwo"] * 5)
    assert added(tagger, f"Dr. Okonkwo {text(1, 20)} {repeated_name} {text(2, 9)}") == [
        "Okonkwo",
        repeated_name,
    ]


@pytest.mark.parametrize("following", ["198.51.100.7", "4111111111111112"])
@pytest.mark.parametrize("phone", ["+1 (202) 555-0172", "+44 20 7946 0958"])
def test_detects_phone_number_followed_by_another_number(tagger, phone, following):
    body = f"{text(1, 20)} {phone} {following} {text(2, 20)}"
    assert {kind for kind, *_ in plain_spans(body)} <= {"ip"}
    assert added(tagger, body) == [phone]


def test_skip_links_improve_held_out_f1(tagger):
    examples = generate_synthetic_examples(
        [text(seed, 90) for seed in range(3000, 3500)], 500, seed=1
    )
    texts = [example.text for example in examples]

    def index_spans(rows) -> set:
        return {(row, span) for row, spans in enumerate(rows) for span in spans}

    expected = index_spans(example.spans for example in examples) - index_spans(
        map(plain_spans, texts)
    )

    def compute_exact_f1(candidate: Tagger) -> float:
        predicted = index_spans(extract_spans(candidate, texts, False))
        return 2 * len(predicted & expected) / (len(predicted) + len(expected))

    assert compute_exact_f1(tagger) > max(
        0.88, compute_exact_f1(without_skip_links(tagger)) + 0.1
    )
    assert not any(
        extract_spans(tagger, [text(seed, 400) for seed in range(2000, 2200)], False)
    )


def test_fully_redacts_edge_case_and_long_texts(spark, model):
    adversarial_texts = [
        "a" * 500_000 + "@",
        "1" * 500_000 + ".",
        "1 " * 100_000,
        "+1" + "(" * 500_000,
    ]
    pii_text = "“é🙂” Mrs. Varga wrote to 10.0.0.1@example.org by 4111-1111-1111-1111"
    redacted_text = "“é🙂” Mrs. [name] wrote to [email] by [card]"
    texts = [*EDGE_CASE_TEXTS, pii_text, pii_text, f"{text(0, 200_000)} {pii_text}"]
    docs = documents(spark, texts + adversarial_texts).withColumn(
        "spans", model.spans("text")
    )
    rows = docs.select(
        "doc_id", redact(F.col("text"), F.col("spans")), "spans.by_pattern"
    )
    rows = sorted(rows.collect())
    expected = [body and body.replace(pii_text, redacted_text) for body in texts]
    assert [row[1] for row in rows[: len(texts)]] == expected
    assert not any(flag for row in rows[len(texts) :] for flag in row.by_pattern)


def test_executors_can_load_model_without_importing_library(model):
    assert b"fieldbook" not in pickle.dumps(model.arrays.value)


def test_fits_model_on_empty_table(spark):
    empty_df = documents(spark, [])
    assert empty_df.select(
        fit_personal_data(empty_df, max_passages=5).spans("text")
    ).isEmpty()


def test_query_reports_all_pattern_spans_with_few_false_positives(spark, medium):
    docs = pq.read_table(f"{medium}/documents.parquet").to_pylist()
    rows = {row.doc_id: row for row in queries.personal_data(spark, medium).collect()}
    assert len(rows) == len(docs)
    for doc in docs:
        row, base_spans = rows[doc["doc_id"]], plain_spans(doc["text"] or "")
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        ]
    assert sum("name" in row.spans for row in rows.values()) < 0.01 * len(rows)
