"""Tests for quality rules, the quality classifier and toxicity. All texts and insults are synthetic."""

import math
import re
from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldbook.llm import quality_rules, queries
from fieldbook.llm.arrays import mix
from fieldbook.llm.deobfuscation import (
    CONTEXT_COUNT,
    SYMBOLS,
    Deobfuscator,
    build_lattice,
    learn_character_model,
    chars_to_symbols,
    viterbi,
)
from fieldbook.llm.quality_classifier import fit_temperature, fit_quality_classifier
from fieldbook.llm.quality_rules import assess_quality, learn_language_baselines
from fieldbook.llm.random_indexing import BUCKETS, DIMENSIONS, pool_word_vectors
from fieldbook.llm.texts import Texts
from fieldbook.llm.toxicity import SHORT_TEXT_BYTES, STEM_BYTES, fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, text
from tests.rows import values

OBFUSCATED_WORDS = [
    "idiot",
    "1d10t",
    "i d i o t",
    "i.d.i.o.t",
    "idiiiiooot",
    "m0r0n",
    "m-o-r-0-n",
    "$cum",
]


def compute_expected_counts(body: str) -> tuple:
    words = body.encode().split()
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in body.encode().split(b"\n") if line.split()]
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(char in "#*$%&|<>" for char in body),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    )


def assess_documents(docs, baselines):
    return assess_quality(docs, baselines).select("document.doc_id", "verdict.*")


def jensen_shannon_distance(distribution: list[float], reference: list[float]) -> float:
    pairs = zip(distribution, reference, strict=True)
    return math.sqrt(
        sum(x * math.log2(2 * x / (p + q)) / 2 for p, q in pairs for x in (p, q) if x)
    )


def compute_expected_class_shares(body: str) -> list[float]:
    def classify_char(char: str) -> int:
        matches = [
            char.isspace(),
            char.islower(),
            char.isupper(),
            char.isdigit(),
            char in ".,!«»",
        ]
        return [*matches, True].index(True)

    counts = Counter(map(classify_char, body))
    return [counts[class_id] / len(body) for class_id in range(6)]


@pytest.fixture(scope="module")
def references(spark):
    texts = [text(seed, 200) for seed in range(40)]
    texts += [body.replace("the", "der").replace("of", "von") for body in texts] + [
        None,
        "rare",
    ]
    return learn_language_baselines(
        documents(spark, texts, lang=["en"] * 40 + ["de"] * 41 + [None]), 4
    )


def test_rule_counts_match_python_reference(spark, references, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \n \na b\na b \r\n<#>",
        "a b c d e " * 2,
        text(0, 30_000),
    ]
    texts += [f"v w x y z {text(1, count)} v w x y z" for count in (39, 40)]
    result = assess_documents(
        documents(spark, texts * 2, ids=[*range(len(texts))] * 2), references
    )
    expected = [
        (doc_id, *compute_expected_counts(body or ""))
        for doc_id, body in enumerate(texts)
    ]
    assert values(result, *result.columns[:7]) == sorted(expected * 2)
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_rejects_texts_that_diverge_from_language_baseline(spark, references):
    clean = text(99, 600)
    cases = [
        (clean, "en", True),
        (clean, None, True),
        (clean, "de", False),
        (clean.upper(), "en", False),
        (clean.replace("an", "%%%"), "en", False),
        (" ".join(word for word in prose(99, 600) if len(word) > 3), "en", False),
        (" ".join(word for word in prose(99, 600) if len(word) > 3), "xx", True),
        (clean.replace("the", "«Thé» 42,\t#", 9), "en", True),
        (" ".join(map(str, range(12))), "en", True),
    ]
    texts, languages, expected_kept = zip(*cases)
    result = sorted(
        assess_documents(documents(spark, texts, lang=languages), references).collect()
    )
    assert tuple(row.kept for row in result) == expected_kept
    assert result[-1].class_distance is result[-1].word_distance is None

    assert values(references, "lang") == ["de", "en"]
    english = references.where("lang = 'en'").first()
    assert english.words == ["and", "of", "the", "to"]
    median_shares = np.median(
        [compute_expected_class_shares(text(seed, 200)) for seed in range(40)], axis=0
    )
    assert english.class_shares == pytest.approx(median_shares, abs=1e-3)
    shares = [clean.split().count(word) / 600 for word in english.words]
    word_distance = jensen_shannon_distance(
        [*shares, 1 - sum(shares)], english.word_shares
    )
    assert result[0].word_distance == pytest.approx(word_distance)
    for row in (3, 4, 7):
        class_distance = jensen_shannon_distance(
            compute_expected_class_shares(texts[row]), english.class_shares
        )
        assert result[row].class_distance == pytest.approx(class_distance)


def test_each_of_300_languages_uses_its_own_baseline(spark, monkeypatch):
    languages = ["".join(letters) for letters in product("bcdfghj", repeat=3)][:300]
    texts = [
        re.sub(r"\b(the|of|and|to)\b", language, text(0, 300)) for language in languages
    ]
    baselines = learn_language_baselines(
        documents(spark, texts, lang=languages), min_words=300
    )
    docs = documents(spark, texts * 2, lang=[*languages, *languages[1:], languages[0]])
    assert values(assess_documents(docs, baselines).where("kept"), "doc_id") == [
        *range(300)
    ]
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_REFERENCES", 10)
    assert values(assess_documents(docs, baselines).where("kept"), "doc_id") == [
        *range(300)
    ]


def test_empty_training_set_gives_no_baseline_and_neutral_scores(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [text(0, 50)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    result = assess_documents(docs, learn_language_baselines(empty_df))
    assert values(result, "kept", "word_distance") == [(True, None)]
    scores = [
        fit(empty_df, labels).score("text")
        for fit in (fit_quality_classifier, fit_toxicity)
    ]
    assert docs.select(*scores).collect() == [(0.5, 0.5)]
    assert empty_df.select(*scores).collect() == []


def test_classifier_uses_full_text_and_scores_every_row(spark):
    texts = [
        text(seed, 60).replace(" ", " | " if seed % 2 else " ") for seed in range(100)
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(100)] + [
        (0, 1),
        (None, 0),
        (100, None),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = fit_quality_classifier(documents(spark, texts + EDGE_CASE_TEXTS), labels)
    noisy_suffix_text = text(500, 5000) + text(501, 50_000).replace(" ", " | ")
    docs = documents(spark, [text(500, 5000), noisy_suffix_text, *EDGE_CASE_TEXTS])
    scored = sorted(docs.select("doc_id", model.score("text")).collect())
    clean_score, noisy_score, *edge_scores = (score for _, score in scored)
    assert clean_score > 0.5 > noisy_score
    assert edge_scores[0] == edge_scores[1] == edge_scores[2] and all(
        0 <= score <= 1 for score in edge_scores
    )


def hash_of(word: str) -> int:
    batch = Texts.of(pa.array([word]))
    return int(batch.hashes(batch.words())[0])


def test_quality_score_matches_python_reference(spark):
    texts = [
        text(seed, 40).title().replace(" ", " 7|" if seed % 2 else " ")
        for seed in range(20)
    ]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(20)], "doc_id long, quality int"
    )
    model = fit_quality_classifier(documents(spark, texts), labels)
    hashed = [
        [*map(hash_of, re.findall(r"[a-z]+|\d+|\|", body.lower()))] for body in texts
    ]
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    for left, right in (pair for words in hashed for pair in zip(words, words[1:])):
        for shift in (32, 40):
            for target, context, direction in ((left, right, 1), (right, left, -1)):
                axis, sign_bit = divmod(context >> shift, 2)
                vectors[target % BUCKETS, ::direction][axis % DIMENSIONS] += (
                    2 * sign_bit - 1
                )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)

    def compute_score(words: list[int]) -> float:
        embeddings = np.array([vectors[word % BUCKETS] for word in words])
        net = model.network
        cosine = sum(a @ b for a, b in zip(embeddings, embeddings[1:])) / len(
            embeddings
        )
        extra_features = [
            np.linalg.norm(embeddings.mean(axis=0)),
            cosine,
            1 - (len(embeddings) + 1) ** -0.5,
        ]
        inputs = (
            [*embeddings.mean(axis=0), *embeddings.std(axis=0), *extra_features]
            - net.centre
        ) / net.scale
        hidden = np.maximum(inputs @ net.hidden_weights + net.hidden_bias, 0)
        logit = hidden @ net.output_weights + net.output_bias[0]
        return 1 / (1 + math.exp(-logit / net.temperature))

    duplicated_docs = documents(spark, texts * 2, [*range(20)] * 2)
    scored = sorted(duplicated_docs.select("doc_id", model.score("text")).collect())
    expected = np.repeat([*map(compute_score, hashed)], 2)
    assert [row[1] for row in scored] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("threshold", [queries.GOOD_FROM, queries.TOXIC_FROM])
def test_prediction_threshold_is_inclusive(spark, threshold):
    score = F.lit([math.nextafter(threshold, 0), threshold])[
        F.col("doc_id").cast("int")
    ]
    predicted = queries.predict_with_threshold(
        documents(spark, ["", ""]), score, threshold
    )
    assert values(predicted, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_pooling_is_independent_of_other_texts_in_batch():
    vectors = (
        np.random.default_rng(0).normal(size=(BUCKETS, DIMENSIONS)).astype(np.float32)
    )
    texts = pa.array([*EDGE_CASE_TEXTS, text(0, 9000)])
    unbatched = [
        pool_word_vectors(texts[row : row + 1], vectors)[0] for row in range(len(texts))
    ]
    assert np.array_equal(pool_word_vectors(texts, vectors), unbatched)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


@pytest.fixture(scope="module")
def toxicity(spark):
    insults = ["idiot", "moron", "scum", "", "", "", "", ""]
    texts = [
        f"{text(seed, 30)} {insults[seed % 8]} {text(-seed - 999, 30)}"
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 8 < 3)) for seed in range(400)] + [
        (0, 1),
        (None, 1),
        (400, None),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity(documents(spark, texts + EDGE_CASE_TEXTS), labels)


def test_restores_obfuscated_words_and_preserves_plain_text(spark, toxicity):
    plain = [text(1000, 300), "in 2024, 1337 of the (10) to 3.5", "梦 🙂\0 é\n\n", ""]
    docs = documents(
        spark, [f"the {word} of" for word in OBFUSCATED_WORDS] + plain + [None]
    )
    restored = [
        row[1]
        for row in sorted(docs.select("doc_id", toxicity.restore("text")).collect())
    ]
    words = ["idiot"] * 5 + ["moron"] * 2 + ["scum"]
    assert restored == [f"the {word} of" for word in words] + plain + [""]


def test_detects_obfuscated_insults_at_any_position(spark, toxicity):
    toxic = [f"{text(1000, 40)} {word}" for word in OBFUSCATED_WORDS]
    toxic += [
        "“idiot”",
        "¡idiot!",
        "«1d10t»",
        "you—idiot",
        "🙂idiot",
        "an\N{NO-BREAK SPACE}idiot",
    ]
    toxic += ["the-" * count + "1d10t" for count in (63, 64, 5000)]
    toxic.append(f"{text(1001, 100_000)} 1d10t m0r0n $cum")
    docs = documents(spark, [*toxic, text(1002, 2000), *EDGE_CASE_TEXTS, "a1" * 2000])
    assert values(docs.where(toxicity.score("text") >= 0.7), "doc_id") == [
        *range(len(toxic))
    ]


def test_toxicity_score_matches_python_reference(spark, toxicity):
    features = toxicity.cues.tolist()

    def compute_score(body: str) -> float:
        words = re.findall(r"[^\W\d_]+", body.lower())
        stems = [
            w.encode()[:n] for w in words for n in STEM_BYTES if len(w.encode()) >= n
        ]
        packed_stems = np.array(
            [int.from_bytes(stem, "little") for stem in stems], np.uint64
        )
        logit = toxicity.bias
        length_norm = math.sqrt(1 + len(body.encode()) / SHORT_TEXT_BYTES)
        for feature, count in Counter(
            [*map(hash_of, words), *mix(packed_stems).tolist()]
        ).items():
            if feature in features:
                presence, density = toxicity.weights[
                    features.index(feature) :: len(features)
                ]
                sublinear_tf = 1 + math.log(count)
                logit += (
                    presence * math.sqrt(sublinear_tf)
                    + density * sublinear_tf / length_norm
                )
        return 1 / (1 + math.exp(-logit))

    texts = [
        "",
        "Scum",
        f"{text(1, 900)} idiots—idiots é",
        f"{text(2, 90)} morose" * 9,
    ] * 2
    scored = sorted(
        documents(spark, texts).select("doc_id", toxicity.score("text")).collect()
    )
    assert [row[1] for row in scored] == pytest.approx(
        [*map(compute_score, texts)], rel=0.01
    )


def test_character_model_matches_python_reference(spark):
    texts = [text(0, 300), "Don't STOP, the end", None]
    words = re.findall("[a-z]+", " ".join(texts[:2]).lower())
    ngrams = [f"```{word}`"[i : i + 4] for word in words for i in range(len(word) + 1)]

    def estimate_probability(ngram: str) -> float:
        if not ngram:
            return 1 / SYMBOLS
        next_counts = Counter(
            seen[-1] for seen in ngrams if seen[:-1].endswith(ngram[:-1])
        )
        n_distinct = len(next_counts) or 1
        return (
            next_counts[ngram[-1]] + n_distinct * estimate_probability(ngram[1:])
        ) / (next_counts.total() + n_distinct)

    model = learn_character_model(documents(spark, texts)).reshape([SYMBOLS] * 4)
    for ngram in [*ngrams[:60], "stop", "``t`", "zzzq", "`thx"]:
        cost = -100 * math.log(max(estimate_probability(ngram), 1e-6))
        assert model[*(ord(char) % 32 for char in ngram)] == round(cost)


@pytest.mark.parametrize("seed", range(3))
def test_chunked_decoding_matches_single_pass_on_long_word(seed):
    rng = np.random.default_rng(seed)
    model = rng.integers(0, 900, SYMBOLS * CONTEXT_COUNT).astype(np.int16)
    word = "".join(rng.choice([*"abcdeefgh01-."], 1500))
    runs = np.array([(ord(char), len([*run])) for char, run in groupby(f"{word}\n")])
    lattice = build_lattice(*runs.T)
    path = viterbi(lattice, np.array([0]), np.array([len(runs)]), model)
    expected = "".join(chr(lattice.chars[edge]) * lattice.times[edge] for edge in path)
    assert (
        Deobfuscator(model)(pa.array([word])).to_pylist() == [expected[:-1]] != [word]
    )


def test_viterbi_finds_minimum_cost_path():
    model = (
        np.random.default_rng(0)
        .integers(0, 900, SYMBOLS * CONTEXT_COUNT)
        .astype(np.int16)
    )
    lattice = build_lattice(
        np.array([*map(ord, "s1.l0 t\n")]), np.array([1, 2, 1, 3, 1, 1, 2, 1])
    )
    symbols = chars_to_symbols(lattice.chars)

    def compute_cost(path) -> int:
        state = total = 0
        for edge in path:
            total += lattice.costs[edge]
            for _ in range(lattice.times[edge]):
                ngram = state * SYMBOLS + symbols[edge]
                total += int(model[ngram]) if ngram else 0
                state = ngram % CONTEXT_COUNT if symbols[edge] else 0
        return total

    paths = (
        lattice.bounds[:-1] + choice for choice in np.ndindex(*np.diff(lattice.bounds))
    )
    assert compute_cost(viterbi(lattice, np.array([0]), np.array([8]), model)) == min(
        map(compute_cost, paths)
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium, tmp_path, query, label
):
    labels = queries.read_table(spark, medium, "labels")
    result = query(spark, medium).toPandas().sort_values("doc_id")
    held_out = result[result["held_out"]].merge(labels.toPandas())
    assert (held_out["predicted"] == held_out[label]).mean() >= 0.95

    flipped = F.when(queries.is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    flipped_result = query(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    assert np.allclose(flipped_result["score"], result["score"])
