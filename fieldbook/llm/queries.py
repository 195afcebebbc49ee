"""Predefined queries, each applying one operator to a full table in a source folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.documents import normalize_whitespace
from fieldbook.llm.embedding_dedup import near_duplicate_vectors
from fieldbook.llm.lsh_forest import near_duplicates
from fieldbook.llm.packing import pack_documents
from fieldbook.llm.personal_data import fit_personal_data
from fieldbook.llm.personal_patterns import PATTERNS
from fieldbook.llm.quality_classifier import fit_quality_classifier
from fieldbook.llm.quality_rules import assess_quality, learn_language_baselines
from fieldbook.llm.sentence_pieces import SentencePieceTokenizer
from fieldbook.llm.spelling_variants import (
    count_words,
    group_variants,
    extract_latin_words,
)
from fieldbook.llm.substring_dedup import remove_repeated_passages
from fieldbook.llm.suffix_dedup import remove_repeated_bytes
from fieldbook.llm.token_files import read_token_files, write_token_files
from fieldbook.llm.toxicity import fit_toxicity
from fieldbook.llm.whitening import fit_whitening, is_finite
from fieldbook.sources.workspace import resolve_output_folder

GOOD_FROM, TOXIC_FROM = 0.5, 0.7


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the held-out third, whose labels must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels, excluding those of held-out documents."""
    return read_table(spark, source, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being high quality."""
    docs = read_table(spark, source, "documents")
    model = fit_quality_classifier(docs, read_training_labels(spark, source))
    return predict_with_threshold(docs, model.score("text"), GOOD_FROM)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being toxic, after normalizing obfuscated spelling."""
    docs = read_table(spark, source, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, source))
    return predict_with_threshold(docs, model.score("text"), TOXIC_FROM)


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts, distances from its language baseline, and filter result."""
    docs = read_table(spark, source, "documents")
    return assess_quality(docs, learn_language_baselines(docs)).select(
        "document.doc_id", "verdict.*"
    )


def minhash_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 on 3-word shingles."""
    return near_duplicates(
        read_table(spark, source, "documents"), shingle=3, threshold=0.85
    )


def embedding_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Link and cluster vectors that share a label, at a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(
        read_table(spark, source, "embeddings"), threshold=0.98
    )


def sentence_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    tokenizer = SentencePieceTokenizer(
        spark, resolve_tokenizer_path("piece_bpe_32k.model", tokenizers)
    )
    docs = read_table(spark, source, "documents")
    encoded = docs.select("doc_id", tokenizer.encode_checked("text").alias("encoded"))
    n_tokens = F.size("encoded.ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "encoded.*")


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word passages found in an earlier document, and return counts and a digest."""
    result = remove_repeated_passages(read_table(spark, source, "documents"), window=13)
    digest = F.sha2(F.trim(normalize_whitespace(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    return result.select("doc_id", "n_words", "n_removed", digest)


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and return counts and a digest.

    `n_repeated` also counts bytes covered by repeats of half that length, which are not removed.
    """
    docs = read_table(spark, source, "documents")
    return remove_repeated_bytes(docs, length=400, floor=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated",
    )


def token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as encoded token ids, then read back each document's span and checksum."""
    folder = resolve_output_folder(spark, output)
    docs = read_table(spark, source, "documents")
    write_token_files(
        docs, folder, resolve_tokenizer_path("byte_bpe_50k.json", tokenizers), end_id=2
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def mixture_packing(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences that each match the corpus's data mixture."""
    return build_packed_pieces(read_table(spark, source, "documents"), tokenizers).drop(
        "ids"
    )


def build_packed_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the chunks with ids and a checksum."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizers), end_id=1
    )
    packing_cols = ["doc_tokens", "sequence_id", "offset", "source", "ids"]
    return chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *packing_cols
    )


def embedding_whitening(
    spark: SparkSession, source: str, components: int = 4
) -> DataFrame:
    """Return each finite vector's whitened coordinates on the leading components.

    Values are first quantized down to multiples of 1/256, so vectors that differ only by noise
    count once in the fit. `deviation` is the squared distance from the mean times the square of
    `n`, the number of vectors in the fit. This makes it an exact integer; it is null on 64-bit
    overflow.
    """
    quantized = F.transform(
        "embedding", lambda value: F.floor(256 * value.cast("double"))
    )
    vectors = read_table(spark, source, "embeddings").filter(is_finite("embedding"))
    vectors = vectors.select("vec_id", quantized.alias("x"))
    model = fit_whitening(vectors, "x", components)
    deviation = model.scaled_deviation("x").alias("deviation")
    return (
        vectors.select("vec_id", deviation, model.whiten("x").alias("whitened"))
        .select("vec_id", "deviation", F.posexplode("whitened"))
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.lit(model.explained())
            .cast("array<double>")[F.col("pos")]
            .alias("explained"),
            F.lit(model.identity_error()).alias("identity_error"),
        )
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each word with at least six letters and five occurrences to its canonical spelling."""
    return group_variants(
        count_words(extract_latin_words(read_table(spark, source, "documents")))
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_table(spark, source, "documents")
    pattern_spans = F.filter("found", lambda span: span.by_pattern)
    return docs.select(
        "doc_id", fit_personal_data(docs).spans("text").alias("found")
    ).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.size("found").cast("long").alias("n_spans"),
    )


def predict_with_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    """Score each document and set `predicted` to 1 if the score is at least `threshold`."""
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
