"""Filter, deduplicate and pack raw documents into training windows.

Every stage takes the session, the previous stage's output and the source directory. All but the
last preserve the input schema, including extra columns. Empty input produces empty output.
Run with `spark-submit corpus_pipeline.py SOURCE OUTPUT`.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.documents import WORD_PATTERN, filter_by_ids
from fieldbook.llm.lsh_forest import near_duplicates
from fieldbook.llm.quality_rules import assess_quality, learn_language_baselines
from fieldbook.llm.queries import (
    TOXIC_FROM,
    build_packed_pieces,
    read_table,
    read_training_labels,
)
from fieldbook.llm.substring_dedup import remove_repeated_passages
from fieldbook.llm.toxicity import fit_toxicity
from fieldbook.session import build_session
from fieldbook.sources import files
from fieldbook.sources.workspace import resolve_output_folder, materialize_as_parquet

PASSAGE_WORDS = 50


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules. Null and empty texts always fail.

    Each full text is evaluated independently, so duplicate rows get the same result. A null `lang`
    is treated as a separate language, and nulls in other columns have no effect.
    """
    return (
        assess_quality(docs, learn_language_baselines(docs))
        .filter("verdict.kept")
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a model fitted on the source documents and labels.

    The score depends only on the full text, so duplicate rows get the same result. Null and empty
    texts get the lowest score, and a score equal to the threshold counts as toxic.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return docs.filter(model.score("text") < TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster, keeping all rows with its smallest ID.

    Rows with no ID or no words are not clustered and are always kept.
    """
    duplicates_df = near_duplicates(docs).filter(~F.col("kept"))
    return filter_by_ids(
        docs, materialize_as_parquet(duplicates_df.select("doc_id")), "left_anti"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages from all but their first document, updating `n_chars`.

    Documents that lose all their words are dropped, as are rows with no ID. Null and empty texts
    are unchanged, and long texts are searched in full. Rows with the same ID are not deduplicated
    against each other.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("document")
    nested_df = docs.select("doc_id", "text", metadata)
    deduped_df = remove_repeated_passages(nested_df, PASSAGE_WORDS, carry=["document"])
    is_unchanged = F.col("n_removed") == 0
    document = F.col("document")
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, document["n_chars"]).otherwise(F.length("text"))
        document = document.withField("n_chars", n_chars)
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .select(document.withField("text", F.col("text")).alias("document"))
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token IDs and pack them into windows stratified by source.

    A null or empty text yields only the end token, and a long text can span multiple windows.
    Duplicate rows are packed separately, and rows with no source share one queue.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("minhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the source documents, writing each stage's result under `output`.

    Each result is written to a staging path and renamed when complete, so an interrupted run
    resumes after its last completed stage. An `output` created from other input files is rejected.
    """
    folder = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    _register_or_validate_fingerprint(
        spark, folder, _compute_input_fingerprint(spark, sf_dir)
    )
    for name, stage in STAGES:
        result_path = f"{folder}/{name}.parquet"
        staging_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
        if not files.exists(spark, result_path):
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.rename(spark, staging_path, result_path)
        docs = read_table(spark, folder, name)
    return docs


def _compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    table_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels")]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def _register_or_validate_fingerprint(
    spark: SparkSession, folder: str, fingerprint: str
) -> None:
    fingerprint_path = f"{folder}/_input"
    if not files.exists(spark, fingerprint_path):
        files.write_text_atomically(spark, fingerprint_path, fingerprint)
    elif files.read_text(spark, fingerprint_path) != fingerprint:
        raise ValueError(
            f"{folder} holds results of other input files; choose a new folder"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for every stage's result; reuse it to resume"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.source, arguments.output)
