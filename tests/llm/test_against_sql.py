"""Check the corpus queries against reference SQL, using production parameters and full tables."""

import numpy as np
import pandas as pd
import pytest

from fieldbook.llm import queries, queries_sql
from tests.compare import assert_same_table, run_sql

STATEMENTS = {
    queries.minhash_dedup: queries_sql.MINHASH_DEDUP,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.suffix_dedup: queries_sql.SUFFIX_DEDUP,
    queries.quality_rules: queries_sql.QUALITY_RULE_COUNTS,
}


def assert_sql_columns_match(result_df, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert all(
        len(column.unique()) > 1 for column in expected.columns
    ), "too plain an input"
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("query", STATEMENTS)
def test_document_query_matches_reference_sql(spark, medium, query):
    assert_sql_columns_match(query(spark, medium), medium, STATEMENTS[query])


def test_embedding_dedup_matches_reference_sql(spark, medium, tmp_path):
    vectors = pd.read_parquet(f"{medium}/embeddings.parquet")
    # Add near-duplicates with cosine similarities to their originals above and below the threshold.
    duplicates = vectors.head(50).sample(300, replace=True, random_state=0)
    noise = np.random.default_rng(0).normal(
        1, 0.18, np.stack(duplicates["embedding"]).shape
    )
    duplicates["embedding"] = list(
        np.stack(duplicates["embedding"]) * noise.astype(np.float32)
    )
    duplicates["vec_id"] = vectors["vec_id"].max() + 1 + np.arange(len(duplicates))
    pd.concat([vectors, duplicates]).to_parquet(
        tmp_path / "embeddings.parquet", index=False
    )
    result_df = queries.embedding_dedup(spark, str(tmp_path))
    assert_sql_columns_match(result_df, str(tmp_path), queries_sql.EMBEDDING_DEDUP)
