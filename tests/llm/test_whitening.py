"""Tests that whitening matches a dense eigensolver and handles degenerate inputs."""

import math
import pickle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldbook.llm import queries, queries_sql
from fieldbook.llm.tridiagonal import leading_eigenpairs, tridiagonalise
from fieldbook.llm.whitening import MAX_DIMENSIONS, fit_whitening
from tests.compare import assert_matches_sql


def make_matrix_with_eigenvalues(eigenvalues) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return basis * eigenvalues @ basis.T


MATRICES = {
    "one entry": np.array([[3.0]]),
    "two by two": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "zero": np.zeros((4, 4)),
    "identity": np.eye(30),
    "diagonal with ties": np.diag([1.0, 5, 0, 5, 2]),
    "rank one": np.ones((40, 40)),
    "spread": make_matrix_with_eigenvalues(np.linspace(-3, 9, 64)),
    "repeated": make_matrix_with_eigenvalues([7.0] * 20 + [2.0] * 20 + [0.0] * 9),
    "nearly repeated": make_matrix_with_eigenvalues(1 + 1e-13 * np.arange(25)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "huge": 1e150 * make_matrix_with_eigenvalues([1.0, 2, 3, 4]),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
}


@pytest.mark.parametrize("count", [4, 100])
@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name, count):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-12 * max(np.abs(expected).max(), 1)
    assert np.abs(eigenvalues - expected[:count]).max() < tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_count_equals_number_of_eigenvalues_below_shift():
    tridiagonal, _ = tridiagonalise(make_matrix_with_eigenvalues(np.arange(10.0)))
    assert tridiagonal.count_below(np.arange(11) - 0.5).tolist() == list(range(11))


def whitened(spark, source_dir, vectors) -> dict:
    extra_columns = dict.fromkeys(
        ["x", "vector", "pos", "col", "whitened"], pa.nulls(len(vectors), "int8")
    )
    columns = {
        "vec_id": pa.array(range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns | extra_columns), source_dir / "embeddings.parquet")
    rows = queries.embedding_whitening(spark, str(source_dir)).collect()
    return {(row.vec_id, row.component): row for row in rows}


def test_whitening_query_matches_dense_computation(spark, medium, tmp_path):
    embeddings = pq.read_table(f"{medium}/embeddings.parquet")["embedding"].to_pylist()
    valid = [
        *embeddings,
        *[embeddings[0]] * 300,
        embeddings[1][:9],
        [*embeddings[1][:9], 0],
        [],
    ]
    invalid = [None, [1.0, None], [math.nan] * 64, [-math.inf, 1.0]]
    rows = whitened(spark, tmp_path, valid + invalid)
    assert set(rows) == {
        (vec_id, component)
        for vec_id in range(len(valid))
        for component in (1, 2, 3, 4)
    }

    quantized = np.floor(
        256 * np.array([np.pad(v, (0, 64 - len(v))) for v in valid])
    ).astype(int)
    distinct = np.unique(quantized, axis=0)
    covariance = np.cov(distinct.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., :-5:-1] for part in np.linalg.eigh(covariance)
    )
    expected = (quantized - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    expected *= np.sign([rows[0, i + 1].whitened for i in range(4)] * expected[0])
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    for (vec_id, component), row in rows.items():
        assert (row.n, row.deviation) == (len(distinct), deviations[vec_id])
        assert row.whitened == pytest.approx(expected[vec_id, component - 1], abs=1e-10)
        assert row.explained == pytest.approx(
            eigenvalues[component - 1] / covariance.trace(), rel=1e-12
        )
        assert row.identity_error < 1e-12


def test_exact_columns_match_reference_sql(spark, medium):
    first_component_df = queries.embedding_whitening(spark, medium).filter(
        "component = 1"
    )
    exact_df = first_component_df.select("vec_id", "n", "deviation")
    assert_matches_sql(exact_df, medium, queries_sql.WHITENING_DEVIATIONS)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3])
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    assert whitened(spark, tmp_path, vectors) == {}


def test_collinear_points_have_one_component_at_extreme_scale(spark, tmp_path):
    rows = whitened(spark, tmp_path, [[0.0, 1.0, 0.0], [3e38, 1.0, 0.0]])
    assert {
        key: (round(row.whitened, 9), row.deviation) for key, row in rows.items()
    } == {
        (0, 1): (-1, None),
        (1, 1): (1, None),
    }


def test_precision_is_preserved_with_large_mean_and_repeated_eigenvalues(spark):
    corners = [[1e9 + x, -1e9 + y, 0.25] for x in (0.0, 1.0) for y in (0.0, 1.0)]
    df = spark.createDataFrame(
        [[v] for v in [*corners, None]], "embedding array<double>"
    )
    model = fit_whitening(df, components=3)
    assert model.eigenvalues == pytest.approx([0.25, 0.25], rel=1e-14)
    *points, null_result = (
        row[0] for row in df.select(model.whiten("embedding")).collect()
    )
    assert null_result is None and b"fieldbook" not in pickle.dumps(
        model.projection.value
    )
    assert np.cov(np.transpose(points), bias=True) == pytest.approx(
        np.eye(2), abs=1e-12
    )
    with pytest.raises(ValueError, match="at most"):
        fit_whitening(spark.sql(f"SELECT sequence(0, {MAX_DIMENSIONS}) AS embedding"))


def test_scaled_deviation_is_exact_up_to_int64_max(spark):
    def make_vector_df(vectors: list[list[int]]):
        return spark.createDataFrame(
            pa.table({"x": pa.array(vectors, pa.list_(pa.int64()))})
        )

    int64_min, boundary = -(2**63), 1_012_333_500
    model = fit_whitening(
        make_vector_df([[int64_min, 0], [int64_min, 1], [int64_min + 1, 1]]), "x"
    )
    inputs = [[int64_min, boundary + delta] for delta in range(-2, 3)]
    inputs += [[int64_min + 1], [int64_min, 2**32], [2**63 - 1, 0]]
    exact = [
        sum((3 * entry - total) ** 2 for entry, total in zip([*vector, 0], model.sums))
        for vector in inputs
    ]
    actual = [
        row[0]
        for row in make_vector_df(inputs).select(model.scaled_deviation("x")).collect()
    ]
    assert actual == [value if value < 2**63 else None for value in exact]
    assert actual[0] is not None and actual[4] is None
