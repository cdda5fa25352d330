import math

import numpy as np
import pytest

from tests.event_log import labelled, get_task_metrics
from tests.llm.corpus import create_df, with_conflicting_columns
from voucherflow.llm import whitening
from voucherflow.llm.queries import whitened_embeddings
from voucherflow.llm.whitening import (
    fit_and_whiten,
    fit_whitening,
    identity_error,
    whiten,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan] * 3,
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
]


def reference_whitening(vectors, n_components):
    """Return whitened coordinates and explained variance ratios via SVD of the centred matrix."""
    u, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return u[:, :n_components] * len(vectors) ** 0.5, variance_ratios[:n_components]


def assert_same_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-6
    )


def test_whitens_many_blocks_with_large_mean_across_tasks(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(2_003, 3)) @ rng.normal(size=(3, 3)) + 1e7
    vectors[:700] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        *[(None, invalid) for invalid in INVALID_VECTORS],
    ]
    df = with_conflicting_columns(
        create_df(spark, rows, VECTOR_SCHEMA).selectExpr("*", "1 AS whitened")
    )
    with labelled(spark, "whitening"):
        model = fit_whitening(df, values_per_block=96)
        whitened = whiten(df, model, values_per_block=96)

    coordinates, explained = reference_whitening(vectors, 3)
    assert whitened.columns == df.columns
    actual = np.array([row.whitened for row in whitened.orderBy("vec_id").collect()])
    assert_same_up_to_signs(actual, coordinates)
    np.testing.assert_allclose(model.explained, explained, rtol=1e-6)
    assert identity_error(whitened, 3) < 1e-6 < identity_error(whitened, 3, "embedding")
    shuffle_reads = [
        task["Shuffle Read Metrics"] for task in get_task_metrics(spark)["whitening"]
    ]
    # The matrix and its transpose have 63 blocks each, and a task reads four from each side.
    assert [read["Total Records Read"] for read in shuffle_reads].count(8) >= 15


def test_fit_and_whiten_preserves_valid_rows_and_all_columns(spark):
    vectors = np.random.default_rng(3).normal(size=(101, 3)) * [1, 5, 25]
    vectors[1] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        *[(None, invalid) for invalid in INVALID_VECTORS],
    ]
    df = with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
    model, whitened = fit_and_whiten(df, n_components=2, values_per_block=30)
    assert (model.n, whitened.columns) == (101, [*df.columns, "whitened"])
    actual = np.array([row.whitened for row in whitened.orderBy("vec_id").collect()])
    assert_same_up_to_signs(actual, reference_whitening(vectors, 2)[0])


def test_whitening_in_small_bands_matches_full_matrix(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCKS_PER_BAND", 5)
    vectors = np.random.default_rng(4).normal(size=(103, 3)) * [1, 5, 25] + 1e6
    df = create_df(spark, [*enumerate(vectors.tolist())], VECTOR_SCHEMA)
    # Two full bands, and a third with one block of three rows.
    model, whitened = fit_and_whiten(df, values_per_block=30)
    coordinates, explained = reference_whitening(vectors, 3)
    actual = np.array([row.whitened for row in whitened.orderBy("vec_id").collect()])
    assert_same_up_to_signs(actual, coordinates)
    np.testing.assert_allclose(model.explained, explained, rtol=1e-6)


def test_drops_zero_variance_components(spark):
    collinear_df = create_df(
        spark,
        [(None, [0.1 + n, 0.3 + 2 * n, 0.7]) for n in (0, 0, 3, 3)],
        VECTOR_SCHEMA,
    )
    whitened = whiten(collinear_df, fit_whitening(collinear_df, n_components=2))
    assert sorted(row.whitened for row in whitened.collect()) == [
        pytest.approx([sign]) for sign in (-1, -1, 1, 1)
    ]
    constant_df = create_df(spark, [(n, [0.1, 0.7]) for n in range(3)], VECTOR_SCHEMA)
    assert [
        row.whitened
        for row in whiten(constant_df, fit_whitening(constant_df)).collect()
    ] == [[]] * 3


def run_query(spark, source_dir, rows):
    df = create_df(spark, rows, "vec_id long, embedding array<float>")
    df.write.parquet(f"{source_dir}/embeddings.parquet")
    return whitened_embeddings(spark, str(source_dir)).orderBy("vec_id", "component")


def test_query_matches_local_whitening_of_quantized_vectors(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(0, 0.1, (300, 12)).astype(np.float32)
    invalid_rows = [
        (900, None),
        (901, [math.nan] * 12),
        (902, [None] * 12),
        (903, [math.inf] * 12),
    ]
    actual = run_query(
        spark, tmp_path, [*enumerate(vectors.tolist()), *invalid_rows]
    ).toPandas()

    quantized = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    coordinates, explained = reference_whitening(quantized, 8)
    deviations = ((300 * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    assert actual[["vec_id", "component", "n", "deviation"]].values.tolist() == [
        [vec_id, component, 300, deviations[vec_id]]
        for vec_id in range(300)
        for component in range(1, 9)
    ]
    assert_same_up_to_signs(actual["whitened"].to_numpy().reshape(300, 8), coordinates)
    np.testing.assert_allclose(actual["explained"], np.tile(explained, 300), rtol=1e-9)
    assert (
        actual["identity_error"].nunique() == 1 and actual["identity_error"][0] < 1e-9
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [math.nan])]])
def test_query_returns_empty_result_without_valid_vectors(spark, tmp_path, rows):
    result = run_query(spark, tmp_path, rows)
    assert result.isEmpty()
    column_types = [dtype for _, dtype in result.dtypes]
    assert column_types == ["bigint", "int", "bigint", "bigint"] + ["double"] * 3
