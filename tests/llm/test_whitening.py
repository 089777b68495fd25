import math

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm.lanczos import compute_top_singular_vectors
from kithgraph.llm.queries import audit_whitening
from kithgraph.llm.row_blocks import iter_centred_rows, pack_rows
from kithgraph.llm.whitening import fit_whitening, identity_error
from tests.llm.corpora import make_df

GAUSSIAN_MATRIX = np.random.default_rng(0).standard_normal((600, 200))
TIED_SPECTRUM_MATRIX = np.diag([9, 9, 9, 8, 8, *np.linspace(3, 1, 195)])
# Each case is (matrix, number of singular vectors requested, number expected).
MATRIX_CASES = {
    "flat spectrum": (GAUSSIAN_MATRIX[:, :64], 32, 32),
    "steep spectrum": (GAUSSIAN_MATRIX[:, :64] * np.geomspace(1, 1e-8, 64), 32, 32),
    "fewer rows than directions": (GAUSSIAN_MATRIX[:20, :64], 32, 20),
    "dependent columns": (np.tile(GAUSSIAN_MATRIX[:, :40], 2), 50, 40),
    "all values equal": (np.eye(64), 32, 32),
    "leading values repeated": (TIED_SPECTRUM_MATRIX, 5, 5),
    "one column": (GAUSSIAN_MATRIX[:, :1], 32, 1),
}


def compute_leading_directions(matrix, num_components):
    passes = []

    def compute_products(direction):
        passes.append(left := matrix @ direction)
        return left @ matrix, left @ left

    return *compute_top_singular_vectors(
        compute_products, matrix.shape[1], num_components
    ), len(passes)


def create_vectors_df(spark, rows, element_type=pa.float64()):
    df = make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("vector", "block", "whitened", "deviation", "pos")
        ),
    )


def whiten_with_svd(matrix, num_components):
    """Return whitened coordinates and explained variance ratios, with each component's largest entry made positive."""
    left, singular_values, right = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign(right[np.arange(len(right)), np.abs(right).argmax(axis=1)])
    return (left * signs * math.sqrt(len(matrix)))[:, :num_components], (
        singular_values**2 / (singular_values**2).sum()
    )[:num_components]


@pytest.mark.parametrize("name", MATRIX_CASES)
def test_bidiagonalisation_matches_full_svd(name):
    matrix, requested_count, expected_count = MATRIX_CASES[name]
    matrix = matrix / np.linalg.norm(matrix)
    eigenvalues, directions, _ = compute_leading_directions(matrix, requested_count)
    assert eigenvalues == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:expected_count] ** 2, rel=1e-10, abs=0
    )
    assert np.abs(directions @ directions.T - np.eye(expected_count)).max() < 1e-13
    assert (
        np.abs(directions @ matrix.T @ matrix - eigenvalues[:, None] * directions).max()
        < 1e-13 * eigenvalues[0]
    )


def test_well_separated_components_converge_in_few_passes():
    matrix = GAUSSIAN_MATRIX / np.arange(1, 201)
    assert compute_leading_directions(matrix / np.linalg.norm(matrix), 4)[2] < 50


@pytest.mark.parametrize(
    ("matrix", "entry_bytes"),
    [
        (np.floor(8 * GAUSSIAN_MATRIX) - 1e12, 1),
        (np.array([[0.0], [256.0]]), 2),
        (np.array([[0.0], [65_536.0]]), 4),
        (GAUSSIAN_MATRIX.astype(np.float32).astype(float), 4),
        (GAUSSIAN_MATRIX, 8),
        (np.array([[-1.7e308, 5e-324], [1.7e308, 0.0]]), 8),
    ],
)
def test_blocks_use_narrowest_lossless_dtype(matrix, entry_bytes):
    block = pack_rows(matrix)
    assert len(block["entries"][0].as_py()) == entry_bytes * matrix.size
    assert np.array_equal(
        np.vstack([*iter_centred_rows([block], 1.0, np.zeros(matrix.shape[1]))]), matrix
    )


def test_whitening_handles_blocks_with_mixed_dtypes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    parts = np.split(GAUSSIAN_MATRIX[:120, :4], 4)
    matrix = np.vstack(
        [
            np.floor(9 * parts[0]) + 50,
            np.floor(300 * parts[1]),
            parts[2].astype(np.float32),
            parts[3],
        ]
    )
    df = create_vectors_df(session, enumerate(matrix.tolist()))
    actual = [row.whitened for row in sorted(fit_whitening(df).transform(df).collect())]
    assert np.abs(actual - whiten_with_svd(matrix, 4)[0]).max() < 1e-10


def test_whitens_valid_vectors_and_returns_null_for_invalid_ones(spark):
    matrix = GAUSSIAN_MATRIX[[*range(300), 0, 0], :7] @ GAUSSIAN_MATRIX[:7, :7] + 1e6
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 8,
        *([1.0] * 6 + [entry] for entry in (None, math.nan, -math.inf)),
    ]
    df = create_vectors_df(spark, enumerate([*matrix.tolist(), *invalid_vectors]))
    model = fit_whitening(df, components=5)
    whitened_df = model.transform(df)
    actual = [row.whitened for row in sorted(whitened_df.collect())]

    expected, explained_variance = whiten_with_svd(matrix - 1e6, 5)
    assert np.abs(actual[: len(matrix)] - expected).max() < 1e-8
    assert actual[len(matrix) :] == [None] * len(invalid_vectors)
    assert (model.count, model.explained) == (
        len(matrix),
        pytest.approx(explained_variance, rel=1e-12),
    )
    assert whitened_df.columns == df.columns
    assert identity_error(whitened_df) < 1e-9


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_collinear_vectors_have_one_component_at_any_scale(spark, scale):
    df = create_vectors_df(
        spark, [(1, [3 * scale, 4 * scale, 0.0]), (None, [-3 * scale, -4 * scale, 0.0])]
    )
    model = fit_whitening(df)
    assert model.deviations / scale == pytest.approx([5])
    assert dict(model.transform(df).select("vec_id", "whitened").collect())[
        None
    ] == pytest.approx([-1])


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.1, 0.7])] * 3], ids=["empty", "null", "constant"]
)
def test_zero_variance_yields_no_components(spark, rows):
    df = create_vectors_df(spark, rows)
    actual = fit_whitening(df).transform(df).collect()
    assert [row.whitened for row in actual] == [vector and [] for _, vector in rows]
    assert (
        audit_whitening(
            df.selectExpr("vec_id", "CAST(embedding AS array<bigint>)")
        ).collect()
        == []
    )


def test_identity_error_uses_centred_covariance(spark):
    matrix = GAUSSIAN_MATRIX[:50, :3] * [1, 2, 1] + 100
    expected = np.abs(np.cov(matrix.T, bias=True) - np.eye(3)).max()
    assert identity_error(
        create_vectors_df(spark, enumerate(matrix.tolist())), "embedding"
    ) == pytest.approx(expected)


def test_audit_reports_exact_deviations(spark):
    base_matrix = np.floor(8 * GAUSSIAN_MATRIX[:40, :4]).astype(int)
    rows = [
        *enumerate((base_matrix + 10**9).tolist()),
        (40, None),
        (41, [1, 2, None, 4]),
    ]
    actual = np.array(
        sorted(
            audit_whitening(
                create_vectors_df(spark, rows, pa.int64()), components=3
            ).collect()
        )
    )
    whitened, explained_variance = whiten_with_svd(base_matrix, 3)
    deviations = ((40 * base_matrix - base_matrix.sum(axis=0)) ** 2).sum(axis=1)
    expected = [
        (
            row,
            axis + 1,
            40,
            deviations[row],
            whitened[row, axis],
            explained_variance[axis],
            0,
        )
        for row, axis in np.ndindex(40, 3)
    ]
    assert np.abs(actual - expected).max() < 1e-6


def test_deviation_is_null_on_bigint_overflow(spark):
    rows = [(1, [-(10**9), 5]), (2, [0, 5]), (3, [2 * 10**9, 5])]
    actual = (
        audit_whitening(create_vectors_df(spark, rows, pa.int64()))
        .select("vec_id", "deviation")
        .collect()
    )
    assert sorted(actual) == [(1, None), (2, 10**18), (3, None)]
