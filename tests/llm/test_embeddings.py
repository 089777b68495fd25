import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm.binary_codes import (
    CODE_BITS,
    BinaryCodes,
    SubstringPlan,
    learn_rotation,
    search,
)
from kithgraph.llm.embeddings import VectorIndex, group_similar_vectors
from kithgraph.llm.queries import embedding_dedup
from tests.llm.corpora import row_multiset, make_df, connected_components


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )


def make_vectors_df(spark, rows):
    df = make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return df.selectExpr("*", "'mine' AS content", "'mine' AS node", "'mine' AS kept")


def test_links_have_no_false_positives_and_high_recall(session):
    rng = np.random.default_rng(5)
    base_vectors = normalize(rng.standard_normal((300, 64)))
    parts = [
        base_vectors,
        vectors_at_cosine(rng, base_vectors[:100], 0.901),
        vectors_at_cosine(rng, base_vectors[100:200], 0.899),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                *parts,
                vectors_at_cosine(rng, base_vectors[[299] * 250], 0.995),
                base_vectors[[299] * 60],
            ]
        )
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    actual = group_similar_vectors(
        make_vectors_df(session, enumerate((3 * vectors).tolist()))
    ).collect()
    assert sorted(row.vec_id for row in actual) == list(range(len(vectors)))
    expected = {
        vec_id: (adjacency[vec_id].sum(), component)
        for vec_id, component in component_ids.items()
    }
    missed = [
        row for row in actual if (row.n_links, row.component_id) != expected[row.vec_id]
    ]
    assert all(
        (row.n_links, row.component_id, adjacency[row.vec_id].sum())
        == (0, row.vec_id, 1)
        for row in missed
    )
    assert len(missed) <= 0.05 * 200
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e200, 2.1e200]),
        (22, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    expected = Counter(
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, None]
    )
    expected.update([(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)])
    assert (
        row_multiset(
            group_similar_vectors(
                make_vectors_df(spark, [*enumerate(invalid_vectors), *rows])
            )
        )
        == expected
    )


def test_empty_table_has_no_groups(spark):
    assert group_similar_vectors(make_vectors_df(spark, [])).collect() == []


def to_list_array(matrix):
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def measure_retrieval_rates(index, left_vectors, right_vectors):
    """Return recall on ``(left_vectors[i], right_vectors[i])`` and the fraction of all pairs retrieved within a shared cell."""
    vectors = np.vstack([left_vectors, right_vectors])
    n_pairs = len(left_vectors)
    rows = np.arange(len(vectors))
    cells = [
        set(enumerate(row)) for row in index.cells(to_list_array(vectors)).to_pylist()
    ]
    batches = search(
        index.model.encode(vectors),
        rows,
        rows,
        index.routes.miss_rate,
        lambda pairs: pairs,
    )
    retrieved = Counter(
        pair for batch in batches for pair in zip(*np.sort(batch, axis=0).tolist())
    )
    assert set(retrieved.values()) == {1}
    candidates = [
        (left, right)
        for left, right in retrieved
        if not cells[left].isdisjoint(cells[right])
    ]
    return sum(right - left == n_pairs for left, right in candidates) / n_pairs, len(
        candidates
    ) / math.comb(len(vectors), 2)


@pytest.mark.parametrize(
    ("width", "offset"), [(64, 0.0), (24, 0.0), (200, 0.0), (64, 0.7)]
)
def test_retrieves_pairs_at_threshold_once_with_low_candidate_rate(width, offset):
    rng = np.random.default_rng(width)
    vectors = normalize(rng.standard_normal((2_500, width)) + offset)
    index = VectorIndex.fit(
        to_list_array(vectors[:1_000]), 10**6, threshold=0.9, recall=0.98
    )
    recall, candidate_rate = measure_retrieval_rates(
        index, vectors[1_000:], vectors_at_cosine(rng, vectors[1_000:], 0.9)
    )
    assert recall >= 0.97
    assert candidate_rate < 0.005


def build_mixed_density_index(vector_count, dense_count):
    """Return an index fitted on off-center vectors, the sparse-region vectors, and dense-region pairs at the threshold."""
    rng = np.random.default_rng(1)
    center = normalize(rng.standard_normal((1, 64)))
    parts = [
        vectors_at_cosine(rng, center[[0] * dense_count], 0.85),
        vectors_at_cosine(rng, center[[0] * 2_000], 0.5),
    ]
    index = VectorIndex.fit(
        to_list_array(rng.permutation(np.vstack(parts))),
        vector_count,
        threshold=0.9,
        recall=0.98,
    )
    orthogonal_basis = np.linalg.svd(center)[2][1:]
    directions = normalize(rng.standard_normal((1_000, 63)))
    pair_residuals = directions, vectors_at_cosine(
        rng, directions, (0.9 - 0.85**2) / (1 - 0.85**2)
    )
    return (
        index,
        parts[1],
        [
            0.85 * center + math.sqrt(1 - 0.85**2) * residuals @ orthogonal_basis
            for residuals in pair_residuals
        ],
    )


@pytest.mark.parametrize(
    ("vector_count", "dense_count"),
    [(10**6, 1_000), (10**6, 5), (10**6, 0), (10**9, 0)],
)
def test_meets_target_recall_in_dense_region_of_large_table(vector_count, dense_count):
    index, _, dense_pairs = build_mixed_density_index(vector_count, dense_count)
    assert measure_retrieval_rates(index, *dense_pairs)[0] >= 0.97


def test_dense_region_uses_more_routes_than_sparse_region():
    index, sparse, (dense, _) = build_mixed_density_index(10**9, 0)
    sparse_routes, dense_routes = (
        len(index.cells(to_list_array(part)).flatten()) / len(part)
        for part in (sparse, dense)
    )
    assert 2 * sparse_routes < dense_routes


def test_meets_target_recall_for_out_of_sample_directions_and_dimensions():
    rng = np.random.default_rng(2)
    sample = np.pad(rng.standard_normal((500, 70)), ((0, 0), (0, 130)))
    index = VectorIndex.fit(to_list_array(sample), 10**6, threshold=0.9, recall=0.98)
    for leading_zeros in (70, 300):
        vectors = np.pad(
            normalize(rng.standard_normal((500, 130))), ((0, 0), (leading_zeros, 0))
        )
        assert (
            measure_retrieval_rates(
                index, vectors, vectors_at_cosine(rng, vectors, 0.9)
            )[0]
            >= 0.97
        )


def test_returns_pair_matching_in_one_hash_table_regardless_of_other_bits():
    # The second code sets only the bits that the first hash table never uses, at any substring length.
    is_unused_bit = (
        SubstringPlan(24, 1, 0.01).substring(
            BinaryCodes(np.eye(CODE_BITS, dtype=bool), np.empty(0)), 0
        )
        == 0
    )
    codes = BinaryCodes(
        np.column_stack([np.zeros(CODE_BITS, bool), is_unused_bit]), np.array([74, 74])
    )
    rows = np.arange(2)
    assert [
        pair
        for batch in search(codes, rows, rows, 0.01, lambda pairs: pairs)
        for pair in zip(*batch)
    ] == [(0, 1)]


def test_embedding_dedup_links_near_duplicates_of_any_dimension(spark, tmp_path):
    rng = np.random.default_rng(3)
    base_vectors = [
        normalize(rng.standard_normal((count, dim)))
        for count, dim in ((60, 64), (5, 32), (1, 3_000))
    ]
    pairs = [
        pair
        for vectors in base_vectors
        for pair in zip(
            vectors.tolist(), vectors_at_cosine(rng, vectors, 0.98).tolist()
        )
    ]
    rows = [
        (2 * i + side, pair[side]) for i, pair in enumerate(pairs) for side in (0, 1)
    ]
    embeddings_df = make_df(
        spark, rows[::-1], vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert row_multiset(embedding_dedup(spark, tmp_path)) == Counter(
        (vec_id, 1, vec_id - vec_id % 2, not vec_id % 2) for vec_id, _ in rows
    )


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2_000, 64)) * np.geomspace(1, 0.05, 64)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    assert np.allclose(rotation @ rotation.T, np.eye(64))
    assert (
        np.abs(points @ rotation).mean()
        > 1.02 * np.abs(points @ random_rotation).mean()
    )
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05
