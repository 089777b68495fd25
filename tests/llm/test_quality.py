import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm.attention import AttentionModel
from kithgraph.llm.quality import (
    PASSAGE_WORDS,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from kithgraph.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_df,
    random_words,
)


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def text(rng, n_passages, bad_passage_index=None):
    # Synthetic low-quality passage, used only for testing.
    bad_passage = [f"{word.upper()}!!!" for word in random_words(rng, PASSAGE_WORDS)]
    return " ".join(
        " ".join(
            bad_passage if i == bad_passage_index else random_words(rng, PASSAGE_WORDS)
        )
        for i in range(n_passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    rows = [
        (doc_id, text(rng, 8, None if doc_id % 2 else rng.randrange(8)))
        for doc_id in range(400)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(400)]
    label_rows += [(1, 1), (2, None), (None, 0), (777, 0), (9001, 1), (9006, 1)]
    return train_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_single_bad_passage_fails_unseen_document_and_gets_highest_attention(
    spark, model
):
    rng = Random(10)
    rows = [
        (doc_id, text(rng, 20, doc_id if doc_id < 20 else None)) for doc_id in range(40)
    ]
    for row in score_quality(documents(spark, rows), model).collect():
        assert (row.score < 0.3) == (row.doc_id < 20)
        assert row.doc_id >= 20 or np.argmax(row.attention) == row.doc_id
    assert row_multiset(
        filter_by_quality(documents(spark, rows), model)
    ) == row_multiset(documents(spark, rows[20:]))


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-4)
        for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_scores_default_to_half_without_training_examples(spark):
    corpus_df = documents(spark, [(1, "some text"), (2, None)])
    assert row_multiset(
        score_quality(corpus_df, train_quality_model(corpus_df, labels(spark, []))),
        "score",
    ) == {(0.5,): 2}


@pytest.mark.parametrize(
    ("bounds", "examples"),
    [({"sample_documents": 30}, 30), ({"sample_bytes": 14_000}, 10)],
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, examples):
    monkeypatch.setattr(
        AttentionModel, "fit", lambda features, offsets, targets: len(targets)
    )
    corpus_df = documents(spark, [(doc_id, "x" * 1_000) for doc_id in range(200)])
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(200)])
    assert train_quality_model(corpus_df, labels_df, **bounds) == examples


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng = Random(12)
    corpus_df = documents(
        spark,
        [(doc_id, text(rng, 2, None if doc_id % 2 else 0)) for doc_id in range(60)],
    )
    held_out_ids = {
        doc_id for doc_id in range(60) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    results = []
    for folder, flipped_ids in (
        (tmp_path / "true", ()),
        (tmp_path / "flipped", held_out_ids),
    ):
        label_rows = [
            (doc_id, (doc_id + (doc_id in flipped_ids)) % 2) for doc_id in range(60)
        ]
        corpus_df.write.parquet(f"{folder}/documents.parquet")
        labels(spark, label_rows).write.parquet(f"{folder}/labels.parquet")
        results.append(sorted(quality_scores(spark, folder).collect()))
    assert results[0] == results[1]
    assert {
        row.doc_id
        for row in results[1]
        if row.held_out and row.predicted == row.doc_id % 2
    } == held_out_ids


def test_forward_pass_matches_pure_python_reference(model):
    features = np.random.default_rng(0).random((7, len(model.centre)), np.float32)
    offsets = np.array([0, 1, 7])

    def apply_layer(inputs, name):
        return [
            sum(map(math.prod, zip(inputs, column)))
            for column in np.atleast_2d(model.weights[name].T).tolist()
        ]

    def score(passages):
        encodings, attention_weights = [], []
        for passage in ((passages - model.centre) / model.spread).tolist():
            encoded = [
                math.tanh(sum(terms))
                for terms in zip(
                    apply_layer(passage, "encoder"), model.weights["encoder_bias"]
                )
            ]
            branches = zip(
                apply_layer(encoded, "content"), apply_layer(encoded, "gate")
            )
            gated = [
                math.tanh(content) / (1 + math.exp(-gate)) for content, gate in branches
            ]
            encodings.append(encoded)
            attention_weights.append(math.exp(*apply_layer(gated, "attention")))
        pooled = [
            sum(map(math.prod, zip(attention_weights, column))) / sum(attention_weights)
            for column in zip(*encodings)
        ]
        return 1 / (
            1 + math.exp(-apply_layer(pooled, "output")[0] - model.weights["bias"][0])
        )

    actual = model.pool(model.encode(features), offsets).scores
    assert actual.tolist() == pytest.approx(
        [score(features[:1]), score(features[1:])], abs=1e-5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((9, 5))
    offsets = np.array([0, 1, 5, 9])
    targets = np.array([1.0, 0.0, 0.5])
    model = AttentionModel.untrained(np.zeros(5), np.ones(5))
    model.weights["output"] += rng.standard_normal(model.weights["output"].shape)

    def compute_loss():
        scores = model.pool(model.encode(features), offsets).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for name, gradient in model.gradients(features, offsets, targets).items():
        perturbation = 1e-7 * rng.standard_normal(gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
