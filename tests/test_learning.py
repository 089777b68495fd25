"""Tests for held-out model quality on generated tables and output validity on dirty data."""

import json
import math
import random

import numpy as np
import pytest

from kithgraph import Dataset
from kithgraph.dataset import REPORT_DATE
from kithgraph.learning import queries
from kithgraph.learning.ages import predict_ages
from kithgraph.learning.fakes import detect_fake_accounts
from kithgraph.learning.links import predict_new_links
from kithgraph.operators.profiles import user_ages
from kithgraph.sources.logs import account_labels
from tests.brute_force import Graph
from tests.datasets import at, write_dataset


def ages_beat_the_mean_of_contacts(data):
    report = predict_ages(data.network, user_ages(data.records, REPORT_DATE)).report
    assert report["held_out_users"] >= 500
    assert report["model_rmse"] < report["baseline_rmse"]


def fakes_rank_above_genuine_accounts(data):
    labels = account_labels(data.reviews)
    report = detect_fake_accounts(
        data.network, data.records, data.events, labels, REPORT_DATE
    ).report
    assert report["model_auc"] >= report["baseline_auc"] > 0.5


def links_beat_counting_common_neighbours(data):
    report = predict_new_links(
        data.network, data.records, data.requests, data.events, REPORT_DATE
    ).report
    assert report["model_auc"] >= report["baseline_auc"] > 0.5


def embeddings_put_neighbours_close(data):
    graph = Graph.of_dataset(data.folder)
    rng = random.Random(0)
    rows = queries.user_embeddings(data.spark, data.folder).collect()
    vectors = {row.user_id: np.array(row.embedding) for row in rows}
    users = sorted(vectors)
    positive_pairs = sorted(graph.pairs)
    negative_candidates = (rng.sample(users, 2) for _ in range(3_000))
    trials = [
        (rng.choice(positive_pairs), (user_a, user_b))
        for user_a, user_b in negative_candidates
        if user_b not in graph.neighbours[user_a]
    ]
    assert (
        np.mean(
            [
                vectors[a] @ vectors[b] > vectors[c] @ vectors[d]
                for (a, b), (c, d) in trials
            ]
        )
        >= 0.85
    )


@pytest.mark.parametrize(
    "check",
    [
        ages_beat_the_mean_of_contacts,
        fakes_rank_above_genuine_accounts,
        links_beat_counting_common_neighbours,
        embeddings_put_neighbours_close,
    ],
)
def test_quality_on_generated_tables(check, spark, data_dir, side_by_side):
    side_by_side(lambda check_fn: check_fn(Dataset(spark, f"{data_dir}/sf0.01")))


def every_connected_user_has_a_unit_vector(data):
    rows = queries.user_embeddings(data.spark, data.folder).collect()
    degrees = {
        user: len(neighbours)
        for user, neighbours in Graph.of_dataset(data.folder).neighbours.items()
        if neighbours
    }
    assert {row.user_id: row.degree for row in rows} == degrees
    assert all(
        len(row.embedding) == 32 and abs(np.linalg.norm(row.embedding) - 1) < 1e-3
        for row in rows
    )


@pytest.mark.parametrize(
    "check",
    [
        every_connected_user_has_a_unit_vector,
    ],
)
def test_output_is_valid_on_dirty_data(check, spark, odd_dir, side_by_side):
    side_by_side(lambda check_fn: check_fn(Dataset(spark, odd_dir)))
