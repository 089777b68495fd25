"""Link prediction: estimate whether a viewer will add a user they looked up."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from kithgraph.analytics.lookups import is_valid_user_pair
from kithgraph.functions.rows import union_all
from kithgraph.learning.models import (
    Fitted,
    LinearModel,
    area_under_curve,
    fit_classifier,
    is_held_out,
)
from kithgraph.operators.adjacency import LINK_KEYS, PAIR_KEYS
from kithgraph.operators.lists import count_shared, pair_friend_lists
from kithgraph.operators.network import Network, join_pair_attributes
from kithgraph.operators.profiles import demographics
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys
from kithgraph.sources.logs import filter_valid_adds

# Pairs are directed: user_a is the user who might add user_b.
_FEATURES = (
    "log1p(common_count)",
    "common_count > 0",
    "common_count > 1",
    "try_divide(common_count, degree_a + degree_b - common_count)",
    "listed",
    "log1p(degree_a)",
    "log1p(degree_b)",
    "degree_a IS NULL OR degree_b IS NULL",
    "unreturned_a",
    "unreturned_b",
    "state_a = state_b",
    "state_a = state_b AND city_a = city_b",
    "1 / (1 + abs(age_a - age_b) / 5)",
)


def build_user_features(network: Network, user_demographics: DataFrame) -> DataFrame:
    """Return ``(user_id, degree, unreturned, state, city, age)`` for every user in the network."""
    edges_and_users = union_all([network.sides, network.degrees.select("user_id")])
    graph_features = edges_and_users.groupBy("user_id").agg(
        count("friend_id").alias("degree"),
        expr("try_divide(count_if(NOT listed), count_if(lists)) AS unreturned"),
    )
    return materialize(graph_features.join(user_demographics, "user_id", "left"))


def _add_labels(pairs: DataFrame, events: DataFrame) -> DataFrame:
    added = (
        filter_valid_adds(events)
        .select(LINK_KEYS)
        .distinct()
        .toDF(*PAIR_KEYS)
        .withColumn("was_added", lit(True))
    )
    return (
        pairs.join(added, PAIR_KEYS, "left")
        .fillna({"was_added": False})
        .withColumn("held_out", is_held_out("user_a"))
    )


def _train_and_evaluate(
    examples: DataFrame,
) -> tuple[LinearModel, dict[str, float | None]]:
    model = fit_classifier(examples.filter("NOT held_out"), _FEATURES, "was_added")
    scores = {"model_auc": model.probability(), "baseline_auc": col("common_count")}
    return model, area_under_curve(examples.filter("held_out"), "was_added", **scores)


def predict_new_links(
    network: Network,
    profiles: DataFrame,
    requests: DataFrame,
    events: DataFrame,
    as_of: date,
) -> Fitted:
    """Return ``(viewer_id, target_id, held_out, was_added, score)`` for looked-up users not on the viewer's list.

    Features come only from the export; events are used only for labels. The report contains the held-out ROC AUC of
    the model and of a baseline that ranks by the number of common neighbours.
    """
    lookups = (
        requests.filter(is_valid_user_pair())
        .select("viewer_id", "target_id")
        .distinct()
        .toDF(*PAIR_KEYS)
    )
    edges = network.sides.toDF(*PAIR_KEYS, "lists", "listed")
    candidates = materialize(
        lookups.join(edges, PAIR_KEYS, "left").filter("lists IS NOT TRUE").drop("lists")
    )
    hot_keys = HotKeys.find_among(candidates, *PAIR_KEYS)
    common_counts = count_shared(
        pair_friend_lists(candidates, network.neighbour_lists, hot_keys), "common_count"
    )
    user_features = build_user_features(network, demographics(profiles, as_of))
    examples = materialize(
        join_pair_attributes(
            _add_labels(common_counts, events), user_features, hot_keys
        )
    )
    model, metrics = _train_and_evaluate(examples)
    scored = examples.select(*PAIR_KEYS, "held_out", "was_added", model.probability())
    return Fitted(
        "link model",
        scored.toDF("viewer_id", "target_id", "held_out", "was_added", "score"),
        metrics,
    )
