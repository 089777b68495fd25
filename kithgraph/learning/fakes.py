"""Predict the probability that each account is fake, using moderator decisions as labels."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from kithgraph.analytics.shape import user_clustering
from kithgraph.functions.dates import floor_time
from kithgraph.learning.models import (
    Fitted,
    area_under_curve,
    fit_classifier,
    is_held_out,
)
from kithgraph.operators.network import Network, join_friend_attributes
from kithgraph.operators.profiles import demographics
from kithgraph.plans.scratch import materialize
from kithgraph.sources.logs import filter_valid_adds

_FEATURES = (
    "unreturned_share",
    "log1p(unreturned)",
    "log1p(friend_count)",
    "log1p(listed_by)",
    "clustering",
    "log1p(triangles)",
    "state_variety",
    "state IS NULL",
    "age IS NULL",
    "age NOT BETWEEN 13 AND 100",
    "log1p(adds)",
    "log1p(busiest_hour)",
    "log1p(added_by)",
)


def _build_account_features(
    network: Network, user_demographics: DataFrame, events: DataFrame
) -> DataFrame:
    state_counts = (
        join_friend_attributes(
            network.sides, user_demographics.select("user_id", "state"), network.hubs
        )
        .groupBy("user_id", "state")
        .agg(
            *(count_if(flag).alias(flag) for flag in ("lists", "listed")),
            count("*").alias("contacts"),
        )
    )
    friendship_stats = state_counts.groupBy("user_id").agg(
        F.sum("lists").alias("friend_count"),
        F.sum("listed").alias("listed_by"),
        expr("sum(contacts - listed) AS unreturned"),
        expr("try_divide(sum(contacts - listed), sum(lists)) AS unreturned_share"),
        expr("count(state) / sum(contacts) AS state_variety"),
    )
    adds = filter_valid_adds(events).distinct()
    hourly = adds.groupBy(
        "user_id", floor_time("event_time", timedelta(hours=1))
    ).count()
    outgoing_stats = hourly.groupBy("user_id").agg(
        F.sum("count").alias("adds"), F.max("count").alias("busiest_hour")
    )
    incoming_stats = adds.groupBy(col("friend_id").alias("user_id")).agg(
        count("*").alias("added_by")
    )
    features = user_clustering(network)
    for feature_group in (
        friendship_stats,
        user_demographics,
        outgoing_stats,
        incoming_stats,
    ):
        features = features.join(feature_group, "user_id", "left")
    return features.fillna({"unreturned_share": 0.0})


def detect_fake_accounts(
    network: Network,
    profiles: DataFrame,
    events: DataFrame,
    labels: DataFrame,
    as_of: date,
) -> Fitted:
    """Train the fake-account classifier and return ``(user_id, is_fake, held_out, score)`` for every user.

    Features come from friendships, profiles and friend-add events, never from the labels. The report contains the
    held-out ROC AUC of the model and of a baseline that ranks by the fraction of unreciprocated links.
    """
    features = _build_account_features(
        network, materialize(demographics(profiles, as_of)), events
    )
    held_out = col("is_fake").isNotNull() & is_held_out("user_id")
    accounts = materialize(
        features.join(labels, "user_id", "left").withColumn("held_out", held_out)
    )
    model = fit_classifier(
        accounts.filter("is_fake IS NOT NULL AND NOT held_out"), _FEATURES, "is_fake"
    )
    scored = accounts.withColumn("score", model.probability())
    metrics = area_under_curve(
        scored.filter("held_out"),
        "is_fake",
        model_auc=col("score"),
        baseline_auc=col("unreturned_share"),
    )
    return Fitted(
        "fake-account model",
        scored.select("user_id", "is_fake", "held_out", "score"),
        metrics,
    )
