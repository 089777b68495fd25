"""Predict a user's age from the ages of their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, percentile

from kithgraph.learning.models import Fitted, fit_regression, is_held_out
from kithgraph.operators.ages import friend_ages
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize

# The model predicts the residual from the neighbours' mean age. The quartiles reveal when outliers skew that mean,
# and a mean over few neighbours should be shrunk towards the global mean.
_FEATURES = (
    "quartiles[0] - baseline",
    "quartiles[1] - baseline",
    "quartiles[2] - baseline",
    "baseline - overall",
    "(baseline - overall) / (1 + known)",
    "(quartiles[1] - baseline) / (1 + known)",
)


def predict_ages(network: Network, ages: DataFrame) -> Fitted:
    """Train the age model and return ``(user_id, age, held_out, predicted_age)`` for every user.

    Held-out ages are excluded from training and from all features. The report contains the held-out RMSE of the model
    and of a baseline that predicts the neighbours' mean age.
    """
    users = materialize(
        network.degrees.select("user_id").join(
            ages.select("user_id", "age"), "user_id", "left"
        )
    )
    is_train = col("age").isNotNull() & ~is_held_out("user_id")
    global_mean = users.filter(is_train).agg(coalesce(avg("age"), lit(0.0))).first()[0]
    age_stats = (
        friend_ages(network.neighbours, users.filter(is_train), network.hubs)
        .filter(col("age").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("known"),
            avg("age").alias("baseline"),
            percentile("age", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
    )
    features = materialize(
        users.join(age_stats, "user_id", "left")
        .fillna({"baseline": global_mean})
        .withColumn("overall", lit(global_mean))
    )
    model = fit_regression(features.filter(is_train), _FEATURES, "age - baseline")
    predictions = features.withColumns(
        {
            "held_out": col("age").isNotNull() & ~is_train,
            "predicted_age": col("baseline") + model.value(),
        }
    )
    metrics = predictions.filter("held_out").selectExpr(
        "count(1) AS held_out_users",
        "sqrt(avg(pow(predicted_age - age, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline - age, 2))) AS baseline_rmse",
    )
    return Fitted(
        "age model",
        predictions.select("user_id", "age", "held_out", "predicted_age"),
        metrics.first().asDict(),
    )
