"""Queries that train and apply the models on a dataset directory. Held-out metrics are saved with the predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.dataset import REPORT_DATE, Dataset
from kithgraph.learning import ages, embeddings, fakes, links
from kithgraph.operators.profiles import dated_profiles
from kithgraph.plans.scratch import scratch_path
from kithgraph.sources.files import publish
from kithgraph.sources.logs import account_labels


def predict_new_links(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict the probability that a viewer will add each user they looked up."""
    data = Dataset(spark, sf_dir)
    fitted = links.predict_new_links(
        data.network, data.records, data.requests, data.events, as_of
    )
    return fitted.publish(scratch_path(spark, "model"))


def predict_age_from_friends(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict every user's age from their neighbours, for imputation when the birth date is missing or invalid."""
    data = Dataset(spark, sf_dir)
    fitted = ages.predict_ages(data.network, dated_profiles(data.records, as_of, "age"))
    return fitted.publish(scratch_path(spark, "model"))


def detect_fake_accounts(
    spark: SparkSession, sf_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict the probability that each account is fake, using moderator decisions as labels."""
    data = Dataset(spark, sf_dir)
    fitted = fakes.detect_fake_accounts(
        data.network, data.records, data.events, account_labels(data.reviews), as_of
    )
    return fitted.publish(scratch_path(spark, "model"))


def user_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a table of user embeddings in which socially close users have similar vectors."""
    return publish(
        embeddings.user_embeddings(Dataset(spark, sf_dir).network),
        scratch_path(spark, "embeddings"),
    )
