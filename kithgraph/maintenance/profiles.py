"""The current profile table: the exported profiles with the logged upserts and deletes applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithgraph.operators.profiles import latest_profiles
from kithgraph.sources.export import PROFILE_FIELDS
from kithgraph.sources.logs import (
    UPDATE_ORDER,
    UPDATE_SCHEMA,
    is_upsert,
    is_valid_update,
    filter_valid_updates,
)
from kithgraph.sources.stored import INITIAL_VERSION, StoredTable


def with_null_update_order(df: DataFrame) -> DataFrame:
    """Add the update ordering columns as nulls, so that export rows sort before every real update."""
    return df.withColumns(
        {
            "changed_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("bigint"),
        }
    )


class ProfileStore:
    """A stored profile table that merges batches of updates, keeping the latest record for each user.

    A delete leaves a timestamped tombstone row, so an older upsert that arrives late cannot restore the profile.
    """

    def __init__(self, spark: SparkSession, folder: str):
        fields = ", ".join(f"{name} string" for name in PROFILE_FIELDS)
        schema = f"user_id bigint, {fields}, present boolean, changed_at timestamp, update_id bigint"
        self.profiles = StoredTable(spark, f"{folder}/profiles", schema, ["user_id"])
        self.rejected = StoredTable(spark, f"{folder}/rejected", UPDATE_SCHEMA)

    def load(self, records: DataFrame) -> None:
        """Load the export as the initial snapshot, unless it is already loaded."""
        self.profiles.commit(
            INITIAL_VERSION,
            with_null_update_order(latest_profiles(records)).withColumn(
                "present", lit(True)
            ),
        )

    def merge(self, batch_no: int, updates: DataFrame) -> None:
        """Merge one batch and write its invalid updates to ``rejected``. Idempotent; batches are numbered from 1."""
        self.profiles.require_next(batch_no)
        self.rejected.commit(batch_no, updates.filter(~is_valid_update()))
        self.profiles.commit_newer(
            batch_no,
            filter_valid_updates(updates).withColumn("present", is_upsert()),
            UPDATE_ORDER,
        )

    def current(self) -> DataFrame:
        """Return the non-deleted profiles; ``changed_at`` is null for those not updated since the export."""
        return (
            self.profiles.read()
            .filter("present")
            .select("user_id", *PROFILE_FIELDS, "changed_at")
        )
