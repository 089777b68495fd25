"""Replay a stored log in arrival order to backfill a stored table or a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

DEFAULT_BATCHES = 3


def split_by_arrival(
    log_df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split a log into consecutive, roughly equal batches by ``arrival_col``, a non-null timestamp or number."""
    position = col(arrival_col).cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        log_df.select(position.alias("position")).approxQuantile(
            "position", probabilities, 0.01
        )
        if probabilities
        else []
    )
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        log_df.filter((position > low) & (position <= high))
        for low, high in zip(bounds, bounds[1:])
    ]


def write_replay_batches(
    log_df: DataFrame,
    arrival_col: str,
    inbox_dir: str,
    num_batches: int = DEFAULT_BATCHES,
) -> int:
    """Append a log to a stream's input folder as Parquet, batch by batch. Return the number of files per batch."""
    for batch in split_by_arrival(log_df, arrival_col, num_batches):
        batch.hint("rebalance").write.mode("append").parquet(inbox_dir)
    files = (
        log_df.sparkSession.read.schema(log_df.schema).parquet(inbox_dir).inputFiles()
    )
    return max(1, -(-len(files) // num_batches))
