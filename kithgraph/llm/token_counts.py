"""Incrementally maintained token totals by source, language and tokenizer version.

A ledger stores signed deltas per document. Each batch reverses the existing entries for the documents it affects, adds
their new counts, and applies the net change to the totals. Only the texts in the batch are tokenized.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

from kithgraph.llm.frames import WorkerCachedBroadcast, text_udf
from kithgraph.llm.tokenizing import Encoder
from kithgraph.plans.scratch import materialize, scratch_scope
from kithgraph.sources.stored import INITIAL_VERSION, StoredTable

_ROLLUP_KEY_SCHEMA = "rollup struct<source: string, lang: string, tokenizer: string>"
_MEASURES = ("n_documents", "n_tokens", "n_bytes")
_MEASURE_SCHEMA = ", ".join(f"{name} bigint" for name in _MEASURES)


def _sum_measures(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by ``keys``, dropping groups whose sums are all zero."""
    sums = entries.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _MEASURES))
    return sums.filter(" OR ".join(f"{name} != 0" for name in _MEASURES))


def _count_tokens(documents: DataFrame, encoder: Encoder) -> DataFrame:
    broadcast_encoder = WorkerCachedBroadcast(documents.sparkSession, encoder)
    text = col("text").cast("string")
    count_udf = text_udf(
        lambda texts: pa.array(np.diff(broadcast_encoder.get().encode(texts)[1])),
        "bigint",
    )
    dimension_cols = [
        col(name).cast("string").alias(name) for name in ("source", "lang")
    ]
    return documents.select(
        col("doc_id").cast("bigint"),
        struct(*dimension_cols, lit(encoder.version).alias("tokenizer")).alias(
            "rollup"
        ),
        lit(1).alias("n_documents"),
        count_udf(text).alias("n_tokens"),
        coalesce(octet_length(text), lit(0)).alias("n_bytes"),
    )


class TokenRollups:
    """The ledger and totals tables stored in ``folder``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._ledger = StoredTable(
            spark,
            f"{folder}/ledger",
            f"doc_id bigint, {_ROLLUP_KEY_SCHEMA}, {_MEASURE_SCHEMA}",
        )
        self._totals = StoredTable(
            spark,
            f"{folder}/totals",
            f"{_ROLLUP_KEY_SCHEMA}, {_MEASURE_SCHEMA}",
            ["rollup"],
        )

    def apply(
        self,
        batch_id: int,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        encoders: Sequence[Encoder] = (),
    ) -> None:
        """Commit a batch idempotently, completing it if it was interrupted. Batch ids increase from 1.

        ``upserts`` contains new or updated ``(doc_id, text, source, lang)`` rows, counted with each of ``encoders``.
        They replace all existing counts for their ids, across all tokenizers. ``deletes`` contains the ``doc_id`` of
        each document to remove. Deleting an unknown id is a no-op, and an upsert overrides a delete of the same id.

        Null text has zero tokens, and a null source or language forms its own group. Rows with the same id in one
        batch are all counted. Rows with a null id are counted but can never be updated. Texts are never truncated.
        """
        if upserts is not None and not encoders:
            raise ValueError("upserts need at least one encoder")
        for table in (self._ledger, self._totals):
            table.commit(INITIAL_VERSION, table.read())
        self._totals.require_next(batch_id, started_in=self._ledger)
        with scratch_scope(self._spark):
            if not self._ledger.has(batch_id):
                self._ledger.commit(batch_id, self._entries(upserts, deletes, encoders))
            if not self._totals.has(batch_id):
                self._totals.commit_sums(
                    batch_id,
                    materialize(
                        _sum_measures(self._ledger.changes(batch_id), "rollup")
                    ),
                )

    def totals(self) -> DataFrame:
        """Return ``(source, lang, tokenizer, n_documents, n_tokens, n_bytes)`` as of the last completed batch."""
        return self._totals.read().select("rollup.*", *_MEASURES)

    def _entries(
        self,
        upserts: DataFrame | None,
        deletes: DataFrame | None,
        encoders: Sequence[Encoder],
    ) -> DataFrame:
        new_entries = self._ledger.read(before=INITIAL_VERSION)
        if upserts is not None:
            for encoder in {encoder.version: encoder for encoder in encoders}.values():
                new_entries = new_entries.unionByName(
                    materialize(_count_tokens(upserts, encoder))
                )
        affected_ids = new_entries.select("doc_id")
        if deletes is not None:
            affected_ids = affected_ids.union(
                deletes.select(col("doc_id").cast("bigint"))
            )
        reversals = self._ledger.read(only=affected_ids).withColumns(
            {name: -col(name) for name in _MEASURES}
        )
        return _sum_measures(new_entries.unionByName(reversals), "doc_id", "rollup")
