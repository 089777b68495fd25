"""Queries that run the corpus operators on a folder of Parquet tables, replacing large outputs with hashes."""

from __future__ import annotations

from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    col,
    crc32,
    expr,
    format_string,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from kithgraph.llm.attention import AttentionModel
from kithgraph.llm.decontamination import find_leaks
from kithgraph.llm.embeddings import group_similar_vectors
from kithgraph.llm.frames import is_finite_vector
from kithgraph.llm.jaccard import group_near_duplicates
from kithgraph.llm.lines import remove_common_lines
from kithgraph.llm.packing import pack_documents
from kithgraph.llm.periodic_runs import collapse_runs
from kithgraph.llm.quality import score_quality, train_quality_model
from kithgraph.llm.substrings import remove_repeated_passages
from kithgraph.llm.token_files import TokenStore
from kithgraph.llm.tokenizing import Encoder, tokenizer_file
from kithgraph.llm.whitening import fit_whitening, identity_error
from kithgraph.llm.window_packing import fill_windows
from kithgraph.plans.scratch import materialize, scratch_path
from kithgraph.sources.files import read_repartitioned

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_repartitioned(spark, f"{str(folder).rstrip('/')}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL that reproduces the query ``name`` on the same tables."""
    return (
        files("kithgraph.llm").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids that are excluded from training and reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def quality_model(
    spark: SparkSession, folder: str, documents: DataFrame
) -> AttentionModel:
    return train_quality_model(
        documents, table(spark, folder, "labels").filter(~is_held_out())
    )


def _words_digest(text: str) -> Column:
    """Return the SHA-256 of a text column after trimming it and collapsing whitespace to single spaces."""
    return sha2(
        trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")), 256
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and summarise the result per document."""
    cleaned = remove_repeated_passages(
        table(spark, folder, "documents").select("doc_id", "text"), window=50
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        _words_digest("kept_text").alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long lines that occur in five or more documents, and summarise the result per document."""
    cleaned = remove_common_lines(
        table(spark, folder, "documents"), min_chars=40, min_documents=5
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word-level edit distance."""
    return find_leaks(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        array_join("leaks.item_id", ",").alias("item_ids"),
        array_min("leaks.edit_distance").alias("edit_distance"),
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors connected by a cosine similarity of at least 0.9, and pick one representative per group."""
    return group_similar_vectors(table(spark, folder, "embeddings"), threshold=0.9)


def token_files(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, and read back each document's offset, length and checksum."""
    encoder = Encoder(tokenizer_file(WORD_TOKENIZER, tokenizer_folder))
    store = TokenStore.write(
        table(spark, folder, "documents"),
        scratch_path(spark, "tokens"),
        encoder,
        end_id=2,
    )
    return store.documents(with_ids=False)


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document segment."""
    encoder = Encoder(tokenizer_file(BYTE_TOKENIZER, tokenizer_folder))
    return pack_documents(
        table(spark, folder, "documents"), encoder, end_id=0, capacity=2048
    ).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained on the labels outside the holdout set."""
    documents = table(spark, folder, "documents")
    return score_quality(documents, quality_model(spark, folder, documents)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def filled_windows(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token windows using least squares and return the position of each document segment."""
    encoder = Encoder(tokenizer_file(BYTE_TOKENIZER, tokenizer_folder))
    return fill_windows(
        table(spark, folder, "documents"), encoder, end_id=1, capacity=2048
    ).drop("ids")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and hashes of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then shortest period. The longest-run columns are null for
    documents with no runs.
    """
    collapsed = collapse_runs(
        documents.select("doc_id", "text"), min_length=6, min_exponent=4
    )
    longest = get(
        "runs",
        (array_position("runs.length", array_max("runs.length")) - 1).cast("int"),
    )
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        _words_digest("kept_text").alias("collapsed_sha256"),
    )


def _squared_distance_to_mean(vectors: DataFrame, count: int) -> Column:
    """Return the exact sum of ``(count * value - column sum)**2`` per integer vector, or null on 64-bit overflow."""
    exploded = vectors.select(posexplode("embedding"))
    sums_df = exploded.groupBy("pos").agg(F.sum(col("col").cast("decimal(19, 0)")))
    sums = [int(total) for _, total in sorted(sums_df.collect())]

    def compute_distances(embeddings: pa.Array) -> pa.Array:
        rows = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.int64)
            .reshape(len(embeddings), len(sums))
        )
        # Unsigned arithmetic wraps around, so it is exact whenever the result fits. Use doubles to detect overflow.
        wrapped = count * rows.view(np.uint64) - np.array(
            [total % 2**64 for total in sums], np.uint64
        )
        approx = float(count) * rows - np.array(sums, float)
        return pa.array(
            np.vecdot(wrapped, wrapped).view(np.int64),
            mask=np.vecdot(approx, approx) >= 2.0**63,
        )

    return arrow_udf(compute_distances, "bigint")("embedding")


def audit_whitening(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten integer ``(vec_id, embedding)`` rows and return one row per fitted vector and component.

    Each row has the ``whitened`` coordinate; ``n``, the number of fitted vectors; ``deviation``, the exact squared
    distance to the mean times ``n**2``; the ``explained`` variance ratio; and ``identity_error`` over all coordinates.
    """
    vectors = materialize(vectors.select("vec_id", "embedding"))
    model = fit_whitening(vectors, components)
    valid_vectors = vectors.filter(
        is_finite_vector("embedding") & (size("embedding") == len(model.mean))
    )
    deviation = _squared_distance_to_mean(valid_vectors, model.count).alias("deviation")
    whitened = materialize(
        model.transform(valid_vectors).select("vec_id", deviation, "whitened")
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened)).alias("identity_error"),
    )
