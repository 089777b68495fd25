"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves the input columns, and every stage returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from kithgraph.llm.decontamination import decontaminate
from kithgraph.llm.jaccard import drop_near_duplicates
from kithgraph.llm.lines import remove_common_lines
from kithgraph.llm.packing import pack_documents
from kithgraph.llm.quality import filter_by_quality
from kithgraph.llm.queries import BYTE_TOKENIZER, quality_model, table
from kithgraph.llm.tokenizing import Encoder, tokenizer_file
from kithgraph.plans.scratch import materialize_and_clean_up
from kithgraph.session import build_session
from kithgraph.sources.files import publish, require_new_folders


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. If there are no labels, keep all documents.

    Rows are scored on their text alone, so duplicates get the same result and null ids have no effect. Null text is
    scored as empty, and long text is scored on all of its passages. Other columns pass through regardless of name.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir, docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines from each text, update ``n_chars``, and drop documents with no lines left.

    Text with no lines removed, including null or empty text, is unchanged, and long text is processed in full. Rows
    with the same id count as one document but are all returned. Other columns pass through regardless of name.
    """
    cleaned = remove_common_lines(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    is_changed = col("n_dropped") > 0
    document = col("document")
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    fields = (
        when(is_changed, updates.get(name, document[name])).otherwise(document[name])
        for name in docs.columns
    )
    return cleaned.filter("n_dropped < n_lines").select(*fields).toDF(*docs.columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on their full text, keeping the smallest id in each group of near duplicates.

    Rows with null or blank text or a null id are never grouped. Rows that duplicate both the id and the text of
    another row are dropped. Other columns pass through regardless of name.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item anywhere in their text, regardless of its length.

    Rows are checked on their text alone, so duplicates get the same result and null ids have no effect. Null and
    empty texts are kept, and an empty benchmark keeps every row. Other columns pass through regardless of name.
    """
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    Null or empty text yields one chunk containing the end token, and long text is split into as many chunks as needed.
    Rows with duplicate or null ids are each packed. Other columns are dropped regardless of name.
    """
    return pack_documents(
        docs, Encoder(tokenizer_file(BYTE_TOKENIZER)), end_id=0, capacity=2048
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet and deleted once the next is written."""

    def run_stages(stage_count: int) -> DataFrame:
        if not stage_count:
            return table(spark, sf_dir, "documents")
        _, stage = STAGES[stage_count - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(stage_count - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    session = build_session("corpus pipeline")
    require_new_folders(session, arguments.output)
    publish(run(session, arguments.corpus), arguments.output)
