import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from kithgraph.llm.queries import BYTE_TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    crc,
    documents,
    make_df,
    library_ids,
    random_words,
)

FOOTER = "This footer was made up and stands under many pages."


def write_input_tables(spark, folder, texts, labels, items):
    docs_df = documents(spark, texts).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(11)
    clean_docs = {doc_id: " ".join(random_words(rng, 80)) for doc_id in range(100)}
    low_quality_docs = {
        doc_id: "### ".join(random_words(rng, 80)).upper() for doc_id in range(100, 140)
    }
    benchmark_item = " ".join(random_words(rng, 20))
    injected_docs = {
        doc_id: f"{clean_docs[doc_id]}\n{FOOTER}" for doc_id in range(1, 7)
    }
    injected_docs |= {
        0: FOOTER,
        200: f"{clean_docs[20]} more",
        201: f"See {benchmark_item}",
    }
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in range(0, 140, 2)] + [
        (doc_id, 1) for doc_id, _ in EDGE_CASE_ROWS
    ]
    rows = [*(clean_docs | low_quality_docs | injected_docs).items(), *EDGE_CASE_ROWS]
    folder = write_input_tables(
        spark, tmp_path, rows, labels, [(1, benchmark_item), (2, None)]
    )

    packed_df = corpus_pipeline.run(spark, folder)
    expected_docs = {doc_id: text for doc_id, text in clean_docs.items() if doc_id} | {
        6: injected_docs[6]
    }
    expected = {
        (doc_id, crc([*library_ids(BYTE_TOKENIZER, text), 0])): 1
        for doc_id, text in expected_docs.items()
    }
    assert (
        row_multiset(
            packed_df.filter("doc_id BETWEEN 0 AND 999"), "doc_id", "ids_crc32"
        )
        == expected
    )
    assert {(9001,), (9004,), (9006,), (-(2**62),)} <= row_multiset(
        packed_df, "doc_id"
    ).keys()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_preserves_edge_case_rows_and_conflicting_columns(
    stage, spark, tmp_path, side_by_side
):
    def check(name):
        rows = [*EDGE_CASE_ROWS, (None, "a row without an id")]
        folder = write_input_tables(
            spark, tmp_path / name, rows, [], [(1, "an item that nobody quotes")]
        )
        docs_df = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
            "*", "map(1, 2) AS key", "1 AS `a``b`"
        )
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
        if name == "best_fit_packing":
            assert row_multiset(
                result_df.filter("piece = 0"), "doc_id"
            ) == row_multiset(docs_df, "doc_id")
            return
        dropped_duplicates = (
            [(9006, "one id with one text twice")]
            if name == "ngram_jaccard_join"
            else []
        )
        assert result_df.dtypes == docs_df.dtypes
        assert row_multiset(result_df, "doc_id", "text") == Counter(rows) - Counter(
            dropped_duplicates
        )

    side_by_side(check)


def test_dedup_documents_does_not_partition_by_text(spark):
    deduped_df = corpus_pipeline.dedup_documents(
        spark, documents(spark, [(1, "a b"), (1, "a b"), (2, "a b")]), ""
    )
    assert row_multiset(deduped_df, "doc_id") == {(1,): 1}
    assert not re.search(
        r"partitioning\(.*text#",
        deduped_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("extra", ["'mine' AS document", "7 AS n_dropped"])
def test_dedup_lines_preserves_other_columns(spark, extra):
    rows = [(doc_id, f"é{doc_id}\n{FOOTER}") for doc_id in range(5)] + [(5, None)]
    docs_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", extra
    )
    cleaned_df = corpus_pipeline.dedup_lines(spark, docs_df, "")
    assert cleaned_df.dtypes == docs_df.dtypes
    assert row_multiset(cleaned_df.drop("text", "n_chars")) == row_multiset(
        docs_df.drop("text", "n_chars")
    )
    assert row_multiset(cleaned_df.filter("doc_id >= 3"), "text", "n_chars") == {
        ("é3", 2): 1,
        (rows[4][1], 55): 1,
        (None, None): 1,
    }
