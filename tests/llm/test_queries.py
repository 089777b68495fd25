"""Tests for the built-in queries, run against the generated tables."""

from collections import Counter

import duckdb
import pytest

from kithgraph.llm import queries
from tests.llm.corpora import row_multiset, crc, library_ids


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def sql(folder, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    "name", ["substring_dedup", "line_dedup", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, data_dir, name, side_by_side):
    def check(name):
        folder = f"{data_dir}/sf0.001"
        assert row_multiset(getattr(queries, name)(spark, folder)) == Counter(
            sql(folder, queries.get_reference_sql(name))
        )

    side_by_side(check)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder):
    join_condition = "contains(lower(documents.text), lower(benchmark.text))"
    contaminated_ids = sql(
        folder,
        f"SELECT DISTINCT doc_id FROM documents JOIN benchmark ON {join_condition}",
    )
    assert row_multiset(
        queries.benchmark_leaks(spark, folder).filter("contaminated"), "doc_id"
    ) == Counter(contaminated_ids)


def test_quality_predictions_are_accurate_on_held_out_labels(spark, folder):
    labels = dict(sql(folder, "SELECT doc_id, quality FROM labels"))
    held_out_rows = [
        row
        for row in queries.quality_scores(spark, folder).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert sum(
        row.predicted == labels[row.doc_id] for row in held_out_rows
    ) >= 0.93 * len(held_out_rows)


def test_token_files_and_packed_sequences_contain_every_token(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = sql(folder, "SELECT doc_id, text FROM documents")
    expected = Counter(
        (doc_id, crc([*library_ids(queries.WORD_TOKENIZER, text), 2]))
        for doc_id, text in texts
    )
    assert (
        row_multiset(queries.token_files(spark, folder), "doc_id", "ids_crc32")
        == expected
    )
    expected = Counter(
        (doc_id, len(library_ids(queries.BYTE_TOKENIZER, text)) + 1)
        for doc_id, text in texts
    )
    assert (
        row_multiset(
            queries.packed_sequences(spark, folder).groupBy("doc_id").sum("length")
        )
        == expected
    )
