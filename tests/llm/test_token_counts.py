from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from kithgraph.llm.token_counts import TokenRollups
from kithgraph.llm.tokenizing import Encoder, tokenizer_file
from kithgraph.sources.stored import StoredTable
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_df, library_ids

INITIAL_ROWS = [
    (1, "one two", "web", "en"),
    (2, "Drei Vier", "web", "de"),
    (3, "five", "books", None),
    (4, "six", None, None),
]


def table(spark, rows):
    df = make_df(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
        lang=pa.string(),
    )
    return df.selectExpr("*", "'mine' AS n_tokens", "'mine' AS rollup")


def compute_expected_token_counts(rows, name=BYTE_TOKENIZER):
    totals = defaultdict(int)
    version = Encoder(tokenizer_file(name)).version
    for _, text, source, lang in rows:
        totals[source, lang] += np.array(
            [1, len(library_ids(name, text)), len((text or "").encode())]
        )
    return {(*group, version, *sums.tolist()): 1 for group, sums in totals.items()}


def test_totals_reflect_inserts_updates_and_deletes(spark, encoder, tmp_path):
    edge_case_rows = [(*row, "odd", "en") for row in EDGE_CASE_ROWS]
    rollups = TokenRollups(spark, str(tmp_path))
    new_encoder = Encoder(tokenizer_file(WORD_TOKENIZER))
    rollups.apply(1, table(spark, INITIAL_ROWS + edge_case_rows), encoders=[encoder])
    assert row_multiset(rollups.totals()) == compute_expected_token_counts(
        INITIAL_ROWS + edge_case_rows
    )

    upserts = [(1, "one two and more", "news", "en"), (5, "seven", None, None)]
    rollups.apply(
        2,
        table(spark, upserts),
        table(spark, [(1,), (2,), (2,), (9006,), (77,), (None,)]),
        [encoder],
    )
    current_rows = (
        upserts + INITIAL_ROWS[2:] + [row for row in edge_case_rows if row[0] != 9006]
    )
    assert row_multiset(rollups.totals()) == compute_expected_token_counts(current_rows)

    rollups.apply(3, table(spark, INITIAL_ROWS[2:]), encoders=[new_encoder])
    rollups.apply(1, table(spark, INITIAL_ROWS), encoders=[encoder])
    expected = compute_expected_token_counts(
        [row for row in current_rows if row not in INITIAL_ROWS]
    ) | compute_expected_token_counts(INITIAL_ROWS[2:], WORD_TOKENIZER)
    assert row_multiset(TokenRollups(spark, str(tmp_path)).totals()) == expected


def test_interrupted_batch_is_applied_exactly_once_on_retry(
    spark, encoder, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError("made-up failure")

    rollups = TokenRollups(spark, str(tmp_path))
    rollups.apply(1, table(spark, []), encoders=[encoder])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(StoredTable, "commit_sums", fail_commit)
        rollups.apply(2, table(spark, INITIAL_ROWS), encoders=[encoder])
    assert rollups.totals().collect() == []
    with pytest.raises(ValueError, match="batch 2"):
        rollups.apply(3, deletes=table(spark, INITIAL_ROWS))
    for _ in range(2):
        rollups.apply(2, table(spark, INITIAL_ROWS), encoders=[encoder])
    assert row_multiset(rollups.totals()) == compute_expected_token_counts(INITIAL_ROWS)
