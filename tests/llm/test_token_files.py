import io
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm.addressable_codes import TokenFile, write_token_file
from kithgraph.llm.queries import BYTE_TOKENIZER
from kithgraph.llm.shared_files import RangedFile
from kithgraph.llm.token_files import TokenStore, read_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    crc,
    documents,
    make_df,
    library_ids,
    random_words,
)


def serialize_token_ids(ids):
    sink = io.BytesIO()
    write_token_file(sink, pa.array([1]), ids, np.array([0, len(ids)]))
    return sink.getvalue()


@pytest.mark.parametrize(
    ("count", "vocabulary"),
    [(1, 1), (512, 200), (1_024, 900), (5_001, 50_000), (300_001, 200_000)],
)
def test_point_and_range_reads_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = rng.integers(vocabulary, size=count, dtype=np.uint32)
    token_file = TokenFile(serialize_token_ids(ids))
    positions = rng.permutation(count)
    assert np.array_equal(token_file.at(positions), ids[positions])
    for start, stop in [
        (0, count),
        (count, count),
        *np.sort(rng.integers(count + 1, size=(30, 2))),
    ]:
        assert np.array_equal(token_file.between(start, stop), ids[start:stop])


class ReadCountingFile(io.BytesIO):
    bytes_read = requests = 0

    def read(self, size):
        self.bytes_read, self.requests = self.bytes_read + size, self.requests + 1
        return super().read(size)


def test_lookups_bound_bytes_read_and_request_count():
    ids = np.random.default_rng(0).integers(50_000, size=2**22, dtype=np.uint32)
    content = serialize_token_ids(ids)
    for positions, max_read_fraction in (
        ([], 0.03),
        ([0], 0.04),
        ([len(ids) - 1], 0.04),
        (range(0, len(ids), 97), 1),
    ):
        source = ReadCountingFile(content)
        positions = np.array(positions, int)
        assert np.array_equal(
            read_tokens(pa.PythonFile(source, mode="r"), positions), ids[positions]
        )
        assert source.bytes_read <= max_read_fraction * len(content)
        assert source.requests < 30


def test_ranges_and_documents_are_fetched_on_demand():
    rng = np.random.default_rng(1)
    ids = rng.integers(50_000, size=300_001, dtype=np.uint32)
    content = serialize_token_ids(ids)
    for start, stop in np.sort(rng.integers(len(ids) + 1, size=(20, 2))):
        ranged_file = RangedFile(pa.BufferReader(content))
        token_file = TokenFile(ranged_file.content, ranged_file.fetch)
        assert np.array_equal(token_file.between(start, stop), ids[start:stop])
        assert (token_file.doc_ids.to_pylist(), token_file.offsets.tolist()) == (
            [1],
            [0, len(ids)],
        )


def test_frequent_ids_take_fewer_bits():
    ids = (50_000 - np.random.default_rng(0).zipf(1.2, 1_000_000) % 50_000).astype(
        np.uint16
    )
    assert len(serialize_token_ids(ids)) < 0.8 * ids.nbytes


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(b"something else")


def test_store_round_trips_in_doc_id_order(spark, encoder, tmp_path):
    rng = Random(6)
    doc_ids = rng.sample(range(999), 200)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(80)))) for doc_id in doc_ids
    ] + EDGE_CASE_ROWS
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    TokenStore.write(
        documents(session, rows),
        str(tmp_path / "a store"),
        encoder,
        end_id=2,
        file_tokens=1_500,
    )
    # Simulate a partial file left behind by a lost task.
    (tmp_path / "a store" / "tokens-0000000-00000-lost.dac").write_bytes(b"TOKD")

    store = TokenStore(spark, str(tmp_path / "a store"))
    actual, token_stream = store.documents().orderBy("start").collect(), []
    for row in actual:
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            len(token_stream),
            len(row.ids),
            crc(row.ids),
        )
        token_stream += row.ids
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    expected = Counter(
        (doc_id, *library_ids(BYTE_TOKENIZER, text), 2) for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert store.manifest().count() > 8

    positions = [0, 0, *range(len(token_stream) - 1, len(token_stream) - 30_000, -37)]
    positions_df = make_df(
        spark,
        [(position,) for position in [*positions, -1, len(token_stream), None]],
        position=pa.int64(),
    )
    assert row_multiset(store.tokens_at(positions_df)) == Counter(
        (position, token_stream[position]) for position in positions
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, encoder, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path / "store"), encoder, 2)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, []), str(tmp_path / "store"), encoder, 2)
