from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from kithgraph.functions.arrays import mix64, owners
from kithgraph.llm.chunks import ChunkStore
from kithgraph.llm.exchange import RelayCombiner, KeyAggregator, build_requests
from kithgraph.llm.texts import WordSpans
from tests.llm.corpora import row_multiset, documents


def test_counts_and_minima_are_exact_with_and_without_relays(session):
    rng = Random(0)
    doc_words = {
        doc_id: ["everywhere", *map(str, rng.choices(range(9_000), k=80))]
        for doc_id in range(-50, 100)
    }
    rows = [
        *((doc_id, " ".join(words)) for doc_id, words in doc_words.items()),
        (100, " " * 9_000),
        (101, None),
    ]
    chunks = ChunkStore.pack(documents(session, rows).select("doc_id", "text"))

    def extract_entries(chunk):
        spans = WordSpans.of(chunk["text"])
        return (
            mix64(spans.hashes()),
            spans.hashes(),
            chunk["doc_id"].to_numpy()[owners(spans.offsets)],
        )

    def attach_doc_ids(chunk, results):
        return pa.table(
            {"doc_id": extract_entries(chunk)[2], "result": results.astype(np.int64)}
        )

    def lookup_counts(chunk, get_counts):
        return attach_doc_ids(chunk, get_counts(extract_entries(chunk)[1]))

    postings = [(doc_id, word) for doc_id, words in doc_words.items() for word in words]
    schema = "doc_id bigint, result bigint"
    counts = Counter(word for _, word in postings)
    min_doc_ids = {word: doc_id for doc_id, word in reversed(postings)}
    with_counts = chunks.with_counts(
        lambda chunk: extract_entries(chunk)[1], lookup_counts, schema
    )
    assert row_multiset(with_counts) == Counter(
        (doc_id, counts[word]) for doc_id, word in postings
    )
    with_minima = chunks.with_minima(extract_entries, attach_doc_ids, schema)
    assert row_multiset(with_minima) == Counter(
        (doc_id, min_doc_ids[word]) for doc_id, word in postings
    )


def test_bundles_batch_many_keys_with_millions_of_buckets():
    rng = np.random.default_rng(0)
    buckets = np.sort(rng.integers(25_000_000, size=700_000))
    keys = rng.integers(2**62, size=700_000)
    requests = build_requests(7, buckets, keys=keys, values=-keys)
    combiner = RelayCombiner(
        KeyAggregator(np.int64, np.int64, np.int64, np.minimum, np.less), span=5_000
    )
    bundles = combiner.bundled(7, requests)
    assert len(requests) > 680_000 and len(bundles) == 5_000
    assert combiner.unbundled(bundles).equals(requests.drop_columns("chunk"))
