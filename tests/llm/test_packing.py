from collections import Counter, defaultdict
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm.packing import assemble_sequences, pack_documents, plan_slots
from kithgraph.llm.queries import BYTE_TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    crc,
    documents,
    library_ids,
    random_words,
)


def best_fit_decreasing(lengths, capacity):
    """Pack pieces one at a time with best-fit decreasing and return the sorted token counts of the sequences."""
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fit = max((fill for fill in fills if fill + length <= capacity), default=0)
        if best_fit:
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def gapless_fills(slots):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    slots = {
        (run.length, run.first_rank + slot): (
            run.first_sequence + slot // run.per_sequence,
            run.first_offset + slot % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 24)
        for slot in range(run.slots)
    }
    assert slots.keys() == {
        (length, rank) for length, count in histogram.items() for rank in range(count)
    }
    assert gapless_fills(slots.values()) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**10) for length in range(1, 2_049)}, 2_048
            )
        )
        < 4 * 2_048
    )


def test_packs_every_token_exactly_once(spark, encoder):
    rng, capacity = Random(7), 256
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(150))))
        for doc_id in range(150)
    ] + EDGE_CASE_ROWS
    rows += [(500 + count, " a" * count) for count in (254, 255, 256, 511)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*library_ids(BYTE_TOKENIZER, text), 0]
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        expected.update(
            (doc_id, n, a, b - a, crc(token_ids[a:b]))
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        )

    pieces_df = pack_documents(
        documents(spark, rows), encoder, end_id=0, capacity=capacity
    )
    assert (
        row_multiset(pieces_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    fills = gapless_fills(
        row_multiset(pieces_df, "sequence_id", "offset", "length").elements()
    )
    assert fills == best_fit_decreasing(
        [piece[3] for piece in expected.elements()], capacity
    )
    assembled_checksums = Counter(
        (
            doc_id,
            crc(np.frombuffer(sequence.ids, encoder.dtype)[offset : offset + length]),
        )
        for sequence in assemble_sequences(pieces_df).collect()
        for offset, length, doc_id in sequence.pieces
    )
    assert assembled_checksums == Counter(
        (piece[0], piece[4]) for piece in expected.elements()
    )


def test_empty_table_produces_no_pieces(spark, encoder):
    assert pack_documents(documents(spark, []), encoder, end_id=0).collect() == []
