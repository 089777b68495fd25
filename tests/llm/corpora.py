"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kithgraph.llm.tokenizing import tokenizer_file

# Input column names that collide with an operator's internal or output columns.
CONFLICTING_COLUMNS = (
    "results",
    "digest",
    "chunk",
    "size",
    "label",
    "leaks",
    "surplus",
    "length",
    "kept_text",
    "score",
    "a.b",
)
LONG_TEXT = " ".join(f"w{number * number % 1_000_003}" for number in range(200_000))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "x" * 20_000),
    (9005, "naïve café 中文 \U0001f600 \x00 <|endoftext|>"),
    (9006, "one id with one text twice"),
    (9006, "one id with one text twice"),
    (9006, "and with another"),
    (None, "a row without an id"),
    (None, None),
    (-(2**62), LONG_TEXT),
]


def random_words(rng: Random, count: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random words of widely varying length, about half of them non-ASCII."""
    word_ids = rng.choices(range(vocabulary), k=count)
    return [
        f"{'wé'[word_id % 2]}{word_id}" + "long" * (word_id % 11 // 8 * word_id % 13)
        for word_id in word_ids
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position, (inserted, removed) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + removed] = random_words(rng, inserted)
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def make_df(spark, rows, **types):
    """Create a DataFrame with the given column names and Arrow types, without using a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def documents(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows with an extra column for each of ``CONFLICTING_COLUMNS``."""
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string()).selectExpr(
        "*", *extra_columns
    )


def row_multiset(rows, *columns: str) -> Counter:
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def connected_components(ids, edges) -> dict:
    labels = {node: node for node in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
