from __future__ import annotations

import pytest

from kithgraph import settings
from kithgraph.llm.chunks import CHUNK_BYTES, DIRECT_BUCKETS
from kithgraph.llm.decontamination import BENCHMARK_BLOCK_BYTES
from kithgraph.llm.embeddings import TILE_NUMBERS
from kithgraph.llm.jaccard import TILE_SHINGLES
from kithgraph.llm.lines import SHARD_LINES
from kithgraph.llm.queries import BYTE_TOKENIZER
from kithgraph.llm.tokenizing import Encoder, tokenizer_file


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session in which a few dozen rows exceed every chunk, shard, tile and broadcast size limit."""
    session = spark.newSession()
    limits = {
        settings.HOT_KEY_ROWS: 12,
        settings.BROADCAST_BYTES: 1,
        CHUNK_BYTES: 4_000,
        DIRECT_BUCKETS: 2,
        SHARD_LINES: 16,
        TILE_SHINGLES: 500,
        TILE_NUMBERS: 6_400,
        BENCHMARK_BLOCK_BYTES: 4_000,
    }
    for setting, value in limits.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder(tokenizer_file(BYTE_TOKENIZER))
