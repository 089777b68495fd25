"""Low-dimensional user embeddings in which socially close users have similar vectors."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from kithgraph.graph.blocks import Block, BlockGraph, StoredParcels, fold, narrowed
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize

_ROWS_PER_BATCH = 2**14
_SEEDS_PER_BATCH = 2**10
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)


def _random_unit_vectors(dimensions: int, seeds: np.ndarray) -> np.ndarray:
    """Generate a pseudorandom unit vector per seed by hashing each dimension index with XXH64 using that seed."""
    prime1, prime2, prime3, prime5 = _XXH64_PRIMES
    vectors = np.empty((len(seeds), dimensions), np.float32)
    salts = np.arange(dimensions, dtype=np.uint64) * prime1
    for start in range(0, len(seeds), _SEEDS_PER_BATCH):
        batch = slice(start, start + _SEEDS_PER_BATCH)
        hashes = (seeds[batch, None].view(np.uint64) + (prime5 + 4)) ^ salts
        hashes = (hashes << 23 | hashes >> 41) * prime2 + prime3
        hashes = (hashes ^ hashes >> 33) * prime2
        hashes = (hashes ^ hashes >> 29) * prime3
        noise = (hashes ^ hashes >> 32).view(np.int64).astype(float)
        vectors[batch] = _l2_normalize(noise)
    return vectors


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors[~vectors.any(axis=1), 0] = 1
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _send_seeds(block: Block) -> None:
    block.send(seed=block["seed"], degree=narrowed(block["degree"]))


def _send_vectors(block: Block) -> None:
    block.keep(embedding=block["embedding"])
    block.send(embedding=block["embedding"], degree=narrowed(block["degree"]))


def _smooth_embeddings(
    block: Block,
    name: str = "embedding",
    as_vectors: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> None:
    """Replace each vector with the L2-normalised weighted sum of itself and the messages received as ``name``."""

    def weight_by_degree(values: np.ndarray, degrees: np.ndarray) -> np.ndarray:
        return as_vectors(values) * (1 / np.sqrt(degrees, dtype=float))[:, None]

    sums = weight_by_degree(block[name], block["degree"])
    for tile in block.received(name):
        fold(tile, weight_by_degree(tile[name], tile["degree"]), np.add, sums)
    block.keep(embedding=_l2_normalize(sums))


def _read_vectors(block: Block) -> pa.Table:
    vectors = block["embedding"]
    list_array = pa.FixedSizeListArray.from_arrays(
        vectors.ravel(), vectors.shape[1]
    ).cast(pa.list_(pa.float32()))
    table = pa.table(
        {
            "user_id": block["user_id"],
            "degree": block["degree"],
            "embedding": list_array,
        }
    )
    return pa.Table.from_batches(table.to_batches(_ROWS_PER_BATCH))


def user_embeddings(
    network: Network, dimensions: int = 32, steps: int = 4
) -> DataFrame:
    """Return ``(user_id, degree, embedding)`` for every user with a neighbour. Embeddings have unit length.

    Vectors are initialised randomly. Each step replaces a user's vector with the normalised sum over the user and
    their neighbours, a power iteration that preserves the directions separating dense communities (Rychalska et al.,
    "Cleora"). Neighbours are down-weighted by degree, so sharing a high-degree neighbour does not make two users
    similar. The initial vectors are never shuffled: the first step sends only the seeds that generate them.
    """
    connected_users = network.degrees.filter("degree > 0").withColumn(
        "seed", xxhash64("user_id")
    )
    init_vectors = partial(_random_unit_vectors, dimensions)
    with BlockGraph(
        network, users=connected_users, value_bytes=4 * dimensions + 4, shares=3
    ) as graph:
        if steps > 0:
            state = StoredParcels(
                graph.visit(
                    None,
                    _send_seeds,
                    partial(_smooth_embeddings, name="seed", as_vectors=init_vectors),
                )
            )
        else:
            state = StoredParcels(
                graph.visit(
                    None,
                    lambda block: block.keep(embedding=init_vectors(block["seed"])),
                )
            )
        for _ in range(steps - 1):
            state = state.replace(
                graph.visit(state.rows, _send_vectors, _smooth_embeddings)
            )
        schema = f"{graph.id_field}, degree bigint, embedding array<float>"
        embeddings = materialize(graph.rows(state.rows, _read_vectors, schema))
    state.discard()
    return embeddings
