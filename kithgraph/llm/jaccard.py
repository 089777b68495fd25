"""Near-duplicate detection using an exact Jaccard similarity join on word shingles, with prefix filtering.

1. Document frequencies are computed for all shingles, and every set is sorted rarest first. Sets whose prefix contains
   only shingles unique to them are pruned, which eliminates most sets. Identical sets are deduplicated.
2. Each prefix shingle is assigned a pivot: of the sets containing it, the one with the fewest unique shingles. Pivots
   are compared with the shingle's other sets, which connects most of a near-duplicate cluster in linear time.
3. If a shingle's sets still span several components, those outside the pivot's component are compared with all of them.

Candidate pairs go through length, positional and suffix filters, and are verified at most once, at their first shared
shingle. Only pairs that are already connected are skipped, and no step materialises the pairs. When counting links,
no pair is skipped: steps 2 and 3 are replaced by an all-pairs comparison of each shingle's sets.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    xxhash64,
)

from kithgraph.functions.arrays import (
    columns,
    counts_to_offsets,
    concat_ranges,
    row_sums,
)
from kithgraph.llm.chunks import ChunkStore, LookupFn
from kithgraph.llm.frames import unique_column_name
from kithgraph.llm.linking import find_component_roots
from kithgraph.llm.prefix_filter import SetTile, can_reach_threshold, prefix_length
from kithgraph.llm.texts import WindowHasher, WordSpans, pack_binary_rows
from kithgraph.plans.scratch import Snapshot, materialize_and_clean_up, materialize
from kithgraph.plans.skew import HotKeys, salted_join
from kithgraph.plans.tiles import TILE_KEYS, assign_tiles
from kithgraph.settings import Setting

# Shingle budget for each side of one task's comparisons. A pivot's sets are split into tiles if they exceed it.
TILE_SHINGLES = Setting("spark.kithgraph.llm.tileShingles", 2**18)

# A shingle's sort key packs ``floor(2 * log2(document frequency))`` above this many bits of its hash.
_HASH_BITS = 58
_SET_SCHEMA = "doc_id bigint, size bigint, content binary, n_shared bigint, shared binary, prefix array<bigint>"
_LINK_SCHEMA = "node bigint, parent bigint"


def _sort_rows_in_place(values: np.ndarray, offsets: np.ndarray) -> None:
    for row in np.flatnonzero(np.diff(offsets) > 1):
        values[offsets[row] : offsets[row + 1]].sort()


def _compute_shingle_sets(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array."""
    words = WordSpans.of(pc.ascii_lower(rows["text"]))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = WindowHasher(words)(
        concat_ranges(words.offsets[:-1], shingle_counts),
        np.repeat(np.minimum(word_counts, width), shingle_counts),
    )
    offsets = counts_to_offsets(shingle_counts)
    _sort_rows_in_place(hashes, offsets)
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], counts_to_offsets(row_sums(is_first[:-1], offsets))


def _order_shingles_by_frequency(
    rows: pa.Table, count_of: LookupFn, width: int, threshold: Fraction
) -> pa.Table:
    """Build ``_SET_SCHEMA`` rows. ``prefix`` and ``shared`` are populated only for sets that could match another."""
    hashes, offsets = _compute_shingle_sets(rows, width)
    doc_freqs = count_of(hashes)
    sizes = np.diff(offsets)
    n_shared = row_sums(doc_freqs > 1, offsets)
    n_shared_in_prefix = np.clip(
        prefix_length(sizes, threshold) - (sizes - n_shared), 0, n_shared
    )
    n_shared_in_prefix[rows["doc_id"].is_null().to_numpy()] = 0

    shared_indices = np.flatnonzero(
        (doc_freqs > 1) & np.repeat(n_shared_in_prefix > 0, sizes)
    )
    sort_keys = (2 * np.log2(doc_freqs[shared_indices])).astype(
        np.uint64
    ) << _HASH_BITS | hashes[shared_indices] >> 64 - _HASH_BITS
    shared_offsets = counts_to_offsets(np.where(n_shared_in_prefix > 0, n_shared, 0))
    _sort_rows_in_place(sort_keys, shared_offsets)
    content_hashes = [
        xxhash.xxh3_128_digest(hashes[start:stop]) for start, stop in pairwise(offsets)
    ]
    prefixes = sort_keys[concat_ranges(shared_offsets[:-1], n_shared_in_prefix)].view(
        np.int64
    )
    set_columns = {
        "doc_id": rows["doc_id"],
        "size": sizes,
        "content": pa.array(content_hashes, pa.binary(), mask=n_shared_in_prefix == 0),
        "n_shared": n_shared,
        "shared": pack_binary_rows(sort_keys, shared_offsets),
        "prefix": pa.ListArray.from_arrays(
            counts_to_offsets(n_shared_in_prefix), prefixes
        ),
    }
    return pa.table(set_columns)


def _build_document_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    chunks = ChunkStore.pack(
        documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    )
    order_shingles = partial(
        _order_shingles_by_frequency, width=width, threshold=threshold
    )
    sets = materialize(
        chunks.with_counts(
            lambda rows: _compute_shingle_sets(rows, width)[0],
            order_shingles,
            _SET_SCHEMA,
        )
    )
    chunks.discard()
    return sets


def _build_prefix_postings(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(shingle, pivot, set_id, label, n_shared, position)`` for prefix shingles that could start a match."""
    exploded_prefix = posexplode("prefix").alias("position", "shingle")
    postings = distinct_sets.select(
        "set_id", "label", "size", "n_shared", exploded_prefix
    )
    pivot_id = F.min(struct(expr("size - n_shared"), xxhash64("set_id"), "set_id"))[
        "set_id"
    ]
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
        pivot_id.alias("pivot"),
    )
    shared_shingles = Snapshot(
        shingle_stats.filter("holders > 1"), most=F.max("holders")
    )
    hot_keys = HotKeys.from_counts(
        shared_shingles.rows,
        "shingle",
        col("holders"),
        at_most=shared_shingles.metrics["most"] or 0,
    )
    is_candidate = can_reach_threshold(
        expr("n_shared - position"), col("size"), col("smallest"), threshold
    )
    candidates = hot_keys.join(postings, shared_shingles.rows, "shingle").filter(
        is_candidate
    )
    return shared_shingles.replace(
        candidates.select("shingle", "pivot", "set_id", "label", "n_shared", "position")
    ).rows


def _group_into_tiles(
    postings: DataFrame, group_col: str, is_probe: Column, distinct_sets: DataFrame
) -> GroupedData:
    """Partition each group's sets into tiles so that every probe set is paired with every set exactly once."""
    members = postings.groupBy(group_col, "set_id", "label", "n_shared").agg(
        collect_list("position").alias("positions")
    )
    members = materialize(members.withColumn("is_prober", is_probe))
    with_roles = members.withColumns({"probes": col("is_prober"), "indexed": lit(True)})
    tiles = assign_tiles(
        with_roles,
        [group_col],
        "set_id",
        col("n_shared"),
        TILE_SHINGLES.get(postings.sparkSession),
    )
    return tiles.join(
        distinct_sets.select("set_id", "size", "copies", "shared"), "set_id"
    ).groupBy(group_col, *TILE_KEYS)


def _find_similar_pairs(
    postings: DataFrame,
    group_col: str,
    is_probe: Column,
    distinct_sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Link the labels of similar sets that share a shingle in ``postings``, where at least one is a probe set."""
    tiles = _group_into_tiles(postings, group_col, is_probe, distinct_sets)
    return tiles.applyInArrow(
        lambda tile: SetTile(tile, threshold).links(), _LINK_SCHEMA
    )


def _filter_unresolved_postings(
    postings: DataFrame, distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return non-pivot postings, relabelled by component, for shingles that occur outside their pivot's component."""
    labels = distinct_sets.join(components.toDF("label", "smallest"), "label", "left")
    labels = materialize(
        labels.select("set_id", coalesce("smallest", "label").alias("label"))
    )
    non_pivot_postings = postings.filter("set_id != pivot").drop("label")
    labelled = materialize(
        salted_join(
            non_pivot_postings, labels.toDF("pivot", "pivot_label"), "pivot"
        ).join(labels, "set_id")
    )
    unresolved_shingles = (
        labelled.groupBy("shingle")
        .agg(expr("min(label) != max(label)").alias("is_mixed"))
        .filter("is_mixed")
    )
    return salted_join(
        labelled, materialize(unresolved_shingles.select("shingle")), "shingle", "semi"
    )


def _find_components(
    postings: DataFrame,
    distinct_sets: DataFrame,
    duplicate_links: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return ``(node, parent)``, mapping each linked id to its component's smallest id. Skips redundant comparisons."""
    pivot_links = _find_similar_pairs(
        postings, "pivot", expr("set_id = pivot"), distinct_sets, threshold
    )
    components = find_component_roots(pivot_links.union(duplicate_links))
    unresolved = _filter_unresolved_postings(postings, distinct_sets, components)
    extra_links = Snapshot(
        _find_similar_pairs(
            unresolved,
            "pivot_label",
            expr("label != pivot_label"),
            distinct_sets,
            threshold,
        )
    )
    return (
        find_component_roots(components.union(extra_links.rows))
        if extra_links.count
        else components
    )


def _find_components_with_link_counts(
    postings: DataFrame,
    distinct_sets: DataFrame,
    duplicate_links: DataFrame,
    threshold: Fraction,
) -> tuple[DataFrame, DataFrame]:
    """Return the same components as :func:`_find_components`, plus each document's ``n_links`` keyed by ``content``."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return SetTile(tile, threshold).counted_links(*columns(tile, "copies"))

    tiles = _group_into_tiles(postings, "pivot", lit(True), distinct_sets)
    links = materialize(
        tiles.applyInArrow(
            count_tile_links, f"{_LINK_SCHEMA}, set_id bigint, partners bigint"
        )
    )
    match_counts = distinct_sets.join(
        links.groupBy("set_id").agg(F.sum("partners").alias("partners")),
        "set_id",
        "left",
    )
    link_counts = match_counts.selectExpr(
        "content", "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    return (
        find_component_roots(links.select("node", "parent").union(duplicate_links)),
        link_counts,
    )


def _cluster_documents(
    documents: DataFrame, width: int, threshold: Fraction, count_links: bool
) -> DataFrame:
    sets = _build_document_sets(documents, width, threshold)
    candidates = sets.filter("content IS NOT NULL")
    deduplicated = candidates.groupBy("content").agg(
        F.min("doc_id").alias("label"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("size", "n_shared", "shared", "prefix")),
    )
    snapshot = Snapshot(
        deduplicated.withColumn("set_id", monotonically_increasing_id()),
        most=F.max("copies"),
    )
    distinct_sets = snapshot.rows
    hot_keys = HotKeys.from_counts(
        distinct_sets, "content", col("copies"), at_most=snapshot.metrics["most"] or 0
    )
    representatives = distinct_sets.filter("copies > 1").select("content", "label")
    duplicate_links = hot_keys.join(
        candidates.select("content", "doc_id"), representatives, "content"
    ).select("doc_id", "label")

    postings = _build_prefix_postings(distinct_sets, threshold)
    doc_stats = sets.selectExpr("doc_id", "size AS n_shingles", "content")
    if count_links:
        components, link_counts = _find_components_with_link_counts(
            postings, distinct_sets, duplicate_links, threshold
        )
        with_link_counts = hot_keys.join(
            doc_stats.filter("content IS NOT NULL"), link_counts, "content"
        )
        doc_stats = with_link_counts.unionByName(
            doc_stats.filter("content IS NULL").withColumn("n_links", lit(0))
        )
    else:
        components = _find_components(
            postings, distinct_sets, duplicate_links, threshold
        )

    component_id = coalesce("smallest", "doc_id").alias("component_id")
    count_cols = ["n_links"] if count_links else []
    with_components = doc_stats.join(
        components.toDF("doc_id", "smallest"), "doc_id", "left"
    )
    return with_components.select("doc_id", "n_shingles", component_id, *count_cols)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, using the smallest id in each connected component.

    Each document is split on ASCII whitespace, lowercased (A-Z only) and represented as a set of hashed shingles of
    ``shingle_words`` words. A shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``, with no false negatives.

    ``count_links`` adds ``n_links``, the number of other rows each row is linked to. Exact duplicates add no cost, but
    a cluster of near-duplicates then takes time quadratic in its size, distributed across tiles.

    Rows with null or blank text, or a null id, are never linked. Rows that share an id are all returned and belong to
    the same component. Each text is processed in full by one task, regardless of length. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    return materialize_and_clean_up(
        documents.sparkSession,
        lambda: _cluster_documents(
            documents, shingle_words, exact_threshold, count_links
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the smallest id in each :func:`group_near_duplicates` component, with one row per distinct text of that id.

    Rows with a null id are all kept. Duplicate ids are detected from ids alone; only their rows are compared by text.
    """
    components = group_near_duplicates(documents, shingle_words, threshold)
    key_col = unique_column_name(documents, "key")
    id_counts = (
        components.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", expr("doc_id = component_id AS stays"))
        .count()
    )
    flagged_ids = Snapshot(
        id_counts.filter("count > 1 OR NOT stays"), staying=count_if("stays")
    )

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(
            ids.select(col("doc_id").alias(key_col)), col("doc_id") == col(key_col), how
        )

    unique_docs = join_on_doc_id(flagged_ids.rows, "anti")
    if not flagged_ids.metrics["staying"]:
        return unique_docs
    duplicate_id_docs = join_on_doc_id(
        flagged_ids.rows.filter("stays"), "semi"
    ).withColumn(key_col, sha2(col("text").cast("string"), 256))
    return unique_docs.union(
        duplicate_id_docs.dropDuplicates(["doc_id", key_col]).drop(key_col)
    )
