"""A versioned, merge-on-read Parquet table for jobs that maintain a result incrementally.

Each numbered batch writes only its changed rows to a new segment folder; readers take each key's row from the latest
batch that contains it. Nothing is ever overwritten, so a partially written batch is invisible and can be retried.

Large segments are partitioned into hash buckets of bounded size, and a lookup reads only the buckets of the
requested values. The cost of a small batch is therefore independent of the table size.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kithgraph.functions.rows import explode_variants, union_all
from kithgraph.plans.ranking import last_by_key
from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.skew import salted_join
from kithgraph.settings import BUCKET_ROWS, COMPACT_AFTER
from kithgraph.sources.files import (
    COMPLETE_MARKER,
    list_complete_subfolders,
    hadoop_path,
    delete_owned_dir,
    write_new,
    write_note,
)

# Boolean tombstone column that a batch sets on the keys to delete.
DELETED = "deleted"
# Version of a table's initial load. Batches are numbered from 1.
INITIAL_VERSION = 0

_VERSION = "version"
_FOLDER_NAME_PATTERN = re.compile(
    r"(\d{12})-tier(\d+)-from(\d+)-buckets(\d+)-[0-9a-f]+"
)
# Also limits how many bucket ids a lookup collects to the driver.
_MAX_BUCKETS = 2**16


class _Segment(NamedTuple):
    """Changes from versions ``first`` to ``last``. Tier 0 is a single batch; each tier compacts the one below."""

    last: int
    tier: int
    first: int
    buckets: int
    path: str


class StoredTable:
    """A single-writer table stored in ``folder``. Without ``keys`` it is an append-only log.

    ``found_by`` lists the lookup columns and defaults to the first column. Large segments are stored once per lookup
    column. Unless ``keep_history`` is set, a writer vacuums the segments it wrote once they have been compacted into
    another segment and no retried batch can need them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        *,
        found_by: Sequence[str] = (),
        keep_history: bool = False,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.keys = list(keys)
        self._schema = StructType.fromDDL(
            f"{schema}, {DELETED} boolean, {_VERSION} bigint"
        )
        self.columns = self._schema.names[:-2]
        self._found_by = list(found_by) or self.columns[:1]
        self._keep_history = keep_history
        self._written: set[str] = set()

    def has(self, version: int) -> bool:
        return version in self._versions()

    def require_next(self, version: int, started_in: StoredTable | None = None) -> None:
        """Raise if ``version`` precedes the initial load, or follows a batch in ``started_in`` that is missing here."""
        if version <= INITIAL_VERSION or not self.has(INITIAL_VERSION):
            raise ValueError("load the export first, and number batches from 1")
        started_versions = started_in._versions() if started_in else set()
        if incomplete_versions := sorted(
            v for v in started_versions - self._versions() if v < version
        ):
            raise ValueError(
                f"batch {incomplete_versions[0]} stopped half-way and must be repeated first"
            )

    def read(
        self,
        before: int | None = None,
        only: DataFrame | None = None,
        initial: bool = True,
    ) -> DataFrame:
        """Return the current rows, or the rows as they were ``before`` a version.

        ``only`` filters the result to matching rows, and its columns must be immutable for a key. If it includes a
        ``found_by`` column, non-matching buckets are pruned. If ``initial`` is false, the initial load is excluded and
        only rows written by a batch are returned.
        """
        segments = [
            segment
            for segment in self._live(before)
            if initial or segment.first != INITIAL_VERSION
        ]
        if only is not None:
            df = self._look_up(segments, only)
            df = self._latest(df) if len(segments) > 1 else df
        elif self.keys and len(segments) > 1:
            # The oldest segment is usually by far the largest. The anti join avoids shuffling it if the rest are small.
            newer_df = self._scan(segments[1:])
            df = (
                self._scan(segments[:1])
                .join(newer_df, self.keys, "anti")
                .unionByName(self._latest(newer_df))
            )
        else:
            df = self._scan(segments)
        return df.filter(f"NOT {DELETED}").select(self.columns)

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by ``version``, excluding deletes."""
        segments = [
            segment
            for segment in self._finished()
            if (segment.last, segment.tier) == (version, 0)
        ]
        return self._scan(segments[:1]).filter(f"NOT {DELETED}").select(self.columns)

    def commit(self, version: int, df: DataFrame) -> None:
        """Commit ``df``, at most one row per key, as the changes of ``version``. No-op if the version exists."""
        versions = self._versions()
        if version in versions:
            return
        if version < max(versions, default=INITIAL_VERSION):
            raise ValueError(
                f"version {version} is older than the content of {self.folder}"
            )
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._schema.fields[:-2]
        ]
        deleted_expr = f"{DELETED} <=> true" if DELETED in df.columns else "false"
        versioned_df = df.selectExpr(
            *cast_exprs, f"{deleted_expr} AS {DELETED}", f"{version}L AS {_VERSION}"
        )
        self._write(versioned_df, first=version, last=version, tier=0)
        self._compact()
        if not self._keep_history:
            self._free(version)

    def commit_unseen(self, version: int, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows that are not already in the log."""
        df = df.select(self.columns).distinct()
        self.commit(version, df.join(self.read(version, only=df), self.columns, "anti"))

    def commit_newer(
        self, version: int, df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Upsert each key's latest row by ``order_by``, unless an earlier batch wrote one at least as recent."""
        existing_df = self.read(
            version, only=df.select(self.keys), initial=False
        ).withColumn("is_stored", lit(True))
        latest_df = last_by_key(
            union_all([existing_df, df.select(self.columns)]),
            self.keys,
            [*order_by, "is_stored"],
        )
        self.commit(version, latest_df.filter(col("is_stored").isNull()))

    def commit_sums(self, version: int, deltas: DataFrame) -> None:
        """Add ``deltas`` to a table of counters, deleting keys whose counters all reach 0."""
        counter_cols = [name for name in self.columns if name not in self.keys]
        existing_df = self.read(version, only=deltas.select(self.keys))
        totals = (
            existing_df.unionByName(deltas)
            .groupBy(self.keys)
            .agg(*(F.sum(name).alias(name) for name in counter_cols))
        )
        self.commit(
            version,
            totals.withColumn(
                DELETED, reduce(and_, (col(name) == 0 for name in counter_cols))
            ),
        )

    def _finished(self) -> list[_Segment]:
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                list_complete_subfolders(self.spark, self.folder),
            ),
        )
        return sorted(
            _Segment(*map(int, match.groups()), f"{self.folder}/{match.string}")
            for match in matches
        )

    def _versions(self) -> set[int]:
        return {segment.last for segment in self._finished()}

    def _live(self, before: int | None = None) -> list[_Segment]:
        live_segments: list[_Segment] = []
        for segment in self._finished():
            if before is None or segment.last < before:
                live_segments = [
                    *(
                        earlier
                        for earlier in live_segments
                        if earlier.last < segment.first
                    ),
                    segment,
                ]
        return live_segments

    def _bucket(self, column: str, num_buckets: int) -> Column:
        """Return the hash bucket id. Counts are powers of two, so an id maps to any smaller count by modulo."""
        return pmod(
            xxhash64(col(column).cast(self._schema[column].dataType)), num_buckets
        )

    def _paths(
        self, folder: _Segment, column: str, bucket_ids: Collection[int] | None
    ) -> list[str]:
        if folder.buckets == 1:
            return [f"{folder.path}/rows"]
        base_dir = f"{folder.path}/rows/by={column}"
        selected_ids = {bucket_id % folder.buckets for bucket_id in bucket_ids or ()}
        if bucket_ids is None or 2 * len(selected_ids) > folder.buckets:
            return [base_dir]
        fs, base_path = hadoop_path(self.spark, base_dir)
        return [
            base_dir + name
            for name in map("/bucket={}".format, selected_ids)
            if fs.exists(base_path.suffix(name))
        ]

    def _scan(
        self,
        segments: Sequence[_Segment],
        column: str | None = None,
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        paths = [
            path
            for segment in segments
            for path in self._paths(segment, column or self._found_by[0], bucket_ids)
        ]
        if paths:
            return self.spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _look_up(self, segments: Sequence[_Segment], only: DataFrame) -> DataFrame:
        lookup_col = next(
            (name for name in self._found_by if name in only.columns), None
        )
        max_buckets = max((segment.buckets for segment in segments), default=1)
        if lookup_col is None or max_buckets == 1:
            return self._scan(segments).join(only.distinct(), only.columns, "semi")
        lookup_keys = Snapshot(
            only.distinct(),
            buckets=concat_ws(" ", collect_set(self._bucket(lookup_col, max_buckets))),
        )
        df = self._scan(
            segments, lookup_col, list(map(int, lookup_keys.metrics["buckets"].split()))
        )
        if set(self.keys or self.columns) <= set(only.columns):
            return df.join(lookup_keys.rows, only.columns, "semi")
        return salted_join(df, lookup_keys.rows, only.columns, "semi")

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_by_key(df, self.keys, [_VERSION]) if self.keys else df

    def _write(self, df: DataFrame, first: int, last: int, tier: int) -> None:
        """Write a segment: stage the rows to count them, then rewrite them in buckets if one is not enough."""
        write_id = uuid.uuid4().hex[:16]
        observation = Observation()
        staging_dir = f"{self.folder}/draft-{write_id}"
        write_new(df.observe(observation, expr("count(1) AS count")), staging_dir)
        extra_buckets = max(observation.get["count"] - 1, 0) // BUCKET_ROWS.get(
            self.spark
        )
        num_buckets = min(_MAX_BUCKETS, 2 ** extra_buckets.bit_length())
        path = f"{self.folder}/{last:012d}-tier{tier}-from{first}-buckets{num_buckets}-{write_id}"
        if num_buckets > 1:
            partition_cols = explode_variants(
                ["by", "bucket"],
                *(
                    [lit(name), self._bucket(name, num_buckets)]
                    for name in self._found_by
                ),
            )
            bucketed_df = (
                self.spark.read.schema(self._schema)
                .parquet(staging_dir)
                .select("*", partition_cols)
            )
            write_new(
                bucketed_df.hint("rebalance", "by", "bucket"),
                f"{path}/rows",
                partition_by=["by", "bucket"],
            )
            delete_owned_dir(self.spark, staging_dir)
        else:
            fs, target_path = hadoop_path(self.spark, f"{path}/rows")
            if not (
                fs.mkdirs(target_path.getParent())
                and fs.rename(hadoop_path(self.spark, staging_dir)[1], target_path)
            ):
                raise OSError(f"could not move {staging_dir} to {path}")
        write_note(self.spark, f"{path}/{COMPLETE_MARKER}", "")
        self._written.add(path)

    def _compact(self) -> None:
        """Merge the latest segments of the same tier, keeping both read and write amplification low."""
        merge_factor = max(2, COMPACT_AFTER.get(self.spark))
        while True:
            candidates = [
                segment for segment in self._live() if segment.first != INITIAL_VERSION
            ][-merge_factor:]
            if (
                len(candidates) < merge_factor
                or candidates[0].tier != candidates[-1].tier
            ):
                return
            self._write(
                self._latest(self._scan(candidates)),
                candidates[0].first,
                candidates[-1].last,
                candidates[0].tier + 1,
            )

    def _free(self, version: int) -> None:
        """Vacuum segments not needed just before or after ``version``. Markers remain as a record of each commit."""
        for path in self._written - {
            segment.path for segment in [*self._live(version), *self._live()]
        }:
            if not path.startswith(f"{self.folder}/{version:012d}"):
                delete_owned_dir(self.spark, f"{path}/rows")
                self._written.remove(path)
