"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kithgraph.settings import HOT_KEY_ROWS

# Cap on the number of salted keys, raised to two per shuffle partition if that is larger. Any key beyond the cap has
# less than half the rows of an average partition.
_MAX_SALTED_KEYS = 2_000
# Expected sample size for a key at the hot key threshold: enough to estimate its row count within about 10%.
_MIN_SAMPLED_ROWS_PER_KEY = 100

SALT = "_salt"

Keys = str | Sequence[str]


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a key, stored as a mapping from key hash to number of salts.

    This only affects partitioning. Join results are the same regardless of which keys are listed.
    """

    spread: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.spread)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Keys, row_count: Column, at_most: float = math.inf
    ) -> HotKeys:
        """Select the hot keys from a table with one row per key, where ``row_count`` is the key's frequency.

        ``at_most`` is a known upper bound on rows per key. If it rules out hot keys, ``counts`` is not scanned.
        """
        spark = counts.sparkSession
        threshold = HOT_KEY_ROWS.get(spark)
        if at_most <= threshold:
            return cls()
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Salts are hash-partitioned, so an even distribution needs several salts per partition.
        max_salts = 8 * num_partitions
        top_keys = (
            counts.filter(row_count > threshold)
            .select(
                xxhash64(*_normalize_keys(keys)).alias("key"), row_count.alias("weight")
            )
            .orderBy(desc("weight"))
            .limit(max(_MAX_SALTED_KEYS, 2 * num_partitions))
        )
        return cls(
            {
                key: min(max_salts, 2 ** math.ceil(math.log2(n / threshold)))
                for key, n in top_keys.collect()
            }
        )

    @classmethod
    def find(cls, df: DataFrame, keys: Keys, at_most: float = math.inf) -> HotKeys:
        """Estimate the hot keys of ``df`` in one pass, shuffling only a small sample of the keys."""
        fraction = min(
            1.0, _MIN_SAMPLED_ROWS_PER_KEY / HOT_KEY_ROWS.get(df.sparkSession)
        )
        counts = (
            df.select(_normalize_keys(keys))
            .sample(fraction, seed=0)
            .groupBy(_normalize_keys(keys))
            .count()
        )
        return cls.from_counts(counts, keys, col("count") / fraction, at_most)

    @classmethod
    def find_among(
        cls, df: DataFrame, *columns: str, at_most: float = math.inf
    ) -> HotKeys:
        """Estimate the hot values across several columns combined, such as both ids of a pair."""
        return cls.find(
            df.select(explode(array(*columns)).alias("value")), "value", at_most
        )

    def holds(self, keys: Keys) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self._ways(_normalize_keys(keys)) > 1

    def _ways(self, keys: Sequence[str]) -> Column:
        hashes_by_salts = defaultdict(list)
        for key_hash, num_salts in self.spread.items():
            hashes_by_salts[num_salts].append(key_hash)
        hash_col = xxhash64(*keys)
        return coalesce(
            *(when(hash_col.isin(hashes), n) for n, hashes in hashes_by_salts.items()),
            lit(1),
        )

    def salt(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a salt column that spreads out hot keys. The salt is a row hash, so task retries are deterministic."""
        num_salts = self._ways(keys)
        return df.withColumn(
            SALT, when(num_salts > 1, pmod(F.hash(*df.columns), num_salts)).otherwise(0)
        )

    def replicate(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        return lookup.withColumn(SALT, explode(sequence(lit(0), self._ways(keys) - 1)))

    def join(
        self, df: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
    ) -> DataFrame:
        """Join the skewed ``df`` to ``lookup``, salting the hot keys. ``lookup`` should have few rows per key."""
        keys = _normalize_keys(on)
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join would repeat the replicated rows")
        if not self:
            return df.join(lookup, keys, how)
        if df.select(keys).dtypes != lookup.select(keys).dtypes:
            raise TypeError(
                f"{keys} must have the same types on both sides to hash alike"
            )
        return (
            self.salt(df, keys)
            .join(self.replicate(lookup, keys), [*keys, SALT], how)
            .drop(SALT)
        )


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of ``df`` and run a salted join with ``lookup``. ``df`` is scanned twice."""
    return HotKeys.find(df, on).join(df, lookup, on, how)


def join_both_skewed(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Run a salted inner join in which either side may have hot keys. Both sides are scanned twice."""
    keys = _normalize_keys(on)
    hot_left = HotKeys.find(left, keys)
    hot_right = HotKeys.find(right, keys)
    salt_cols = []
    if hot_right:
        salt_cols.append(f"{SALT}_right")
        left = hot_right.replicate(left, keys).withColumnRenamed(SALT, salt_cols[0])
        right = hot_right.salt(right, keys).withColumnRenamed(SALT, salt_cols[0])
    if hot_left:
        salt_cols.append(SALT)
        left = hot_left.salt(left, keys)
        right = hot_left.replicate(right, keys)
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
