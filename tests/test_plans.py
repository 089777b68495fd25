"""Tests for skew and recovery utilities, which must match plain Spark results while distributing the work."""

import random
from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from kithgraph import Dataset
from kithgraph.operators.mutual import mutual_friends
from kithgraph.plans.ranking import last_by_key, top_k, top_k_per_group
from kithgraph.plans.scratch import CHECKPOINT_DIR, Snapshot, scratch_scope
from kithgraph.plans.skew import SALT, HotKeys, join_both_skewed
from kithgraph.plans.tasks import meanwhile
from kithgraph.plans.tiles import TILE_KEYS, assign_tiles
from kithgraph.plans.timeline import Timeline
from kithgraph.settings import SHUFFLE_CLEANUP, freeing_shuffles
from tests.datasets import make_df


@pytest.fixture(scope="module")
def skewed(strained):
    """Build a skewed DataFrame of 600 rows, about half of which have key 0."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, rng.randrange(1, 90)]),
            step,
            rng.choice([None, None, None, 1, 5]),
        )
        for step in range(600)
    ]
    return make_df(strained, "key bigint, step bigint, value bigint", rows).repartition(
        3
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(df) -> list:
    return sorted(map(repr, df.collect()))


def test_hot_key_is_detected_and_salted(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert len(hot_keys.spread) == 1
    assert (
        hot_keys.salt(skewed, ["key"])
        .groupBy("key", SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_join_matches_plain_join(strained, skewed, how, first_key):
    lookup_df = strained.range(first_key, 90, 2).selectExpr("id AS key", "-id AS found")
    joined_df = HotKeys.find(skewed, "key").join(skewed, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_join_with_skew_on_both_sides_matches_plain_join(skewed):
    left_df = skewed.filter("step < 80")
    right_df = skewed.filter("step > 520").selectExpr("key", "step AS other")
    assert collect_sorted_rows(
        join_both_skewed(left_df, right_df, "key")
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_salted_join_rejects_key_types_that_hash_differently(strained, skewed):
    with pytest.raises(TypeError):
        HotKeys.find(skewed, "key").join(
            skewed, strained.range(3).selectExpr("int(id) AS key"), "key"
        )


def test_sliced_timeline_matches_plain_window(strained, skewed):
    session = strained.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(skewed.toArrow())

    def collect_window_results(hot_keys):
        timeline = Timeline(["key"], [desc("step")], hot_keys)
        totals_df = timeline.running_sum(df, coalesce("value", lit(0)), "total")
        return collect_sorted_rows(
            timeline.previous(
                totals_df, when(col("step") % 97 == 0, col("step")), "mark"
            )
        )

    assert collect_window_results(
        HotKeys.find(skewed, "key")
    ) == collect_window_results(HotKeys())


def test_top_k_avoids_full_sort_and_orders_nulls_last(spark):
    df = make_df(
        spark, "name string, score bigint", [("d", None), ("c", 1), ("b", 2), ("a", 1)]
    ).repartition(2)
    top_df = top_k(df, "score", ["name"], 3)
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)
    assert [row.name for row in top_df.collect()] == ["b", "a", "c"]


def test_top_k_per_group_limits_groups_before_shuffle(skewed):
    plan = get_executed_plan(top_k_per_group(skewed, "key", "value", ["step"], 3))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_top_k_per_group_with_large_k(spark):
    top_df = top_k_per_group(
        spark.range(30_000).withColumn("key", col("id") % 2), "key", "id", [], 1_500
    )
    assert sorted(row.id for row in top_df.collect()) == list(range(27_000, 30_000))


def test_last_by_key_returns_entire_row_including_nulls(spark):
    rows = [(1, None, "a"), (1, 2, None), (1, 1, "b"), (2, None, "c")]
    df = make_df(spark, "key bigint, step bigint, value string", rows)
    assert sorted(last_by_key(df, ["key"], ["step"]).collect()) == [
        (1, 2, None),
        (2, None, "c"),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        snapshot = Snapshot(spark.range(5), total=F.sum("id"))
        assert (snapshot.count, snapshot.metrics, snapshot.rows.count()) == (
            5,
            {"total": 10},
            5,
        )
        assert snapshot.path.startswith(
            spark.conf.get(CHECKPOINT_DIR, None)
            or spark.sparkContext.getCheckpointDir()
        )
        snapshot_dir = Path(urlparse(snapshot.path).path)
        assert snapshot_dir.is_dir()
    assert not snapshot_dir.exists()


def test_mutual_friends_plan_avoids_python_udfs_cross_joins_and_single_partition(
    strained, odd_dir
):
    plan = get_executed_plan(mutual_friends(Dataset(strained, odd_dir).network))
    assert not any(
        node in plan
        for node in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition")
    )


def test_edges_scan_prunes_unused_columns(spark, odd_dir):
    assert "ReadSchema: struct<line:string>" in get_executed_plan(
        Dataset(spark, odd_dir).edges.select("user_id", "friend_id")
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_write_exits(spark):
    session = spark.newSession()
    with ExitStack() as second_write:
        with freeing_shuffles(session):
            second_write.enter_context(freeing_shuffles(session))
        assert session.conf.get(SHUFFLE_CLEANUP) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP, None) is None


def test_tiled_join_matches_plain_join_with_bounded_tile_size(spark):
    members_df = spark.range(600).selectExpr(
        "id", "IF(id < 500, 0, id % 9) AS group", "id % 2 = 0 AS probes"
    )
    members_df = members_df.withColumn("indexed", expr("id % 3 > 0"))
    tiles_df = assign_tiles(members_df, ["group"], "id", lit(1), limit=50)

    def collect_joined_pairs(df, *join_keys):
        probe_df, indexed_df = (
            df.filter(side).select(*join_keys, col("id").alias(side))
            for side in ("probes", "indexed")
        )
        return sorted(
            probe_df.join(indexed_df, list(join_keys))
            .select("probes", "indexed")
            .collect()
        )

    assert collect_joined_pairs(tiles_df, "group", *TILE_KEYS) == collect_joined_pairs(
        members_df, "group"
    )
    assert (
        tiles_df.groupBy("group", *TILE_KEYS).count().agg(F.max("count")).first()[0]
        < 150
    )


def test_background_tasks_inherit_scratch_scope_and_propagate_errors(spark):
    with scratch_scope(spark):
        with meanwhile(spark, lambda: Snapshot(spark.range(3)).rows) as snapshot_future:
            pass
        files = [
            Path(urlparse(file).path)
            for file in snapshot_future.result(timeout=0).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    with pytest.raises(ZeroDivisionError), meanwhile(
        spark, lambda: 1 / 0
    ) as failing_future:
        failing_future.result()
