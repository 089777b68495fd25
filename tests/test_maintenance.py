"""Tests for stored tables with late, replayed and interrupted batches."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from kithgraph.cli import main
from kithgraph.maintenance.history import link_history
from kithgraph.maintenance.profiles import ProfileStore
from kithgraph.operators.ages import friend_ages, min_friend_age
from kithgraph.operators.mutual import mutual_friends
from kithgraph.sources.logs import UPDATE_SCHEMA
from kithgraph.sources.stored import StoredTable
from tests.datasets import SMALL_PROFILES, arrow_table, at, make_df, write_text

KEY_VALUE_SCHEMA = "key bigint, value bigint"


def test_stored_table_handles_versions_deletes_and_compaction(strained, tmp_path):
    table = StoredTable(strained, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    assert table.read().collect() == []
    table.commit(0, make_df(strained, KEY_VALUE_SCHEMA, [(1, 10), (2, 20), (3, 30)]))
    table.commit(
        1,
        make_df(
            strained,
            f"{KEY_VALUE_SCHEMA}, deleted boolean",
            [(1, 11, False), (2, None, True)],
        ),
    )
    table.commit_sums(
        3, make_df(strained, KEY_VALUE_SCHEMA, [(3, -30), (4, 1), (4, 2)])
    )
    table.commit(1, make_df(strained, KEY_VALUE_SCHEMA, [(9, 9)]))
    assert list(tmp_path.glob("*-tier1-*"))
    assert dict(table.read().collect()) == {1: 11, 4: 3}
    assert dict(table.read(before=2).collect()) == {1: 11, 3: 30}
    with pytest.raises(ValueError, match="older"):
        table.commit(2, make_df(strained, KEY_VALUE_SCHEMA, [(9, 9)]))


def test_interrupted_commit_is_invisible_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.commit(0, make_df(spark, KEY_VALUE_SCHEMA, [(1, 10)]))
    with patch(
        "kithgraph.sources.stored.write_note", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        table.commit(1, make_df(spark, KEY_VALUE_SCHEMA, [(2, 0)]))
    assert list(tmp_path.glob("000000000001-tier0-*/rows/*.parquet"))
    assert not table.has(1)
    assert table.read().collect() == [(1, 10)]
    table.commit(1, make_df(spark, KEY_VALUE_SCHEMA, [(2, 20)]))
    assert sorted(table.read().collect()) == [(1, 10), (2, 20)]


def test_writer_deletes_own_compacted_batches_once_not_needed_for_replay(
    strained, tmp_path
):
    def list_retained_batches():
        return sorted(
            int(rows_dir.parent.name[:12])
            for rows_dir in tmp_path.glob("*-tier0-*/rows")
        )

    previous_writer, table = (
        StoredTable(strained, tmp_path, KEY_VALUE_SCHEMA, ["key"]) for _ in range(2)
    )
    previous_writer.commit(1, make_df(strained, KEY_VALUE_SCHEMA, [(1, 1)]))
    table.commit(2, make_df(strained, KEY_VALUE_SCHEMA, [(2, 2)]))
    assert list_retained_batches() == [1, 2]
    table.commit(3, make_df(strained, KEY_VALUE_SCHEMA, [(1, 3)]))
    table.commit(2, make_df(strained, KEY_VALUE_SCHEMA, [(9, 9)]))
    assert list_retained_batches() == [1, 3]
    assert [dict(table.read(before).collect()) for before in (3, None)] == [
        {1: 1, 2: 2},
        {1: 3, 2: 2},
    ]


def apply_batches(
    command: str,
    schema: str,
    batches: list[list[tuple]],
    export_args: list[str],
    folder,
) -> None:
    """Apply each batch through the CLI, then replay the last one with the same batch ID."""
    for batch_id, rows in [*enumerate(batches, start=1), (len(batches), batches[-1])]:
        pq.write_table(arrow_table(schema, rows), folder / f"{batch_id}.parquet")
        assert (
            main(
                [
                    command,
                    str(folder / "store"),
                    str(batch_id),
                    str(folder / f"{batch_id}.parquet"),
                    *export_args,
                ]
            )
            == 0
        )


def test_late_stale_upsert_does_not_restore_deleted_profile(spark, tmp_path):
    def make_update(update_id, user_id, operation, hour):
        return (
            update_id,
            user_id,
            operation,
            f"name{update_id}",
            None,
            None,
            None,
            None,
            at(hours=hour),
            at(days=1),
        )

    batches = [
        [
            make_update(1, 1, "delete", 5),
            make_update(2, 2, "delete", 5),
            make_update(3, 77, "delete", 5),
        ],
        [
            make_update(4, 1, "upsert", 4),
            make_update(5, 2, "upsert", 6),
            make_update(6, 3, "UPSERT", 6),
        ],
    ]
    export_args = [
        "--profiles-path",
        write_text(tmp_path / "profiles.txt", SMALL_PROFILES[:3]),
    ]
    apply_batches("upsert-profiles", UPDATE_SCHEMA, batches, export_args, tmp_path)
    store = ProfileStore(spark, tmp_path / "store")
    assert dict(store.current().select("user_id", "name").collect()) == {
        2: "name5",
        3: "Cy",
    }
    assert [row.update_id for row in store.rejected.read().collect()] == [6]
