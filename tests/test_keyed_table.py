"""Tests for keyed table upserts and crash recovery."""

import shutil
from unittest.mock import patch

import pytest

from tests.builders import at, create_table_df, play, collect_sorted_rows
from trackpulse.sources.files import Folder
from trackpulse.sources.keyed_table import KeyedTable
from trackpulse.sources.plays_table import (
    create_plays,
    import_plays,
    scan_plays,
    shard_bits_for,
)


@pytest.fixture
def table(spark, tmp_path):
    """Return a table containing plays 1, 2, 17 and 33, with 16 IDs per shard."""
    plays_table = create_plays(spark, str(tmp_path), shard_bits=4)
    plays_table.load(
        create_table_df(spark, "plays", [play(post_id) for post_id in (1, 2, 17, 33)])
    )
    return plays_table


@pytest.fixture
def batch(spark):
    return create_table_df(
        spark,
        "plays",
        [play(2, name=None, created_at=at(days=40)), play(50, name="New")],
    )


EXPECTED_MERGED_ROWS = [
    (1, "Blue Moon"),
    (2, None),
    (17, "Blue Moon"),
    (33, "Blue Moon"),
    (50, "New"),
]


def names(table: KeyedTable) -> list[tuple]:
    return collect_sorted_rows(table.read(), "id_tweet", "name")


def test_upsert_rewrites_only_affected_shards_and_is_idempotent(
    spark, table, batch, tmp_path
):
    unaffected_files = set(tmp_path.glob("rows/shard=[12]/*"))
    assert table.upsert(batch) == [0, 3]
    table.load(batch)
    assert names(table) == EXPECTED_MERGED_ROWS
    assert (
        unaffected_files and set(tmp_path.glob("rows/shard=[12]/*")) == unaffected_files
    )
    assert not list(tmp_path.glob("journal/*"))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "rows")), "id_tweet", "name"
        )
        == EXPECTED_MERGED_ROWS
    )


def test_failure_before_journal_commit_leaves_table_unchanged(table, batch):
    original_rows = names(table)
    with patch.object(Folder, "add_file", side_effect=OSError), pytest.raises(OSError):
        table.upsert(batch)
    assert names(table) == original_rows
    table.upsert(batch)
    assert names(table) == EXPECTED_MERGED_ROWS


def test_failure_during_shard_swap_loses_no_rows(spark, table, batch, tmp_path):
    with patch.object(
        KeyedTable, "_move_into_place", side_effect=OSError
    ), pytest.raises(OSError):
        table.upsert(batch)
    # Simulate the worst case: the old shard is removed but its replacement is not yet in place.
    shutil.rmtree(tmp_path / "rows" / "shard=0")
    assert names(table) == EXPECTED_MERGED_ROWS

    table.upsert(create_table_df(spark, "plays", [play(50, name="Newer")]))
    table.upsert(create_table_df(spark, "plays", [play(17)]))
    assert names(table) == [*EXPECTED_MERGED_ROWS[:-1], (50, "Newer")]


def test_upsert_of_new_keys_preserves_existing_files(spark, table, tmp_path):
    existing_files = set(tmp_path.glob("rows/*/*"))
    table.upsert(create_table_df(spark, "plays", [play(3), play(18)]))
    assert (
        existing_files < set(tmp_path.glob("rows/*/*"))
        and not (tmp_path / "replaced").exists()
    )
    assert [id_tweet for id_tweet, _ in names(table)] == [1, 2, 3, 17, 18, 33]


def test_reads_stay_consistent_and_upsert_recovers_after_failure_at_each_move(
    spark, table, tmp_path
):
    updates_df = create_table_df(
        spark, "plays", [play(2, name=None), play(18), play(33), play(50, name="New")]
    )
    expected = [*EXPECTED_MERGED_ROWS[:3], (18, "Blue Moon"), (50, "New")]
    original_move = Folder.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError

    with patch.object(Folder, "move", move_then_fail):
        with pytest.raises(OSError):
            table.upsert(
                updates_df.selectExpr("*", "id_tweet = 33 as gone"), deleted="gone"
            )
        for _ in range(4):
            assert names(table) == expected
            with pytest.raises(OSError):
                create_plays(spark, str(tmp_path))
        create_plays(spark, str(tmp_path))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "rows")), "id_tweet", "name"
        )
        == expected
    )


def test_upsert_rejects_null_key_before_writing(spark, table, tmp_path):
    original_paths = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="no value for its key"):
        table.upsert(create_table_df(spark, "plays", [play(5), play(None)]))
    assert set(tmp_path.rglob("*")) == original_paths


def test_insert_new_preserves_existing_rows(table, batch):
    table.insert_new(batch)
    table.insert_new(batch)
    assert names(table) == [(post_id, "Blue Moon") for post_id in (1, 2, 17, 33)] + [
        (50, "New")
    ]


def test_create_preserves_existing_rows_and_layout_unless_reset(
    spark, table, batch, tmp_path
):
    reopened_table = create_plays(spark, str(tmp_path))
    assert reopened_table.layout == table.layout and len(names(reopened_table)) == 4
    with pytest.raises(ValueError, match="already holds"):
        import_plays(batch, str(tmp_path))
    assert names(create_plays(spark, str(tmp_path), reset=True)) == []


def test_scan_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_plays(spark, str(tmp_path))


def test_denser_ids_use_narrower_shard_ranges(spark):
    def compute_shard_bits(n_rows: int) -> int:
        return shard_bits_for(spark.range(0, 2**50, 2**50 // n_rows).toDF("id_tweet"))

    assert [compute_shard_bits(1_000), compute_shard_bits(30_000_000)] == [50, 48]


@pytest.mark.parametrize("id_tweet", ["id", "id * 7919 % 1000"])
def test_imports_sorted_and_unsorted_plays(spark, tmp_path, id_tweet):
    ids_df = spark.range(0, 1_000, 1, max(spark.sparkContext.defaultParallelism, 4))
    keys_df = ids_df.selectExpr(f"shiftleft({id_tweet}, 42) as id_tweet")
    plays_df = keys_df.to(create_table_df(spark, "plays", []).schema)
    assert collect_sorted_rows(
        import_plays(plays_df, str(tmp_path)).read()
    ) == collect_sorted_rows(plays_df)
