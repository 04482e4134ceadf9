"""Test table storage, upsert patches and checkpoint folder configuration."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from procurelens.sources.buckets import get_bucket_count
from procurelens.sources.checkpoints import get_checkpoint_folder, new_working_folder
from procurelens.sources.store import AS_OF, TableStore
from procurelens.sources.tables import Table
from tests.comparison import assert_same_rows

PRICES = Table("prices", ("item",))


@pytest.fixture
def prices(spark):
    return lambda *rows: spark.createDataFrame(rows, "item string, price int")


@pytest.fixture
def patch(spark):
    """Return a factory for patch DataFrames, where a null price marks the item as deleted."""
    schema = "item string, price int, is_deleted boolean"
    return lambda *rows: spark.createDataFrame(
        [(*row, row[1] is None) for row in rows], schema
    )


def test_upsert_inserts_updates_and_deletes_rows(store, prices, patch):
    store.write(PRICES, prices(("a", 1), ("b", 2), (None, 3)))
    initial_df = store.read(PRICES)
    store.upsert(PRICES, patch(("a", 10), ("c", 4), ("unknown", None)))
    store.upsert(PRICES, patch(("b", None), ("c", 40), (None, 30)))
    assert_same_rows(store.read(PRICES), [("a", 10), ("c", 40), (None, 30)])
    assert_same_rows(
        store.read(PRICES, before=1), [("a", 10), ("b", 2), ("c", 4), (None, 3)]
    )
    assert_same_rows(initial_df, [("a", 1), ("b", 2), (None, 3)])

    store.write(PRICES, prices(("b", 5)))
    assert_same_rows(store.read(PRICES), [("b", 5)])


def test_failed_write_preserves_existing_table_and_patches(store, prices, patch):
    store.write(PRICES, prices(("a", 1)))
    store.upsert(PRICES, patch(("b", 2)))
    with pytest.raises(Exception, match="failing for a test"):
        store.write(
            PRICES,
            prices(("c", 3)).selectExpr(
                "item", "int(raise_error('failing for a test')) AS price"
            ),
        )
    assert_same_rows(store.read(PRICES), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("buckets", [None, 2])
def test_compaction_exposes_current_rows_to_plain_parquet_readers(
    spark, store, prices, patch, buckets
):
    store.write(PRICES, prices(("a", 1), ("b", 2), (None, 3)), buckets)
    assert not store.compact(PRICES)
    store.upsert(PRICES, patch(("a", None), ("c", 4), (None, 30)))
    for as_of in ("2025-04-30", "2025-03-31"):
        store.note(PRICES, AS_OF, as_of)
    written_at = store.written_at(PRICES)

    assert store.compact(PRICES)
    for df in (store.read(PRICES), spark.read.parquet(store.path(PRICES))):
        assert_same_rows(df, [("b", 2), ("c", 4), (None, 30)])
    assert (store.written_at(PRICES), store.noted(PRICES, AS_OF)) == (
        written_at,
        "2025-03-31",
    )
    assert get_bucket_count(spark, store.path(PRICES)) == buckets


def test_read_applies_pending_patch_without_persisting_it(store, prices, patch):
    store.write(PRICES, prices(("a", 1), ("b", 2), ("c", 3)))
    store.upsert(PRICES, patch(("a", None), ("b", 20), ("c", None), (None, 4)))
    pending_df = patch(("a", 10), ("b", None), (None, 40))
    assert_same_rows(store.read(PRICES, pending=pending_df), [("a", 10), (None, 40)])
    assert_same_rows(store.read(PRICES), [("b", 20), (None, 4)])


def test_read_detects_schema_change_from_another_writer(spark, store, prices):
    store.write(PRICES, prices(("a", 1)))
    assert store.read(PRICES).columns == ["item", "price"]
    TableStore(spark, store.folder).write(
        PRICES, prices(("a", 1)).selectExpr("*", "'kg' AS unit")
    )
    assert_same_rows(store.read(PRICES), [("a", 1, "kg")])


def test_patch_merging_preserves_deletes_and_limits_patches_read(
    spark, tmp_path, prices, patch
):
    store = TableStore(spark, str(tmp_path), fold_every=2)
    store.write(PRICES, prices(("gone", 1)))
    store.upsert(PRICES, patch(("gone", None)))
    for price in range(5):
        store.upsert(PRICES, patch(("moving", price), (f"item {price}", price)))
    assert_same_rows(
        store.read(PRICES),
        [("moving", 4), *((f"item {price}", price) for price in range(5))],
    )
    assert (
        len({Path(file).parent for file in store.upserted_rows(PRICES).inputFiles()})
        <= 2
    )


def test_merging_small_patches_does_not_rewrite_larger_merged_patch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), fold_every=2)
    for batch_id in (0, 1, 2, 3, 4, 5, 5, 6):
        patch_df = spark.range(1).selectExpr(
            f"'{batch_id}' AS item", f"{batch_id} AS price", "false AS is_deleted"
        )
        store.upsert(PRICES, patch_df, batch_id)
    folders = sorted(
        {file.rpartition("/")[0] for file in store.read(PRICES).inputFiles()}
    )
    assert [spark.read.parquet(folder).count() for folder in folders] == [4, 2, 1]
    assert_same_rows(
        store.read(PRICES, before=3),
        [(str(batch_id), batch_id) for batch_id in range(3)],
    )


def test_retried_batch_replaces_previous_attempt(store, prices, patch):
    log_table = Table("log")
    for price in (1, 2):
        store.append(log_table, prices(("a", price)), batch=7)
        store.upsert(PRICES, patch((f"attempt {price}", price)), number=7)
    assert_same_rows(store.read(log_table), [("a", 2)])
    assert_same_rows(store.read(PRICES), [("attempt 2", 2)])


def test_uncommitted_writes_are_ignored(store, prices, patch):
    store.write(PRICES, prices(("a", 1)))
    store.upsert(PRICES, patch(("a", 2)))
    next(Path(store.path(PRICES)).glob("_patches/*/_SUCCESS")).unlink()
    assert_same_rows(store.read(PRICES), [("a", 1)])

    Path(store.path(PRICES), "_SUCCESS").unlink()
    assert not store.exists(PRICES)
    with pytest.raises(FileNotFoundError):
        store.read(PRICES)


def test_working_folders_are_under_configured_checkpoint_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_working_folder(spark, "trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("buckets", [None, 2])
@pytest.mark.parametrize(("named", "expected"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_session_configures_codec(
    store, prices, configure, buckets, named, expected
):
    configure({"spark.sql.parquet.compression.codec": named} if named else {})
    store.write(PRICES, prices(("bolt", 1), ("nut", 2)), buckets)
    footers = [
        pq.read_metadata(path) for path in Path(store.path(PRICES)).glob("part-*")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {expected}
    assert_same_rows(store.read(PRICES), [("bolt", 1), ("nut", 2)])
