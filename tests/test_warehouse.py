"""Test warehouse commits, upserts and working directories."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import assert_same_rows
from tillstar.plans.running_totals import add_to_totals
from tillstar.session import run_concurrently
from tillstar.sources.files import Location
from tillstar.sources.warehouse import (
    COMPACTION_LAYER_THRESHOLD,
    ConcurrentCommitError,
    Warehouse,
    save_table,
)
from tillstar.sources.workspace import materialize, get_shared_dir, temporary_tables


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key long, value string").coalesce(1)


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    warehouse.create_tables({"a": "key long, value string"})
    transaction = warehouse.begin()
    transaction.append("a", create_key_value_df(spark, (1, "x")))
    transaction.append("b", create_key_value_df(spark, (2, "y")))
    transaction.state["note"] = 1
    before = warehouse.snapshot()
    transaction.commit()
    after = warehouse.snapshot()
    assert (before.read("a").count(), "b" in before, before.state) == (0, False, {})
    assert (after.read("a").count(), after.read("b").count(), after.state) == (
        1,
        1,
        {"note": 1},
    )


def test_concurrent_commit_is_rejected(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.append("a", create_key_value_df(spark, (1, "first")))
    second_txn.append("a", create_key_value_df(spark, (1, "second")))
    first_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit()
    assert_same_rows(warehouse.snapshot().read("a"), [(1, "first")])
    assert warehouse.unused_folders() == second_txn.folders("a")


def test_move_does_not_overwrite_concurrently_created_commit(
    spark, tmp_path, monkeypatch
):
    source = Location(spark, tmp_path / "draft")
    target = Location(spark, tmp_path / "commit")
    source.write_text("mine")
    target.write_text("theirs")
    monkeypatch.setattr(Location, "exists", lambda _: False)
    with pytest.raises(FileExistsError):
        source.move_to(target)
    assert target.read_text() == "theirs"


def test_compaction_preserves_all_versions(spark, warehouse):
    rng = random.Random(8)
    latest, log, versions = {}, [], []
    for i in range(2 * COMPACTION_LAYER_THRESHOLD + 2):
        rows = [(key, rng.choice([None, f"v{i}"])) for key in rng.sample(range(12), 3)]
        transaction = warehouse.begin()
        transaction.append(
            "log",
            transaction.upsert("latest", create_key_value_df(spark, *rows), ["key"]),
        )
        transaction.commit()
        latest, log = latest | dict(rows), log + rows
        versions.append(latest)
    snapshot = warehouse.snapshot()
    assert_same_rows(snapshot.read("log"), log)
    assert (
        max(len(snapshot.folders(name)) for name in snapshot)
        <= COMPACTION_LAYER_THRESHOLD
    )
    for version, expected in enumerate(versions, start=1):
        assert_same_rows(warehouse.snapshot(version).read("latest"), expected.items())


def test_large_table_is_filtered_to_requested_keys(spark, warehouse, as_if_large):
    transaction = warehouse.begin()
    for rows in (
        [(1, "a"), (2, "b"), (3, "c")],
        [(2, "d"), (4, "e")],
        [(2, None), (3, "f")],
    ):
        transaction.upsert("a", create_key_value_df(spark, *rows), ["key"])
    keys_df = create_key_value_df(spark, (1, ""), (2, ""), (2, ""), (9, "")).select(
        "key"
    )
    assert_same_rows(transaction.read("a", keys_df), [(1, "a"), (2, None)])
    assert_same_rows(transaction.look_up("a", keys_df).distinct(), [(1,), (2,)])


def test_add_to_totals_rewrites_only_affected_keys(spark, warehouse):
    totals_df = spark.createDataFrame([("a", 1), ("b", 2)], "key string, total long")
    increments_df = spark.createDataFrame(
        [("b", 5), ("b", 1), ("c", None)], totals_df.schema
    )
    transaction = warehouse.begin()
    transaction.replace("totals", totals_df)
    add_to_totals(transaction, "totals", increments_df, ["key"])
    assert_same_rows(transaction.read("totals"), [("a", 1), ("b", 8), ("c", 0)])
    assert_same_rows(
        spark.read.parquet(transaction.folders("totals")[-1]), [("b", 8), ("c", 0)]
    )


def test_overwrite_leaves_old_files_for_retention_cleanup(spark, tmp_path):
    output_dir = str(tmp_path / "out put")
    save_table(create_key_value_df(spark, (1, "old")), "a", output_dir)
    save_table(
        create_key_value_df(spark, (1, "007"), (2, "b")),
        "a",
        output_dir,
        partition_by="value",
    )
    warehouse = Warehouse(spark, output_dir)
    assert_same_rows(warehouse.snapshot().read("a"), [(1, "007"), (2, "b")])
    assert warehouse.unused_folders() == warehouse.snapshot(1).folders("a")
    assert warehouse.unused_folders(versions_kept=2) == []


def test_upsert_does_not_modify_linked_files(spark, warehouse, tmp_path):
    external_dir = tmp_path / "given"
    create_key_value_df(spark, (1, "a"), (2, "b")).write.parquet(str(external_dir))
    original_files = {file: file.read_bytes() for file in external_dir.iterdir()}
    transaction = warehouse.begin()
    transaction.create("a", "key long, value string")
    transaction.link("a", str(external_dir))
    transaction.upsert("a", create_key_value_df(spark, (2, None)), ["key"])
    transaction.commit()
    assert_same_rows(warehouse.snapshot().read("a"), [(1, "a"), (2, None)])
    assert {
        file: file.read_bytes() for file in external_dir.iterdir()
    } == original_files


def test_materialize_writes_to_shared_dir(spark):
    [file] = materialize(create_key_value_df(spark, (1, "a"))).inputFiles()
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert Path(file.removeprefix("file:")).is_relative_to(shared_dir)


def test_temporary_tables_created_in_threads_are_cleaned_up(spark):
    retained_df = materialize(spark.range(1))
    with temporary_tables(spark):
        [temp_df] = run_concurrently(spark, lambda: materialize(spark.range(1)))
    assert not Location(spark, temp_df.inputFiles()[0]).exists()
    assert retained_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
