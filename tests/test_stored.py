"""Tests for StoredTable and the shared folder used for intermediate data."""

import os
from datetime import date
from types import SimpleNamespace

import pytest

from gradeloom.sources.folders import (
    CHECKPOINT_SETTING,
    truncate_lineage,
    resolve_output_folder,
    scratch_tables,
    get_shared_folder,
    staged,
)
from gradeloom.sources.schemas import GRADES, ID, TEXT, build_schema
from gradeloom.sources.stored import StoredTable
from tests.comparing import assert_rows

SCHEMA = build_schema(id=ID, name=TEXT)


@pytest.fixture
def stored(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "odd [name] {here}"), SCHEMA, key=["id"])


@pytest.fixture
def rows(table):
    return lambda *values: table("courses", *values).drop("dept_id").toDF("id", "name")


def test_missing_table_reads_as_empty_only_with_schema(spark, stored):
    assert not stored.exists()
    assert stored.read().schema == SCHEMA
    assert_rows(stored.read(), [])
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, stored.path).read()


def test_upsert_keeps_latest_row_per_key_including_null_keys(stored, rows):
    stored.replace(rows((1, "a"), (2, "b"), (None, "n")))
    stored.append(rows((3, "c")))
    stored.upsert(rows((2, "b2"), (3, "c2"), (4, "d")))
    stored.upsert(rows((2, "b3"), (None, "n2")))
    expected = [(1, "a"), (2, "b3"), (3, "c2"), (4, "d"), (None, "n2")]
    assert_rows(stored.read(), expected)

    stored.compact(beyond=4)
    assert stored.unused_folders() == []
    stored.compact(beyond=3)
    assert_rows(stored.read(), expected)
    assert len(stored.unused_folders()) == 4
    assert all(os.path.isdir(folder) for folder in stored.unused_folders())


def test_expire_delete_and_merge_do_not_rewrite_base_commit(spark, table, out_dir):
    old_date = date(2020, 1, 1)
    new_date = date(2020, 1, 2)
    grades = StoredTable(
        spark, out_dir, GRADES.schema, key=GRADES.key, dated_by="graded_on"
    )
    grades.replace(
        table(
            "grades",
            (1, 1, 1, 10, 0, old_date),
            (2, 1, 1, 20, 0, new_date),
            (3, 1, 1, 30),
            (4, 1, 1, 40),
        )
    )
    grades.append(table("grades", (5, 1, 1, 50, 0, old_date)), "last-id-5")
    grades.upsert(
        table("grades", (1, 1, 1, 11, 0, old_date), (2, 1, 1, 21, 0, new_date))
    )
    grades.expire(old_date)
    grades.append(table("grades", (6, 1, 1, 60, 0, old_date)), "last-id-6")
    grades.upsert(table("grades", (2, 1, 1, 22, 0, new_date)))
    grades.delete(table("grades", (4,)))
    assert_rows(grades.read().select("midterm"), [(22,), (30,), (60,)])

    grades.merge_changes(beyond=1)
    assert len(grades.unused_folders()) == 4 and not any(
        "replace" in folder for folder in grades.unused_folders()
    )
    for file in grades.unused_files():
        os.remove(file.removeprefix("file:"))
    assert_rows(grades.read().select("midterm"), [(22,), (30,), (60,)])
    assert grades.counter("last-id") == 6


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as stage:
        (file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
        assert os.path.exists(file.removeprefix("file:"))
    assert not os.path.exists(file.removeprefix("file:"))


def test_reader_keeps_snapshot_after_table_is_replaced(stored, rows):
    snapshot_df = stored.publish(rows((1, "a")))
    stored.replace(rows((2, "b")))
    assert_rows(snapshot_df, [(1, "a")])
    assert_rows(stored.read(), [(2, "b")])


def test_interrupted_write_is_not_visible_and_retry_with_same_label_is_idempotent(
    stored, rows, stopped_at
):
    stored.replace(rows((1, "a")))
    with stopped_at("monday"):
        stored.append(rows((2, "b")), "monday")
    assert_rows(stored.read(), [(1, "a")])
    stored.append(rows((2, "b")), "monday")
    stored.append(rows((2, "b")), "monday")
    assert_rows(stored.read(), [(1, "a"), (2, "b")])


def test_append_new_skips_existing_keys(stored, rows):
    stored.append_new(rows((1, "a")))
    stored.append_new(rows((1, "changed"), (2, "b")))
    assert_rows(stored.read(), [(1, "a"), (2, "b")])


def test_append_conforms_rows_to_declared_schema(spark, stored):
    stored.append(spark.sql("SELECT 'a' AS name, true AS extra, 1 AS id"))
    assert stored.read().schema == SCHEMA
    assert_rows(stored.read(), [(1, "a")])


def test_rejects_invalid_label_and_upsert_without_key(spark, stored, rows):
    with pytest.raises(ValueError, match="label"):
        stored.append(rows((1, "a")), "../elsewhere")
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, stored.path, SCHEMA).upsert(rows((1, "a")))


def test_intermediate_data_is_written_to_configured_checkpoint_dir(
    spark, configured, tmp_path
):
    configured(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    assert resolve_output_folder(spark, None).startswith(str(tmp_path))
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)
    assert all(str(tmp_path) in path for path in staged(spark.range(3)).inputFiles())
    assert truncate_lineage(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(yarn_session)
