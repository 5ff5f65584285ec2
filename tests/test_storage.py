from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import at, create_log_df, rows, run
from yieldlens.frames import create_literal_df
from yieldlens.storage import files, scratch
from yieldlens.storage.results import (
    FORMAT_OPTIONS,
    run_concurrently,
    row_counts,
    write_table,
    write_tables,
)
from yieldlens.storage.tables import AppendTable, KeyedTable

SCHEMA = "key string, value int"


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_write_tables_round_trip(spark, tmp_path, file_format):
    edge_case_record = run(
        device_id=' a,"b"\n\\ ',
        batch_id=None,
        error_code="",
        ts=at(days=67, hours=2, minutes=30),
    )
    log_df = create_log_df(spark, [edge_case_record, run()])
    written_tables = write_tables(
        {"log": log_df, "empty": log_df.limit(0)}, str(tmp_path / "new"), file_format
    )
    assert rows(written_tables["log"]) == rows(log_df)
    assert rows(row_counts(written_tables)) == [("empty", 0), ("log", 2)]


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_write_table_rejects_path_traversal_in_name(spark, tmp_path, name):
    with pytest.raises(ValueError):
        write_table(create_log_df(spark, []), str(tmp_path), name)


def test_write_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes/todo.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_table(create_log_df(spark, []), str(tmp_path), "notes")
    assert (tmp_path / "notes/todo.txt").read_text() == "mine"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_tables_are_deleted_on_scope_exit_and_result_on_outer_scope_exit(
    spark,
):
    def exists_on_disk(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.temporary_tables():
        with scratch.temporary_tables():
            (intermediate_df,) = run_concurrently(
                spark, {"step": lambda: scratch.materialize(unscoped_df)}
            ).values()
            result_df = scratch.materialize(intermediate_df, outlive=True)
        assert [
            exists_on_disk(df) for df in (unscoped_df, intermediate_df, result_df)
        ] == [True, False, True]
    assert [exists_on_disk(df) for df in (unscoped_df, result_df)] == [True, False]


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_append_table_reads_only_last_successful_commit_attempt(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    table.append(create_literal_df(spark, [("a", 1)], SCHEMA), 0)
    table.append(create_literal_df(spark, [("a", 2)], SCHEMA), 0)
    # Simulate a partial write that was interrupted before Spark marked it complete.
    partial_commit_dir = Path(tmp_path, "commit=0000000001-0-changes")
    partial_commit_dir.mkdir()
    (partial_commit_dir / "part-0.parquet").write_text("cut off")
    assert (rows(table.read()), table.next_commit()) == ([("a", 2)], 1)
    table.append(create_literal_df(spark, [("b", 3)], SCHEMA), 1)
    assert rows(table.read()) == [("a", 2), ("b", 3)]
    with pytest.raises(ValueError, match="past commit 0"):
        table.append(create_literal_df(spark, [], SCHEMA), 0)


@pytest.mark.parametrize("max_changes", [2, 16])
def test_upsert_replaces_and_deletes_keys(spark, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes)
    commits = [
        (
            [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
            [],
            [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
        ),
        ([("a", 3)], ["a", "b"], [("a", 3), ("c", 1)]),
        ([], [], [("a", 3), ("c", 1)]),
        ([("b", 4), ("b", 4)], ["c"], [("a", 3), ("b", 4), ("b", 4)]),
        ([("d", 5)], ["a"], [("b", 4), ("b", 4), ("d", 5)]),
    ]
    for commit_id, (changes, deleted_keys, expected) in enumerate(commits):
        deleted_keys_df = create_literal_df(spark, zip(deleted_keys), "key string")
        assert (
            rows(
                table.upsert(
                    create_literal_df(spark, changes, SCHEMA),
                    commit_id,
                    deleted_keys_df,
                )
            )
            == changes
        )
        assert rows(table.read()) == expected
    assert rows(table.read(before=2)) == commits[1][2]


def test_small_upserts_do_not_rewrite_large_table_and_are_visible_to_readers(
    spark, tmp_path
):
    writer, reader = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=1)
        for _ in range(2)
    )
    writer.upsert(
        spark.range(5000).selectExpr("md5(string(id)) AS key", "0 AS value"), 0
    )
    for commit_id in (9, 10, 250):
        writer.upsert(create_literal_df(spark, [("a", commit_id)], SCHEMA), commit_id)
        assert rows(reader.read().filter("value > 0")) == [("a", commit_id)]
    assert len(list(tmp_path.glob("*snapshot"))) == 1
