from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart.quality.tables import (
    count_check,
    null_check,
    value_counts,
    write_quality_report,
)
from playmart.schema import TableSpec
from playmart.session import (
    default_settings,
    map_concurrently,
    materialize,
    scratch_path,
    temporary_scratch,
)
from playmart.sources.keyed import DELETED, KeyedTable
from playmart.sources.warehouse import Warehouse
from tests.support import to_multiset, create_df_from_tuples

PAIRS = TableSpec("pairs", {"key": "varchar(3)", "value": "bigint"})


def pairs(spark, *rows):
    return create_df_from_tuples(spark, "key string, value bigint", rows)


def stop(name, draft):
    raise InterruptedError


def test_append_matches_columns_by_name(spark, warehouse):
    table = warehouse.create(PAIRS)
    table.append(create_df_from_tuples(spark, "value int, key string", [(1, "a")]))
    table.append(create_df_from_tuples(spark, "key string", [("b",)]))
    assert to_multiset(warehouse.read("pairs")) == to_multiset([("a", 1), ("b", None)])
    with pytest.raises(ValueError, match="no columns"):
        table.append(create_df_from_tuples(spark, "other string", [("c",)]))


def test_named_batch_append_is_idempotent_and_reads_are_snapshots(spark, warehouse):
    table = warehouse.create(PAIRS)
    snapshot_df = table.read()
    assert table.append(pairs(spark, ("a", 1)), "monday")
    assert not table.append(pairs(spark, ("a", 1)), "monday")
    assert (snapshot_df.count(), table.read().count()) == (0, 1)
    with pytest.raises(ValueError, match="batch name"):
        table.append(pairs(spark), "_hidden")


def test_interrupted_writes_leave_table_unchanged(spark, warehouse):
    warehouse.create(PAIRS, pairs(spark, ("a", 1)))
    failing_warehouse = Warehouse(spark, warehouse.root.path, audit=stop)
    notes_df = pairs(spark, ("n", 0))
    with pytest.raises(InterruptedError):
        failing_warehouse.table("pairs").append(
            pairs(spark, ("b", 2)), attach={"notes": notes_df}
        )
    with pytest.raises(InterruptedError):
        failing_warehouse.create(PAIRS, pairs(spark, ("c", 3)))
    assert to_multiset(warehouse.read("pairs")) == to_multiset([("a", 1)])
    assert warehouse.table("pairs").attached("notes", PAIRS.schema).isEmpty()


def test_uncommitted_batch_is_not_visible_to_readers(spark, warehouse):
    table, row_counts = warehouse.create(PAIRS), []

    def record_row_counts(name, draft):
        row_counts.extend(
            [table.read().count(), table.attached("notes", PAIRS.schema).count()]
        )

    audited_table = Warehouse(
        spark, warehouse.root.path, audit=record_row_counts
    ).table("pairs")
    audited_table.append(
        pairs(spark, ("a", 1)), attach={"notes": pairs(spark, ("n", 0))}
    )
    record_row_counts("pairs", None)
    assert row_counts == [0, 0, 1, 1]


def test_new_catalog_discovers_stored_tables_and_excludes_dropped(spark, warehouse):
    warehouse.create(PAIRS, pairs(spark, ("old", 0)))
    warehouse.create(PAIRS, pairs(spark, ("new", 1)))
    partitioned = warehouse.create(TableSpec("by_key", PAIRS.columns, ["key"]))
    partitioned.replace_partitions(pairs(spark, ("01", 1)))
    warehouse.save("dropped", pairs(spark, ("x", 9)))
    warehouse.drop("dropped")
    warehouse.drop("never_there")

    reopened = Warehouse(
        spark, warehouse.root.path, database=f"{warehouse.database}_again"
    )
    assert reopened.table_names() == ["by_key", "pairs"]
    assert reopened.declared_columns("pairs") == PAIRS.columns
    assert to_multiset(reopened.read("pairs")) == to_multiset([("new", 1)])
    assert to_multiset(reopened.read("by_key")) == to_multiset([(1, "01")])


def test_unused_folders_are_listed_after_grace_period(spark, warehouse):
    for name in ("dropped", "replaced", "replaced", "current"):
        warehouse.save(name, pairs(spark, ("a", 1)))
    warehouse.drop("dropped")
    (warehouse.current_version("current") / "_draft-killed" / "part").write_text("")

    def list_unused_paths(grace_seconds):
        names = warehouse.root.folder_names()
        folders = (
            f for name in names for f in warehouse.unused_folders(name, grace_seconds)
        )
        return [folder.path.removeprefix(f"{warehouse.root}/") for folder in folders]

    v1 = "v00000001"
    assert list_unused_paths(0) == [
        f"current/{v1}/_draft-killed",
        f"dropped/{v1}",
        f"replaced/{v1}",
    ]
    assert list_unused_paths(3600) == []


def test_rewrite_preserves_rows_attachments_and_batch_history(spark, warehouse):
    table = warehouse.create(TableSpec("dated", {"key": "string"}, dated_by="value"))
    for batch_index in range(3):
        batch_df = pairs(spark, ("a", batch_index), ("b", None))
        table.append(
            batch_df, f"batch{batch_index}", keep=["value"], attach={"notes": batch_df}
        )
    expected_rows = to_multiset(table.read(kept="value bigint"))
    identity = table.identity()
    table.rewrite()
    assert to_multiset(table.read(kept="value bigint")) == expected_rows
    assert to_multiset(table.attached("notes", PAIRS.schema)) == expected_rows
    assert len(table.batches()) == 1 and len(table.read().inputFiles()) == 2
    assert table.identity() == identity and not table.append(pairs(spark), "batch1")


def test_warehouse_rejects_object_store_path(spark):
    with pytest.raises(NotADirectoryError, match="atomic folder renames"):
        Warehouse(spark, "s3a://made-up-bucket/warehouse")


def test_reopened_warehouse_reflects_changes_from_another_writer(spark, warehouse):
    for name in ("appended", "dropped", "replaced"):
        warehouse.save(name, pairs(spark, ("a", 1)))
        assert warehouse.read(name).count() == 1
    other_writer = Warehouse(
        spark, warehouse.root.path, database=f"{warehouse.database}_other"
    )
    other_writer.table("appended").append(pairs(spark, ("b", 2)))
    other_writer.drop("dropped")
    other_writer.save("replaced", pairs(spark))

    counts_df = count_check(Warehouse(spark, warehouse.root.path))
    assert to_multiset(counts_df) == to_multiset(
        [("appended", 2, True), ("replaced", 0, False)]
    )


def test_keyed_table_upserts_deletes_and_compacts(spark, warehouse):
    table = KeyedTable(warehouse, PAIRS, ["key"], fold_after=2)
    table.upsert(pairs(spark, ("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(
        pairs(spark, ("b", 2), ("c", 2)).withColumn(DELETED, F.col("key") == "b")
    )
    assert table.upsert(pairs(spark, ("b", 3), (None, 3)), "third")
    assert not table.upsert(pairs(spark, ("b", 4)), "third")
    assert len(table.changes.batches()) == 2
    assert to_multiset(table.read_with_change()) == to_multiset(
        [
            ("a", 1, "unchanged"),
            ("b", 3, "inserted"),
            ("c", 2, "unchanged"),
            (None, 3, "updated"),
        ]
    )
    assert to_multiset(warehouse.read("pairs")) == to_multiset(table.read())
    with pytest.raises(ValueError, match="keyed table"):
        table.changes.rewrite()


def test_quality_checks_are_scoped_to_warehouse_catalog(spark, warehouse, tmp_path):
    warehouse.create(TableSpec("empty", {"only": "int"}))
    warehouse.save(
        "Mixed", pairs(spark, *[("", None)] * 4, (None, None)).toDF("Key", "odd name")
    )
    Warehouse(spark, str(tmp_path / "other")).create(PAIRS)
    pairs(spark).createOrReplaceTempView("a_temporary_view")

    assert to_multiset(count_check(warehouse)) == to_multiset(
        [("empty", 0, False), ("mixed", 5, True)]
    )
    assert to_multiset(null_check(warehouse)) == to_multiset(
        [
            ("empty", "only", 0, 0, False, True),
            ("mixed", "key", 1, 4, True, True),
            ("mixed", "odd name", 5, 0, True, False),
        ]
    )
    assert to_multiset(value_counts(warehouse)) == to_multiset(
        [
            ("empty", "only", 0, 0, 0),
            ("mixed", "key", 5, 4, 1),
            ("mixed", "odd name", 5, 0, 0),
        ]
    )

    report_path = tmp_path / "report.md"
    report_path.write_text("an older, longer report\n" * 100)
    write_quality_report(warehouse, str(report_path))
    assert report_path.read_text().splitlines() == [
        "# Data Quality Report",
        "# Count Check",
        "|Table|Count|Passed|",
        "|-----|-----|------|",
        "|empty|0|False|",
        "|mixed|5|True|",
        "# Null Check",
        "|Table|Column|Null|Non-Null|Passed|",
        "|-----|------|----|--------|------|",
        "|empty|only|0|0|False|",
        "|mixed|key|1|4|True|",
        "|mixed|odd name|5|0|True|",
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir) and path != scratch_path(spark, "test")


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(spark, "test")


def test_temporary_scratch_removes_its_own_data_only(spark):
    def write_scratch_file(_=None):
        (file_uri,) = materialize(pairs(spark, ("a", 1))).inputFiles()
        return Path(file_uri.removeprefix("file://"))

    existing_file = write_scratch_file()
    with temporary_scratch(spark):
        temp_files = [
            write_scratch_file(),
            *map_concurrently(spark, write_scratch_file, [1, 2]),
        ]
        assert all(file.exists() for file in temp_files)
    assert existing_file.exists() and not any(file.exists() for file in temp_files)


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
