"""Tests for warehouse table reads, atomic writes and transactions."""

from functools import partial
from pathlib import Path

import pytest

from fragmentkit.errors import ConcurrentWriteError
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.sources.locations import Location
from fragmentkit.sources.warehouse import FILE, Warehouse
from tests.comparing import assert_same_rows
from tests.helpers import with_task_failure


def read_sorted_ids(warehouse, table_name):
    return sorted(row.id for row in warehouse.read(table_name).collect())


def test_changes_persist_after_reopening(spark, warehouse):
    warehouse.replace("t", spark.range(9))
    warehouse.replace("t", spark.range(2))
    warehouse.append("t", spark.range(1))
    for step in range(10):
        warehouse.record_progress("job", step)
        assert Warehouse(spark, warehouse.path).progress("job") == step
    assert read_sorted_ids(Warehouse(spark, warehouse.path), "t") == [0, 0, 1]


def test_failed_transaction_rolls_back(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with pytest.raises(Exception, match="planned failure"), warehouse.transaction():
        warehouse.append("t", spark.range(5))
        warehouse.record_progress("job", 1)
        warehouse.replace_all(
            {"t": with_task_failure(spark.range(5)), "other": spark.range(1)}
        )
    assert (
        warehouse.tables(),
        read_sorted_ids(warehouse, "t"),
        warehouse.progress("job"),
    ) == (["t"], [0, 1], None)


def test_uncommitted_changes_are_visible_only_to_writer(spark, warehouse):
    reader = Warehouse(spark, warehouse.path)
    warehouse.replace("t", spark.range(1))
    snapshot_df = reader.read("t")
    with warehouse.transaction():
        warehouse.replace("t", spark.range(3))
        assert (read_sorted_ids(warehouse, "t"), read_sorted_ids(reader, "t")) == (
            [0, 1, 2],
            [0],
        )
    assert (read_sorted_ids(reader, "t"), snapshot_df.count()) == ([0, 1, 2], 1)


def test_conflicting_commit_raises_concurrent_write_error(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction():
        warehouse.record_progress("job", "slow")
        Warehouse(spark, warehouse.path).record_progress("job", "quick")
    assert warehouse.progress("job") == "quick"


def test_only_one_concurrent_publish_to_same_path_succeeds(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    results = run_concurrently(
        spark,
        *(partial(location.publish_text, "name", str(writer)) for writer in range(12)),
    )
    assert results.count(True) == 1 and location.read_text("name") == str(
        results.index(True)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["name"]


@pytest.mark.parametrize("scheme", ["hdfs", "s3a"])
def test_publish_does_not_overwrite_on_remote_file_systems(
    spark, tmp_path, monkeypatch, scheme
):
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    monkeypatch.setattr(Location, "scheme", lambda _: scheme)
    location = Location(spark, str(tmp_path))
    assert (
        location.publish_text("name", "first"),
        location.publish_text("name", "second"),
    ) == (True, False)
    assert location.read_text("name") == "first"


def test_append_adds_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.replace("t", spark.sql("SELECT 1 AS id, '007' AS part"), "part")
    warehouse.append("t", spark.sql("SELECT 'x' AS `a.note`, '7' AS part, 2 AS id"))
    assert_same_rows(warehouse.read("t"), [(1, "007", None), (2, "7", "x")])
    with pytest.raises(TypeError):
        warehouse.append("t", spark.sql("SELECT 'three' AS id, '7' AS part"))


def test_compaction_skips_replaced_files_and_preserves_active_rows(spark, warehouse):
    warehouse.append("t", spark.range(0, 2, numPartitions=1))
    warehouse.append("t", spark.range(10, 22, numPartitions=2).filter("id % 10 < 2"))
    stored_df = warehouse.read_with_files("t")
    replaced_file = stored_df.filter("id = 10").first()[FILE]
    warehouse.swap_files(
        "t",
        stored_df.filter("id = 10"),
        stored_df.filter("id IN (0, 20)"),
        spark.range(99, 100),
    )
    # Deliberately corrupt the replaced file so any attempt to read it fails.
    Path(warehouse.path, "t", f"_write={replaced_file}").write_bytes(b"not parquet")
    warehouse.compact("t")
    assert read_sorted_ids(warehouse, "t") == [0, 1, 20, 21, 99]
    assert len(warehouse.read("t").inputFiles()) == 1


def test_read_falls_back_to_inputs_and_catalog(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given.parquet"))
    spark.range(3).createOrReplaceTempView("registered")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), inputs=str(tmp_path))
    assert (
        read_sorted_ids(warehouse, "given"),
        read_sorted_ids(warehouse, "registered"),
    ) == ([0, 1], [0, 1, 2])
    with pytest.raises(LookupError):
        warehouse.read("absent")


def test_append_to_input_table_preserves_existing_rows(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given.parquet"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), inputs=str(tmp_path))
    warehouse.append("given", spark.range(5, 6))
    assert read_sorted_ids(warehouse, "given") == [0, 1, 5]
    assert spark.read.parquet(str(tmp_path / "given.parquet")).count() == 2


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.replace("../elsewhere", spark.range(1))
    assert not Path(warehouse.path).exists()
