from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from pacelake.partitioning import RangePartitioner
from pacelake.session import get_shared_folder, create_local_df, new_work_folder
from pacelake.warehouse import ConcurrentWriteError, Warehouse
from tests.comparing import values

TABLE = "test.numbers"
ID_RANGES = RangePartitioner("id", least_bits=3)


def numbers(spark, start, end, label, files=1):
    return spark.range(start, end, numPartitions=files).withColumn("label", lit(label))


def test_changes_become_visible_atomically_on_commit(spark, warehouse):
    warehouse.replace(TABLE, numbers(spark, 0, 3, "old"))
    warehouse.create("test.empty", "id long", ID_RANGES)
    assert warehouse.reopen().tables() == []
    warehouse.commit()
    assert warehouse.reopen().tables() == ["test.empty", TABLE]
    assert warehouse.reopen().read("test.empty").isEmpty()
    with pytest.raises(LookupError):
        warehouse.read("test.unknown")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(TABLE, numbers(spark, 0, 3, "old"))
    warehouse.commit()
    failing_df = numbers(spark, 0, 8, "new", 4).withColumn(
        "label", when(col("id") == 7, raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            TABLE, failing_df.withColumn("label", col("label").cast("string"))
        )
    assert values(warehouse.reopen().read(TABLE), "label") == ["old"] * 3


def test_reader_has_snapshot_isolation(spark, warehouse):
    warehouse.replace(TABLE, numbers(spark, 0, 1, "old"))
    warehouse.commit()
    reader = warehouse.reopen()
    warehouse.replace(TABLE, numbers(spark, 0, 1, "new"))
    warehouse.commit()
    assert values(reader.read(TABLE), "label") == ["old"]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    independent_writer = warehouse.reopen()
    conflicting_writer = warehouse.reopen()
    warehouse.replace(TABLE, numbers(spark, 0, 1, "first"))
    independent_writer.create("test.other", "id long", ID_RANGES)
    conflicting_writer.replace(TABLE, numbers(spark, 0, 1, "rival"))
    warehouse.commit()
    independent_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        conflicting_writer.commit()
    assert values(independent_writer.read(TABLE), "label") == ["first"]


def test_merge_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    source_dir = tmp_path / "given 100% as is"
    numbers(spark, 0, 40, "old", files=4).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    warehouse = Warehouse(spark, str(tmp_path / "large tables"))
    warehouse.create(TABLE, "id long, label string", ID_RANGES, str(source_dir))
    initial_folders = warehouse.folders(TABLE)
    scanned_ids = []

    def upsert_where(condition):
        changes_df = numbers(spark, 0, 50, "new").filter(condition)

        def apply_changes(existing_df):
            scanned_ids.append(values(existing_df, "id"))
            return existing_df.join(changes_df, "id", "anti").union(changes_df)

        warehouse.merge(TABLE, changes_df, ["id"], apply_changes)
        warehouse.commit()

    upsert_where("false")
    assert warehouse.folders(TABLE) == initial_folders
    upsert_where("id IN (2, 41)")
    upsert_where("id IN (41, 42)")

    assert scanned_ids == [list(range(8)), [41]]
    written_partitions = sorted(
        path.name for path in (tmp_path / "large tables").glob("test/numbers/*/range*")
    )
    assert written_partitions == ["range_start=0", "range_start=40", "range_start=40"]
    merged_rows = values(warehouse.reopen().read(TABLE), "id", "label")
    assert merged_rows == [
        (key, "new" if key in (2, 41, 42) else "old") for key in (*range(40), 41, 42)
    ]
    assert values(warehouse.lookup(TABLE, spark.range(39, 42)), "label") == [
        "new",
        "old",
    ]
    assert len(warehouse.lookup(TABLE, spark.range(41, 42)).inputFiles()) == 1
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_insert_missing_is_idempotent_and_replace_groups_can_empty_a_partition(
    spark, warehouse
):
    warehouse.replace(TABLE, numbers(spark, 6, 10, "old"), ID_RANGES)
    for label in ("new", "newer"):
        warehouse.insert_missing(TABLE, numbers(spark, 9, 12, label), ["id"])
    warehouse.replace_groups(TABLE, spark.range(8), numbers(spark, 0, 0, "none"))
    assert values(warehouse.read(TABLE), "id", "label") == [
        (8, "old"),
        (9, "old"),
        (10, "new"),
        (11, "new"),
    ]


@pytest.mark.parametrize("step", [1, 9])
def test_upsert_keeps_one_row_per_key_across_full_long_range(spark, warehouse, step):
    keys = sorted(
        {
            sign * 2**power - offset
            for power in range(0, 63, step)
            for sign in (1, -1)
            for offset in (0, 1)
        }
    )
    keys = [-(2**63), *keys, 2**63 - 1]
    df = create_local_df(spark, [(key, "old") for key in keys], "id long, label string")
    warehouse.replace(TABLE, df, ID_RANGES)
    warehouse.upsert(
        TABLE, df.filter("id % 3 != 0").withColumn("label", lit("new")), ["id"]
    )
    assert values(warehouse.read(TABLE), "id", "label") == [
        (key, "new" if key % 3 else "old") for key in keys
    ]


def test_reopen_loads_latest_commit(warehouse):
    for commit_number in range(1, 10):
        warehouse.create(f"test.table{commit_number}", "id long", ID_RANGES)
        warehouse.commit()
        assert len(warehouse.reopen().tables()) == commit_number


def test_work_folder_uses_configured_checkpoint_dir(spark):
    assert new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
