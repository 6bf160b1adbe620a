from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import values
from tourlake.schemas import RAW_SCHEDULES, Table
from tourlake.scratch import scratch_tables, shared_folder
from tourlake.sources.warehouse import Warehouse, WarehouseBusy

FIELDS = ("id string", "amount int")
LOG = Table("log", FIELDS)
STATE = Table("state", FIELDS, key=("id",))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def stage(writer, table, rows: str, **options):
    df = writer.spark.sql(f"SELECT string(id), amount FROM VALUES {rows} t(id, amount)")
    return writer.stage(table, df, **options)


def test_commit_is_atomic_and_visible_only_to_later_snapshots(warehouse):
    with warehouse.writing() as writer:
        changes = [stage(writer, LOG, "('01', 1)"), stage(writer, STATE, "('01', 1)")]
        snapshot_before = warehouse.snapshot()
        writer.commit(*changes)
    assert [values(snapshot_before.read(table), "*") for table in (LOG, STATE)] == [
        [],
        [],
    ]
    assert [
        values(warehouse.snapshot().read(table), "*") for table in (LOG, STATE)
    ] == [[("01", 1)]] * 2


def test_append_upsert_and_replace(warehouse):
    with warehouse.writing() as writer:
        for rows in [
            "('a', 1), ('b', 1), (NULL, 1)",
            "('a', 2), (NULL, 2)",
            "('a', NULL), ('c', 3)",
        ]:
            writer.commit(stage(writer, LOG, rows), stage(writer, STATE, rows))
        assert writer.read(LOG).count() == 7
        assert values(writer.read(STATE), "*") == [
            ("a", None),
            ("b", 1),
            ("c", 3),
            (None, 2),
        ]
        writer.commit(stage(writer, LOG, "('z', 9)", replace=True))
        assert values(writer.read(LOG), "*") == [("z", 9)]


def test_repeated_upserts_are_compacted(warehouse):
    with warehouse.writing() as writer:
        for amount in range(19):
            writer.commit(stage(writer, STATE, f"('{amount % 3}', {amount})"))
    assert len(warehouse.snapshot().folders[STATE.name]) == 3
    assert values(warehouse.snapshot().read(STATE), "*") == [
        ("0", 18),
        ("1", 16),
        ("2", 17),
    ]


def test_upsert_overwrites_adopted_rows_without_changing_source_warehouse(
    spark, warehouse, tmp_path
):
    def upsert(writer, payload):
        df = spark.sql(
            f"SELECT '1', '2026', current_timestamp(), '{payload}', 1L"
        ).toDF(*RAW_SCHEDULES.columns)
        writer.commit(writer.stage(RAW_SCHEDULES, df))

    with warehouse.writing() as source_writer:
        for payload in "abc":
            upsert(source_writer, payload)
    with Warehouse(spark, str(tmp_path / "copy")).writing(
        adopt=warehouse.snapshot()
    ) as clone_writer:
        upsert(clone_writer, "d")
    assert values(clone_writer.read(RAW_SCHEDULES), "payload") == ["d"]
    assert values(warehouse.snapshot().read(RAW_SCHEDULES), "payload") == ["c"]


def test_partition_values_round_trip(warehouse):
    table = Table("parts", FIELDS, partition="id")
    with warehouse.writing() as writer:
        writer.commit(stage(writer, table, "('', 1), ('006', 2), ('a/b=c %', 3)"))
        assert values(writer.read(table), "*") == [("", 1), ("006", 2), ("a/b=c %", 3)]


def test_concurrent_writer_is_rejected(spark, warehouse):
    with warehouse.writing(), pytest.raises(WarehouseBusy):
        Warehouse(spark, warehouse.root.path).create()


def test_failed_run_releases_lock_and_commits_nothing(warehouse):
    with pytest.raises(KeyError), warehouse.writing() as writer:
        stage(writer, LOG, "('a', 1)")
        raise KeyError
    with warehouse.writing() as writer:
        assert writer.read(LOG).isEmpty()


def test_writer_cannot_commit_after_losing_lease(warehouse):
    with warehouse.writing() as stale_writer:
        stale_change = stage(stale_writer, LOG, "('late', 1)")
        with warehouse.writing(lease=timedelta(0)) as new_writer:
            new_writer.commit(stage(new_writer, LOG, "('kept', 1)"))
        with pytest.raises(WarehouseBusy):
            stale_writer.commit(stale_change)
    assert values(warehouse.snapshot().read(LOG), "id") == ["kept"]


def test_scratch_tables_remove_only_their_own_files(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    (shared_dir / "someone-elses").mkdir()
    with scratch_tables(spark) as materialize:
        [file, *_] = materialize(spark.range(3)).inputFiles()
        assert Path(file.removeprefix("file://")).is_relative_to(shared_dir)
    assert not Path(file.removeprefix("file://")).exists()
    assert (shared_dir / "someone-elses").exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
