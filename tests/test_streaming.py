"""Tests for late, duplicate and replayed input. Stream/batch parity is checked against SQL."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import builders as make
from tests.comparing import assert_same_rows, get_executed_plan, run_sql, values
from tourlake import schemas
from tourlake.operators import schedules
from tourlake.plans import backfill, ledgers
from tourlake.plans.analytics import Analytics
from tourlake.queries import sql
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse, Writer
from tourlake.streaming import ingest, tables
from tourlake.streaming.arrivals import Arrivals, replay


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "landing").mkdir()
    return Arrivals(
        str(tmp_path / "landing"), str(tmp_path / "progress"), max_files_per_batch=1
    )


def crash_after_commit(monkeypatch, job):
    """Run a streaming job and fail it after a batch is committed to the warehouse but before it is checkpointed."""
    original_commit = Writer.commit

    def commit_then_fail(writer, *changes):
        original_commit(writer, *changes)
        if changes:
            raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Writer, "commit", commit_then_fail)
        job()


def test_batch_replay_is_idempotent_and_late_final_leaderboard_is_loaded(
    start, arrivals, monkeypatch, tmp_path
):
    ana, bo = make.player("1"), make.player("2")
    source_tables = make.Tables().add(
        "raw_schedules", payload=make.schedule(make.event("a"), make.event("b"))
    )
    source_tables.responded(make.leaderboard("a", ana, bo)).responded(
        make.leaderboard("b", ana, status="Suspended")
    )
    source_tables.responded(make.leaderboard("a", ana)).responded(
        make.leaderboard("b", bo), fetched_at=make.timestamp_at(10**6)
    )
    warehouse, _ = start(source_tables)
    responses = pq.read_table(tmp_path / "tables" / "leaderboard_responses.parquet")

    def run():
        with warehouse.writing() as writer:
            ingest.ingest_leaderboards(
                writer,
                arrivals,
                backfill.scheduled_events(writer.snapshot, date(2026, 9, 9)),
            )

    pq.write_table(responses[:2], f"{arrivals.landing}/first.parquet")
    crash_after_commit(monkeypatch, run)
    pq.write_table(responses[2:], f"{arrivals.landing}/second.parquet")
    run()
    ledger = values(
        ledgers.build_primary_ledger(warehouse.snapshot()),
        "tournament_id status response_id visible_rows",
    )
    assert ledger == [("a", "complete", 1, 2), ("b", "complete", 4, 1)]
    assert warehouse.snapshot().read(schemas.RAW_RESULTS).count() == 3


def test_batch_replay_does_not_double_count_and_late_rows_do_not_overwrite_names(
    start, arrivals, monkeypatch, tmp_path
):
    warehouse, snapshot = start(make.small_season())
    raw_results = pq.read_table(tmp_path / "tables" / "raw_results.parquet")

    def run():
        with warehouse.writing() as writer:
            tables.track_season_summary(writer, arrivals)

    pq.write_table(raw_results[4:], f"{arrivals.landing}/newer.parquet")
    crash_after_commit(monkeypatch, run)
    partial_df = warehouse.snapshot().read(schemas.LIVE_SEASON_SUMMARY)
    assert values(partial_df, "player_id events_played") == [("1", 1), ("3", 2)]
    pq.write_table(raw_results[:4], f"{arrivals.landing}/older.parquet")
    crash_after_commit(monkeypatch, run)
    run()
    live_df = (
        warehouse.snapshot()
        .read(schemas.LIVE_SEASON_SUMMARY)
        .select(*schemas.PLAYER_SEASON_SUMMARY.columns)
    )
    assert values(live_df, "*") == values(Analytics(snapshot).season_summary(), "*")


def test_event_status_ignores_arrival_order_and_redelivery(
    spark, hostile_folder, arrivals, tmp_path
):
    shuffled = pq.read_table(f"{hostile_folder}/leaderboard_responses.parquet")
    for name, rows in {"a": shuffled[:120], "b": shuffled[80:]}.items():
        pq.write_table(rows, f"{arrivals.landing}/{name}.parquet")
    snapshot = Snapshot.of_folder(spark, hostile_folder)
    with Warehouse(spark, str(tmp_path / "warehouse")).writing(
        adopt=snapshot
    ) as writer:
        tables.track_event_status(writer, arrivals)
    expected = run_sql(hostile_folder, sql.statement("stream_event_status"))
    assert_same_rows(writer.read(schemas.EVENT_STATUS).toArrow(), expected)


def test_replay_delivers_rows_exactly_once_and_in_order(
    spark, hostile_folder, tmp_path
):
    responses_df = Snapshot.of_folder(spark, hostile_folder).read(
        schemas.LEADERBOARD_RESPONSES
    )
    expected = values(responses_df, "fetched_at response_id body")
    landed = [
        values(
            spark.read.option("recursiveFileLookup", True).parquet(source.landing),
            "fetched_at response_id body",
        )
        for source in replay(responses_df, ("fetched_at", "response_id"), str(tmp_path))
    ]
    assert 0 < len(landed[0]) < len(landed[1]) < len(landed[2]) == len(expected)
    assert all(rows == expected[: len(rows)] for rows in landed)


def test_batch_updates_only_its_own_events_and_schedules_are_parsed_once(
    start, arrivals, monkeypatch, tmp_path
):
    source_tables = make.Tables()
    for i in range(60):
        source_tables.responded(
            make.leaderboard(str(i), make.player("1"), status="Suspended")
        )
    warehouse, _ = start(
        source_tables.responded(make.leaderboard("7", make.player("1"))).responded(
            make.leaderboard("8")
        )
    )
    responses = pq.read_table(tmp_path / "tables" / "leaderboard_responses.parquet")

    def run():
        with warehouse.writing() as writer:
            return tables.track_event_status(writer, arrivals)

    pq.write_table(responses[:60], f"{arrivals.landing}/history.parquet")
    crash_after_commit(monkeypatch, run)
    for name, indices in {"one": [7, 60], "other": [8, 61]}.items():
        pq.write_table(responses.take(indices), f"{arrivals.landing}/{name}.parquet")
    parse_calls = []
    original_parse = schedules.first_listings
    monkeypatch.setattr(
        schedules,
        "first_listings",
        lambda df: parse_calls.append(1) or original_parse(df),
    )
    _, *later_batches = run()
    batch_metrics = [
        (batch.numInputRows, [state.numRowsUpdated for state in batch.stateOperators])
        for batch in later_batches
    ]
    assert batch_metrics == [(2, [1, 1])] * 2 and len(parse_calls) == 1
    status_df = warehouse.snapshot().read(schemas.EVENT_STATUS)
    assert values(status_df, "count(*) sum(responses)") == [(60, 62)]
    assert values(status_df.filter("responses = 2"), "tournament_id status") == [
        ("7", "complete"),
        ("8", "failed"),
    ]


@pytest.fixture
def with_hot_keys(as_if_large, tmp_path):
    """Run a stream over six skewed files: one event has a third of the results, and a third of responses share an ID."""
    session = as_if_large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    source_tables = make.Tables().loaded(
        make.event("hot"), *(make.player(str(i)) for i in range(1000))
    )
    for i in range(400):
        source_tables.loaded(
            make.event(str(i)), *(make.player(str(player_id)) for player_id in range(5))
        )
        response_id = i if i % 3 else 0
        source_tables.responded(
            make.leaderboard(str(response_id)),
            response_id=response_id,
            fetched_at=make.timestamp_at(0),
        )
    snapshot = Snapshot.of_folder(session, source_tables.write(tmp_path / "tables"))

    def run(job, table_name: str):
        session.read.parquet(f"{tmp_path}/tables/{table_name}.parquet").repartition(
            6
        ).write.parquet(f"{tmp_path}/landing")
        with Warehouse(session, str(tmp_path / "warehouse")).writing(
            adopt=snapshot
        ) as writer:
            return job(writer, Arrivals(f"{tmp_path}/landing", f"{tmp_path}/progress"))

    return run


def test_skewed_event_is_split_across_tasks(with_hot_keys, monkeypatch):
    plans, original_stage = [], Writer.stage

    def capture_plan_and_stage(writer, table, df, **options):
        df.collect()
        plans.append(get_executed_plan(df))
        return original_stage(writer, table, df, **options)

    monkeypatch.setattr(Writer, "stage", capture_plan_and_stage)
    with_hot_keys(tables.track_season_summary, "raw_results")
    assert "skew=true" in plans[0]


def test_responses_are_deduplicated_per_task_before_shuffle(with_hot_keys):
    [batch] = with_hot_keys(tables.track_event_status, "leaderboard_responses")
    [dedupe_state] = [
        state for state in batch.stateOperators if state.operatorName == "dedupe"
    ]
    assert (batch.numInputRows, dedupe_state.numRowsUpdated) == (400, 267)
    assert dedupe_state.customMetrics["numDroppedDuplicateRows"] < 6
