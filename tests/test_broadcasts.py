"""Check that parsed records, the large side of every join, are never collected to the driver for a broadcast."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import DataFrameWriter

from tests import builders as make
from tests.comparing import QUERIES, get_executed_plan

RAW_RECORD_QUERIES = [
    "course_difficulty",
    "event_courses",
    "event_metadata",
    "lowest_rounds",
    "player_scoring",
    "quarantine_then_publish",
    "round_results",
    "score_distribution",
    "scoring_by_round",
    "search_tournaments",
    "season_timeline",
    "tournament_summary",
    "warehouse_inventory",
    "adjusted_player_ratings",
    "approx_course_quantiles",
    "scorecards",
    "tournament_dimension",
]


@pytest.fixture(scope="module")
def full_fields(tmp_path_factory) -> str:
    """Write synthetic events whose records are several times larger in bytes than their checkpoints."""
    tables = make.Tables()
    for event_index in range(4):
        players = (
            make.player(str(i), f"Ana Ash{i}", rounds=(i % 5, -event_index))
            for i in range(60)
        )
        tables.loaded(make.event(f"{event_index:03d}"), *players)
    return tables.write(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def saved_plans(spark, monkeypatch) -> list[str]:
    """Capture the plans of checkpoints and Parquet writes, which do not appear in the final query plan."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path, **options: plans.append(get_executed_plan(writer._df))
        or parquet(writer, path, **options),
    )
    return plans


def find_record_scans(lines: list[str]) -> list[str]:
    return [
        line
        for line in lines
        if re.search(r"FileScan parquet \[[^\]]*source_run_id#\d+,payload#", line)
    ]


def find_broadcast_subtrees(lines: list[str]) -> list[str]:
    def get_depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    return [
        descendant
        for index, line in enumerate(lines)
        if "BroadcastExchange" in line
        for descendant in takewhile(
            lambda next_line: get_depth(next_line) > get_depth(line), lines[index + 1 :]
        )
    ]


@pytest.mark.parametrize("name", RAW_RECORD_QUERIES)
def test_parsed_records_are_not_broadcast(spark, full_fields, saved_plans, name):
    result_df = QUERIES[name](spark, full_fields)
    lines = "\n".join([*saved_plans, get_executed_plan(result_df)]).splitlines()
    assert find_record_scans(lines)
    assert not find_record_scans(find_broadcast_subtrees(lines))


def test_quarantine_does_not_broadcast_staged_records_or_full_checkpoint_tables(
    spark, tmp_path, saved_plans
):
    tables = make.Tables()
    tables.loaded(make.event("001"), make.player("1", "Ana Ash"))
    tables.loaded(
        make.event("002"), make.player("2", "Bo Birch"), make.player("2", "Bo Birch")
    )
    result_df = QUERIES["quarantine_then_publish"](spark, tables.write(tmp_path))
    for plans, marker in [
        (saved_plans, "= stableford"),
        (
            [plan for plan in saved_plans if "Withdrawn for failing" in plan],
            "row_count#",
        ),
        ([get_executed_plan(result_df)], "status#"),
    ]:
        lines = "\n".join(plans).splitlines()
        assert any(marker in line for line in lines)
        assert not any(
            marker in line for line in find_broadcast_subtrees(lines)
        ), marker
    assert {row.tournament_id: row.published_rows for row in result_df.collect()} == {
        "001": 1,
        "002": 0,
    }
