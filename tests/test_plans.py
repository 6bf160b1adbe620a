"""Tests for the physical plan properties that determine whether a query scales."""

import pytest

from tests import builders as make
from tests.comparing import QUERIES, get_executed_plan, find_exchange_inputs, values
from tourlake import schemas
from tourlake.operators import bloom, leaderboards, records, results
from tourlake.operators.relational import look_up
from tourlake.plans import refresh
from tourlake.queries.inputs import load_analytics


@pytest.mark.parametrize(
    "name",
    [
        "season_leaders",
        "all_entries",
        "tournament_summary",
        "event_leaderboards",
        "recent_events",
        "overview_kpis",
        "metric_leaders",
        "player_dimension",
        "quality_profile",
    ],
)
@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_each_feed_is_parsed_once_without_shuffling_payloads(
    as_if_large, data_root, name, size
):
    plan = get_executed_plan(QUERIES[name](as_if_large, str(data_root / size)))
    assert plan.count("columnNameOfCorruptRecord") == 2
    assert not any(
        slow_operator in plan
        for slow_operator in (
            "Python",
            "CartesianProduct",
            "NestedLoopJoin",
            "RoundRobin",
        )
    )
    lines = plan.splitlines()
    exchange_inputs = [
        next_line for line, next_line in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert not any(
        ", payload#" in line or "[payload#" in line for line in exchange_inputs
    )


@pytest.mark.parametrize(
    "name", ["career_leaders", "best_seasons", "lowest_winning_scores", "next_events"]
)
def test_top_n_applies_partial_limit_before_shuffle(as_if_large, hostile_folder, name):
    assert ", Partial" in get_executed_plan(QUERIES[name](as_if_large, hostile_folder))


@pytest.mark.parametrize("name", ["season_leaders", "latest_winners", "lowest_rounds"])
def test_global_top_n_avoids_full_sort(as_if_large, hostile_folder, name):
    plan = get_executed_plan(QUERIES[name](as_if_large, hostile_folder))
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "career_standings",
        "wins_by_country",
        "referenced_countries",
        "export_standings_csv",
        "export_leaderboards_csv",
    ],
)
def test_league_feed_is_parsed_once_for_results_and_countries(
    spark, hostile_folder, monkeypatch, name
):
    parse_calls = []
    original_parse = results.league_results
    monkeypatch.setattr(
        results,
        "league_results",
        lambda *args: parse_calls.append(name) or original_parse(*args),
    )
    plan = get_executed_plan(QUERIES[name](spark, hostile_folder))
    assert parse_calls == [name] and "competitions" not in plan


def test_status_ranking_avoids_single_partition_window(as_if_large, hostile_folder):
    lines = get_executed_plan(
        QUERIES["outcome_mix"](as_if_large, hostile_folder)
    ).splitlines()
    windows = [line for line in lines if "Window [" in line]
    assert any("_slice" in line for line in windows)
    assert not any("sum(results" in line for line in windows)


def test_lookup_join_splits_skewed_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    joined_df = look_up(
        skewed_df,
        session.range(60_000).selectExpr("id % 50000 AS key").groupBy("key").count(),
        ["key"],
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_published_season_query_prunes_partitions_and_skips_json_parsing(spark, start):
    warehouse, _ = start(make.small_season())
    refresh.rebuild_only(warehouse)
    plan = get_executed_plan(QUERIES["season_leaders"](spark, warehouse.root.path))
    assert "PartitionFilters: [(coalesce(season_year" in plan
    assert "from_json" not in plan and "rounds" not in plan


def test_tour_filter_is_applied_before_parsing_without_shuffle(as_if_large, data_root):
    analytics = load_analytics(as_if_large, str(data_root / "sf0.01"))
    tours = ["1", values(analytics.read(schemas.LEAGUE_CHECKPOINTS), "min(league)")[0]]
    filtered_df = analytics.within(tours=tours).results()
    plan = get_executed_plan(filtered_df)
    for feed_plan in plan.split("columnNameOfCorruptRecord")[1:]:
        plan_above_scan = feed_plan.partition("FileScan")[0]
        assert "BroadcastHashJoin" in plan_above_scan and "LeftSemi" in plan_above_scan
    assert not find_exchange_inputs(plan, "payload")
    columns = "feed raw_id org_id player_id"
    assert values(filtered_df, columns) == [
        row for row in values(analytics.results(), columns) if row[2] in tours
    ]
    checkpoints_df = analytics.read(schemas.RESULT_CHECKPOINTS).filter("org_id = '1'")
    prefiltered_count = records.prefilter_visible(
        analytics.read(schemas.RAW_RESULTS), checkpoints_df
    ).count()
    assert prefiltered_count < 1.1 * filtered_df.filter("feed = 'primary'").count()


@pytest.mark.parametrize(
    ("most_blocks", "strangers"),
    [(bloom.MOST_BLOCKS, range(40)), (2, range(90_000, 95_001))],
)
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, monkeypatch, most_blocks, strangers
):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", most_blocks)
    df = spark.range(100_000).selectExpr("id", "nullif(string(id), '0') AS name")
    filtered_df = bloom.bloom_prefilter(
        df, df.filter("id % 20 = 0"), ["name"], expected=5000
    )
    [(true_positives, false_positives)] = values(
        filtered_df, "count_if(id%20=0) count_if(id%20>0)"
    )
    assert true_positives == 5000 and false_positives in strangers


def test_leaderboard_split_uses_broadcast_or_one_balanced_shuffle(
    as_if_large, hostile_folder, monkeypatch
):
    broadcast_df = QUERIES["split_leaderboards"](as_if_large, hostile_folder)
    monkeypatch.setattr(leaderboards, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = QUERIES["split_leaderboards"](as_if_large, hostile_folder)
    assert "hashpartitioning" not in get_executed_plan(
        broadcast_df
    ) and not find_exchange_inputs(get_executed_plan(broadcast_df), "body")
    assert len(
        find_exchange_inputs(get_executed_plan(shuffled_df), "body")
    ) == 1 and "hashpartitioning(response_id" not in get_executed_plan(shuffled_df)
    assert values(broadcast_df, "*") == values(shuffled_df, "*")
