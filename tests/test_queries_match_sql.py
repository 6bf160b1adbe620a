"""Tests that every query with a SQL equivalent returns the same rows as its reference SQL.

Realistic data runs with default settings. Corrupted data runs with settings that simulate large inputs, so that
shuffle joins and distributed rankings are also covered.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.comparing import QUERIES, assert_same_rows, run_queries, run_sql
from tourlake.plans import refresh
from tourlake.queries import events, model, players, scoring, sql
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse

QUERIES_WITH_SQL = sorted(set(QUERIES) & set(sql.names()))
REPORT_MODULES = {module.__name__ for module in (events, model, players, scoring)}
REPORTS = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__ in REPORT_MODULES
]
REPORTS += [
    "checkpoint_reconciliation",
    "export_dashboard_json",
    "quality_profile",
    "warehouse_inventory",
]


@cache
def expected_from(folder):
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_sql, folder, sql.statement(name))
            for name in QUERIES_WITH_SQL
        }


@pytest.fixture(scope="module")
def realistic(spark, data_root):
    folder = str(data_root / "sf0.01")
    return run_queries(spark, folder, QUERIES_WITH_SQL), expected_from(folder)


@pytest.fixture(scope="module")
def corrupted(as_if_large, hostile_folder):
    return run_queries(as_if_large, hostile_folder, QUERIES_WITH_SQL), expected_from(
        hostile_folder
    )


@pytest.fixture(scope="module")
def published(spark, data_root, tmp_path_factory):
    folder = str(data_root / "sf0.01")
    warehouse_root = str(tmp_path_factory.mktemp("published"))
    assert refresh.rebuild_only(
        Warehouse(spark, warehouse_root).create(Snapshot.of_folder(spark, folder))
    ).published
    return run_queries(spark, warehouse_root, REPORTS), expected_from(folder)


def assert_matches_sql(run, name):
    actual_futures, expected_futures = run
    expected = expected_futures[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual_futures[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_realistic_data(realistic, name):
    assert_matches_sql(realistic, name)


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES_WITH_SQL if name != "published_tournament_summary"],
)
def test_query_matches_sql_on_corrupted_data(corrupted, name):
    assert_matches_sql(corrupted, name)


def test_corrupted_data_blocks_publication_and_reports_failed_checks(corrupted):
    [row] = corrupted[0]["published_tournament_summary"].result().to_pylist()
    assert row["tournament_id"] is None and "player_duplicate_key" in row["blocked_by"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_published_tables(published, name):
    assert_matches_sql(published, name)
