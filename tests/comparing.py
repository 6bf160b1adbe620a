"""Run queries and compare results regardless of row order."""

import re
from collections import Counter
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import pairwise

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tourlake import schemas
from tourlake.queries.catalog import all_queries

QUERIES = all_queries()


def run_queries(spark, location: str, names: Iterable[str]) -> dict[str, Future]:
    """Run queries concurrently, since planning rather than execution dominates runtime on small data."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, location).toArrow(), QUERIES[name]
            )
            for name in names
        }


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in (*schemas.STORED_TABLES, *schemas.RESPONSE_TABLES):
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, f"\nunexpected: {extra}\nmissing:    {missing}"


def values(df: DataFrame, columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    sorted_rows = sorted(
        map(tuple, df.selectExpr(*columns.split()).collect()), key=_nulls_last_key
    )
    return [row if len(row) > 1 else row[0] for row in sorted_rows]


def evaluate_expression(spark, expression: str, texts: Iterable[str | None]) -> list:
    """Evaluate a SQL ``expression`` for each value in ``texts``, exposed as the ``text`` column."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.selectExpr(expression).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_exchange_inputs(plan: str, *columns: str) -> list[str]:
    """Return the plan nodes that feed any of ``columns`` into a shuffle or broadcast exchange."""
    exchange_inputs = [
        child for line, child in pairwise(plan.splitlines()) if "Exchange" in line
    ]
    return [
        line
        for line in exchange_inputs
        if re.search(rf"(\[|, )({'|'.join(columns)})#\d+[,\]]", line)
    ]


def _nulls_last_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
