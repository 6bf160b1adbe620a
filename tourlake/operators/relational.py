"""Helpers for the relational operations shared by all reports."""

import json
from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def select_columns(rows: DataFrame, columns: str) -> DataFrame:
    """Select the whitespace-separated ``columns`` in the given order."""
    return rows.selectExpr(*columns.split())


def summarise(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and apply the SQL aggregate expressions."""
    return rows.groupBy(*keys).agg(*map(F.expr, aggregates))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def look_up(
    rows: DataFrame, lookup: DataFrame, join_key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``join_key``, to a ``lookup`` table with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions. Skew join optimisation requires both sides to come directly from a shuffle, but a table already
    grouped by the join key would skip its shuffle. Passing the key through a generator hides that partitioning
    from the planner.
    """
    key_list = ", ".join(join_key)
    return rows.join(
        lookup.selectExpr(
            f"inline(array(struct({key_list})))", f"* EXCEPT ({key_list})"
        ),
        list(join_key),
        how,
    )


def compute_measures(
    rows: DataFrame, by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Compute counts in one pass, globally or per ``by`` group, and unpivot them to ``(measure, amount)`` rows."""
    map_entries = ", ".join(
        f"'{name}', CAST(coalesce({expr}, 0) AS bigint)"
        for name, expr in aggregates.items()
    )
    return summarise(rows, by, f"map({map_entries}) AS amounts").selectExpr(
        *by, "explode(amounts) AS (measure, amount)"
    )


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, without a join."""
    unioned = union_all(*dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def filter_by_values(
    rows: DataFrame, **allowed_values: Collection[str] | None
) -> DataFrame:
    """Keep rows where each named column has one of its allowed values; ``None`` disables that column's filter."""
    for column, values in allowed_values.items():
        if values is not None:
            rows = rows.filter(F.col(column).isin(list(values)))
    return rows


def as_allowed_values(value: str | None) -> list[str] | None:
    """Wrap ``value`` in a list for ``filter_by_values``, passing through ``None`` (no filter)."""
    return None if value is None else [value]


def search(rows: DataFrame, columns: Sequence[str], term: str) -> DataFrame:
    """Keep rows where any of ``columns`` contains the literal ``term``, ignoring case. An empty term keeps all rows."""
    if not term:
        return rows
    lower_term = F.lower(F.lit(term))
    return rows.filter(
        reduce(or_, (F.contains(F.lower(column), lower_term) for column in columns))
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from a job's report rows without starting Python workers."""
    return spark.sql(
        f"SELECT inline(from_json(:rows, 'array<struct<{schema}>>'))",
        {"rows": json.dumps(rows)},
    )
