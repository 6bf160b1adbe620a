"""Helpers for appending to the raw layer: id generation and row count verification."""

import uuid

from pyspark.sql import DataFrame

from tourlake.operators.relational import summarise, union_all
from tourlake.schemas import Table
from tourlake.sources.warehouse import StagedWrite, Writer


class RowCountMismatch(RuntimeError):
    """Raised when the number of rows written for a load differs from the number in its responses."""


def new_run_id() -> str:
    """Return a SQL expression for a UUID that is unique per load and ``response_id``, and stable on task retry."""
    digest = f"md5(concat('{uuid.uuid4().hex}', response_id))"
    return (
        f"regexp_replace({digest}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    )


def new_raw_id(writer: Writer, table: Table, *referencing_dfs: DataFrame) -> str:
    """Return a SQL expression for ids that increase in row order, starting above the table's maximum.

    Ids are monotonically increasing, so the maximum is in the most recently appended folder. New ids also exceed
    every ``raw_id`` in ``referencing_dfs``, so a dangling reference never resolves to a new row.
    """
    latest_batch = writer.snapshot.with_folders(
        table, *writer.snapshot.folders_of(table)[-1:]
    ).read(table)
    existing_ids = union_all(
        *(df.selectExpr("raw_id") for df in (latest_batch, *referencing_dfs))
    )
    [(max_id,)] = existing_ids.selectExpr("coalesce(max(raw_id), 0)").collect()
    return f"{max_id + 1}L + monotonically_increasing_id()"


def stage_runs(
    writer: Writer, table: Table, records: DataFrame, expected: DataFrame
) -> StagedWrite:
    """Stage raw records with new ids and verify each run's row count against ``expected.row_count``."""
    staged = writer.stage(
        table, records.selectExpr("*", f"{new_raw_id(writer, table)} AS raw_id")
    )
    verify_row_counts(staged, writer.read_back(staged), expected, "source_run_id")
    return staged


def verify_row_counts(
    staged: StagedWrite, stored: DataFrame, expected: DataFrame, load_key: str
) -> None:
    """Raise ``RowCountMismatch`` if the ``stored`` row count per ``load_key`` differs from ``expected.row_count``."""
    deltas = union_all(
        expected.selectExpr(load_key, "row_count"),
        stored.selectExpr(load_key, "-1 AS row_count"),
    )
    if (
        mismatch := summarise(deltas, [load_key], "sum(row_count) AS missing")
        .filter("missing != 0")
        .first()
    ):
        raise RowCountMismatch(
            f"Run {mismatch[load_key]} is {mismatch.missing} rows short in {staged.folder}."
        )
