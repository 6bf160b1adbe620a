"""The landing zone where fetchers save their responses.

Each response type has a subfolder of UTF-8 JSON Lines files. A line holds one response: the request parameters and
the body as a JSON string. Large files are split across tasks, and a malformed body cannot corrupt its record.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tourlake.schemas import Table
from tourlake.session import apply_defaults
from tourlake.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

JSON_LINE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


def is_valid_response(table: Table) -> str:
    """Return a SQL predicate that checks a record has the required id and fetch timestamp."""
    return f"({table.columns[0]} IS NOT NULL AND fetched_at IS NOT NULL)"


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    root: str

    def save(self, table: Table, responses: DataFrame) -> None:
        responses.selectExpr(*table.columns).write.mode("append").options(
            **JSON_LINE_OPTIONS
        ).json(self.folder(table))

    def read(self, table: Table) -> DataFrame:
        """Read the saved responses without validating their bodies."""
        return (
            self.read_lines(table)
            .filter(is_valid_response(table))
            .drop("unreadable_line")
        )

    def count_unreadable(self, *tables: Table) -> int:
        """Count the lines in these tables that ``read`` skips because they are not valid response records."""
        return sum(
            self.read_lines(table).filter(f"NOT {is_valid_response(table)}").count()
            for table in tables
        )

    def read_lines(self, table: Table) -> DataFrame:
        """Read one row per line, keeping the raw text of corrupt records in ``unreadable_line``."""
        reader = apply_defaults(self.spark).read.schema(
            f"{table.schema}, unreadable_line string"
        )
        return reader.options(
            **JSON_LINE_OPTIONS, columnNameOfCorruptRecord="unreadable_line"
        ).json(self.folder(table))

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"


def read_body_files(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Responses that were saved one body per file, as ``org_id=1/season_year=2026/.../<response_id>.json``.

    The folders say what was requested, as text, with ``__HIVE_DEFAULT_PARTITION__`` for null. A file's time is its
    ``fetched_at``, and empty files are skipped. Millions of small files are slow to list, so hand the result to
    ``Landing.save`` once and load from there.
    """
    request_columns = [
        name
        for name in table.columns
        if name not in ("response_id", "fetched_at", "body")
    ]
    schema = ", ".join(f"{name} string" for name in ("value", *request_columns))
    return (
        apply_defaults(spark)
        .read.schema(schema)
        .text(folder, wholetext=True)
        .selectExpr(
            "CAST(split_part(_metadata.file_name, '.', 1) AS bigint) AS response_id",
            *request_columns,
            "_metadata.file_modification_time AS fetched_at",
            "value AS body",
        )
    )


# The source of saved responses for a load: Parquet tables or a landing zone.
ResponseSource = Snapshot | Landing


def unreadable_lines(source: ResponseSource, *tables: Table) -> int:
    """Count the lines in these tables that are not valid response records. Always 0 for Parquet sources."""
    return source.count_unreadable(*tables) if isinstance(source, Landing) else 0


def read_responses(source: ResponseSource, table: Table) -> DataFrame:
    """Read the saved responses and log the number of unreadable lines, for loads that have no report to record it."""
    if skipped_count := unreadable_lines(source, table):
        log.warning("Skipped %d unreadable lines of %s", skipped_count, table.name)
    return source.read(table)
