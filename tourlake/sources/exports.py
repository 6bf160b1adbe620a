"""CSV for spreadsheets and JSON for dashboards. Exports never overwrite a folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tourlake.operators.ordering import number_rows

# Spreadsheets evaluate a cell as a formula if it starts with one of these characters (CSV injection).
_FORMULA_START = r"\A[=+\-@\t\r]"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_END = "\r\n"
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_spreadsheet_cells(rows: DataFrame) -> DataFrame:
    """Cast all values to strings, with nulls empty. Escape formula-like text, but not numbers, with an apostrophe."""
    return rows.selectExpr(
        *(f"{_format_cell(column)} AS `{column.name}`" for column in rows.schema)
    )


def concat_cells(rows: DataFrame) -> str:
    """Return SQL that joins a row's ``to_spreadsheet_cells`` values with pipes, for use as the final sort tiebreaker."""
    return f"concat_ws('|', {', '.join(map(_format_cell, rows.schema))})"


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write rows in order as UTF-8 CSV part files with a header, quoted cells, doubled quotes and CRLF line endings.

    Spark's CSV writer would turn the line feeds inside cells into CRLF too, so the lines are written as text.
    """
    cells = to_spreadsheet_cells(rows)
    header = _format_csv_line([F.lit(name) for name in cells.columns])
    line = _format_csv_line([F.col(f"`{name}`") for name in cells.columns])
    # explode prevents the optimizer from assigning row ids to a local relation before it is partitioned.
    quoted_lines = cells.select(F.explode(F.array(line)).alias("line"))
    is_first_in_partition = F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS == 0
    lines = quoted_lines.select(
        F.concat_ws(_LINE_END, F.when(is_first_in_partition, header), "line").alias(
            "line"
        )
    )
    lines.write.option("maxRecordsPerFile", 0).text(folder, lineSep=_LINE_END)
    if rows.sparkSession.read.text(folder).isEmpty():
        rows.sparkSession.range(1, numPartitions=1).select(header).write.mode(
            "append"
        ).text(folder, lineSep=_LINE_END)


def read_csv(
    spark: SparkSession, folder: str, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Read ``write_csv`` output as string columns, also selecting any ``extra_exprs`` from the scan."""
    reader = spark.read.schema(", ".join(f"`{name}` string" for name in columns))
    # charToEscapeQuoteEscaping would otherwise default to NUL, which would drop NUL characters from cells.
    df = reader.options(
        **_CSV_OPTIONS, multiLine=True, lineSep=_LINE_END, charToEscapeQuoteEscaping='"'
    ).csv(folder)
    return df.selectExpr(
        *(f"coalesce(`{name}`, '') AS `{name}`" for name in columns), *extra_exprs
    )


def read_sheets(
    spark: SparkSession, folder: str, columns: Sequence[str], sheet_key: Sequence[str]
) -> DataFrame:
    """Read with ``read_csv`` and add ``line_no``, the row number within each ``sheet_key`` group in file order.

    A multiline CSV file is read sequentially by a single task, which preserves its row order. Numbering continues
    across part files when a sheet spans more than one.
    """
    part_expr = "int(split_part(_metadata.file_name, '-', 2)) AS _part"
    lines = read_csv(
        spark, folder, columns, part_expr, "monotonically_increasing_id() AS _position"
    )
    return number_rows(lines, sheet_key, ["_part", "_position"], "line_no").drop(
        "_part", "_position"
    )


def write_json(rows: DataFrame, folder: str, *subfolders_by: str) -> None:
    """Write gzip-compressed JSON Lines with ISO dates, UTC timestamps and explicit nulls."""
    rows.write.partitionBy(*subfolders_by).options(
        **_JSON_OPTIONS, ignoreNullFields=False, compression="gzip"
    ).json(folder)


def read_json(
    spark: SparkSession, folders: str | list[str], schema: str | StructType
) -> DataFrame:
    """Read the fields in ``schema`` from ``write_json`` output."""
    return (
        spark.read.schema(schema)
        .options(**_JSON_OPTIONS, mode="FAILFAST")
        .json(folders)
    )


def _format_cell(column: StructField) -> str:
    name = f"`{column.name}`"
    escaped = f"IF({name} RLIKE r'{_FORMULA_START}', concat(chr(39), {name}), {name})"
    return f"coalesce({escaped if isinstance(column.dataType, StringType) else f'CAST({name} AS string)'}, '')"


def _format_csv_line(cells: list[Column]) -> Column:
    quote = F.lit('"')
    return F.concat(
        quote,
        F.concat_ws('","', *(F.replace(cell, quote, F.lit('""')) for cell in cells)),
        quote,
    )
