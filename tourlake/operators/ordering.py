"""Skew-safe top-k, row numbering, pagination and streak detection within groups.

A window sends each group to a single task. That suits an event, which is bounded by one leaderboard, but not a
tour, a league or a prolific player, which grow with the data. These operators compute group sizes first.
Groups above ``spark.tourlake.maxWindowRows`` are range-partitioned into slices; each slice is windowed
independently, and the results are merged using an offset table with one row per slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.operators.relational import look_up, summarise
from tourlake.scratch import truncate_lineage

MAX_WINDOW_ROWS_SETTING = "spark.tourlake.maxWindowRows"
_MAX_WINDOW_ROWS = 500_000
# Slice size grows to keep the slice count within this limit, which bounds the broadcast tables of large groups and slices.
_MAX_SLICES = 100_000
# Up to this rank Spark limits each group before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
_MAX_TRIMMED_RANK = 1000

_SLICE_KEY = ("_group", "_slice")
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_EARLIER_SLICES_WINDOW = (
    f"OVER (PARTITION BY _group ORDER BY _slice {_PRECEDING_FRAME})"
)
_LATER_SLICES_WINDOW = (
    f"OVER (PARTITION BY _group ORDER BY _slice DESC {_PRECEDING_FRAME})"
)


@dataclass(frozen=True)
class By:
    """A single sort key. By default, nulls sort last in either direction."""

    value: str
    descending: bool = False
    nulls_first: bool = False

    @classmethod
    def named(
        cls, column: str, descending: bool = False, collation: str | None = None
    ) -> "By":
        """Create a sort key from a user-supplied column name, quoted so that it is not parsed as an expression.

        Strings sort by code point; the ``UNICODE`` collation sorts them in dictionary order.
        """
        return cls(
            (
                f"{_quote_identifier(column)} COLLATE {_quote_identifier(collation)}"
                if collation
                else _quote_identifier(column)
            ),
            descending,
        )

    @property
    def sql(self) -> str:
        return f"{self.value} {'DESC' if self.descending else 'ASC'} NULLS {'FIRST' if self.nulls_first else 'LAST'}"

    def puts_after(self, later: str, earlier: str) -> str:
        """Return a SQL predicate that tests whether ``later`` sorts strictly after ``earlier`` under this key."""
        null_side, non_null_side = (
            (earlier, later) if self.nulls_first else (later, earlier)
        )
        return f"({later} {'<' if self.descending else '>'} {earlier} OR {null_side} IS NULL AND {non_null_side} IS NOT NULL)"

    @property
    def column(self) -> Column:
        value = F.expr(self.value)
        if self.descending:
            return (
                value.desc_nulls_first()
                if self.nulls_first
                else value.desc_nulls_last()
            )
        return value.asc_nulls_first() if self.nulls_first else value.asc_nulls_last()


Order = Sequence[str | By]


def desc(value: str) -> By:
    return By(value, descending=True)


def sort_columns(order: Order) -> list[Column]:
    return [sort_key.column for sort_key in _normalize_order(order)]


def over(group: Sequence[str], order: Order = (), frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_by = f"PARTITION BY {', '.join(group)}" if group else ""
    order_by = (
        f"ORDER BY {', '.join(sort_key.sql for sort_key in _normalize_order(order))}"
        if order
        else ""
    )
    return f"OVER ({partition_by} {order_by} {frame})"


def number_small_groups(
    rows: DataFrame, group: Sequence[str], order: Order, name: str = "place"
) -> DataFrame:
    """Number rows from 1 within groups whose size is bounded, such as the contents of one document."""
    return rows.selectExpr("*", f"row_number() {over(group, order)} AS {name}")


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    name: str = "place",
    **counted: str,
) -> DataFrame:
    """Number rows from 1 within groups of any size. ``rows`` is eagerly materialized once.

    Each ``counted`` condition adds a column with the running count of matching rows.
    """

    def apply_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        running_window = over(keys, order, _CUMULATIVE_FRAME)
        counts = (
            f"CAST(count_if({condition}) {running_window} AS int) AS {column}"
            for column, condition in counted.items()
        )
        return df.selectExpr("*", f"row_number() {running_window} AS {name}", *counts)

    return _apply_skew_safe_window(
        rows,
        group,
        order,
        apply_window,
        lambda slices: _stitch_counts(slices, [name, *counted]),
    )


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, k: int, name: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. Each task emits at most ``k`` rows per group."""
    number_fn = number_small_groups if k <= _MAX_TRIMMED_RANK else number_rows
    return number_fn(rows, group, order, name).filter(f"{name} <= {k:d}")


def paginate(
    rows: DataFrame, group: Sequence[str], order: Order, page: int, size: int
) -> DataFrame:
    """Return the zero-based ``page`` of each group, clamped to the group's last page."""
    if page < 0 or size < 1:
        raise ValueError("The page must be at least 0 and its size at least 1.")
    materialized = truncate_lineage(_with_group_key(rows, group))
    group_sizes = summarise(materialized, ["_group"], "count(*) AS total_rows")
    ranked = (
        top_k_per_group(materialized, ["_group"], order, (page + 1) * size)
        .join(group_sizes, "_group")
        .drop("_group")
    )
    total_pages = f"CAST((total_rows - 1) div {size:d} + 1 AS int)"
    paged = ranked.selectExpr(
        "*",
        f"least({page:d}, {total_pages} - 1) AS page",
        f"{total_pages} AS total_pages",
    )
    return paged.filter(f"(place - 1) div {size:d} = page")


def page_after(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    size: int,
    cursors: DataFrame | None = None,
) -> DataFrame:
    """Return the next ``size`` rows of each group that has a ``cursor``, using keyset pagination.

    Without ``cursors``, return the first page of every group. Each row gets its ``place`` and its own ``cursor``, a
    JSON string of its group, sort key and place, so a page can be passed as ``cursors`` to fetch the next one.
    Rows up to the cursor are filtered out and the rest are limited before the shuffle, so a deep page costs the same
    as the first. Inserts and deletes before the cursor do not shift the results. ``order`` must have no ties, and a
    malformed cursor raises an error.
    """
    if size < 1:
        raise ValueError("The size of a page must be at least 1.")
    sort_keys = dict(enumerate(_normalize_order(order)))
    key_fields = ", ".join(
        f"{sort_key.value} AS v{i}" for i, sort_key in sort_keys.items()
    )
    keyed = _with_group_key(rows, group).selectExpr(
        "*", f"struct({key_fields}) AS _key", "0 AS _passed"
    )
    if cursors is not None:
        cursor_struct = F.from_json(
            "cursor",
            keyed.selectExpr("_group", "_key", "_passed").schema,
            {"mode": "FAILFAST"},
        )
        parsed_cursors = cursors.select(cursor_struct.alias("mark")).selectExpr(
            "mark.*"
        )
        last_cursors = summarise(
            parsed_cursors,
            ["_group"],
            "max_by(_key, _passed) AS _last",
            "max(_passed) AS _passed",
        )
        is_after_cursor = "false"
        for i, sort_key in reversed(sort_keys.items()):
            is_after_cursor = f"({sort_key.puts_after(f'_key.v{i}', f'_last.v{i}')} OR _key.v{i} <=> _last.v{i} AND {is_after_cursor})"
        keyed = look_up(
            keyed.drop("_passed"), last_cursors, ["_group"], "inner"
        ).filter(is_after_cursor)
    return top_k_per_group(keyed, group, order, size, "_rank").selectExpr(
        "* EXCEPT (_group, _key, _passed, _rank)",
        "_passed + _rank AS place",
        "to_json(struct(_group, _key, _passed + _rank AS _passed)) AS cursor",
    )


def number_streaks(
    rows: DataFrame, group: Sequence[str], order: Order, name: str, condition: str
) -> DataFrame:
    """Number rows as ``name`` and find runs of consecutive rows that satisfy the non-null ``condition``.

    Adds ``run_no``, from 1 within the group, and ``run_length``; both are null outside a run.
    """

    def apply_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        running_window = over(keys, order, _CUMULATIVE_FRAME)
        with_run_starts = df.selectExpr(
            "*",
            f"row_number() {running_window} AS {name}",
            f"({condition}) AND NOT lag({condition}, 1, false) {over(keys, order)} AS _opens_run",
        )
        run_number = f"CAST(count_if(_opens_run) {running_window} AS int)"
        numbered = with_run_starts.selectExpr(
            "* EXCEPT (_opens_run)", f"IF({condition}, {run_number}, NULL) AS run_no"
        )
        run_length = f"CAST(count(*) {over([*keys, 'run_no'])} AS int)"
        return numbered.selectExpr(
            "*", f"IF({condition}, {run_length}, NULL) AS run_length"
        )

    return _apply_skew_safe_window(
        rows, group, order, apply_window, lambda slices: _merge_streaks(slices, name)
    )


def _apply_skew_safe_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    window_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``window_fn`` directly to small groups and per slice to large ones, combining slices with ``merge_fn``."""
    rows = truncate_lineage(rows)
    spark = rows.sparkSession
    group_sizes = summarise(rows, group, "count(*) AS _size")
    [(max_group_size, total_rows)] = group_sizes.selectExpr(
        "coalesce(max(_size), 0)", "coalesce(sum(_size), 0)"
    ).collect()
    row_limit = max(
        int(spark.conf.get(MAX_WINDOW_ROWS_SETTING, str(_MAX_WINDOW_ROWS))),
        math.ceil(total_rows / _MAX_SLICES),
    )
    if max_group_size <= row_limit:
        return window_fn(rows, group)

    large_groups = truncate_lineage(
        _with_group_key(group_sizes.filter(f"_size > {row_limit}"), group)
    )
    [(large_row_count,)] = large_groups.selectExpr("sum(_size)").collect()
    keyed = _with_group_key(rows, group)
    large_keys = F.broadcast(large_groups.selectExpr("_group"))
    small_group_rows = window_fn(
        keyed.join(large_keys, "_group", "left_anti").drop("_group"), group
    )
    partitioned = keyed.join(large_keys, "_group", "left_semi").repartitionByRange(
        max(
            math.ceil(large_row_count / row_limit),
            spark.sparkContext.defaultParallelism,
        ),
        *sort_columns([*group, *order]),
    )
    # Range bounds come from a sample, so the slices are only stable once they are materialized.
    slices = truncate_lineage(
        window_fn(
            partitioned.selectExpr("*", "spark_partition_id() AS _slice"), _SLICE_KEY
        )
    )
    return small_group_rows.unionByName(
        merge_fn(slices).selectExpr(*small_group_rows.columns)
    )


def _stitch_counts(slices: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Offset each slice's running counts by the totals of the preceding slices in its group."""
    totals = summarise(
        slices, _SLICE_KEY, *(f"max({name}) AS {name}" for name in counts)
    )
    offsets = totals.selectExpr(
        *_SLICE_KEY,
        *(f"sum({name}) {_EARLIER_SLICES_WINDOW} AS _{name}" for name in counts),
    )
    adjusted_counts = {
        name: F.expr(f"CAST({name} + coalesce(_{name}, 0) AS int)") for name in counts
    }
    return slices.join(F.broadcast(offsets), list(_SLICE_KEY)).withColumns(
        adjusted_counts
    )


def _merge_streaks(slices: DataFrame, name: str) -> DataFrame:
    """Merge runs that span slice boundaries.

    A gap is a row outside any run. Each slice's size and its first and last gap positions determine the length of
    the run immediately before a slice (``_run_in``) and immediately after it (``_run_out``).
    """
    gap_position = f"IF(run_no IS NULL, {name}, NULL)"
    slice_stats = summarise(
        slices,
        _SLICE_KEY,
        "count(*) AS _size",
        "max(run_no) AS _runs",
        f"min({gap_position}) AS _first",
        f"max({gap_position}) AS _last",
    ).selectExpr(
        "*",
        f"coalesce(sum(_size) {_EARLIER_SLICES_WINDOW}, 0) AS _before",
        f"coalesce(sum(_size) {_LATER_SLICES_WINDOW}, 0) AS _after",
    )
    boundary_runs = slice_stats.selectExpr(
        "*",
        f"_before - coalesce(max(_before + _last) {_EARLIER_SLICES_WINDOW}, 0) AS _run_in",
        f"_after - coalesce(max(_after + _size + 1 - _first) {_LATER_SLICES_WINDOW}, 0) AS _run_out",
    )
    continues_run = "int(_run_in > 0 AND NOT _first <=> 1)"
    runs_before = f"coalesce(sum(_runs - {continues_run}) {_EARLIER_SLICES_WINDOW}, 0)"
    offsets = boundary_runs.selectExpr(
        "*", f"{runs_before} - {continues_run} AS _run_offset"
    )
    length_outside_slice = (
        f"IF({name} > _first, 0, _run_in) + IF({name} < _last, 0, _run_out)"
    )
    merged_exprs = {
        name: f"{name} + _before",
        "run_no": "run_no + _run_offset",
        "run_length": f"run_length + {length_outside_slice}",
    }
    return slices.join(F.broadcast(offsets), list(_SLICE_KEY)).withColumns(
        {
            column: F.expr(f"CAST({expr} AS int)")
            for column, expr in merged_exprs.items()
        }
    )


def _with_group_key(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the group columns as a single ``_group`` struct, which serves as a null-safe join key."""
    return rows.selectExpr("*", f"struct({', '.join(group) or 0}) AS _group")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _normalize_order(order: Order) -> list[By]:
    return [
        By(sort_key) if isinstance(sort_key, str) else sort_key for sort_key in order
    ]
