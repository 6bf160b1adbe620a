"""Compare two versions of the same results: entry by entry, or whole groups of rows by their stamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType, VariantType

from tourlake.functions.lists import nulls_last_sort_key
from tourlake.operators.relational import summarise
from tourlake.operators.results import select_entries
from tourlake.schemas import FEED_EVENT_KEY

_ENTRY_KEY = (*FEED_EVENT_KEY, "entry_type", "entry_id")
_LABELS = ("finish_position", "score_text")


def diff_entries(loaded: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per player or team that was ``added``, ``removed`` or ``changed``, with the labels of both sides.

    Labels are compared as the feed wrote them, so case and padding matter and null equals only null. Null ids match
    each other. An entry that is listed twice counts by its first position, then score. The join reuses the shuffles
    that reduce each side to a row per entry.
    """
    both = _deduplicate_entries(loaded, "loaded").join(
        _deduplicate_entries(latest, "latest"), "entry", "full"
    )
    return both.filter("NOT loaded <=> latest").selectExpr(
        "entry.*",
        "CASE WHEN loaded IS NULL THEN 'added' WHEN latest IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "loaded.finish_position AS loaded_position",
        "loaded.score_text AS loaded_score",
        "latest.finish_position AS latest_position",
        "latest.score_text AS latest_score",
    )


def stamps(rows: DataFrame, key: Sequence[str], *further: str) -> DataFrame:
    """Per ``key`` a ``stamp`` of its rows, and any ``further`` aggregates.

    A stamp is the sum of the rows' 64-bit hashes, so it is combined before the shuffle and no key is too large. It
    depends on every value and on repeats, but not on the order of the rows or the session's time zone.
    """
    row_hash = f"xxhash64({', '.join(_null_safe_hash_args(f'`{column.name}`', column.dataType) for column in rows.schema)})"
    hashed = rows.selectExpr("*", f"CAST({row_hash} AS decimal(28, 0)) AS _hash")
    return summarise(hashed, key, "sum(_hash) AS stamp", *further)


def diff_fingerprints(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Each ``key``, which has no nulls, with its ``change``: ``added``, ``removed``, ``changed`` or ``kept``.

    The ``stamp`` is that of ``after``, and all other columns are those of ``before``.
    """
    both = before.withColumnRenamed("stamp", "_earlier").join(
        after.select(*key, "stamp"), list(key), "full"
    )
    change = """CASE
        WHEN _earlier IS NULL THEN 'added'
        WHEN stamp IS NULL THEN 'removed'
        ELSE IF(stamp = _earlier, 'kept', 'changed')
    END"""
    return both.selectExpr("* EXCEPT (_earlier)", f"{change} AS change")


def _null_safe_hash_args(value: str, data_type: DataType) -> str:
    """Arguments by which to hash ``value``. A hash skips nulls, so a flag at every level tells where one is."""
    if isinstance(data_type, StructType):
        parts = [
            _null_safe_hash_args(f"{value}.`{part.name}`", part.dataType)
            for part in data_type
        ]
    elif isinstance(data_type, ArrayType):
        parts = [
            f"transform({value}, _item -> xxhash64({_null_safe_hash_args('_item', data_type.elementType)}))"
        ]
    elif isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType):
        parts = [value]
    else:
        parts = [f"to_json(array({value}), map('timeZone', 'UTC'))"]
    return ", ".join([f"{value} IS NULL", *parts])


def _deduplicate_entries(results: DataFrame, side: str) -> DataFrame:
    # Key and labels are structs, inside which null equals null.
    keyed = select_entries(results).selectExpr(
        f"struct({', '.join(_ENTRY_KEY)}) AS entry", *_LABELS
    )
    return summarise(
        keyed,
        ["entry"],
        f"min_by(struct({', '.join(_LABELS)}), {nulls_last_sort_key(*_LABELS)}) AS {side}",
    )
