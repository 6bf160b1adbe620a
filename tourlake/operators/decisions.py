"""Rules shared by both feeds: which events are pending, and which response determines an event's status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tourlake.operators.relational import summarise

# Human-readable checkpoint message for each reason a response was not loaded.
EXPLANATIONS = {
    "invalid_json": "The body is empty, cut off or not JSON.",
    "not_object": "The body is JSON, but not an object.",
    "request_mismatch": "The board is about another tour, season, event or round than was asked for.",
    "no_rows": "The board lists no entries.",
    "entry_not_object": "One of the entries is not an object.",
    "entry_identity": "One of the entries is neither an identified player nor an allowed, identified team.",
    "not_official": "The result has not been declared official.",
    "event_missing": "The response holds no event with the requested id.",
    "not_final": "Play has not finished.",
    "not_single_board": "The event has no single leaderboard, as in match play.",
    "no_competitors": "The leaderboard lists no competitors.",
    "missing_athlete": "A competitor has no athlete id, as in team play.",
}


def status_of(reason: str) -> str:
    """Build SQL mapping a reason to a status: ``complete`` if null, ``deferred`` if unfinished, else ``failed``."""
    return f"""CASE
        WHEN {reason} IS NULL THEN 'complete'
        WHEN {reason} IN ('not_official', 'not_final') THEN 'deferred'
        ELSE 'failed'
    END"""


def explanation_of(reason: str) -> str:
    cases = " ".join(
        f"WHEN '{code}' THEN '{message}'" for code, message in EXPLANATIONS.items()
    )
    return f"CASE {reason} {cases} END"


def is_terminal_status(status: str, retry_failed: bool) -> str:
    """Build a terminal-status predicate. Backfills never reload a complete event, even if the feed corrects it."""
    terminal_statuses = "'complete'" if retry_failed else "'complete', 'failed'"
    return f"coalesce({status} IN ({terminal_statuses}), false)"


def deciding_response(
    reason: str, extra_columns: Sequence[str], retry_failed: bool
) -> str:
    """Build an aggregate that selects an event's earliest terminal response, or its latest if none is terminal.

    It yields a struct of ``response_id``, ``status``, ``reason`` and ``extra_columns``. Because it is a minimum,
    it is partially aggregated before the shuffle, ignores duplicate responses, and gives the same result whether
    responses are processed all at once or in batches.
    """
    status = status_of(reason)
    precedence = f"""IF({is_terminal_status(status, retry_failed)},
        array(0, unix_micros(fetched_at), response_id),
        array(1, ~unix_micros(fetched_at), ~response_id))"""
    fields = ", ".join(
        ["response_id", f"{status} AS status", f"{reason} AS reason", *extra_columns]
    )
    return f"min_by(struct({fields}), {precedence})"


def with_latest_complete(
    events: DataFrame, validated: DataFrame, key: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Join each event to its latest complete response, dropping events without one.

    Adds a ``latest`` struct of ``response_id`` and ``extra_columns``.
    """
    latest = f"max_by(struct(response_id, {', '.join(extra_columns)}), struct(fetched_at, response_id)) AS latest"
    return events.join(
        summarise(validated.filter("status = 'complete'"), key, latest), list(key)
    )


def with_checkpoint_status(
    events: DataFrame, checkpoints: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each event's stored ``checkpoint_status``, null if it was never attempted."""
    return events.join(
        checkpoints.selectExpr(*key, "status AS checkpoint_status"), list(key), "left"
    )


def filter_pending(events: DataFrame, retry_failed: bool) -> DataFrame:
    """Return the events whose ``checkpoint_status`` is not terminal."""
    return events.filter(f"NOT {is_terminal_status('checkpoint_status', retry_failed)}")


def with_bodies(selected: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``body`` of each selected ``response_id``.

    Responses are deduplicated map-side and the sort-merge join reuses the deduplication shuffle, so bodies are
    shuffled once and never broadcast.
    """
    bodies = responses.selectExpr("response_id", "body").dropDuplicates(["response_id"])
    return bodies.hint("merge").join(selected, "response_id")
