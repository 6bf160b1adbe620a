"""Validate the primary feed's leaderboard responses and split the valid ones into raw records.

Whether team entries are allowed depends on the event's schedule. Each body is therefore validated map-side as both
an individual and a team event, and only the small validation results are shuffled for the join with the schedule.
"""

from pyspark.sql import DataFrame

from tourlake.functions.documents import (
    size_or_zero,
    parse_extended_int,
    field,
    first_non_null,
    is_json,
    array_schema,
    unescape_numbers,
    shape,
    escape_numbers,
)
from tourlake.operators.decisions import deciding_response, status_of
from tourlake.operators.parsing import with_parsed_json, with_column_evaluated_once
from tourlake.operators.relational import look_up, summarise
from tourlake.schemas import EVENT_KEY
from tourlake.scratch import truncate_lineage

MAX_BROADCAST_BYTES = 64 << 20

_ROW_LOCATION_COLUMNS = ["file_path", "row_index"]
_ENTRIES_SCHEMA = array_schema("playerId", "teamId", players=array_schema("playerId"))
_LEADERBOARD_SCHEMA = shape(
    "orgId",
    "year",
    "tournId",
    "status",
    roundId="variant",
    leaderboardRows=_ENTRIES_SCHEMA,
)
_LEADERBOARD_ERROR = f"""CASE
    WHEN doc IS NULL THEN IF({is_json('body')}, 'not_object', 'invalid_json')
    WHEN NOT (doc.orgId <=> org_id AND doc.year <=> season_year AND doc.tournId <=> tournament_id
        AND (round_id IS NULL OR CAST({parse_extended_int('doc.roundId', 'bigint')} AS string) <=> round_id))
        THEN 'request_mismatch'
    WHEN {size_or_zero('doc.leaderboardRows')} = 0 THEN 'no_rows'
END"""
_IS_PLAYER = "entry.playerId != ''"
_IS_TEAM = """(entry.teamId != '' AND array_size(entry.players) > 0
    AND forall(entry.players, member -> member.playerId != ''))"""
_JSON_OBJECT_TYPE = "map<string, variant>"
# The schedule does not apply to single-round responses.
_SCHEDULED_REASON = "IF(round_id IS NULL AND format = 'team', team_reason, solo_reason)"
_SCHEDULE_JSON = "IF(round_id IS NULL, schedule_json, NULL)"


def describe_responses(responses: DataFrame) -> DataFrame:
    """Return each response's size, JSON validity, reported status and entry count."""
    schema = shape("status", leaderboardRows=array_schema())
    return with_parsed_json(responses, "body", schema).selectExpr(
        "* EXCEPT (body, doc)",
        "CAST(coalesce(octet_length(body), 0) AS bigint) AS body_bytes",
        f"doc IS NOT NULL OR {is_json('body')} AS is_json",
        "doc.status AS board_status",
        f"{size_or_zero('doc.leaderboardRows')} AS entries",
    )


def judge_both_ways(responses: DataFrame) -> DataFrame:
    """Add each response's first error as an individual event (``solo_reason``) and a team event (``team_reason``).

    One invalid entry rejects the whole leaderboard. Structure is checked before official status, so an empty
    unfinished leaderboard is treated as failed rather than pending.
    """
    parsed = with_parsed_json(responses, "body", _LEADERBOARD_SCHEMA)
    return parsed.selectExpr("*", f"{_LEADERBOARD_ERROR} AS board_fault").selectExpr(
        "* EXCEPT (doc, board_fault)",
        f"{_rejection_reason(_IS_PLAYER)} AS solo_reason",
        f"{_rejection_reason(f'{_IS_PLAYER} OR {_IS_TEAM}')} AS team_reason",
        f"{size_or_zero('doc.leaderboardRows')} AS listed",
    )


def validate_and_deduplicate(responses: DataFrame) -> DataFrame:
    """Validate with ``judge_both_ways`` before deduplicating, to avoid shuffling response bodies."""
    return judge_both_ways(responses).drop("body").dropDuplicates(["response_id"])


def judge_responses(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Validate each distinct response, returning its ``status``, ``reason`` and number of ``entries``.

    ``listings`` has one row per scheduled event. It does not apply to single-round responses.
    """
    return _select_validation_results(
        _with_listing(validate_and_deduplicate(responses), listings),
        _SCHEDULED_REASON,
        _SCHEDULE_JSON,
    )


def get_valid_leaderboards(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the distinct responses that ``judge_responses`` would not mark as failed, ready for ``split_boards``.

    ``responses`` must be read directly from Parquet. A lookup built without reading the bodies holds each response's
    listing and the file position of its first occurrence. Up to ``MAX_BROADCAST_BYTES`` the lookup is broadcast, so
    the bodies are read once and never shuffled. Above that, they are shuffled once, evenly, by file position.
    """
    with_location = responses.selectExpr(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    first_locations = summarise(
        with_location,
        ["response_id", *EVENT_KEY],
        f"min(struct({', '.join(_ROW_LOCATION_COLUMNS)})) AS first",
    )
    lookup = truncate_lineage(
        _with_listing(first_locations, listings).selectExpr(
            "first.*", "format", "schedule_json"
        )
    )
    [(lookup_bytes,)] = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()
    deduplicated = with_location.join(
        lookup.hint(
            "broadcast" if lookup_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
        ),
        _ROW_LOCATION_COLUMNS,
    )
    validated = judge_both_ways(deduplicated)
    valid = validated.filter(f"{status_of(_SCHEDULED_REASON)} != 'failed'")
    return valid.selectExpr("response_id", "body", f"{_SCHEDULE_JSON} AS schedule_json")


def validate_round_responses(responses: DataFrame) -> DataFrame:
    """Validate only single-round responses, as ``judge_responses`` does. They need no schedule."""
    return _select_validation_results(
        validate_and_deduplicate(responses.filter("round_id IS NOT NULL")),
        "solo_reason",
        "CAST(NULL AS string)",
    )


def with_decisions(
    events: DataFrame, responses: DataFrame, *, retry_failed: bool = False
) -> DataFrame:
    """Add the ``response_id``, ``status``, ``reason`` and ``row_count`` of each event's deciding response.

    These columns are null for an event with no response for its latest leaderboard.
    """
    decisions = summarise(
        judge_both_ways(responses.filter("round_id IS NULL")),
        EVENT_KEY,
        f"{deciding_response('solo_reason', ['listed'], retry_failed)} AS as_solo",
        f"{deciding_response('team_reason', ['listed'], retry_failed)} AS as_team",
    )
    decision_expr = "IF(format = 'team', as_team, as_solo)"
    return events.join(decisions, list(EVENT_KEY), "left").selectExpr(
        "* EXCEPT (as_solo, as_team)",
        *(
            f"{decision_expr}.{name} AS {name}"
            for name in ("response_id", "status", "reason")
        ),
        f"IF({decision_expr}.reason IS NULL, {decision_expr}.listed, 0) AS row_count",
    )


def split_boards(boards: DataFrame) -> DataFrame:
    """Parse each valid ``body`` once and explode it into one raw record per entry, preserving all fields and numbers.

    The ``payload`` holds the leaderboard's other fields as ``tournament``, the entry as ``player`` or ``team``, and
    ``schedule_json``, if present, as ``schedule``. A player id takes precedence over a team id.
    """
    fields = field(f"try_parse_json({escape_numbers('body')})", "$", _JSON_OBJECT_TYPE)
    context = "map_filter(fields, (name, value) -> name != 'leaderboardRows')"
    parsed = with_column_evaluated_once(boards, fields, "fields").selectExpr(
        "* EXCEPT (body, fields)",
        f"{unescape_numbers(f'to_json({context})')} AS context",
        f"{_field_names(context)} AS context_fields",
        f"{field('fields.leaderboardRows', '$', 'array<variant>')} AS board",
    )
    entries = parsed.selectExpr(
        "* EXCEPT (board)", "posexplode_outer(board) AS (index, entry)"
    )
    is_player = f"{field('entry', '$.playerId')} != ''"
    entry_key = f"IF({is_player}, 'player', 'team')"
    entry_id = (
        f"IF({is_player}, {field('entry', '$.playerId')}, {field('entry', '$.teamId')})"
    )
    return entries.filter("index IS NOT NULL").selectExpr(
        "* EXCEPT (context, index, entry, schedule_json)",
        "index + 1 AS entry_no",
        f"{entry_key} AS entry_key",
        f"{unescape_numbers(entry_id)} AS entry_id",
        f"""concat('{{"tournament":', context, ',"', {entry_key}, '":', {unescape_numbers('to_json(entry)')},
            coalesce(concat(',"schedule":', schedule_json), ''), '}}') AS payload""",
        f"{_field_names(field('entry', '$', _JSON_OBJECT_TYPE))} AS entry_fields",
        "schedule_json IS NOT NULL AS has_schedule",
    )


def _rejection_reason(has_valid_id: str) -> str:
    entry_error = f"""CASE
        WHEN entry IS NULL THEN 'entry_not_object'
        WHEN ({has_valid_id}) IS NOT TRUE THEN 'entry_identity'
    END"""
    first_entry_error = first_non_null(
        f"transform(doc.leaderboardRows, entry -> {entry_error})"
    )
    unofficial_reason = (
        r"IF(doc.status RLIKE r'(?i)\Aofficial\z', NULL, 'not_official')"
    )
    return f"coalesce(board_fault, {first_entry_error}, {unofficial_reason})"


def _with_listing(df: DataFrame, listings: DataFrame) -> DataFrame:
    return look_up(
        df, listings.selectExpr(*EVENT_KEY, "format", "schedule_json"), EVENT_KEY
    )


def _select_validation_results(
    validated: DataFrame, reason: str, schedule_json: str
) -> DataFrame:
    return validated.selectExpr(
        "response_id",
        *EVENT_KEY,
        "round_id",
        "fetched_at",
        f"{status_of(reason)} AS status",
        f"{reason} AS reason",
        f"IF({status_of(reason)} = 'failed', 0, listed) AS entries",
        f"{schedule_json} AS schedule_json",
    )


def _field_names(map_expr: str) -> str:
    return f"array_join(sort_array(map_keys({map_expr})), ',')"
