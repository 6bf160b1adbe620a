"""Parse the primary feed's raw records into typed rows.

Each record is parsed once, in the task that reads it, and only the typed columns that a query uses reach
the join with the checkpoints. The join key includes the event key, so a very large polling run is spread
across many tasks instead of skewing the join.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tourlake.functions import golf
from tourlake.functions.documents import (
    size_or_zero,
    parse_document,
    parse_extended_date,
    parse_extended_int,
    array_schema,
    extract_subdocument,
    unescape_numbers,
    shape,
    escape_numbers,
)
from tourlake.functions.lists import null_if_empty
from tourlake.operators.bloom import bloom_prefilter
from tourlake.operators.parsing import Detail, with_parsed_json
from tourlake.operators.relational import summarise
from tourlake.schemas import EVENT_KEY, EVENT_METADATA

_CHECKPOINT_JOIN_KEY = ["source_run_id", *EVENT_KEY]

_EVENT_FIELDS = ("orgId", "year", "tournId")
_TEAM_SCHEMA = shape(
    "teamId",
    "position",
    "total",
    players=array_schema("playerId", "firstName", "lastName"),
)
_ROUNDS_SCHEMA = array_schema(
    "scoreToPar", "courseName", roundId="variant", strokes="variant"
)
_AMOUNT_FIELDS = dict.fromkeys(("purse", "winnersShare", "fedexCupPoints"), "variant")

_PAYLOAD_EVENT_KEY = (
    "doc.tournament.orgId AS org_id",
    "doc.tournament.year AS season_year",
    "doc.tournament.tournId AS tournament_id",
)
_DETAIL_COLUMNS = {
    Detail.ROUNDS_PLAYED: (f"{size_or_zero('doc.player.rounds')} AS rounds_played",),
    Detail.ROUNDS: (
        f"""transform(doc.player.rounds, played -> named_struct(
            'round_no', {parse_extended_int('played.roundId')},
            'strokes', {parse_extended_int('played.strokes')},
            'score_to_par', {golf.score_to_par('played.scoreToPar')},
            'course_name', played.courseName)) AS rounds""",
    ),
    Detail.EVENT_FACTS: (
        "doc.schedule.name AS schedule_name",
        "doc.schedule.date.weekNumber AS week_number",
        f"{parse_extended_int('doc.schedule.purse', 'bigint')} AS purse",
        f"{parse_extended_int('doc.schedule.winnersShare', 'bigint')} AS winners_share",
        f"{parse_extended_int('doc.schedule.fedexCupPoints')} AS fedex_points",
        "get(doc.tournament.cutLines, 0).cutScore AS cut_score",
        f"{parse_extended_int('get(doc.tournament.cutLines, 0).cutCount')} AS cut_count",
    ),
}
# Event metadata is repeated on every record; conflicts are resolved by taking the maximum value.
EVENT_FACTS = tuple(
    f"max({name}) AS {name}" for name in EVENT_METADATA.columns if name not in EVENT_KEY
)


def with_event_key(raw: DataFrame) -> DataFrame:
    """Add the event key columns from each record's payload without parsing any other fields."""
    schema = shape(tournament=shape(*_EVENT_FIELDS))
    parsed = with_parsed_json(raw, "payload", schema)
    return parsed.selectExpr("* EXCEPT (doc)", *_PAYLOAD_EVENT_KEY)


def typed_records(raw: DataFrame, detail: Detail = Detail.NONE) -> DataFrame:
    """Parse raw records into typed results, keeping the source strings alongside their numeric values.

    ``result_kind`` is ``team``, ``player``, or ``combined_team`` for a team that the feed lists as one player
    named ``A/ B``. It is null if the record has neither a player nor a team. Records with both or neither are
    flagged as ``ambiguous``.
    """
    player_name = golf.full_name("doc.player")
    # json_object_keys is only evaluated for the few records without a parseable player.
    has_player = """(doc.player IS NOT NULL
        OR (doc IS NOT NULL AND array_contains(json_object_keys(payload), 'player') IS TRUE))"""
    classified = with_parsed_json(
        raw, "payload", _build_payload_schema(detail)
    ).selectExpr(
        "*",
        f"{extract_subdocument('payload', '$.team', 'doc.team', _TEAM_SCHEMA)} AS team",
        f"""CASE
            WHEN doc.team IS NOT NULL THEN 'team'
            WHEN contains({player_name}, '/') THEN 'combined_team'
            WHEN {has_player} THEN 'player'
        END AS result_kind""",
    )
    position = "IF(result_kind = 'team', team.position, doc.player.position)"
    total = "IF(result_kind = 'team', team.total, doc.player.total)"
    return classified.selectExpr(
        "* EXCEPT (doc, team)",
        *_PAYLOAD_EVENT_KEY,
        "'primary' AS feed",
        f"(doc.team IS NOT NULL) = {has_player} AS ambiguous",
        "doc.schedule.format AS format",
        "to_json(doc.schedule.date.end) AS end_date_text",
        f"{parse_extended_date('doc.schedule.date.end')} AS event_end_date",
        "IF(result_kind = 'player', doc.player.playerId, NULL) AS player_id",
        f"IF(result_kind = 'player', {player_name}, NULL) AS player_name",
        "CASE result_kind WHEN 'team' THEN team.teamId WHEN 'combined_team' THEN doc.player.playerId END AS team_id",
        f"""CASE result_kind
            WHEN 'team' THEN {null_if_empty('team.players')}
            WHEN 'combined_team' THEN {null_if_empty(golf.parse_team_members(player_name))}
        END AS members""",
        f"{position} AS finish_position",
        f"{golf.finish_rank(position)} AS finish_rank",
        f"{total} AS score_text",
        # A Stableford player's total is in points, so it cannot be converted to a score to par.
        f"""IF(result_kind = 'player' AND doc.schedule.format = 'stableford',
            NULL, {golf.score_to_par(total)}) AS score_to_par""",
        "doc.player.status AS player_status",
        *detail.columns(_DETAIL_COLUMNS),
    )


def visible(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the keyed or typed records that match a complete checkpoint on both run id and event key."""
    return records.join(_complete_checkpoints(checkpoints), _CHECKPOINT_JOIN_KEY)


def completed_results(
    raw: DataFrame, checkpoints: DataFrame, detail: Detail = Detail.NONE
) -> DataFrame:
    """Return typed records from completed loads, excluding orphaned snapshots and failed or interrupted loads."""
    return visible(typed_records(raw, detail), checkpoints)


def get_unpublished_records(raw: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the raw records that ``completed_results`` excludes."""
    return with_event_key(raw).join(
        _complete_checkpoints(checkpoints), _CHECKPOINT_JOIN_KEY, "left_anti"
    )


def prefilter_visible(
    raw: DataFrame, checkpoints: DataFrame, expected: int | None = None
) -> DataFrame:
    """Use a Bloom filter to skip records from runs with no complete checkpoint, before parsing or shuffling."""
    return bloom_prefilter(
        raw, _complete_checkpoints(checkpoints), ["source_run_id"], expected
    )


def prefilter_seasons(raw: DataFrame, seasons: Collection[str]) -> DataFrame:
    """Use a substring match to skip records that cannot belong to ``seasons``, before parsing.

    Payloads with JSON-escaped digits are also kept, so the filter has no false negatives.
    """
    if not all(season.isascii() and season.isdigit() for season in seasons):
        return raw
    return _filter_payload_contains(raw, *seasons, r"\u003")


def prefilter_teams(raw: DataFrame) -> DataFrame:
    """Skip records with no ``team`` key, slash or JSON escape that could encode either, before parsing."""
    return _filter_payload_contains(raw, '"team"', "/", r"\u00")


def event_metadata(results_with_metadata: DataFrame) -> DataFrame:
    """Aggregate each event's purse, points, format and cut line from its records."""
    return summarise(results_with_metadata, EVENT_KEY, *EVENT_FACTS)


def loaded_schedules(raw: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return ``schedule_json`` from each complete event's first record, or null if that record has no schedule."""
    visible_records = visible(
        with_event_key(prefilter_visible(raw, checkpoints)), checkpoints
    )
    first_records = summarise(
        visible_records, EVENT_KEY, "min_by(payload, raw_id) AS payload"
    )
    schedule = f"to_json({parse_document(escape_numbers('payload'), shape(schedule='variant'))}.schedule)"
    return first_records.selectExpr(
        *EVENT_KEY, f"{unescape_numbers(schedule)} AS schedule_json"
    )


def _build_payload_schema(detail: Detail) -> str:
    include_metadata = Detail.EVENT_FACTS in detail
    rounds = (
        _ROUNDS_SCHEMA
        if Detail.ROUNDS in detail
        else array_schema() if Detail.ROUNDS_PLAYED in detail else None
    )
    return shape(
        tournament=shape(
            *_EVENT_FIELDS,
            cutLines=(
                array_schema("cutScore", cutCount="variant")
                if include_metadata
                else None
            ),
        ),
        player=shape(
            "playerId",
            "firstName",
            "lastName",
            "position",
            "total",
            "status",
            rounds=rounds,
        ),
        team="variant",
        schedule=(
            shape(
                "format",
                "name",
                **_AMOUNT_FIELDS,
                date=shape("weekNumber", end="variant"),
            )
            if include_metadata
            else shape("format", date=shape(end="variant"))
        ),
    )


def _filter_payload_contains(raw: DataFrame, *texts: str) -> DataFrame:
    return raw.filter(" OR ".join(f"contains(payload, r'{text}')" for text in texts))


def _complete_checkpoints(checkpoints: DataFrame) -> DataFrame:
    return checkpoints.filter("status = 'complete'").selectExpr(
        *_CHECKPOINT_JOIN_KEY, "tournament_name"
    )
