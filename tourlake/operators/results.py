"""The result model: a common schema for both feeds, and the player, team and round tables derived from it.

``results`` has one row per leaderboard entry from either feed, distinguished by ``feed`` and ``result_kind``.
Reports that need both players and teams aggregate it once instead of joining the two tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.functions import golf
from tourlake.functions.documents import (
    size_or_zero,
    parse_iso_date,
    array_schema,
    shape,
)
from tourlake.operators.bloom import bloom_prefilter
from tourlake.operators.parsing import Detail, with_parsed_json
from tourlake.operators.relational import union_all
from tourlake.schemas import EVENT_KEY, TEAM_RESULTS

# League athlete ids get this prefix so that they never collide with the primary feed's player ids.
LEAGUE_ID_PREFIX = "espn-"
# League events are stored as whole documents, not per run, so their results use the nil UUID as the run id.
LEAGUE_RUN_ID = "00000000-0000-0000-0000-000000000000"

IS_PLAYER = "result_kind = 'player'"
IS_TEAM = "result_kind IN ('team', 'combined_team')"

_LEAGUE_DETAIL_COLUMNS = {
    Detail.ROUNDS_PLAYED: (
        f"{size_or_zero('filter(entry.linescores, line -> line.value IS NOT NULL)')} AS rounds_played",
    ),
    Detail.FLAGS: (
        "entry.athlete.flag.alt AS flag_name",
        "entry.athlete.flag.href AS flag_url",
    ),
}


def league_results(
    raw_events: DataFrame, checkpoints: DataFrame, detail: Detail = Detail.NONE
) -> DataFrame:
    """Return one typed row per competitor for each league event with a complete checkpoint.

    Only finishers get a rank, because the feed also gives cut players a numeric position. Events are exploded
    before the join to avoid shuffling their large payloads.
    """
    events = with_parsed_json(
        raw_events, "payload", _build_league_schema(detail)
    ).selectExpr(
        "raw_id",
        "ingested_at",
        "doc.name AS tournament_name",
        f"{parse_iso_date('doc.endDate')} AS event_end_date",
        "get(doc.competitions, 0).competitors AS field",
    )
    is_finished = "entry.status.type.name = 'STATUS_FINISH'"
    position = "entry.status.position.displayName"
    competitors = events.selectExpr(
        "*", "posexplode(field) AS (index, entry)"
    ).selectExpr(
        "* EXCEPT (field, index, entry)",
        "index + 1 AS entry_no",
        f"concat('{LEAGUE_ID_PREFIX}', entry.athlete.id) AS player_id",
        "entry.athlete.displayName AS player_name",
        f"""CASE
            WHEN {is_finished} THEN {position}
            WHEN entry.status.displayValue != '' THEN entry.status.displayValue
            ELSE entry.status.type.shortDetail
        END AS finish_position""",
        f"IF({is_finished}, {golf.finish_rank(position)}, NULL) AS finish_rank",
        "entry.score.displayValue AS score_text",
        f"{golf.score_to_par('entry.score.displayValue')} AS score_to_par",
        "entry.status.type.description AS player_status",
        *detail.columns(_LEAGUE_DETAIL_COLUMNS),
        "'league' AS feed",
        "'player' AS result_kind",
        f"'{LEAGUE_RUN_ID}' AS source_run_id",
    )
    complete_checkpoints = checkpoints.filter("status = 'complete'").selectExpr(
        "raw_id", "league AS org_id", "season_year", "event_id AS tournament_id"
    )
    return competitors.join(complete_checkpoints, "raw_id")


def prefilter_visible_events(
    raw_events: DataFrame, checkpoints: DataFrame, expected: int | None = None
) -> DataFrame:
    """Use a Bloom filter to skip league events with no complete checkpoint, before parsing or shuffling."""
    return bloom_prefilter(
        raw_events, checkpoints.filter("status = 'complete'"), ["raw_id"], expected
    )


def select_player_results(results: DataFrame) -> DataFrame:
    """Return individual results only. Team scores are never attributed to team members."""
    return results.filter(IS_PLAYER)


def select_team_results(results: DataFrame) -> DataFrame:
    """Return ``team`` and ``combined_team`` results, with their members as an array."""
    return results.filter(IS_TEAM).selectExpr(*TEAM_RESULTS.columns)


def with_team_rank(teams: DataFrame) -> DataFrame:
    """Add ``finish_rank``, which the team table does not store."""
    return teams.selectExpr(
        "*", f"{golf.finish_rank('finish_position')} AS finish_rank"
    )


def with_members_as_text(teams: DataFrame) -> DataFrame:
    """Format ``members`` as a string for outputs that do not support arrays."""
    return teams.withColumn("members", F.expr(golf.format_members("members")))


def union_results(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Union the stored player and team tables to rebuild ``results``."""
    return union_all(
        players.selectExpr("*", "'player' AS result_kind"),
        with_team_rank(teams).selectExpr("*", "'primary' AS feed"),
    )


def explode_rounds(players_with_rounds: DataFrame) -> DataFrame:
    """Return one row per player and round, numbered by ``entry_no`` in source order. League results have no rounds."""
    parent_columns = (
        "raw_id",
        *EVENT_KEY,
        "tournament_name",
        "player_id",
        "player_name",
    )
    # posexplode_outer stops Catalyst from inferring a non-empty filter that would parse every array a second time.
    exploded = players_with_rounds.selectExpr(
        *parent_columns, "posexplode_outer(rounds) AS (index, played)"
    )
    return exploded.filter("index IS NOT NULL").selectExpr(
        *parent_columns, "index + 1 AS entry_no", "played.*"
    )


def select_entries(results: DataFrame) -> DataFrame:
    """Return player and team results with the common key and label columns used in reports."""
    return results.filter("result_kind IS NOT NULL").selectExpr(
        "*",
        f"concat_ws('/', {', '.join(EVENT_KEY)}) AS event_key",
        f"IF({IS_PLAYER}, 'individual', 'team') AS entry_type",
        f"IF({IS_PLAYER}, player_id, team_id) AS entry_id",
        f"IF({IS_PLAYER}, player_name, {golf.team_name('members')}) AS entry_name",
        f"{golf.score_label('score_to_par', 'score_text')} AS score_label",
    )


def _build_league_schema(detail: Detail) -> str:
    competitors = array_schema(
        athlete=shape(
            "id",
            "displayName",
            flag=shape("alt", "href") if Detail.FLAGS in detail else None,
        ),
        score=shape("displayValue"),
        status=shape(
            "displayValue",
            position=shape("displayName"),
            type=shape("name", "shortDetail", "description"),
        ),
        linescores=(
            array_schema(value="variant") if Detail.ROUNDS_PLAYED in detail else None
        ),
    )
    return shape("name", "endDate", competitions=array_schema(competitors=competitors))
