"""Player, country, tournament and season dimensions derived from the results and the player directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.functions import golf
from tourlake.functions.documents import shape
from tourlake.functions.lists import nulls_last_sort_key
from tourlake.functions.numbers import percent
from tourlake.operators.ordering import desc, sort_columns
from tourlake.operators.parsing import with_parsed_json
from tourlake.operators.relational import look_up, summarise, union_all
from tourlake.operators.results import IS_PLAYER
from tourlake.schemas import EVENT_KEY, PLAYER_KEY, TOUR_KEY

PERSON_LAYOUT = shape("id", "displayName", "country", "countryFlag")


def latest_directory_run(raw_directory: DataFrame) -> DataFrame:
    """Return the ``source_run_id`` of the latest directory snapshot (at most one row)."""
    newest_first = sort_columns([desc("ingested_at"), desc("raw_id")])
    return raw_directory.orderBy(*newest_first).limit(1).selectExpr("source_run_id")


def latest_directory_snapshot(raw_directory: DataFrame) -> DataFrame:
    """Return the latest snapshot's raw rows, with no fallback to older snapshots for missing players."""
    return raw_directory.join(
        F.broadcast(latest_directory_run(raw_directory)), "source_run_id", "left_semi"
    )


def build_player_directory(raw_directory: DataFrame) -> DataFrame:
    """Clean and deduplicate the latest snapshot, keeping the last inserted row for each player."""
    parsed = with_parsed_json(
        latest_directory_snapshot(raw_directory), "payload", PERSON_LAYOUT
    )
    latest = summarise(
        parsed,
        ["doc.id"],
        "max_by(struct(doc AS person, ingested_at), raw_id) AS latest",
    )
    return latest.selectExpr(
        "id AS player_id",
        "latest.person.displayName AS display_name",
        "nullif(trim(latest.person.country), '') AS country",
        "upper(nullif(trim(latest.person.countryFlag), '')) AS country_code",
        "latest.ingested_at",
    )


def league_player_countries(league_results: DataFrame) -> DataFrame:
    """Return each player's country from their latest event that has one, across all leagues."""
    results_with_flag = league_results.filter(
        "player_id IS NOT NULL AND flag_name IS NOT NULL"
    )
    latest_first = nulls_last_sort_key(
        "-unix_date(event_end_date)", *EVENT_KEY, "entry_no"
    )
    latest = summarise(
        results_with_flag,
        ["player_id"],
        f"min_by(struct(flag_name, flag_url), {latest_first}) AS flag",
    )
    return latest.selectExpr(
        "player_id",
        "flag.flag_name AS country",
        f"{golf.extract_country_code('flag.flag_url')} AS country_code",
    )


def player_countries(directory: DataFrame, league_countries: DataFrame) -> DataFrame:
    """Return one country per player id. If an id is in both sources, the entire league row takes precedence."""
    directory_countries = directory.filter(
        "player_id IS NOT NULL AND country IS NOT NULL"
    )
    preferred_country = (
        "max_by(struct(country, country_code, origin), origin = 'league') AS winner"
    )
    merged = summarise(
        _union_country_sources(directory_countries, league_countries),
        ["player_id"],
        preferred_country,
    )
    return merged.selectExpr("player_id", "winner.*")


def with_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country`` and ``country_code`` by player id, keeping players without a country."""
    return look_up(
        df, countries.selectExpr("player_id", "country", "country_code"), ["player_id"]
    )


def country_coverage(
    players: DataFrame, directory: DataFrame, countries: DataFrame
) -> DataFrame:
    """Report country coverage of players and results per tour, with a breakdown of players missing a country.

    Results with a null id count as a single unlisted player. Starts are aggregated per player before the join.
    """
    source_indicators = union_all(
        directory.selectExpr("player_id", "true AS listed"),
        countries.selectExpr("player_id", "true AS placed"),
    )
    player_indicators = summarise(
        source_indicators,
        ["player_id"],
        "any(listed) AS listed",
        "any(placed) AS placed",
    )
    results_with_country = "sum(IF(placed, starts, 0))"
    return summarise(
        look_up(
            summarise(players, PLAYER_KEY, "count(*) AS starts"),
            player_indicators,
            ["player_id"],
        ),
        TOUR_KEY,
        "count(*) AS players",
        "count_if(placed) AS players_with_country",
        "sum(starts) AS results",
        f"{results_with_country} AS results_with_country",
        f"{percent(results_with_country, 'sum(starts)')} AS result_percent",
        "count_if(placed IS NULL AND listed IS NULL) AS missing_unlisted",
        "count_if(placed IS NULL AND starts = 1) AS missing_one_start",
    )


def referenced_countries(
    directory: DataFrame, league_countries: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the country codes that ``players`` need a flag for, with one name each, preferring the directory's."""
    directory_countries = directory.filter(r"country_code RLIKE r'\A[A-Z]{3}\z'").join(
        players, "player_id", "left_semi"
    )
    candidates = _union_country_sources(
        directory_countries, league_countries.filter("country_code IS NOT NULL")
    )
    precedence = nulls_last_sort_key("origin != 'directory'", "country")
    preferred = summarise(
        candidates,
        ["country_code"],
        f"min_by(struct(origin, country), {precedence}) AS chosen",
    )
    return preferred.selectExpr("country_code", "chosen.*")


def team_members(teams: DataFrame) -> DataFrame:
    """Return the distinct ids and names of team members that have a player id."""
    return teams.selectExpr(f"inline({_identified_members('members')})").distinct()


def player_dimension(results: DataFrame) -> DataFrame:
    """Return one name per non-null player id, preferring individual results over team rosters."""
    players_expr = f"IF({IS_PLAYER}, array(struct(player_id, player_name)), {_identified_members('members')})"
    names = (
        results.selectExpr(f"{IS_PLAYER} AS individual", f"inline({players_expr})")
        .filter("player_id IS NOT NULL")
        .distinct()
    )
    individual_name = "IF(individual, player_name, NULL)"
    return summarise(
        names,
        ["player_id"],
        "IF(any(individual), 'individual', 'team') AS origin",
        f"IF(any(individual), min({individual_name}), min(player_name)) AS player_name",
        f"IF(any(individual), count({individual_name}), count(player_name)) AS name_count",
    )


def tournament_dimension(primary_results: DataFrame) -> DataFrame:
    """Return each tour's tournament ids and names. A renamed tournament has one row per name."""
    classified = primary_results.filter("result_kind IS NOT NULL")
    return classified.selectExpr(
        "org_id", "tournament_id", "tournament_name"
    ).distinct()


def available_seasons(results: DataFrame) -> DataFrame:
    """List the seasons with results for each tour (including team results) and each player."""
    seasons = (
        results.selectExpr("*", "explode(array('tour', 'player')) AS scope")
        .filter(f"IF(scope = 'tour', result_kind IS NOT NULL, {IS_PLAYER})")
        .selectExpr(
            "scope",
            "org_id",
            "IF(scope = 'tour', '', player_id) AS player_id",
            "season_year",
        )
        .distinct()
    )
    return summarise(
        seasons,
        ["scope", "org_id", "player_id"],
        "CAST(count(*) AS int) AS season_count",
        "array_join(sort_array(collect_list(season_year), false), ',') AS seasons",
        f"{golf.season_range_label('collect_list(season_year)')} AS label",
    )


def _union_country_sources(
    directory: DataFrame, league_countries: DataFrame
) -> DataFrame:
    columns = ("player_id", "country", "country_code")
    return union_all(
        directory.selectExpr(*columns, "'directory' AS origin"),
        league_countries.selectExpr(*columns, "'league' AS origin"),
    )


def _identified_members(members: str) -> str:
    player_struct = f"named_struct('player_id', member.playerId, 'player_name', {golf.full_name('member')})"
    return f"transform(filter({members}, member -> member.playerId != ''), member -> {player_struct})"
