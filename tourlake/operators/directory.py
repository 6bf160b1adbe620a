"""Extract the player directory from the JSON embedded in its web pages.

The pages are not an API, so a page whose layout has changed is rejected with a reason instead of yielding no rows.
"""

from pyspark.sql import DataFrame

from tourlake.functions.documents import (
    size_or_zero,
    parse_document,
    field,
    unescape_numbers,
    escape_numbers,
)
from tourlake.operators.dimensions import PERSON_LAYOUT
from tourlake.operators.parsing import with_parsed_json
from tourlake.operators.relational import summarise

# The location of a page's embedded data, and the name of the query that contains the players.
_DATA_SCRIPT = '(?s)<script id="__NEXT_DATA__" type="application/json">(.*?)</script>'
_QUERIES_PATH = "$.props.pageProps.dehydratedState.queries"
_DIRECTORY_QUERY = "playerDirectory"


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page, with either a rejection ``reason`` or its ``players`` as JSON strings."""
    queries = field("doc", _QUERIES_PATH, "array<variant>")
    directory = f"get(filter({queries}, query -> {field('query', '$.queryKey[0]')} = '{_DIRECTORY_QUERY}'), 0)"
    parsed = (
        with_parsed_json(
            pages,
            escape_numbers(f"regexp_extract(html, '{_DATA_SCRIPT}', 1)"),
            "variant",
        )
        .selectExpr("*", f"{directory} AS directory")
        .selectExpr(
            "*",
            f"{field('directory', '$.state.data.players', 'array<variant>')} AS people",
        )
    )
    reason = f"""CASE
        WHEN doc IS NULL THEN 'no_data'
        WHEN directory IS NULL THEN 'no_directory'
        WHEN {size_or_zero('people')} = 0 OR exists(people, person -> coalesce({field('person', '$.id')}, '') = '')
            THEN 'bad_players'
    END"""
    validated = parsed.selectExpr("*", f"{reason} AS reason").selectExpr(
        "* EXCEPT (html, doc, directory, people)",
        f"IF(reason IS NULL, transform(people, person -> {unescape_numbers('to_json(person)')}), NULL) AS players",
    )
    return validated.dropDuplicates(["page_id"])


def explode_page_players(validated_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per player, numbered from 1. A rejected page keeps one row, numbered 0."""
    entries = validated_pages.selectExpr(
        "* EXCEPT (players)", "posexplode_outer(players) AS (index, payload)"
    )
    return entries.selectExpr(
        "*", f"{parse_document('payload', PERSON_LAYOUT)} AS person"
    ).selectExpr(
        "* EXCEPT (index, person)",
        "coalesce(index + 1, 0) AS entry_no",
        "person.id AS player_id",
        "person.displayName AS display_name",
        "person.country AS country",
        "person.countryFlag AS country_flag",
    )


def validate_fetches(validated_pages: DataFrame) -> DataFrame:
    """Return one row per full directory fetch, with its rejected page count and rejection reasons."""
    return summarise(
        validated_pages,
        ["source_run_id"],
        "count(reason) AS refused_pages",
        "array_join(sort_array(collect_set(reason)), ', ') AS reasons",
        f"sum({size_or_zero('players')}) AS row_count",
        "max(fetched_at) AS finished_at",
    )
