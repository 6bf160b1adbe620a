"""SQL expressions to parse and format golf leaderboard labels. Invalid labels parse to null, never zero."""

from tourlake.functions.documents import let
from tourlake.functions.lists import null_if_empty, nulls_last_sort_key

_ROUND_FIELDS = ("round_no", "strokes", "score_to_par", "course_name")


def score_to_par(label: str) -> str:
    """Parse a score such as ``-16``, ``+3`` or ``E`` (even par) to an integer. Only spaces are trimmed."""
    return rf"""CASE
        WHEN {label} RLIKE r'\A *[+-]?\d{{1,3}} *\z' THEN try_cast({label} AS int)
        WHEN trim({label}) IN ('E', 'e') THEN 0
    END"""


def finish_rank(position: str) -> str:
    """Parse the rank from ``3`` or ``T3`` (tied third). Return null for ``CUT``, ``WD`` and padded labels."""
    return rf"IF({position} RLIKE r'\AT?\d{{1,3}}\z', try_cast(btrim({position}, 'T') AS int), NULL)"


def score_label(score: str, source_text: str) -> str:
    """Format a score for a leaderboard, falling back to the source text and then to a dash."""
    return f"""CASE
        WHEN {score} = 0 THEN 'E'
        WHEN {score} > 0 THEN concat('+', {score})
        ELSE coalesce(CAST({score} AS string), nullif({source_text}, ''), '—')
    END"""


def full_name(person: str) -> str:
    """Concatenate the first and last name without trimming, skipping null parts."""
    return f"concat_ws(' ', {person}.firstName, {person}.lastName)"


def parse_team_members(name: str) -> str:
    """Split a team that the feed lists as one player, such as ``Ash/ Birch``, into member structs with null IDs."""
    surnames = f"array_remove(transform(split({name}, '/'), piece -> trim(piece)), '')"
    member_struct = "named_struct('playerId', CAST(NULL AS string), 'firstName', '', 'lastName', surname)"
    return f"transform({surnames}, surname -> {member_struct})"


def team_name(members: str, separator: str = " / ") -> str:
    """Join the members' full names in source order."""
    return f"array_join(transform({members}, member -> {full_name('member')}), '{separator}')"


def format_struct_array(items: str, *fields: str) -> str:
    """Serialize a struct array as ``field:field|...`` for outputs without array support. Return null if empty."""
    return _join_struct_fields(null_if_empty(items), *fields)


def format_members(members: str) -> str:
    """Serialize team members as ``id:first:last|...``."""
    return _join_struct_fields(members, "playerId", "firstName", "lastName")


def sort_rounds(rounds: str) -> str:
    """Sort rounds by number, strokes, score to par and course, regardless of source order."""
    sort_key = nulls_last_sort_key(
        *(f"played.{name}" for name in _ROUND_FIELDS), played="played"
    )
    return f"sort_array(transform({rounds}, played -> {sort_key})).played"


def format_rounds(rounds: str) -> str:
    """Sort rounds and serialize them as ``round:strokes:to_par:course|...``. Return null if there are none."""
    return _join_struct_fields(sort_rounds(null_if_empty(rounds)), *_ROUND_FIELDS)


def season_range_label(seasons: str) -> str:
    """Format seasons as ``2024`` (single), ``2023–2025`` (consecutive) or ``2023, 2025`` (otherwise)."""
    label = r"""CASE
        WHEN size(years) = 0 THEN 'No seasons'
        WHEN size(years) > 1 AND forall(years, year -> year RLIKE r'\A\d{4}\z')
            AND try_cast(array_max(years) AS int) - try_cast(array_min(years) AS int) = size(years) - 1
            THEN concat(array_min(years), '–', array_max(years))
        ELSE array_join(years, ', ')
    END"""
    return let("years", f"sort_array(array_distinct({seasons}))", label)


def extract_country_code(url: str) -> str:
    """The country code in a flag image's address, such as ``NIR`` in ``.../500/nir.png``."""
    return (
        rf"upper(nullif(regexp_extract({url}, r'/(\p{{Alpha}}{{2,3}})\.png\z', 1), ''))"
    )


def _join_struct_fields(items: str, *fields: str) -> str:
    field_exprs = ", ".join(
        f"coalesce(CAST(item.{name} AS string), '')" for name in fields
    )
    return f"array_join(transform({items}, item -> concat_ws(':', {field_exprs})), '|')"
