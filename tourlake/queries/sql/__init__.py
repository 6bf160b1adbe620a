"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark results.

The library never runs these. They use straightforward joins and whole-table windows, and share no code with
the Spark queries. Each file is a single ``SELECT`` that references tables and other files by name. Two kinds
of macro are expanded: ``$XINT(column)`` and the other ``_MACROS``, and ``$WITH(name, old=new, ...)``, which
evaluates the relation ``name`` with ``old`` replaced by ``new``.
"""

import re
from collections.abc import Mapping
from importlib import resources

_MACROS = {
    "JSON": "CASE WHEN json_valid(@) THEN @::JSON END",
    "XINT": """TRY_CAST(regexp_extract(CASE
        WHEN json_type(@, '$."$numberInt"') = 'VARCHAR' THEN @->>'$."$numberInt"'
        WHEN json_type(@, '$."$numberLong"') = 'VARCHAR' THEN @->>'$."$numberLong"'
        ELSE @->>'$'
    END, '^[+-]?[0-9]+$') AS BIGINT)""",
    "XDATE": """CASE
        WHEN json_type(@, '$."$date"."$numberLong"') = 'VARCHAR' OR json_type(@, '$."$date"') LIKE '%BIGINT'
        THEN epoch_ms(TRY_CAST(coalesce(@->>'$."$date"."$numberLong"', @->>'$."$date"') AS BIGINT))::DATE
        ELSE TRY_CAST(regexp_extract(coalesce(@->>'$."$date"', @->>'$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)
    END""",
    "SCORE": """CASE WHEN regexp_full_match(@, ' *[Ee] *') THEN 0
        ELSE TRY_CAST(regexp_extract(@, '^ *([+-]?[0-9]{1,3}) *$', 1) AS INTEGER) END""",
    "RANK": "TRY_CAST(regexp_extract(@, '^T?([0-9]{1,3})$', 1) AS INTEGER)",
    "MEAN2": "sign(sum(@)) * ((200 * abs(sum(@)) + count(@)) // nullif(2 * count(@), 0)) / 100",
    "MEAN3": "sign(sum(@)) * ((2000 * abs(sum(@)) + count(@)) // nullif(2 * count(@), 0)) / 1000",
    "CELL": r"coalesce(regexp_replace(@, '^([-=+\x40\t\r])', '''\1'), '')",
}
_MACRO_PATTERN = re.compile(rf"\$({'|'.join(_MACROS)})\(([\w.]+)\)")
_VARIANT_PATTERN = re.compile(r"\$WITH\((\w+),([^)]*)\)")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)|\w=(\w+)")


def names() -> list[str]:
    """Return the sorted names of the relations defined by this package's SQL files."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str, replacements: Mapping[str, str] | None = None) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as common table expressions."""
    known_relations, replacements, cte_bodies = set(names()), replacements or {}, {}

    def add_cte(relation: str) -> None:
        if relation in replacements:
            cte_bodies[relation] = f"SELECT * FROM {replacements[relation]}"
        elif relation in known_relations and relation not in cte_bodies:
            sql = (resources.files(__name__) / f"{relation}.sql").read_text(
                encoding="utf-8"
            )
            for dependency, substitute in _RELATION_PATTERN.findall(sql):
                add_cte(dependency or substitute)
            cte_bodies[relation] = _expand_macros(sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{body})"
        for relation, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    sql = _MACRO_PATTERN.sub(
        lambda match: f"({_MACROS[match[1]].replace('@', match[2])})", sql
    )
    return _VARIANT_PATTERN.sub(
        lambda match: f"({statement(match[1], _parse_assignments(match[2]))})", sql
    )


def _parse_assignments(assignments: str) -> dict[str, str]:
    return dict(pair.strip().split("=") for pair in assignments.split(","))
