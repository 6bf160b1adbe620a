"""Parse JSON columns map-side, once per row, reading only the required fields."""

from enum import Flag, auto

from pyspark.sql import DataFrame

from tourlake.functions.documents import JsonSchema, parse_document


class Detail(Flag):
    """Optional field groups to include in a result, in addition to its event, name, position and score.

    Parsing dominates the cost of a query on the raw layer and grows with the number of declared fields. Catalyst
    cannot prune the nested fields of ``from_json``, so each query specifies the field groups it needs.
    """

    NONE = 0
    ROUNDS_PLAYED = auto()
    ROUNDS = auto()
    EVENT_FACTS = auto()
    FLAGS = auto()
    SCORECARDS = ROUNDS_PLAYED | ROUNDS
    ALL = ROUNDS_PLAYED | ROUNDS | EVENT_FACTS | FLAGS

    def columns(self, exprs_by_detail: dict["Detail", tuple[str, ...]]) -> list[str]:
        """Return a feed's select expressions for the requested field groups."""
        return [
            expr
            for detail, exprs in exprs_by_detail.items()
            if detail in self
            for expr in exprs
        ]


def with_parsed_json(df: DataFrame, json_expr: str, schema: JsonSchema) -> DataFrame:
    """Parse ``json_expr`` with ``schema`` and add the result as ``doc``."""
    return with_column_evaluated_once(df, parse_document(json_expr, schema), "doc")


def with_column_evaluated_once(df: DataFrame, expr: str, name: str) -> DataFrame:
    """Add ``expr`` as the wide column ``name``, evaluated exactly once per row without distorting size estimates.

    Spark's size estimate grows with a column that a projection adds but not with one that a generator adds, and it
    shrinks when either is dropped. A document produced directly by ``evaluate_once`` would thus make the largest table
    look small enough to broadcast, so it is projected first. The outer explode keeps Catalyst from evaluating it again
    to test for an empty array.
    """
    wrapped = df.selectExpr("*", f"array({expr}) AS _boxed")
    return wrapped.selectExpr("* EXCEPT (_boxed)", f"explode_outer(_boxed) AS {name}")
