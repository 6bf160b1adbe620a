"""Expose the analytics as temporary views and functions for ad-hoc SQL."""

from tourlake.functions import golf
from tourlake.functions.documents import parse_extended_date, parse_extended_int
from tourlake.plans.analytics import Analytics
from tourlake.session import run_in_parallel

_AS_VARIANT = (
    r"""IF(value RLIKE r'\A\s*[{"]', try_parse_json(value), CAST(value AS variant))"""
)
# Function name -> (return type, SQL body). Each takes a field as a string, as returned by get_json_object. Dates and
# integers also accept JSON, quotes included, which distinguishes a wrapper object from a string that looks like one.
FUNCTIONS = {
    "score_to_par": ("int", golf.score_to_par("value")),
    "finish_rank": ("int", golf.finish_rank("value")),
    "event_date": ("date", parse_extended_date(_AS_VARIANT)),
    "extended_int": ("bigint", parse_extended_int(_AS_VARIANT, "bigint")),
}


def register(analytics: Analytics) -> None:
    """Register the analytics DataFrames as temporary views and the field parsers as temporary SQL functions.

    Pass query values with ``spark.sql(text, args)``, which binds them as parameters instead of interpolating them.
    """
    spark = analytics.snapshot.spark
    views = {
        "completed_results": analytics.completed_results,
        "player_results": analytics.player_results,
        "team_results": analytics.teams,
        "round_results": analytics.rounds,
        "event_metadata": analytics.event_metadata,
        "player_directory": analytics.directory,
        "player_countries": analytics.countries,
        "player_season_summary": analytics.season_summary,
    }
    for name, df in zip(views, run_in_parallel(spark, *views.values())):
        df.createOrReplaceTempView(name)
    for name, (return_type, body) in FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value string) RETURNS {return_type} RETURN {body}"
        )
