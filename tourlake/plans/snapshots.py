"""Append-only snapshot loads without checkpoints: single-round leaderboards and the player directory."""

import logging

from pyspark.sql import DataFrame

from tourlake import schemas
from tourlake.operators import decisions, directory, leaderboards
from tourlake.operators.relational import look_up
from tourlake.plans import raw_layer
from tourlake.scratch import truncate_lineage
from tourlake.sources.warehouse import Writer

log = logging.getLogger(__name__)


def land_round_snapshots(writer: Writer, responses: DataFrame) -> DataFrame:
    """Append each valid single-round leaderboard with its own run id, and return each response's validation result.

    No checkpoint references these runs, so they are excluded from the analytics. Reloading them appends new runs.
    """
    validated = leaderboards.validate_round_responses(responses)
    validation_results = truncate_lineage(
        validated.selectExpr(
            "* EXCEPT (reason)",
            "status != 'failed' AS loaded",
            "IF(status = 'failed', reason, NULL) AS reason",
            f"IF(status = 'failed', NULL, {raw_layer.new_run_id()}) AS source_run_id",
        )
    )
    accepted = validation_results.filter("loaded").selectExpr(
        "response_id",
        "source_run_id",
        "schedule_json",
        "entries AS row_count",
        "current_timestamp() AS ingested_at",
    )
    if not accepted.isEmpty():
        records = leaderboards.split_boards(
            decisions.with_bodies(accepted, responses.filter("round_id IS NOT NULL"))
        )
        writer.commit(
            raw_layer.stage_runs(writer, schemas.RAW_RESULTS, records, accepted)
        )
    return validation_results


def land_directory(writer: Writer, pages: DataFrame) -> DataFrame:
    """Append each new directory fetch as one snapshot, and return the new fetches with their validation results.

    One invalid page rejects the entire fetch, since a partial snapshot would drop the countries on missing pages.
    Rejection only logs a warning: the last valid snapshot stays in use, and ``refused_directory_pages`` records why.
    """
    loaded_runs = (
        writer.read(schemas.RAW_DIRECTORY).selectExpr("source_run_id").distinct()
    )
    validated = truncate_lineage(
        look_up(
            directory.validate_pages(pages), loaded_runs, ["source_run_id"], "left_anti"
        )
    )
    fetches = truncate_lineage(directory.validate_fetches(validated))
    [(rejected, accepted)] = fetches.selectExpr(
        "count_if(refused_pages > 0)", "count_if(refused_pages = 0)"
    ).collect()
    if rejected:
        writer.commit(
            writer.stage(
                schemas.REFUSED_DIRECTORY_PAGES, validated.filter("reason IS NOT NULL")
            )
        )
        log.warning(
            "Refused %d directory fetches; see the table %s",
            rejected,
            schemas.REFUSED_DIRECTORY_PAGES.name,
        )

    valid_df = fetches.filter("refused_pages = 0").selectExpr(
        "source_run_id", "row_count", "finished_at AS ingested_at"
    )
    if accepted:
        # Deduplication keeps the highest raw id per player, so ids must be assigned in page order.
        sorted_df = validated.join(valid_df, "source_run_id").orderBy(
            "source_run_id", "page_id"
        )
        writer.commit(
            raw_layer.stage_runs(
                writer,
                schemas.RAW_DIRECTORY,
                directory.explode_page_players(sorted_df),
                valid_df,
            )
        )
    return fetches
