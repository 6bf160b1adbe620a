"""Run the warehouse jobs and reports from a shell or a scheduler. Exits with 1 when a job needs attention."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tourlake import schemas
from tourlake.operators.ordering import By
from tourlake.plans import (
    backfill,
    corrections,
    exports,
    publish,
    quarantine,
    refresh,
    snapshots,
    sql,
)
from tourlake.plans.dashboard import DashboardExports
from tourlake.plans.releases import PageReleases, Release
from tourlake.queries.catalog import all_queries
from tourlake.queries.inputs import NothingPublished, load_analytics
from tourlake.session import build_session
from tourlake.sources.landing import ResponseSource, Landing, read_responses
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse, WarehouseBusy
from tourlake.streaming import ingest
from tourlake.streaming.arrivals import Arrivals

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_CSV_EXPORTERS = {
    "standings": exports.export_standings,
    "leaderboards": exports.export_leaderboards,
    "histories": exports.export_player_histories,
}
_MAX_DISPLAY_ROWS = 50
_BOOLEAN_VALUES = {"true": True, "false": False}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tourlake").setLevel(logging.INFO)
    try:
        return 1 if args.run(spark or build_session(), args) is False else 0
    except WarehouseBusy as exc:
        log.error("%s If that run has died, use the unlock command.", exc)
        return 1
    except (NothingPublished, argparse.ArgumentTypeError) as exc:
        log.error("%s", exc)
        return 1


def _init(spark: SparkSession, args: Arguments) -> None:
    """Create a warehouse, either empty or initialized from a folder of existing tables."""
    Warehouse(spark, args.warehouse).create(
        args.adopt and Snapshot.of_folder(spark, args.adopt)
    )


def _refresh(spark: SparkSession, args: Arguments) -> bool:
    """Run the weekly job: load a season from both feeds and the player directory, then rebuild and publish."""
    result = refresh.refresh_season(
        Warehouse(spark, args.warehouse),
        _open_inbox(spark, args),
        args.season or str(args.as_of.year),
        args.as_of,
        refresh_schedules=args.refresh_schedules,
    )
    log.info("The refresh ended as %s", result.outcome)
    return result.outcome == "published"


def _backfill(spark: SparkSession, args: Arguments) -> bool:
    """Load the pending events of one feed, without publishing."""
    scope = backfill.Scope(args.seasons, args.tours, args.retry_failed, args.limit)
    inbox = _open_inbox(spark, args)
    with Warehouse(spark, args.warehouse).writing() as writer:
        if args.feed == "league":
            return backfill.load_league_events(writer, inbox, scope).succeeded
        report = backfill.load_leaderboards(
            writer, inbox, args.as_of, scope, refresh_schedules=args.refresh_schedules
        )
        return report.succeeded


def _stream(spark: SparkSession, args: Arguments) -> bool:
    """Ingest one feed's new responses since the last run, then rebuild and publish."""
    source = Arrivals(args.arrivals, args.progress, args.format)
    inbox = _open_inbox(spark, args)
    with Warehouse(spark, args.warehouse).writing() as writer:
        if args.feed == "league":
            ingest.ingest_league_events(
                writer, source, backfill.read_listed_events(inbox)
            )
        else:
            backfill.update_schedules(writer, inbox, refresh=args.refresh_schedules)
            ingest.ingest_leaderboards(
                writer, source, backfill.scheduled_events(writer.snapshot, args.as_of)
            )
        return publish.rebuild(writer).published


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Append the single-round leaderboards to the raw layer. They are excluded from the analytics."""
    with Warehouse(spark, args.warehouse).writing() as writer:
        snapshots.land_round_snapshots(
            writer,
            read_responses(_open_inbox(spark, args), schemas.LEADERBOARD_RESPONSES),
        )


def _rebuild(spark: SparkSession, args: Arguments) -> bool:
    """Rebuild and publish from the loaded data. With --inbox, ingest its player directory pages first."""
    return refresh.rebuild_only(
        Warehouse(spark, args.warehouse), args.inbox and _open_inbox(spark, args)
    ).published


def _corrections(spark: SparkSession, args: Arguments) -> bool:
    """List provider corrections to finalized events. With --apply, reload those events and publish instead."""
    warehouse = Warehouse(spark, args.warehouse)
    scope = backfill.Scope(args.seasons, args.tours)
    if args.apply:
        with warehouse.writing() as writer:
            return corrections.apply_corrections(
                writer, _open_inbox(spark, args), scope
            ).rebuild.published
    _write_or_show(
        corrections.find_corrections(
            warehouse.snapshot(), _open_inbox(spark, args), scope
        ).changes,
        args.output,
    )
    return True


def _impact(spark: SparkSession, args: Arguments) -> None:
    """List the players whose season totals and ranks would change if the corrections were applied."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    scope = backfill.Scope(args.seasons, args.tours)
    _write_or_show(
        corrections.preview_standings(snapshot, _open_inbox(spark, args), scope),
        args.output,
    )


def _quarantine(spark: SparkSession, args: Arguments) -> bool:
    """Quarantine and list the events that fail data quality checks, then rebuild and publish the rest."""
    with Warehouse(spark, args.warehouse).writing() as writer:
        result = quarantine.quarantine_then_publish(writer)
    _write_or_show(result.judged.filter("violations IS NOT NULL"), args.output)
    return result.rebuild.published


def _audit(spark: SparkSession, args: Arguments) -> bool:
    """Validate the published tables against the current raw layer."""
    return publish.audit_published(Warehouse(spark, args.warehouse).snapshot()).passed


def _unlock(spark: SparkSession, args: Arguments) -> None:
    """Force-release a crashed writer's lock. If that writer is still running, its next commit fails."""
    with Warehouse(spark, args.warehouse).writing(lease=timedelta(0)):
        log.info("Unlocked %s", args.warehouse)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's JSON or one of the CSV exports to a new folder."""
    analytics = load_analytics(spark, args.location).within(
        tours=args.tours, seasons=args.seasons
    )
    if args.kind in _CSV_EXPORTERS:
        order = [By.named(args.sort_by, args.descending)] if args.sort_by else []
        _CSV_EXPORTERS[args.kind](analytics, args.folder, args.term, order)
    elif args.term or args.sort_by:
        raise argparse.ArgumentTypeError(
            "Only the CSV exports can be searched and sorted."
        )
    else:
        exports.export_dashboard(analytics, args.folder)


def _dashboard(spark: SparkSession, args: Arguments) -> bool:
    """Export the dashboard's JSON again if the published data has changed since the last export."""
    outcome = DashboardExports(spark, args.exports).refresh(
        Warehouse(spark, args.warehouse).snapshot()
    )
    log.info("The dashboard's refresh ended as %s", outcome)
    return outcome != "not_ready"


def _pages(spark: SparkSession, args: Arguments) -> None:
    """Write all event and player pages. Later runs rewrite only the pages whose results have changed."""
    PageReleases(spark, args.pages).refresh(
        load_analytics(spark, args.location).within(tours=args.tours)
    )


def _event(spark: SparkSession, args: Arguments) -> None:
    """Print one event's page as JSON."""
    _print_json(_load_release(spark, args).open_event(args.tour, args.season, args.id))


def _player(spark: SparkSession, args: Arguments) -> None:
    """Print one player's profile as JSON, and show or write their history."""
    page = _load_release(spark, args).open_player(args.tour, args.id)
    _print_json(page.profile)
    _write_or_show(page.history, args.output)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query."""
    query = all_queries()[args.name]
    defaults = {"as_of": args.as_of, "season": args.season or str(args.as_of.year)}
    _, _, *query_params = inspect.signature(query).parameters.values()
    param_types = {param.name: param.annotation for param in query_params}
    kwargs = {name: value for name, value in defaults.items() if name in param_types}
    for name, text in args.set:
        try:
            kwargs[name] = _parse_value(text, param_types[name])
        except (KeyError, ValueError):
            valid_names = ", ".join(param_types) or "nothing"
            raise argparse.ArgumentTypeError(
                f"Cannot set {name} to {text!r}; {args.name} takes {valid_names}."
            ) from None
    _write_or_show(query(spark, args.location, **kwargs), args.output)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement over the analytics."""
    sql.register(load_analytics(spark, args.location))
    _write_or_show(spark.sql(args.statement, dict(args.bind)), args.output)


def _open_inbox(spark: SparkSession, args: Arguments) -> ResponseSource:
    return (
        Landing(spark, args.inbox)
        if args.format == "json"
        else Snapshot.of_folder(spark, args.inbox)
    )


def _load_release(spark: SparkSession, args: Arguments) -> Release:
    if release := PageReleases(spark, args.pages).current():
        return release
    raise NothingPublished(f"The pages command has not written to {args.pages} yet.")


def _parse_value(text: str, param_type: object) -> object:
    if param_type == Collection[str]:
        return text.split(",")
    if param_type in (bool, bool | None):
        return _BOOLEAN_VALUES[text]
    return {int: int, date: date.fromisoformat}.get(param_type, str)(text)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _print_json(document: dict | None) -> None:
    print(json.dumps(document, default=str, ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "warehouse": {"help": "root folder of the warehouse"},
        "location": {
            "help": "a warehouse, or a folder with one <table>.parquet per table"
        },
        "inbox": {"help": "folder of saved responses"},
        "feed": {"choices": ["primary", "league"]},
        "arrivals": {"help": "folder in which response files arrive"},
        "progress": {"help": "folder in which the stream saves its progress"},
        "kind": {"choices": ["dashboard", *_CSV_EXPORTERS]},
        "folder": {"help": "new folder to write to"},
        "exports": {"help": "folder that holds the dashboard's successive exports"},
        "pages": {"help": "folder that holds the successive releases of the pages"},
        "tour": {"help": "tour or league id"},
        "season": {"help": "year of the season"},
        "id": {"help": "of the tournament or player"},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "statement": {"help": "SQL text, with :name for bound values"},
        "--inbox": {"help": "folder of saved responses"},
        "--adopt": {"help": "folder of stored tables to link, not copy"},
        "--format": {
            "choices": ["parquet", "json"],
            "default": "parquet",
            "help": "of the saved responses",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "the day to take as today",
        },
        "--season": {"help": "by default the year of --as-of"},
        "--seasons": {"nargs": "+", "help": "by default all"},
        "--tours": {"nargs": "+", "help": "tour or league ids, by default all"},
        "--limit": {
            "type": int,
            "help": "pending events to attempt per tour and season",
        },
        "--apply": {
            "action": "store_true",
            "help": "load the corrections instead of listing them",
        },
        "--retry-failed": {
            "action": "store_true",
            "help": "give failed events another chance",
        },
        "--refresh-schedules": {
            "action": "store_true",
            "help": "replace cached schedules with the newest saved",
        },
        "--bind": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("NAME", "VALUE"),
        },
        "--set": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("NAME", "VALUE"),
            "help": "an argument of the query, such as: term van, page 2, seasons 2023,2025 or descending true",
        },
        "--term": {"default": "", "help": "keep the names that contain this"},
        "--sort-by": {
            "help": "a column of the standings or results, such as top_10_rate or score_to_par"
        },
        "--descending": {"action": "store_true", "help": "sort from the highest value"},
        "--output": {
            "help": "write all rows as Parquet here instead of showing the first"
        },
    }
    commands: dict[Callable, str] = {
        _init: "warehouse --adopt",
        _refresh: "warehouse inbox --format --season --as-of --refresh-schedules",
        _backfill: "feed warehouse inbox --format --seasons --tours --as-of --limit --retry-failed --refresh-schedules",
        _stream: "feed warehouse inbox arrivals progress --format --as-of --refresh-schedules",
        _snapshot: "warehouse inbox --format",
        _rebuild: "warehouse --inbox --format",
        _corrections: "warehouse inbox --format --seasons --tours --apply --output",
        _impact: "warehouse inbox --format --seasons --tours --output",
        _quarantine: "warehouse --output",
        _audit: "warehouse",
        _unlock: "warehouse",
        _export: "kind location folder --tours --seasons --term --sort-by --descending",
        _dashboard: "warehouse exports",
        _pages: "location pages --tours",
        _event: "pages tour season id",
        _player: "pages tour id --output",
        _query: "name location --season --as-of --set --output",
        _sql: "location statement --bind --output",
    }
    parser = argparse.ArgumentParser(prog="tourlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **options[name])
    return parser
