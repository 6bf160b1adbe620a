"""Analytics DataFrames for a snapshot, derived from its raw layer or read from its published tables."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tourlake import schemas
from tourlake.operators import dimensions, records, results, standings
from tourlake.operators.parsing import Detail
from tourlake.operators.relational import filter_by_values, union_all
from tourlake.scratch import truncate_lineage, scratch_tables
from tourlake.session import run_in_parallel
from tourlake.sources.snapshot import Snapshot

_FEED_TABLES = (
    schemas.RAW_RESULTS,
    schemas.RESULT_CHECKPOINTS,
    schemas.RAW_LEAGUE_EVENTS,
    schemas.LEAGUE_CHECKPOINTS,
)


@dataclass(frozen=True)
class Analytics:
    """DataFrames derived lazily from the raw layer, whether or not they would pass the quality gate.

    Each use of a DataFrame reparses the raw JSON. Jobs that use several should go through ``staged``.
    """

    snapshot: Snapshot
    tours: Collection[str] | None = None
    seasons: Collection[str] | None = None
    tournaments: Collection[str] | None = None
    # Filter out raw documents that no checkpoint references before parsing. Triggers an eager checkpoint count.
    skip_strays: bool = False

    def read(self, table: schemas.Table) -> DataFrame:
        return self.snapshot.read(table)

    def within(
        self,
        *,
        tours: Collection[str] | None = None,
        seasons: Collection[str] | None = None,
        tournaments: Collection[str] | None = None,
    ) -> "Analytics":
        """Return a copy with results scoped to the given tours, seasons and tournament ids; ``None`` means all.

        Raw documents outside the scope are filtered out before parsing. Countries are not affected.
        """
        return replace(self, tours=tours, seasons=seasons, tournaments=tournaments)

    @contextmanager
    def staged(self, detail: Detail = Detail.NONE) -> Iterator["Analytics"]:
        """Parse both feeds once into scratch Parquet tables and yield analytics backed by them.

        ``detail`` and the current scope must cover everything used inside the ``with`` block. Loads that no complete
        checkpoint references are filtered out before parsing.
        """
        spark = self.snapshot.spark
        source = replace(self, skip_strays=True)
        league_source = source.within() if Detail.FLAGS in detail else source
        with scratch_tables(spark) as materialize:
            primary_df, league_df = run_in_parallel(
                spark,
                lambda: materialize(source.primary_results(detail)),
                lambda: materialize(league_source.league_results(detail)),
            )
            yield StagedAnalytics(
                self.snapshot,
                *self._scope,
                detail=detail,
                completed=primary_df,
                league=league_df,
            )

    def for_countries(self, detail: Detail = Detail.NONE) -> "Analytics":
        """Eagerly parse the league feed once, for reports that read both results and countries from it."""
        league_df = truncate_lineage(
            self.within().league_results(detail | Detail.FLAGS)
        )
        return _WithParsedLeague(self.snapshot, *self._scope, league=league_df)

    def current_records(self) -> DataFrame | None:
        """Return the currently visible raw records, or ``None`` if ``primary_results`` always matches them."""
        return None

    def completed_results(self, detail: Detail = Detail.NONE) -> DataFrame:
        """Return the primary feed's typed records with their raw payloads."""
        return self._completed(self.read(schemas.RAW_RESULTS), detail)

    def league_results(self, detail: Detail = Detail.NONE) -> DataFrame:
        """Return the league feed's competitors, typed like the primary feed's records."""
        raw_df = self.read(schemas.RAW_LEAGUE_EVENTS)
        checkpoints = self._scoped(
            self.read(schemas.LEAGUE_CHECKPOINTS), schemas.LEAGUE_EVENT_KEY
        )
        if self.skip_strays or any(self._scope):
            raw_df = results.prefilter_visible_events(
                raw_df, checkpoints, self._most_loads(schemas.LEAGUE_CHECKPOINTS)
            )
        return results.league_results(raw_df, checkpoints, detail)

    def primary_results(self, detail: Detail = Detail.NONE) -> DataFrame:
        return self.completed_results(detail).drop("payload", "end_date_text")

    def results(self, detail: Detail = Detail.NONE) -> DataFrame:
        """Return player and team results from both feeds, one row per leaderboard entry."""
        return union_all(self.primary_results(detail), self.league_results(detail))

    def entries(self, detail: Detail = Detail.NONE) -> DataFrame:
        """Return ``results`` with the keys, names and labels used in reports."""
        return results.select_entries(self.results(detail))

    def players(self, detail: Detail = Detail.NONE) -> DataFrame:
        return results.select_player_results(self.results(detail))

    def primary_players(self, detail: Detail = Detail.NONE) -> DataFrame:
        return results.select_player_results(self.primary_results(detail))

    def player_results(self) -> DataFrame:
        """Return ``players`` projected to the columns of the ``player_results`` table."""
        return self.players(Detail.ROUNDS_PLAYED).selectExpr(
            *schemas.PLAYER_RESULTS.columns
        )

    def teams(self) -> DataFrame:
        return results.select_team_results(
            self._completed(records.prefilter_teams(self.read(schemas.RAW_RESULTS)))
        )

    def rounds(self) -> DataFrame:
        return results.explode_rounds(self.primary_players(Detail.ROUNDS))

    def event_metadata(self) -> DataFrame:
        return records.event_metadata(self.completed_results(Detail.EVENT_FACTS))

    def season_summary(self) -> DataFrame:
        return standings.season_summary(self.players())

    def directory(self) -> DataFrame:
        return dimensions.build_player_directory(self.read(schemas.RAW_DIRECTORY))

    def league_countries(self) -> DataFrame:
        return dimensions.league_player_countries(
            self.within().league_results(Detail.FLAGS)
        )

    def countries(self) -> DataFrame:
        return dimensions.player_countries(self.directory(), self.league_countries())

    @property
    def _scope(self) -> tuple[Collection[str] | None, ...]:
        return self.tours, self.seasons, self.tournaments

    def _completed(self, raw_df: DataFrame, detail: Detail = Detail.NONE) -> DataFrame:
        checkpoints = self._scoped(self.read(schemas.RESULT_CHECKPOINTS))
        if self.seasons:
            raw_df = records.prefilter_seasons(raw_df, self.seasons)
        if self.skip_strays or any(self._scope):
            raw_df = records.prefilter_visible(
                raw_df, checkpoints, self._most_loads(schemas.RESULT_CHECKPOINTS)
            )
        return records.completed_results(raw_df, checkpoints, detail)

    def _most_loads(self, checkpoint_table: schemas.Table) -> int | None:
        return (
            self.snapshot.read_history(checkpoint_table).count()
            if self.skip_strays
            else None
        )

    def _scoped(
        self, df: DataFrame, key: Sequence[str] = schemas.EVENT_KEY
    ) -> DataFrame:
        return filter_by_values(df, **dict(zip(key, self._scope)))


@dataclass(frozen=True, kw_only=True)
class _WithParsedLeague(Analytics):
    league: DataFrame

    def for_countries(self, detail: Detail = Detail.NONE) -> Analytics:
        return self

    def league_results(self, detail: Detail = Detail.NONE) -> DataFrame:
        return self._scoped(self.league)


@dataclass(frozen=True, kw_only=True)
class StagedAnalytics(_WithParsedLeague):
    """Analytics backed by the scratch Parquet tables of ``Analytics.staged``, valid only while those tables exist."""

    detail: Detail
    completed: DataFrame

    @contextmanager
    def staged(self, detail: Detail = Detail.NONE) -> Iterator[Analytics]:
        yield self

    @contextmanager
    def caught_up(self, new_snapshot: Snapshot) -> Iterator[Analytics]:
        """Yield analytics incrementally updated to ``new_snapshot``, parsing only the newly loaded data.

        A load commits its raw rows under new ids together with its checkpoints, so an event without a new checkpoint
        is unchanged. After a compaction, new checkpoints cannot be identified, so everything is reparsed.
        """
        increment = new_snapshot.added_since(self.snapshot, *_FEED_TABLES)
        if increment is None:
            with Analytics(new_snapshot, *self._scope).staged(self.detail) as reparsed:
                yield reparsed
            return
        with scratch_tables(new_snapshot.spark) as materialize:

            def upsert_events(
                df: DataFrame,
                checkpoint_table: schemas.Table,
                parse: Callable[[Detail], DataFrame],
            ) -> DataFrame:
                if not increment.has(checkpoint_table):
                    return df
                new_checkpoints = increment.read_history(checkpoint_table)
                join_condition = [
                    df[left].eqNullSafe(new_checkpoints[right])
                    for left, right in zip(schemas.EVENT_KEY, checkpoint_table.key)
                ]
                return materialize(
                    union_all(
                        df.join(new_checkpoints, join_condition, "left_anti"),
                        parse(self.detail),
                    )
                )

            primary_df, league_df = run_in_parallel(
                new_snapshot.spark,
                lambda: upsert_events(
                    self.completed,
                    schemas.RESULT_CHECKPOINTS,
                    Analytics(increment).primary_results,
                ),
                lambda: upsert_events(
                    self.league,
                    schemas.LEAGUE_CHECKPOINTS,
                    Analytics(increment).league_results,
                ),
            )
            yield replace(
                self, snapshot=new_snapshot, completed=primary_df, league=league_df
            )

    def completed_results(self, detail: Detail = Detail.NONE) -> DataFrame:
        return self._scoped(self.completed)

    def teams(self) -> DataFrame:
        return results.select_team_results(self.completed_results())


class PublishedAnalytics(Analytics):
    """Analytics read from the typed Parquet tables of the last published rebuild, without parsing JSON.

    The tables are empty until a rebuild is published. ``completed_results`` and ``league_results`` still read
    from the raw layer.
    """

    @contextmanager
    def staged(self, detail: Detail = Detail.NONE) -> Iterator[Analytics]:
        yield self

    def for_countries(self, detail: Detail = Detail.NONE) -> Analytics:
        return self

    def current_records(self) -> DataFrame:
        keyed_records = records.with_event_key(self.read(schemas.RAW_RESULTS))
        return records.visible(keyed_records, self.read(schemas.RESULT_CHECKPOINTS))

    def players(self, detail: Detail = Detail.NONE) -> DataFrame:
        return self._scoped(self.read(schemas.PLAYER_RESULTS_WITH_ROUNDS))

    def primary_players(self, detail: Detail = Detail.NONE) -> DataFrame:
        return self.players().filter("feed = 'primary'")

    def teams(self) -> DataFrame:
        return self._scoped(self.read(schemas.TEAM_RESULTS))

    def results(self, detail: Detail = Detail.NONE) -> DataFrame:
        all_results = results.union_results(self.players(), self.teams())
        if Detail.EVENT_FACTS in detail:
            return all_results.join(
                self.event_metadata(), list(schemas.EVENT_KEY), "left"
            )
        return all_results

    def primary_results(self, detail: Detail = Detail.NONE) -> DataFrame:
        return self.results(detail).filter("feed = 'primary'")

    def event_metadata(self) -> DataFrame:
        return self._scoped(self.read(schemas.EVENT_METADATA))

    def season_summary(self) -> DataFrame:
        if self.tournaments is not None:
            return super().season_summary()
        return self._scoped(self.read(schemas.PLAYER_SEASON_SUMMARY))

    def directory(self) -> DataFrame:
        return self.read(schemas.PLAYER_DIRECTORY)

    def league_countries(self) -> DataFrame:
        return self.read(schemas.LEAGUE_PLAYER_COUNTRIES)
