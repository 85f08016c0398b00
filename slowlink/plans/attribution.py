"""Attribution of events to road links, all events in one job.

Events near a link share its windows: what is measured in a window depends on the link and the
hour alone, so it is measured once for each link and hour, however many events look at it. Windows
start on the hour and last two, so a ping counts in three of them at most.

What follows, up to a link's result score, depends on one thing more: the bins in which any link of
the event has pings. Events with the same hour and the same such bins are *alike*, and one of them
stands for all. Only what a report returns is handed to every event.

The chain:

1. candidates: links within the radius of the event point (grid distance join);
2. days: the event date and the other weekdays of its ISO week, with the event hour;
3. pings within the window of each (link, hour) that some event has (bucketed equi-join);
4. slowest speed per (trip, bin), value counts, exact bin medians and window 95th percentiles;
5. scores = median / p95, and per link window the count of busy bins (sufficiency);
6. drops between adjacent present bins, statistics over the week, z-scores;
7. result score = max z from the event bin on; confidence and rank per event.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlink.operators import deltas, interval, ranking, scoring, spatial
from slowlink.params import DEFAULT, Params
from slowlink.session import materialize, materialize_clustered
from slowlink.sources import accidents as acc
from slowlink.sources import links as lk
from slowlink.sources import pings as pg
from slowlink.sources.tables import read_table


class SharedWindows:
    """The stages over ``profiles`` (``event_id, day_off, link_id, n, p95, bins``), each a lazy
    DataFrame; ``event_id`` is the event that stands for those like it."""

    def __init__(self, profiles: DataFrame, params: Params = DEFAULT):
        self.profiles = profiles
        self.params = params

    @cached_property
    def medians(self) -> DataFrame:
        return (self.profiles.select(*scoring.WINDOW_KEY, F.inline("bins"))
                .select(*scoring.WINDOW_KEY, "bin", "trips", "median"))

    @cached_property
    def quantiles(self) -> DataFrame:
        return self.profiles.select(*scoring.WINDOW_KEY, "n", "p95")

    @cached_property
    def scores(self) -> DataFrame:
        return (self.profiles.select(*scoring.WINDOW_KEY, "p95", F.inline("bins"))
                .select(*scoring.WINDOW_KEY, "bin", "median", "p95", "score"))

    @cached_property
    def busy(self) -> DataFrame:
        return scoring.busy_bin_counts(self.medians, self.params)

    @cached_property
    def diffs(self) -> DataFrame:
        return deltas.adjacent_bin_diffs(self.scores, self.params)

    @cached_property
    def summary(self) -> DataFrame:
        return deltas.diff_summary(self.diffs)

    @cached_property
    def delta(self) -> DataFrame:
        return deltas.delta_scores(self.summary)

    def results(self, column: str = "z") -> DataFrame:
        return deltas.result_scores(self.scores, self.delta, self.params, column=column)


class Attribution:
    """The attribution chain over ``events`` (``event_id, event_date, t0, x, y``), link
    geometry (``link_id, pts``) and matched pings (``trip_id, point_time, link_num, speed``).

    Every stage is a lazy DataFrame; Spark plans the stages a report uses as one job.
    """

    def __init__(self, events: DataFrame, links: DataFrame, pings: DataFrame | None,
                 params: Params = DEFAULT, window_pings: DataFrame | None = None):
        self.events = events
        self.links = links
        self.pings = pings
        self.params = params
        self._window_pings = window_pings

    @cached_property
    def candidates(self) -> DataFrame:
        return materialize(spatial.links_within(self.events, self.links, self.params.radius_m,
                                                params=self.params))

    @cached_property
    def days(self) -> DataFrame:
        return interval.event_days(self.events)

    @cached_property
    def windows(self) -> DataFrame:
        return interval.candidate_windows(self.days, self.candidates)

    def join_window_pings(self, pings: DataFrame) -> DataFrame:
        """Pings (``trip_id, point_time, link_num, speed``) inside the events' windows."""
        return interval.window_pings(self.windows, pings, self.params)

    @cached_property
    def window_pings(self) -> DataFrame:
        """Window pings: joined from ``pings``, or the ones given (e.g. staged by a stream)."""
        if self._window_pings is not None:
            return self._window_pings
        return self.join_window_pings(self.pings)

    @cached_property
    def slowest(self) -> DataFrame:
        return scoring.slowest_per_trip_bin(self.window_pings)

    def _profiles(self, window_pings: DataFrame, key: list[str]) -> DataFrame:
        slowest = scoring.slowest_per_trip_bin(window_pings, key)
        counts = materialize_clustered(scoring.speed_counts(slowest, key), key)
        return scoring.window_profiles(counts, self.params, key)

    @cached_property
    def _alike(self) -> tuple[SharedWindows, DataFrame | None]:
        """The shared windows, and ``event_id, like``: the event that stands for each event with
        pings (None when each stands for itself, as it does while the windows are few)."""
        if self._window_pings is not None:
            profiles = self._profiles(self._window_pings, list(scoring.WINDOW_KEY))
            return SharedWindows(materialize_clustered(profiles, ["event_id"]), self.params), None
        hour = ["link_id", "t0d"]
        days = self.days.distinct()
        if self.candidates.count() * scoring.MOST_DAYS <= self.params.broadcast_max_rows:
            windows = interval.candidate_windows(days, self.candidates)
            profiles = windows.drop("link_num").join(self._measured(windows), hour)
            # written bucketed by event: every later stage of an event reads its bucket in place
            profiles = materialize_clustered(
                profiles.select(*scoring.WINDOW_KEY, "n", "p95", "bins"), ["event_id"])
            return SharedWindows(profiles, self.params), None

        look = ["link_id", "start", "t0"]  # a link at the hour of some event, and on its other days
        days = materialize(days)
        starts = days.where("day_off = 0").select("event_id", F.col("date").alias("start"),
                                                  F.col("t0d").alias("t0"))
        offsets = days.join(starts, "event_id").select("start", "t0", "day_off", "t0d").distinct()
        pairs = interval.numeric_links(self.candidates).join(self._small(starts), "event_id")
        looks = materialize(pairs.select(*look, "link_num").distinct().join(offsets, ["start", "t0"]))
        measured = materialize_clustered(
            looks.drop("link_num").join(self._measured(looks), hour).drop("t0d"), look)

        present = materialize(measured.select(*look, "day_off", F.inline("bins")).groupBy(*look)
                              .agg(*scoring.present_bins(self.params)))
        bits = present.columns[len(look):]
        events = (pairs.join(self._small(present), look)
                  .groupBy("event_id", "start", "t0").agg(*[F.bit_or(b).alias(b) for b in bits]))
        same = Window.partitionBy("start", "t0", *bits)
        alike = materialize(events.select("event_id", "start", "t0",
                                          F.min("event_id").over(same).alias("like")))
        links = (self.candidates.select("event_id", "link_id").join(self._small(alike), "event_id")
                 .select(F.col("like").alias("event_id"), *look).distinct())
        # bucketed by link too, since many events may be alike
        profiles = materialize_clustered(
            links.join(measured, look).select(*scoring.WINDOW_KEY, "n", "p95", "bins"),
            ["event_id", "link_id"])
        return SharedWindows(profiles, self.params), alike.select("event_id", "like")

    def _measured(self, windows: DataFrame) -> DataFrame:
        """``link_id, t0d, n, p95, bins`` of each link and hour in ``windows`` that has pings."""
        hour = ["link_id", "t0d"]
        hours = materialize(windows.select(*hour, "link_num").distinct())
        return self._profiles(interval.window_pings(hours, self.pings, self.params, hour), hour)

    def _by_event(self, rows: DataFrame) -> DataFrame:
        """``rows`` with each event in one partition, as the profiles are while the windows are few."""
        return rows if self._alike[1] is None else materialize_clustered(rows, ["event_id"])

    def _small(self, rows: DataFrame) -> DataFrame:
        """Materialized ``rows``, to be broadcast if they are few: the other side of their join, a
        row for each event and link, is then not shuffled."""
        return F.broadcast(rows) if rows.count() <= self.params.broadcast_max_rows else rows

    @property
    def shared(self) -> SharedWindows:
        """The stages for one event of those that are alike; see :meth:`for_events`."""
        return self._alike[0]

    def for_events(self, rows: DataFrame) -> DataFrame:
        """Rows of the shared windows (``event_id, link_id, ...``), for every event near the link."""
        alike = self._alike[1]
        if alike is None:
            return rows
        pairs = self.candidates.select("event_id", "link_id").join(self._small(alike), "event_id")
        return (pairs.join(rows.withColumnRenamed("event_id", "like"), ["like", "link_id"])
                .select(*rows.columns))

    def _bins_for_events(self, rows: DataFrame) -> DataFrame:
        """As :meth:`for_events`, for many rows of an event and link: they meet each event near the
        link as one list, so the join makes one row for each event and link, not one for each bin."""
        if self._alike[1] is None:
            return rows
        values = [c for c in rows.columns if c not in ("event_id", "link_id")]
        lists = rows.groupBy("event_id", "link_id").agg(
            F.collect_list(F.struct(*values)).alias("values"))
        return (self.for_events(lists).select("event_id", "link_id", F.inline("values"))
                .select(*rows.columns))

    @cached_property
    def medians(self) -> DataFrame:
        return self._bins_for_events(self.shared.medians)

    @cached_property
    def quantiles(self) -> DataFrame:
        return self.for_events(self.shared.quantiles)

    @cached_property
    def scores(self) -> DataFrame:
        return self._bins_for_events(self.shared.scores)

    @cached_property
    def busy(self) -> DataFrame:
        return self.for_events(self.shared.busy)

    @cached_property
    def sufficient(self) -> DataFrame:
        return self.for_events(scoring.sufficient_links(self.shared.busy, self.params))

    @cached_property
    def coverage(self) -> DataFrame:
        """``event_id, day_off, n_candidates, n_no_pings, n_thin, n_sufficient, is_valid`` of every
        event day."""
        counts = self._by_event(scoring.sufficiency_counts(self.busy, self.params))
        return scoring.event_coverage(self.days, self.candidates, counts)

    @cached_property
    def validity(self) -> DataFrame:
        return self.coverage.drop("n_no_pings", "n_thin")

    @cached_property
    def diffs(self) -> DataFrame:
        return self._bins_for_events(self.shared.diffs)

    @cached_property
    def stats(self) -> DataFrame:
        return self._bins_for_events(deltas.diff_stats(self.shared.summary))

    @cached_property
    def delta(self) -> DataFrame:
        return self._bins_for_events(self.shared.delta)

    def _results(self, column: str = "z") -> DataFrame:
        return self._by_event(self.for_events(self.shared.results(column)))

    @cached_property
    def results(self) -> DataFrame:
        return self._results()

    @cached_property
    def ranked(self) -> DataFrame:
        """``event_id, link_id, result_score, confidence, rank``."""
        return ranking.with_rank(ranking.with_confidence(self.results, self.params))

    def with_validity(self, ranked: DataFrame) -> DataFrame:
        """Ranked links with the event-day validity of their event."""
        valid0 = self.validity.filter(F.col("day_off") == 0).select("event_id", "is_valid")
        return (ranked.join(valid0, "event_id", "left")
                .select("event_id", "link_id", "result_score", "confidence",
                        F.col("rank").cast("int").alias("rank"), "is_valid"))

    @cached_property
    def attributed(self) -> DataFrame:
        """``event_id, link_id, result_score, confidence, rank, is_valid``."""
        return self.with_validity(self.ranked)

    @cached_property
    def attributed_basic(self) -> DataFrame:
        """As :attr:`attributed`, with each link scored by its largest basic ratio
        (a - mean) / a from the event bin on instead of the z-score."""
        return self.with_validity(
            ranking.with_rank(ranking.with_confidence(self._results("basic"), self.params)))


def accident_attribution(spark: SparkSession, source_dir: str, params: Params = DEFAULT,
                         events: DataFrame | None = None, landed: str | None = None) -> Attribution:
    """The chain over the accidents (or only ``events``), road links and pings of a folder.

    ``landed`` names a landed ping table to read in place of the folder's pings."""
    if events is None:
        events = acc.accident_events(read_table(spark, source_dir, "accidents"), params)
    links = lk.link_geometry(read_table(spark, source_dir, "road_links"))
    raw = (read_table(spark, source_dir, "gps_pings") if landed is None
           else spark.read.schema(pg.LANDED_SCHEMA).parquet(landed)
           .withColumn("link_id", F.col("link_id").cast("long")))
    pings = pg.matched_pings(raw, params)
    return Attribution(events, links, pings, params)
