"""How far an accident's congestion spread through the road network, and the time it cost.

A cell is a link in a clock bin of ten minutes. It is slow when its median speed is below half the
link's normal speed. From its most likely link an accident reaches slow cells forward in time and
upstream, against the direction of travel, as a queue grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlink.functions import timefn
from slowlink.operators import ranking
from slowlink.params import DEFAULT, Params
from slowlink.plans import network_reports as net
from slowlink.plans.attribution import accident_attribution
from slowlink.session import materialize, materialize_clustered, work_tables_removed
from slowlink.sources import links as lk
from slowlink.sources.tables import read_table

SLOW_SHARE = 0.5


def slow_cells(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """``link_id, bin_start, run_end, trips, median, normal`` of every slow cell of the network;
    ``run_end`` is the last bin of the unbroken run of slow bins that the cell is in."""
    with work_tables_removed(spark):
        # by link: the profile, the join with it and the runs need no further shuffle of the pings
        medians = materialize_clustered(net.network_medians(spark, source_dir, params), ["link_id"])
        cells = medians.select(
            "link_id", "bin_start", "trips", "median", timefn.week_monday(F.col("day")).alias("week"),
            (F.weekday("day") + 1).alias("weekday"),
            net.clock_bin(F.col("bin_start"), params).alias("clock_bin"))
        normal = net.speed_profile(medians, params).withColumnRenamed("speed", "normal")
        slow = (cells.join(normal, ["link_id", "week", "weekday", "clock_bin"])
                .where(F.col("median") < F.col("normal") * SLOW_SHARE))
        by_time = Window.partitionBy("link_id").orderBy("bin_start")
        run = F.col("bin_start") - F.row_number().over(by_time) * params.bin_s
        return materialize(
            slow.withColumn("run", run)
            .withColumn("run_end", F.max("bin_start").over(Window.partitionBy("link_id", "run")))
            .select("link_id", "bin_start", "run_end", "trips", "median", "normal"))


def feeding_links(links: DataFrame) -> DataFrame:
    """``link_id, feeder``: links whose last vertex is the link's first, its own opposite
    direction left out. ``links`` has ``link_id, pts``."""
    down = links.select("link_id", F.col("pts")[0].alias("node"), "pts")
    up = links.select(F.col("link_id").alias("feeder"), F.element_at("pts", -1).alias("node"),
                      F.reverse("pts").alias("back"))
    return down.join(up, "node").where(F.col("pts") != F.col("back")).select("link_id", "feeder")


def spread_upstream(seeds: DataFrame, cells: DataFrame, feeds: DataFrame,
                    bin_s: int = DEFAULT.bin_s) -> DataFrame:
    """``event_id, link_id, run_end, first_bin, hops``: the part of each run of slow bins that an
    event reaches, from ``first_bin`` to ``run_end``, and the fewest feeding steps to it.

    ``seeds`` has ``event_id, link_id, bin_start``. Whoever reaches a slow bin reaches the rest of
    its run, so a run is known by its first reached bin, and each round makes one step upstream
    from the runs that the last round reached first or earlier. There are as many rounds as steps
    to the end of the longest queue.
    """
    key = ["event_id", "link_id", "run_end"]
    ends = cells.select("link_id", "bin_start", "run_end")

    def enter(reached: DataFrame, hops: int) -> DataFrame:
        return (reached.join(ends, ["link_id", "bin_start"]).groupBy(*key)
                .agg(F.min("bin_start").alias("first_bin"))
                .withColumn("hops", F.lit(hops)))

    known = materialize(enter(seeds, 0).withColumn("news", F.lit(True)))
    hops = 0
    while not known.where("news").isEmpty():
        hops += 1
        bins = F.sequence("first_bin", F.col("run_end") + bin_s, F.lit(bin_s).cast("long"))
        upstream = (known.where("news").join(feeds, "link_id")
                    .select("event_id", F.col("feeder").alias("link_id"),
                            F.explode(bins).alias("bin_start")))
        before = F.min(F.when(~F.col("fresh"), F.col("first_bin")))
        known = materialize(
            known.drop("news").withColumn("fresh", F.lit(False))
            .unionByName(enter(upstream, hops).withColumn("fresh", F.lit(True)))
            .groupBy(*key)
            .agg(F.min("first_bin").alias("first_bin"), F.min("hops").alias("hops"),
                 F.coalesce(F.min("first_bin") < before, F.lit(True)).alias("news")))
    return known.drop("news")


def _reached(spark: SparkSession, source_dir: str,
             params: Params) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The accidents with their ``queue``, the slow cells, and the runs of them that each queue
    reaches (its id as ``event_id``). A queue starts at a link and an hour, and accidents with the
    same most likely link and hour share it; those without such a link have none."""
    a = accident_attribution(spark, source_dir, params)
    cells = slow_cells(spark, source_dir, params)
    first = (F.ceil(F.col("t0") / params.bin_s) * params.bin_s).cast("long")
    bins = F.sequence(first, F.col("t0") + params.after_s - 1, F.lit(params.bin_s).cast("long"))
    best = ranking.best_links(a.ranked).select("event_id", "link_id")
    events = materialize(
        a.events.select("event_id", "t0").join(best, "event_id", "left")
        .withColumn("queue", F.when(F.col("link_id").isNotNull(), F.concat_ws(":", "t0", "link_id"))))
    seeds = (events.where("queue is not null").select("queue", "link_id", "t0").distinct()
             .select(F.col("queue").alias("event_id"), "link_id", F.explode(bins).alias("bin_start")))
    slow = cells.select("link_id").distinct()  # others neither hold nor pass on a queue
    feeds = materialize(feeding_links(a.links.join(slow, "link_id", "left_semi")))
    return events.select("event_id", "queue"), cells, spread_upstream(seeds, cells, feeds, params.bin_s)


def accident_congestion_spread(spark: SparkSession, source_dir: str,
                               params: Params = DEFAULT) -> DataFrame:
    """The links that each accident's congestion reached: how many links upstream of its most
    likely link, from when to when, and for how many bins. Accidents without any have no row."""
    events, _, runs = _reached(spark, source_dir, params)
    length = (F.col("run_end") - F.col("first_bin")) / params.bin_s + 1
    spread = runs.groupBy(F.col("event_id").alias("queue"), "link_id").agg(
        F.min("hops").alias("hops"), F.min("first_bin").alias("first_bin"),
        F.max("run_end").alias("last_bin"), F.sum(length.cast("long")).alias("bins"))
    return events.join(spread, "queue").drop("queue")


def accident_delay_cost(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The hours that probe vehicles lost in each accident's congestion, and how many there were.

    A trip loses the time its link takes at the cell's median speed over that at normal speed, at
    most the length of the bin. A cell that several accidents reach counts in full for each.
    """
    events, cells, runs = _reached(spark, source_dir, params)
    lengths = read_table(spark, source_dir, "road_links").select("link_id", "length_m")
    slower = F.try_divide(F.lit(1.0), "median") - F.try_divide(F.lit(1.0), "normal")
    lost = F.when(F.col("median") > 0, F.least(3.6 * F.col("length_m") * slower,
                                               F.lit(float(params.bin_s)))).otherwise(params.bin_s)
    reached = materialize(
        runs.select("event_id", "link_id", "run_end", "first_bin")
        .join(cells, ["link_id", "run_end"]).where("bin_start >= first_bin")
        .join(lengths, "link_id")
        .select("event_id", "link_id", "bin_start", (F.col("trips") * lost).alias("lost_s")))
    hours = reached.groupBy("event_id").agg((F.sum("lost_s") / 3600).alias("lost_hours"))
    slowest = net.network_slowest(spark, source_dir, params)
    trips = (slowest.join(reached, ["link_id", "bin_start"])
             .select("event_id", "trip_id").distinct()
             .groupBy("event_id").agg(F.count(F.lit(1)).alias("trips")))
    costs = hours.join(trips, "event_id", "left").withColumnRenamed("event_id", "queue")
    return (events.join(costs, "queue", "left")
            .select("event_id", F.coalesce("trips", F.lit(0).cast("long")).alias("trips"),
                    F.coalesce("lost_hours", F.lit(0.0)).alias("lost_hours")))
