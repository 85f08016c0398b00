"""Reports on the road network and the ping files.

Each function takes ``(spark, source_dir)``; the ``*_SQL`` constants state the same results
in SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlink.functions import geo, timefn
from slowlink.operators import scoring, spatial
from slowlink.params import DEFAULT, Params
from slowlink.plans.chain_sql import (ACCIDENT_EVENTS, LINKS, TM_X, TM_Y, epoch_of,
                                      link_distances)
from slowlink.sources import accidents as acc
from slowlink.sources import incidents as inc
from slowlink.sources import links as lk
from slowlink.sources import pings as pg
from slowlink.sources.tables import read_table


def ingest_road_links(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Links with ordered vertex lists; links without usable geometry are set aside."""
    return lk.parse_links(read_table(spark, source_dir, "road_links"))


INGEST_ROAD_LINKS_SQL = (f"WITH {LINKS}\nSELECT link_id, road_rank, sido_id, sgg_id, pts, "
                         "CAST(len(pts) AS INTEGER) AS n_vertices FROM links")


def line_midpoint(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The point halfway along each road link, for map labels."""
    links = lk.link_geometry(read_table(spark, source_dir, "road_links"))
    mid = geo.polyline_midpoint(F.col("pts"))
    return links.select("link_id", mid["x"].alias("mid_x"), mid["y"].alias("mid_y"))


def link_bbox(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Each link's bounding box widened by the candidate radius."""
    links = lk.link_geometry(read_table(spark, source_dir, "road_links"))
    box = geo.polyline_bbox(F.col("pts"), params.radius_m)
    return links.select("link_id", box["min_x"].alias("min_x"), box["min_y"].alias("min_y"),
                        box["max_x"].alias("max_x"), box["max_y"].alias("max_y"))


LINK_BBOX_SQL = (f"WITH {LINKS}\nSELECT link_id, "
                 f"list_min(list_transform(pts, lambda p: p.x)) - {DEFAULT.radius_m} AS min_x, "
                 f"list_min(list_transform(pts, lambda p: p.y)) - {DEFAULT.radius_m} AS min_y, "
                 f"list_max(list_transform(pts, lambda p: p.x)) + {DEFAULT.radius_m} AS max_x, "
                 f"list_max(list_transform(pts, lambda p: p.y)) + {DEFAULT.radius_m} AS max_y "
                 "FROM links")


def ingest_ping_files(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The ping files as a typed table keyed by file day, without unmatched pings."""
    return pg.land_pings(read_table(spark, source_dir, "gps_pings"), params)


INGEST_PING_FILES_SQL = f"""
SELECT strptime(regexp_extract(src_file, 'alltraj_(\\d{{8}})', 1), '%Y%m%d')::DATE AS day,
       trip_id, point_time, point_x, point_y, CAST(link_id AS VARCHAR) AS link_id, speed
FROM gps_pings WHERE link_id <> {DEFAULT.unmatched_link}"""


def ping_quality_report(spark: SparkSession, source_dir: str,
                        params: Params = DEFAULT) -> DataFrame:
    """Per ping file: rows, repeated rows, unmatched, unknown links, late rows, null speeds.

    Rows are first reduced to distinct rows with their multiplicity (one shuffle of the ping
    table with map-side combining), so every count below is a sum over that reduction.
    """
    raw = read_table(spark, source_dir, "gps_pings")
    cols = raw.columns
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt"))
    known = (read_table(spark, source_dir, "road_links").select("link_id").distinct()
             .withColumn("known", F.lit(True)))
    rows = (distinct.withColumn("link_txt", F.col("link_id").cast("string"))
            .join(known.withColumnRenamed("link_id", "link_txt"), "link_txt", "left"))
    day = pg.file_day(F.col("src_file"))
    local = timefn.local_date_of_epoch(F.col("point_time"), params.utc_offset_s)
    unmatched = F.col("link_id") == params.unmatched_link

    def n_if(cond):
        return F.sum(F.when(cond, F.col("cnt")).otherwise(0)).cast("long")

    return rows.groupBy("src_file").agg(
        F.sum("cnt").cast("long").alias("rows"),
        F.sum(F.col("cnt") - 1).cast("long").alias("repeated"),
        n_if(unmatched).alias("unmatched"),
        n_if(~unmatched & F.col("known").isNull()).alias("unknown_link"),
        n_if(~local.eqNullSafe(day)).alias("late"),
        n_if(F.col("speed").isNull()).alias("null_speed"))


PING_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT *, count(*) AS cnt FROM gps_pings GROUP BY ALL),
k AS (SELECT DISTINCT link_id AS link_txt FROM road_links)
SELECT src_file, sum(cnt) AS rows, sum(cnt - 1) AS repeated,
       sum(CASE WHEN link_id = {DEFAULT.unmatched_link} THEN cnt ELSE 0 END) AS unmatched,
       sum(CASE WHEN link_id <> {DEFAULT.unmatched_link} AND k.link_txt IS NULL
                THEN cnt ELSE 0 END) AS unknown_link,
       sum(CASE WHEN CAST(floor((point_time + {DEFAULT.utc_offset_s}) / 86400) AS BIGINT)
                     IS DISTINCT FROM date_diff('day', DATE '1970-01-01',
                       strptime(regexp_extract(src_file, 'alltraj_(\\d{{8}})', 1), '%Y%m%d')::DATE)
                THEN cnt ELSE 0 END) AS late,
       sum(CASE WHEN speed IS NULL THEN cnt ELSE 0 END) AS null_speed
FROM d LEFT JOIN k ON k.link_txt = CAST(d.link_id AS VARCHAR) GROUP BY src_file"""


NETWORK_KEY = ("link_id", "day")


def network_slowest(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Slowest speed of each trip per link, local day and clock bin."""
    raw = read_table(spark, source_dir, "gps_pings")
    pings = (pg.matched_pings(raw, params)
             .select(F.col("link_num").cast("string").alias("link_id"), "trip_id", "speed",
                     timefn.local_date_of_epoch(F.col("point_time"), params.utc_offset_s)
                     .alias("day"),
                     (F.floor(F.col("point_time") / params.bin_s) * params.bin_s)
                     .cast("long").alias("bin_start")))
    return scoring.slowest_per_trip_bin(pings, NETWORK_KEY, "bin_start")


def _network_counts(spark: SparkSession, source_dir: str, params: Params) -> DataFrame:
    """How many trips had each slowest speed, per link, local day and clock bin."""
    slowest = network_slowest(spark, source_dir, params)
    return scoring.cluster_by(scoring.speed_counts(slowest, NETWORK_KEY, "bin_start"),
                              NETWORK_KEY)


def network_bin_scores(spark: SparkSession, source_dir: str,
                       params: Params = DEFAULT) -> DataFrame:
    """Score of every link in every clock 10-minute bin of every local day."""
    counts = _network_counts(spark, source_dir, params)
    medians = scoring.bin_medians(counts, NETWORK_KEY, "bin_start")
    quantiles = scoring.window_quantile(counts, params, NETWORK_KEY)
    return scoring.link_bin_scores(medians, quantiles, NETWORK_KEY, "bin_start")


NETWORK_BINS = f"""
p AS (
  SELECT CAST(link_id AS VARCHAR) AS link_id, trip_id, speed,
         DATE '1970-01-01' + CAST(floor((point_time + {DEFAULT.utc_offset_s}) / 86400) AS INTEGER) AS day,
         CAST(floor(point_time / {DEFAULT.bin_s}) * {DEFAULT.bin_s} AS BIGINT) AS bin_start
  FROM gps_pings WHERE link_id <> {DEFAULT.unmatched_link} AND speed IS NOT NULL),
slow AS (SELECT link_id, day, trip_id, bin_start, min(speed) AS speed FROM p GROUP BY ALL),
med AS (
  SELECT link_id, day, bin_start, count(*) AS trips,
         (list_sort(list(speed))[CAST(floor((count(*) + 1) / 2) AS BIGINT)]
          + list_sort(list(speed))[CAST(floor(count(*) / 2) + 1 AS BIGINT)]) / 2.0 AS median
  FROM slow GROUP BY ALL),
q AS (
  SELECT link_id, day, speed AS p95 FROM (
    SELECT *, row_number() OVER (PARTITION BY link_id, day ORDER BY speed) AS rn,
           count(*) OVER (PARTITION BY link_id, day) AS n FROM slow)
  WHERE rn = least(floor(n * {DEFAULT.quantile}), n - 1) + 1),
scored AS (
  SELECT m.link_id, m.day, m.bin_start, m.trips, m.median, q.p95,
         CASE WHEN q.p95 = 0 THEN NULL ELSE m.median / q.p95 END AS score
  FROM med m JOIN q USING (link_id, day))"""

NETWORK_BIN_SCORES_SQL = (f"WITH {NETWORK_BINS}\n"
                          "SELECT link_id, day, bin_start, median, p95, score FROM scored")


def network_medians(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Trips and median speed of every link in every clock bin of every local day."""
    return scoring.bin_medians(_network_counts(spark, source_dir, params), NETWORK_KEY, "bin_start")


def clock_bin(bin_start: Column, params: Params) -> Column:
    """Index of a bin within its local day."""
    seconds = F.pmod(bin_start + params.utc_offset_s, F.lit(timefn.DAY_S))
    return F.floor(seconds / params.bin_s).cast("int")


def link_speed_profile(spark: SparkSession, source_dir: str,
                       params: Params = DEFAULT) -> DataFrame:
    """Each link's normal speed by week, weekday and clock bin (see :func:`speed_profile`)."""
    return speed_profile(network_medians(spark, source_dir, params), params)


def speed_profile(medians: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Each link's normal speed by week, weekday and clock bin: the median over the days that
    an accident on that weekday is compared with, so its own traffic does not count.

    A week has at most five such days, so they are gathered once and read for all weekdays.
    """
    days = (medians.where(F.weekday("day") < 5)
            .groupBy("link_id", timefn.week_monday(F.col("day")).alias("week"),
                     clock_bin(F.col("bin_start"), params).alias("clock_bin"))
            .agg(F.collect_list(F.struct("median", (F.weekday("day") + 1).alias("weekday")))
                 .alias("days")))
    others = F.array_sort(F.transform(
        F.filter("days", lambda d: d["weekday"] != F.col("weekday")), lambda d: d["median"]))
    n = F.col("n_days")
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return (days.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
            .withColumn("others", others).withColumn("n_days", F.size("others").cast("long"))
            .where(n > 0)
            .select("link_id", "week", "weekday", "clock_bin", "n_days",
                    ((F.col("others")[low] + F.col("others")[high]) / 2).alias("speed")))


LINK_SPEED_PROFILE_SQL = f"""
WITH {NETWORK_BINS}
SELECT link_id, day - CAST(isodow(day) - 1 AS INTEGER) AS week, CAST(w.weekday AS INTEGER) AS weekday,
       CAST(floor(((bin_start + {DEFAULT.utc_offset_s}) % 86400) / {DEFAULT.bin_s}) AS INTEGER)
         AS clock_bin,
       count(*) AS n_days, median(median) AS speed
FROM med CROSS JOIN range(1, 8) AS w(weekday)
WHERE isodow(day) <= 5 AND isodow(day) <> w.weekday GROUP BY ALL"""


def _reported_bins(spark: SparkSession, source_dir: str, params: Params) -> DataFrame:
    """(link_id, bin_start) of the clock bins after an accident or incident near the link."""
    events = acc.accident_events(read_table(spark, source_dir, "accidents"), params)
    incidents = inc.incident_hours(read_table(spark, source_dir, "incidents"), params)
    points = events.select("t0", "x", "y").unionByName(incidents).where("t0 is not null")
    near = spatial.links_within(points, lk.link_geometry(read_table(spark, source_dir, "road_links")),
                                params.radius_m, keys=["t0"], params=params)
    first = (F.ceil(F.col("t0") / params.bin_s) * params.bin_s).cast("long")
    bins = F.sequence(first, F.col("t0") + params.after_s - 1, F.lit(params.bin_s).cast("long"))
    return near.select("link_id", F.explode(bins).alias("bin_start")).distinct()


def network_slowdowns(spark: SparkSession, source_dir: str,
                      params: Params = DEFAULT) -> DataFrame:
    """Sudden slowdowns anywhere on the network: bins whose score falls to the next bin, with
    the z-score of the drop among those of the week's other weekdays at that clock time, and
    whether an accident or incident was reported near the link in the time before.

    Only bins with enough trips count. The drops of a week, at most seven, are gathered once.
    """
    counts = _network_counts(spark, source_dir, params)
    scored = (scoring.bin_medians(counts, NETWORK_KEY, "bin_start")
              .join(scoring.window_quantile(counts, params, NETWORK_KEY), list(NETWORK_KEY))
              .withColumn("score", F.try_divide("median", "p95"))
              .where((F.col("trips") > params.min_trips) & F.col("score").isNotNull()))
    following = F.lead(F.struct("bin_start", "score")).over(
        Window.partitionBy(*NETWORK_KEY).orderBy("bin_start"))
    drops = (scored.withColumn("next", following)
             .where(F.col("next.bin_start") == F.col("bin_start") + params.bin_s)
             .select("link_id", "day", "bin_start",
                     ((F.col("score") - F.col("next.score")) * params.score_scale).alias("drop")))
    weeks = (drops.groupBy("link_id", timefn.week_monday(F.col("day")).alias("week"),
                           clock_bin(F.col("bin_start"), params).alias("clock_bin"))
             .agg(F.collect_list(F.struct("day", "bin_start", "drop")).alias("days")))
    # distances from the day's own drop (0 for itself): equal drops give a deviation of exactly 0
    away = F.transform(
        F.filter("days", lambda d: (F.weekday(d["day"]) < 5) & (d["day"] != F.col("own.day"))),
        lambda d: d["drop"] - F.col("own.drop"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    mean, n = F.col("mean"), F.size("away") + 1
    squares = total(F.transform("away", lambda v: (v - mean) * (v - mean))) + mean * mean
    rated = (weeks.withColumn("own", F.explode("days")).where("own.drop > 0")
             .withColumn("away", away).where(F.size("away") > 0)
             .withColumn("mean", total(F.col("away")) / n)
             .select("link_id", "own.day", "own.bin_start", F.col("own.drop").alias("score_drop"),
                     F.try_divide(-mean, F.sqrt(squares / (n - 1))).alias("z")))
    reported = _reported_bins(spark, source_dir, params).withColumn("reported", F.lit(True))
    return (rated.join(reported, ["link_id", "bin_start"], "left")
            .select("link_id", "day", "bin_start", "score_drop", "z",
                    F.coalesce("reported", F.lit(False)).alias("reported")))


NETWORK_SLOWDOWNS_SQL = f"""
WITH {NETWORK_BINS},{ACCIDENT_EVENTS},{LINKS},
busy AS (SELECT * FROM scored WHERE trips > {DEFAULT.min_trips} AND score IS NOT NULL),
drops AS (
  SELECT a.link_id, a.day, a.bin_start, (a.score - b.score) * {DEFAULT.score_scale} AS score_drop
  FROM busy a JOIN busy b ON b.link_id = a.link_id AND b.day = a.day
   AND b.bin_start = a.bin_start + {DEFAULT.bin_s}),
compared AS (
  SELECT a.link_id, a.day, a.bin_start, a.score_drop, b.score_drop AS other
  FROM drops a JOIN drops b ON b.link_id = a.link_id
   AND date_trunc('week', b.day) = date_trunc('week', a.day)
   AND (b.bin_start - a.bin_start) % 86400 = 0 AND (b.day = a.day OR isodow(b.day) <= 5)
  WHERE a.score_drop > 0),
rated AS (
  SELECT link_id, day, bin_start, score_drop,
         CASE WHEN stddev_samp(other) > 0 THEN (score_drop - avg(other)) / stddev_samp(other) END
           AS z
  FROM compared GROUP BY link_id, day, bin_start, score_drop HAVING count(*) > 1),
points AS (
  SELECT t0, x, y FROM events
  UNION ALL
  SELECT {epoch_of("TRY_CAST(substr(occur_ts, 1, 10) AS DATE)",
                   "TRY_CAST(substr(occur_ts, 12, 2) AS INTEGER)")}, {TM_X}, {TM_Y}
  FROM incidents),
near AS ({link_distances("points", DEFAULT.radius_m, "t0")})
SELECT link_id, day, bin_start, score_drop, z,
       EXISTS (SELECT 1 FROM near n WHERE n.link_id = r.link_id AND n.t0 <= r.bin_start
               AND r.bin_start < n.t0 + {DEFAULT.after_s}) AS reported
FROM rated r"""
