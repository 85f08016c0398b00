"""Reports on the attribution of police accidents to road links.

Each function takes ``(spark, source_dir)`` and returns a DataFrame; the source folder holds
the ``accidents``, ``road_links`` and ``gps_pings`` tables. The ``*_SQL`` constants state the
same results in SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.operators import approx, deltas, ranking
from slowlink.params import DEFAULT, Params
from slowlink.plans.attribution import Attribution, accident_attribution
from slowlink.plans.chain_sql import accident_sql, epoch_of, link_distances
from slowlink.session import materialize
from slowlink.sources import accidents as acc
from slowlink.sources import links as lk
from slowlink.sources.tables import read_table
from slowlink.functions import timefn

SCORE_BINS = list(range(-3, 10))
DELTA_BINS = list(range(-3, 9))


def bin_label(b: int) -> str:
    """Column suffix of a bin: -3 → 'm3', 4 → '4'."""
    return f"m{-b}" if b < 0 else str(b)


def candidate_links(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Links within the candidate radius of every accident, with the distance."""
    return accident_attribution(spark, source_dir, params).candidates


CANDIDATE_LINKS_SQL = accident_sql("SELECT event_id, link_id, distance FROM cands")


def event_window_pings(spark: SparkSession, source_dir: str,
                       params: Params = DEFAULT) -> DataFrame:
    """Pings on each accident's candidate links from 30 min before to 90 min after, binned."""
    wp = accident_attribution(spark, source_dir, params).window_pings
    return (wp.filter(F.col("day_off") == 0)
            .select("event_id", "link_id", "trip_id", "point_time", "speed", "bin"))


EVENT_WINDOW_PINGS_SQL = accident_sql(
    "SELECT event_id, link_id, trip_id, point_time, speed, bin FROM wp WHERE day_off = 0")


def sibling_weekdays(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The other Monday-to-Friday dates of each accident's week, numbered 1.. ascending."""
    recs = acc.distinct_records(read_table(spark, source_dir, "accidents"))
    dated = recs.select(F.col("acdnt_no").alias("event_id"),
                        timefn.parse_local_date(F.col("acdnt_dd_dc")).alias("d"))
    return (dated.filter(F.col("d").isNotNull())
            .select("event_id", F.posexplode(timefn.sibling_weekdays(F.col("d")))
                    .alias("pos", "sib_date"))
            .select("event_id", "sib_date", (F.col("pos") + 1).cast("int").alias("day_off")))


SIBLING_WEEKDAYS_SQL = accident_sql("""
SELECT event_id, d AS sib_date,
       CAST(row_number() OVER (PARTITION BY event_id ORDER BY d) AS INTEGER) AS day_off
FROM (SELECT event_id, event_date,
             event_date - CAST(isodow(event_date) - 1 AS INTEGER) + CAST(k AS INTEGER) AS d
      FROM acc_parsed CROSS JOIN range(5) AS r(k) WHERE event_date IS NOT NULL)
WHERE d <> event_date""")


def sibling_window_pings(spark: SparkSession, source_dir: str,
                         params: Params = DEFAULT) -> DataFrame:
    """Pings on the candidate links in the same-hour windows of the comparison weekdays."""
    wp = accident_attribution(spark, source_dir, params).window_pings
    return (wp.filter(F.col("day_off") >= 1)
            .select("event_id", "day_off", "link_id", "trip_id", "point_time", "speed", "bin"))


SIBLING_WINDOW_PINGS_SQL = accident_sql(
    "SELECT event_id, day_off, link_id, trip_id, point_time, speed, bin FROM wp WHERE day_off >= 1")


def slowest_ping_per_trip_bin(spark: SparkSession, source_dir: str,
                              params: Params = DEFAULT) -> DataFrame:
    """Slowest speed of each trip on each candidate link in each bin, all comparison days."""
    return accident_attribution(spark, source_dir, params).slowest.select(
        "event_id", "day_off", "link_id", "trip_id", "bin", "speed")


SLOWEST_PING_PER_TRIP_BIN_SQL = accident_sql(
    "SELECT event_id, day_off, link_id, trip_id, bin, speed FROM slow")


def link_window_p95(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Nearest-rank 95th percentile of each candidate link's window values."""
    return accident_attribution(spark, source_dir, params).quantiles.select(
        "event_id", "day_off", "link_id", "n", "p95")


LINK_WINDOW_P95_SQL = accident_sql("SELECT event_id, day_off, link_id, n, p95 FROM q95")


def link_bin_score(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Median speed of each link and bin relative to the link's window 95th percentile."""
    return accident_attribution(spark, source_dir, params).scores


LINK_BIN_SCORE_SQL = accident_sql(
    "SELECT event_id, day_off, link_id, bin, median, p95, score FROM scores")


def trips_per_link_bin(spark: SparkSession, source_dir: str,
                       params: Params = DEFAULT) -> DataFrame:
    """Distinct trips per candidate link and bin of each window."""
    return accident_attribution(spark, source_dir, params).medians.select(
        "event_id", "day_off", "link_id", "bin", "trips")


TRIPS_PER_LINK_BIN_SQL = accident_sql(
    "SELECT event_id, day_off, link_id, bin, trips FROM med")


def sufficient_links(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Candidate link windows with enough busy bins for scoring."""
    return accident_attribution(spark, source_dir, params).sufficient


SUFFICIENT_LINKS_SQL = accident_sql("SELECT event_id, day_off, link_id, busy_bins FROM suff")


def event_validity(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per accident and day: candidates, sufficient candidates, and whether the day is usable."""
    return accident_attribution(spark, source_dir, params).validity


EVENT_VALIDITY_SQL = accident_sql(
    "SELECT event_id, day_off, n_candidates, n_sufficient, is_valid FROM validity")


def missing_links(a: Attribution) -> DataFrame:
    busy0 = a.busy.filter(F.col("day_off") == 0).select("event_id", "link_id", "busy_bins")
    return (a.candidates.select("event_id", "link_id")
            .join(busy0, ["event_id", "link_id"], "left")
            .select("event_id", "link_id",
                    F.coalesce("busy_bins", F.lit(0)).cast("long").alias("busy_bins"))
            .filter(F.col("busy_bins") < a.params.min_busy_bins))


def missing_sufficient_links(spark: SparkSession, source_dir: str,
                             params: Params = DEFAULT) -> DataFrame:
    """Candidate links of each accident that lack enough probe data on the accident day."""
    a = accident_attribution(spark, source_dir, params)
    a.days = a.days.where("day_off = 0")  # no window of the other days is computed
    return missing_links(a)


MISSING_SUFFICIENT_LINKS_SQL = accident_sql(f"""
SELECT c.event_id, c.link_id, coalesce(b.busy_bins, 0) AS busy_bins
FROM cands c LEFT JOIN busy b ON b.event_id = c.event_id AND b.link_id = c.link_id
 AND b.day_off = 0
WHERE coalesce(b.busy_bins, 0) < {DEFAULT.min_busy_bins}""")


def candidate_coverage_report(spark: SparkSession, source_dir: str,
                              params: Params = DEFAULT) -> DataFrame:
    """Why an accident day is usable or not: its candidate links without any ping in the
    window, with pings but too few busy bins, and with enough probe data. One row per accident
    day, also for accidents without candidates (all counts 0)."""
    return accident_attribution(spark, source_dir, params).coverage


CANDIDATE_COVERAGE_REPORT_SQL = accident_sql(f"""
SELECT d.event_id, d.day_off, count(c.link_id) AS n_candidates,
       count(c.link_id) FILTER (WHERE b.busy_bins IS NULL) AS n_no_pings,
       count(*) FILTER (WHERE b.busy_bins < {DEFAULT.min_busy_bins}) AS n_thin,
       count(*) FILTER (WHERE b.busy_bins >= {DEFAULT.min_busy_bins}) AS n_sufficient,
       count(*) FILTER (WHERE b.busy_bins >= {DEFAULT.min_busy_bins}) = count(c.link_id) AS is_valid
FROM days d LEFT JOIN cands c USING (event_id)
LEFT JOIN busy b ON b.event_id = d.event_id AND b.day_off = d.day_off AND b.link_id = c.link_id
GROUP BY d.event_id, d.day_off""")


def adjacent_bin_diff(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Score drop of each link from a bin to the next bin present that day."""
    return accident_attribution(spark, source_dir, params).diffs


ADJACENT_BIN_DIFF_SQL = accident_sql("SELECT event_id, day_off, link_id, bin, diff FROM diffs")


def diff_stats(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Count, mean and sample deviation of each link and bin's drops over the week."""
    return accident_attribution(spark, source_dir, params).stats


DIFF_STATS_SQL = accident_sql("SELECT event_id, link_id, bin, n, mean, std FROM stats")


def delta_score(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """z-score and basic ratio of each link and bin's accident-day drop against its week."""
    return accident_attribution(spark, source_dir, params).delta


DELTA_SCORE_SQL = accident_sql("SELECT event_id, link_id, bin, z, basic FROM delta")


def link_result_score(spark: SparkSession, source_dir: str,
                      params: Params = DEFAULT) -> DataFrame:
    """Largest z-score of each candidate link from the accident bin onward."""
    return accident_attribution(spark, source_dir, params).results


LINK_RESULT_SCORE_SQL = accident_sql("SELECT event_id, link_id, result_score FROM results")


def confidence_softmax(spark: SparkSession, source_dir: str,
                       params: Params = DEFAULT) -> DataFrame:
    """Confidence of each link of each accident, summing to one over scored links."""
    return accident_attribution(spark, source_dir, params).ranked.select(
        "event_id", "link_id", "result_score", "confidence")


CONFIDENCE_SOFTMAX_SQL = accident_sql(
    "SELECT event_id, link_id, result_score, confidence FROM ranked")


def rank_links(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Each accident's candidate links ordered from most to least likely."""
    return accident_attribution(spark, source_dir, params).ranked.select(
        "event_id", "link_id", "result_score", F.col("rank").cast("int").alias("rank"))


RANK_LINKS_SQL = accident_sql("SELECT event_id, link_id, result_score, rank FROM ranked")


def topk_links(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The best-ranked ``top_n`` links of every accident."""
    ranked = accident_attribution(spark, source_dir, params).ranked
    return ranking.top_k(ranked, params.top_n).select(
        "event_id", "link_id", "result_score", F.col("rank").cast("int").alias("rank"))


TOPK_LINKS_SQL = accident_sql(
    f"SELECT event_id, link_id, result_score, rank FROM ranked WHERE rank <= {DEFAULT.top_n}")


def best_link(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The single most likely link of each accident with its confidence."""
    ranked = accident_attribution(spark, source_dir, params).ranked
    return ranking.best_links(ranked).select("event_id", "link_id", "result_score", "confidence")


BEST_LINK_SQL = accident_sql(
    "SELECT event_id, link_id, result_score, confidence FROM ranked WHERE rank = 1")


def attribute_accidents(spark: SparkSession, source_dir: str,
                        params: Params = DEFAULT) -> DataFrame:
    """Ranked candidate links of every accident with score, confidence and validity."""
    return accident_attribution(spark, source_dir, params).attributed


ATTRIBUTE_ACCIDENTS_SQL = accident_sql(
    "SELECT event_id, link_id, result_score, confidence, rank, is_valid FROM attributed")


def link_accident_burden(spark: SparkSession, source_dir: str,
                         params: Params = DEFAULT) -> DataFrame:
    """Accidents and casualties per road link, each accident shared among its links by
    confidence: which links need safety work most. Links of no accident are left out."""
    people = {"deaths": "dprs_cnt", "serious": "sep_cnt", "slight": "slp_cnt"}
    casualties = acc.distinct_records(read_table(spark, source_dir, "accidents")).select(
        F.col("acdnt_no").alias("event_id"),
        *[F.coalesce(column, F.lit(0)).alias(name) for name, column in people.items()])
    shares = accident_attribution(spark, source_dir, params).ranked.where("confidence is not null")
    burden = (shares.join(casualties, "event_id").groupBy("link_id")
              .agg(F.sum("confidence").alias("accidents"),
                   *[F.sum(F.col("confidence") * F.col(name)).alias(name) for name in people]))
    roads = (read_table(spark, source_dir, "road_links").dropDuplicates(["link_id"])
             .select("link_id", "road_rank", "length_m"))
    return burden.join(roads, "link_id", "left").select(
        "link_id", "road_rank", "accidents", *people,
        F.try_divide("accidents", F.col("length_m") / 1000).alias("per_km"))


LINK_ACCIDENT_BURDEN_SQL = accident_sql("""
SELECT r.link_id, any_value(l.road_rank) AS road_rank, sum(confidence) AS accidents,
       sum(confidence * coalesce(dprs_cnt, 0)) AS deaths,
       sum(confidence * coalesce(sep_cnt, 0)) AS serious,
       sum(confidence * coalesce(slp_cnt, 0)) AS slight,
       sum(confidence) / nullif(any_value(l.length_m) / 1000, 0) AS per_km
FROM ranked r JOIN acc a ON a.acdnt_no = r.event_id
LEFT JOIN (SELECT link_id, any_value(road_rank) AS road_rank, any_value(length_m) AS length_m
           FROM road_links GROUP BY 1) l ON l.link_id = r.link_id
WHERE confidence IS NOT NULL GROUP BY 1""")


def attribute_accidents_basic(spark: SparkSession, source_dir: str,
                              params: Params = DEFAULT) -> DataFrame:
    """Ranked candidate links of every accident, scored by the basic ratio of the
    accident-day drop to its distance from the weekly mean, (a - mean) / a."""
    return accident_attribution(spark, source_dir, params).attributed_basic


ATTRIBUTE_ACCIDENTS_BASIC_SQL = accident_sql(f"""
, bres AS (
  SELECT l.event_id, l.link_id,
         max(CASE WHEN d.bin >= {DEFAULT.horizon_bin} THEN d.basic END) AS result_score
  FROM (SELECT DISTINCT event_id, link_id FROM scores WHERE day_off = 0) l
  LEFT JOIN delta d USING (event_id, link_id) GROUP BY ALL),
bconf AS (
  SELECT *, ex / sum(ex) OVER (PARTITION BY event_id) AS confidence FROM (
    SELECT *, exp(((result_score - min(result_score) OVER (PARTITION BY event_id))
                   / (max(result_score) OVER (PARTITION BY event_id)
                      - min(result_score) OVER (PARTITION BY event_id)
                      + {DEFAULT.softmax_epsilon}))
                  / {DEFAULT.softmax_temperature}) AS ex
    FROM bres)),
branked AS (
  SELECT event_id, link_id, result_score, confidence,
         CAST(row_number() OVER (PARTITION BY event_id
              ORDER BY result_score DESC NULLS LAST, link_id) AS INTEGER) AS rank
  FROM bconf)
SELECT r.event_id, r.link_id, r.result_score, r.confidence, r.rank, v.is_valid
FROM branked r LEFT JOIN validity v ON v.event_id = r.event_id AND v.day_off = 0""")


def link_slowdown_duration(spark: SparkSession, source_dir: str,
                           params: Params = DEFAULT) -> DataFrame:
    """How long each candidate link stayed slower than on its comparison days after the
    accident: consecutive 10-minute bins from the accident bin on."""
    a = accident_attribution(spark, source_dir, params)
    return a.for_events(deltas.slowdown_durations(a.shared.scores, params))


LINK_SLOWDOWN_DURATION_SQL = accident_sql(f"""
, base AS (
  SELECT event_id, link_id, bin, avg(score) AS base FROM scores WHERE day_off >= 1 GROUP BY ALL),
flags AS (
  SELECT s.event_id, s.link_id, s.bin, s.score < b.base AS slow
  FROM scores s LEFT JOIN base b USING (event_id, link_id, bin)
  WHERE s.day_off = 0 AND s.bin >= {DEFAULT.horizon_bin}),
links0 AS (SELECT DISTINCT event_id, link_id FROM scores WHERE day_off = 0),
runs AS (
  SELECT event_id, link_id,
         count(*) FILTER (WHERE bin = {DEFAULT.horizon_bin} + rn - 1) AS run
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id, link_id ORDER BY bin) AS rn
        FROM flags WHERE slow) GROUP BY ALL)
SELECT l.event_id, l.link_id, CAST(coalesce(r.run, 0) AS INTEGER) AS slow_bins,
       CAST(coalesce(r.run, 0) * {DEFAULT.bin_s // 60} AS INTEGER) AS slow_minutes
FROM links0 l LEFT JOIN runs r USING (event_id, link_id)""")


def score_matrix(scores: DataFrame) -> DataFrame:
    """Wide scores: one row per (event, day, link), one column per bin -3..9."""
    wide = (scores.groupBy("event_id", "day_off", "link_id")
            .pivot("bin", SCORE_BINS).agg(F.first("score")))
    return wide.select("event_id", "day_off", "link_id",
                       *[F.col(str(b)).alias(f"s_{bin_label(b)}") for b in SCORE_BINS])


def pivot_scores(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Each accident day's link scores as a wide table with one column per bin."""
    a = accident_attribution(spark, source_dir, params)
    return a.for_events(score_matrix(a.shared.scores))


PIVOT_SCORES_SQL = accident_sql(
    "SELECT event_id, day_off, link_id, "
    + ", ".join(f"max(CASE WHEN bin = {b} THEN score END) AS s_{bin_label(b)}" for b in SCORE_BINS)
    + " FROM scores GROUP BY ALL")


def z_matrix(delta: DataFrame) -> DataFrame:
    """Wide z-scores: one row per (event, link), one column per start bin -3..8."""
    wide = delta.groupBy("event_id", "link_id").pivot("bin", DELTA_BINS).agg(F.first("z"))
    return wide.select("event_id", "link_id",
                       *[F.col(str(b)).alias(f"z_{bin_label(b)}") for b in DELTA_BINS])


def delta_matrix_wide(spark: SparkSession, source_dir: str,
                      params: Params = DEFAULT) -> DataFrame:
    """Each accident's z-scores as a link by start-bin matrix."""
    a = accident_attribution(spark, source_dir, params)
    return a.for_events(z_matrix(a.shared.delta))


DELTA_MATRIX_WIDE_SQL = accident_sql(
    "SELECT event_id, link_id, "
    + ", ".join(f"max(CASE WHEN bin = {b} THEN z END) AS z_{bin_label(b)}" for b in DELTA_BINS)
    + " FROM delta GROUP BY ALL")


def minmax_by_bin(delta: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Adds ``norm``. The bounds of each event and bin are few, so they go to the rows, which are
    neither shuffled nor sorted."""
    bounds = materialize(delta.groupBy("event_id", "bin").agg(F.min("z").alias("lo"),
                                                              F.max("z").alias("hi")))
    if bounds.count() <= params.broadcast_max_rows:
        bounds = F.broadcast(bounds)
    lo, hi = F.col("lo"), F.col("hi")
    norm = F.when(F.col("z").isNotNull() & (hi != lo), (F.col("z") - lo) / (hi - lo))
    return (delta.join(bounds, ["event_id", "bin"])
            .select("event_id", "link_id", "bin", "z", norm.alias("norm")))


def bin_minmax_norm(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Each bin's z-scores scaled to 0..1 across the accident's links, for map colours."""
    return minmax_by_bin(accident_attribution(spark, source_dir, params).delta, params)


BIN_MINMAX_NORM_SQL = accident_sql("""
SELECT event_id, link_id, bin, z,
       CASE WHEN z IS NOT NULL AND hi <> lo THEN (z - lo) / (hi - lo) END AS norm
FROM (SELECT *, min(z) OVER (PARTITION BY event_id, bin) AS lo,
             max(z) OVER (PARTITION BY event_id, bin) AS hi FROM delta)""")


def delta_map_extract(spark: SparkSession, source_dir: str,
                      params: Params = DEFAULT) -> DataFrame:
    """Per-bin z-scores with the geometry of links within the map radius of the accident."""
    a = accident_attribution(spark, source_dir, params)
    drawn = a.for_events(a.shared.delta.join(a.links.select("link_id", "pts"), "link_id")
                         .select("event_id", "link_id", "bin", "z", "pts"))
    if params.map_radius_m < params.radius_m:  # else every scored link lies on the map
        near = a.candidates.where(F.col("distance") <= params.map_radius_m)
        drawn = drawn.join(near.select("event_id", "link_id"), ["event_id", "link_id"])
    return drawn


DELTA_MAP_EXTRACT_SQL = accident_sql(f"""
, near AS ({link_distances('events', DEFAULT.map_radius_m)})
SELECT d.event_id, d.link_id, d.bin, d.z, l.pts
FROM delta d JOIN near n USING (event_id, link_id) JOIN links l USING (link_id)""")


def candidate_day_pings(spark: SparkSession, source_dir: str,
                        params: Params = DEFAULT) -> DataFrame:
    """All pings of the accident's local day on its candidate links: the candidate map data.

    The local day is an exact key (epoch days shifted to local time), so the join is an
    equi-join on (link, local day) with no range condition. The span of all accident days,
    measured in one small job, is a range filter that reaches the ping scan.
    """
    a = accident_attribution(spark, source_dir, params)
    day_no = F.floor((F.col("point_time") + params.utc_offset_s) / timefn.DAY_S)
    raw = read_table(spark, source_dir, "gps_pings")
    pings = (raw.filter((F.col("link_id") != params.unmatched_link) & F.col("speed").isNotNull())
             .select(F.col("link_id").alias("link_num"), "trip_id", "point_time", "point_x",
                     "point_y", "speed", day_no.alias("day_no")))
    cands = (a.candidates.select("event_id", "link_id")
             .withColumn("link_num", F.col("link_id").try_cast("long"))
             .filter(F.col("link_num").cast("string") == F.col("link_id"))
             .join(a.events.select("event_id", F.unix_date("event_date").cast("long")
                                   .alias("day_no")), "event_id"))
    first, last = cands.agg(F.min("day_no"), F.max("day_no")).first()
    if first is not None:
        pings = pings.filter(F.col("point_time").between(
            first * timefn.DAY_S - params.utc_offset_s,
            (last + 1) * timefn.DAY_S - params.utc_offset_s - 1))
    return (pings.join(cands, ["link_num", "day_no"])
            .select("event_id", "link_id", "trip_id", "point_time", "point_x", "point_y", "speed"))


CANDIDATE_DAY_PINGS_SQL = accident_sql(f"""
SELECT c.event_id, c.link_id, p.trip_id, p.point_time, p.point_x, p.point_y, p.speed
FROM cands c JOIN events e USING (event_id) JOIN pings p ON p.link_id = c.link_id
 AND p.point_time BETWEEN {epoch_of('e.event_date', 0)}
 AND {epoch_of('e.event_date', 0)} + 86399""")


def approx_link_bin_trips(spark: SparkSession, source_dir: str,
                          params: Params = DEFAULT) -> DataFrame:
    """Distinct trips per candidate link and bin from mergeable sketches (exact when small)."""
    a = accident_attribution(spark, source_dir, params)
    return approx.approx_trips(a.window_pings)


def approx_link_p95(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Window 95th percentile of each candidate link from a quantile sketch."""
    a = accident_attribution(spark, source_dir, params)
    return approx.approx_window_quantile(a.slowest, params)
