"""How far the labels and confidences behind the evaluation can be trusted.

Each function takes ``(spark, source_dir)``; the ``*_SQL`` constant states the same result in SQL for
checking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlink.functions import geo, timefn
from slowlink.operators import matching, spatial
from slowlink.params import DEFAULT, Params
from slowlink.plans.chain_sql import LINKS, TM_X, TM_Y, link_distances
from slowlink.plans.labelled_reports import labelled_attribution
from slowlink.session import materialize
from slowlink.sources import accidents as acc
from slowlink.sources import links as lk
from slowlink.sources.tables import read_table

# distances this close are equal: opposite directions of a road share their vertices
SAME_DISTANCE_M = 0.01


def audit_incident_labels(spark: SparkSession, source_dir: str,
                          params: Params = DEFAULT) -> DataFrame:
    """The operator-assigned link of every incident against the road geometry: its true distance,
    how many links are nearer, and whether the attribution can find it at all. The share of findable
    ones among the labelled incidents is the highest recall that any ranking can reach."""
    links = lk.link_geometry(read_table(spark, source_dir, "road_links"))
    incidents = geo.with_projection(read_table(spark, source_dir, "incidents")).select(
        "incident_id", F.col("link_id").cast("string").alias("link_id"),
        F.col("dist_m").alias("recorded"), "x", "y")
    far = F.when(F.col("pts").isNotNull(),
                 geo.point_polyline_distance(F.col("x"), F.col("y"), F.col("pts")))
    placed = materialize(incidents.join(links, "link_id", "left").withColumn("distance", far).drop("pts"))
    nearer = spatial.count_nearer_links(placed, links, "incident_id", SAME_DISTANCE_M,
                                        params.radius_m)
    return placed.join(nearer, "incident_id", "left").select(
        "incident_id", "link_id", "recorded", "distance",
        F.when(F.col("distance").isNotNull(), F.coalesce("nearer_links", F.lit(0).cast("long")))
        .alias("nearer_links"),
        F.coalesce(F.col("recorded") < params.label_distance_m, F.lit(False)).alias("labelled"),
        F.coalesce(F.col("distance") <= params.radius_m, F.lit(False)).alias("findable"))


AUDIT_INCIDENT_LABELS_SQL = f"""
WITH {LINKS},
placed AS (SELECT incident_id, CAST(link_id AS VARCHAR) AS link_id, dist_m, {TM_X} AS x, {TM_Y} AS y
           FROM incidents),
far AS ({link_distances("placed", 1e12, "incident_id")}),
own AS (SELECT p.*, f.distance FROM placed p LEFT JOIN far f USING (incident_id, link_id))
SELECT o.incident_id, o.link_id, dist_m AS recorded, o.distance,
       CASE WHEN o.distance IS NOT NULL THEN n.nearer_links END AS nearer_links,
       coalesce(dist_m < {DEFAULT.label_distance_m}, false) AS labelled,
       coalesce(o.distance <= {DEFAULT.radius_m}, false) AS findable
FROM own o JOIN (
  SELECT o.incident_id, count(f.link_id) AS nearer_links
  FROM own o LEFT JOIN far f ON f.incident_id = o.incident_id
   AND f.distance < o.distance - {SAME_DISTANCE_M}
  GROUP BY 1) n USING (incident_id)"""


ACCIDENT_KIND = "사고"  # the incident type of traffic accidents


def match_accidents(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Every accident event with the traffic-centre record of the same accident, if there is one:
    ``incident_id, answer_link, occurred_at, distance``.

    Both must lie within the map radius, and the incident within the accident's window of time.
    Nearest pairs are matched first, and no record is used twice."""
    events = acc.accident_events(read_table(spark, source_dir, "accidents"), params)
    incidents = materialize(geo.with_projection(
        read_table(spark, source_dir, "incidents")
        .where(F.regexp_replace("incident_type", r"\s", "") == ACCIDENT_KIND)
        .withColumn("occurred_at", timefn.local_ts_to_epoch(F.col("occur_ts"), params.utc_offset_s))))
    # equal slots of time as well as cells: a place never meets its whole past
    span = params.before_s + params.after_s
    first, last = F.col("t0") - params.before_s, F.col("t0") + params.after_s
    slots = F.sequence(F.floor(first / span), F.floor(last / span))
    pairs = spatial.points_within(
        events.withColumn("slot", F.explode(slots)),
        incidents.withColumn("slot", F.floor(F.col("occurred_at") / span))
        .withColumn("answer_link", F.col("link_id").cast("string")),
        params.map_radius_m, ["event_id", "t0"], ["incident_id", "occurred_at", "answer_link"],
        on=["slot"]).where(F.col("occurred_at").between(first, last))
    matched = matching.match_one_to_one(pairs, "event_id", "incident_id",
                                        ["distance", "incident_id", "event_id"])
    return events.join(matched.drop("t0"), "event_id", "left").select(
        *events.columns, "incident_id", "answer_link", "occurred_at", "distance")


COLDEST, HOTTEST = 0.05, 20.0


def fit_confidence_temperature(spark: SparkSession, source_dir: str,
                               params: Params = DEFAULT) -> DataFrame:
    """The softmax temperature at which the confidences of the labelled incidents' answers are
    likeliest, with the mean loss there and at the default temperature."""
    events, a = labelled_attribution(spark, source_dir, params)
    return fit_temperature(a.results, events.select("event_id", "answer_link"), params)


def fit_temperature(results: DataFrame, answers: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """``n_events, temperature, loss, default_loss`` over results (``event_id, link_id,
    result_score``) and the right link of each event (``event_id, answer_link``).

    The loss is convex in the inverse temperature, so its slope changes sign at most once. Each pass
    over the events takes the slope at many points of the interval that holds the change, and keeps
    the part between two of them."""
    spark = results.sparkSession
    of_event = Window.partitionBy("event_id")
    score, low = F.col("result_score"), F.min("result_score").over(of_event)
    norm = (score - low) / (F.max("result_score").over(of_event) - low + params.softmax_epsilon)
    scored = materialize(
        results.where(score.isNotNull()).withColumn("norm", norm).join(answers, "event_id")
        .groupBy("event_id")  # the links within the candidate radius
        .agg(F.sort_array(F.collect_list("norm")).alias("norms"),
             F.max(F.when(F.col("link_id") == F.col("answer_link"), F.col("norm"))).alias("own"))
        .where("own is not null"))

    def total(of) -> Column:
        return F.aggregate("norms", F.lit(0.0), lambda s, v: s + of(v))

    def mean_at(points: list[float], value: Column) -> list[float]:
        """The mean of ``value`` over the events at each inverse temperature ``b``."""
        at = F.posexplode(F.array(*map(F.lit, points))).alias("i", "b")
        means = scored.select("*", at).groupBy("i").agg(F.avg(value))
        return [mean for _, mean in sorted(means.collect())]  # one row for each point

    b = F.col("b")
    weight = total(lambda v: F.exp(v * b))
    slope = total(lambda v: v * F.exp(v * b)) / weight - F.col("own")
    loss = F.log(weight) - F.col("own") * b
    n, widest = scored.agg(F.count(F.lit(1)), F.max(F.array_max("norms"))).first()
    best = 1 / params.softmax_temperature
    if widest:  # else all links of each event score the same, at any temperature
        left, right = 1 / HOTTEST, 1 / COLDEST
        while right - left > 1e-12 * right:
            points = [left + (right - left) * i / 64 for i in range(64)] + [right]
            rising = [i for i, s in enumerate(mean_at(points, slope)) if s >= 0]
            i = rising[0] if rising else len(points)
            left, right = points[max(i - 1, 0)], points[min(i, len(points) - 1)]
        best = right
    losses = mean_at([best, 1 / params.softmax_temperature], loss) if n else [None, None]
    return spark.createDataFrame(
        [(n, 1 / best, *losses)],
        "n_events bigint, temperature double, loss double, default_loss double")
