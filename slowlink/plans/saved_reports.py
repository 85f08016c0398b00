"""Attribution resumed from score tables saved by an earlier run, without reading pings.

Each function takes ``(spark, source_dir)`` with a ``saved_scores`` table; the ``*_SQL``
constants state the same results in SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.operators import deltas, ranking
from slowlink.params import DEFAULT, Params
from slowlink.sources.saved import clean_saved_scores
from slowlink.sources.tables import read_table


def saved_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_saved_scores(read_table(spark, source_dir, "saved_scores"))


def saved_diffs(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    return deltas.adjacent_bin_diffs(saved_scores(spark, source_dir), params)


def saved_day_diffs(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Next-bin score drops recomputed from the saved score tables."""
    return saved_diffs(spark, source_dir, params).select(
        F.col("event_id").alias("event_key"), F.col("day_off").alias("day_index"),
        "link_id", "bin", "diff")


_SAVED_DIFFS = f"""
WITH s AS (
  SELECT event_key, day_index, link_id, time_bin_index AS bin,
         CASE WHEN lower(CAST(score AS VARCHAR)) LIKE '%nan' THEN NULL ELSE score END AS score
  FROM (SELECT DISTINCT ON (event_key, day_index, link_id, time_bin_index) * FROM saved_scores)),
present AS (
  SELECT event_key, day_index, bin,
         lead(bin) OVER (PARTITION BY event_key, day_index ORDER BY bin) AS nb
  FROM (SELECT DISTINCT event_key, day_index, bin FROM s)),
grid AS (
  SELECT l.event_key, l.day_index, l.link_id, p.bin, p.nb
  FROM (SELECT DISTINCT event_key, day_index, link_id FROM s) l
  JOIN present p USING (event_key, day_index) WHERE p.nb IS NOT NULL),
diffs AS (
  SELECT g.event_key, g.day_index, g.link_id, g.bin,
         CASE WHEN g.day_index = 0 THEN (a.score - b.score) * {DEFAULT.score_scale}
              ELSE coalesce((a.score - b.score) * {DEFAULT.score_scale}, 0.0) END AS diff
  FROM grid g
  LEFT JOIN s a ON a.event_key = g.event_key AND a.day_index = g.day_index
   AND a.link_id = g.link_id AND a.bin = g.bin
  LEFT JOIN s b ON b.event_key = g.event_key AND b.day_index = g.day_index
   AND b.link_id = g.link_id AND b.bin = g.nb)"""

SAVED_DAY_DIFFS_SQL = _SAVED_DIFFS + "\nSELECT event_key, day_index, link_id, bin, diff FROM diffs"


def comparison_mean(scores: DataFrame, diffs: DataFrame) -> DataFrame:
    """``event_id, link_id, bin, mean``: the comparison-day drops summed and divided by the
    number of comparison days present for the event; null when a comparison day lacks the
    cell, or when the mean is exactly 0."""
    k = (scores.filter(F.col("day_off") >= 1).groupBy("event_id")
         .agg(F.countDistinct("day_off").alias("k")))
    per_cell = (diffs.filter(F.col("day_off") >= 1).groupBy("event_id", "link_id", "bin")
                .agg(F.sum("diff").alias("total"), F.countDistinct("day_off").alias("days")))
    mean = F.col("total") / F.col("k")
    return (per_cell.join(k, "event_id")
            .select("event_id", "link_id", "bin",
                    F.when((F.col("days") == F.col("k")) & (mean != 0), mean).alias("mean")))


def saved_score_mean(spark: SparkSession, source_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Mean comparison-day drop per link and bin, requiring the cell on every comparison day."""
    scores = saved_scores(spark, source_dir)
    mean = comparison_mean(scores, deltas.adjacent_bin_diffs(scores, params))
    return mean.select(F.col("event_id").alias("event_key"), "link_id", "bin", "mean")


SAVED_SCORE_MEAN_SQL = _SAVED_DIFFS + """,
k AS (SELECT event_key, count(DISTINCT day_index) AS k FROM s WHERE day_index >= 1 GROUP BY 1),
cell AS (
  SELECT event_key, link_id, bin, sum(diff) AS total, count(DISTINCT day_index) AS days
  FROM diffs WHERE day_index >= 1 GROUP BY ALL)
SELECT c.event_key, c.link_id, c.bin,
       CASE WHEN c.days = k.k AND c.total / k.k <> 0 THEN c.total / k.k END AS mean
FROM cell c JOIN k USING (event_key)"""


def attribute_from_saved_scores(spark: SparkSession, source_dir: str,
                                params: Params = DEFAULT) -> DataFrame:
    """Ranked links of every saved event, recomputed from the saved scores alone.

    The saved tables hold every day's scores, so the drops, weekly statistics and z-scores are
    those of a full run; ``basic_score`` adds the resume form of the score, the event-day drop
    against the mean comparison-day drop, (a - mean) / a, maximised from the event bin on.
    ``event_id`` is the saved event key.
    """
    scores = saved_scores(spark, source_dir)
    diffs = deltas.adjacent_bin_diffs(scores, params)
    delta = deltas.delta_scores(deltas.diff_summary(diffs))
    results = deltas.result_scores(scores, delta, params)
    ranked = ranking.with_rank(ranking.with_confidence(results, params))
    a = diffs.filter(F.col("day_off") == 0).select("event_id", "link_id", "bin",
                                                   F.col("diff").alias("a"))
    basic = (a.join(comparison_mean(scores, diffs), ["event_id", "link_id", "bin"], "left")
             .filter(F.col("bin") >= params.horizon_bin)
             .groupBy("event_id", "link_id")
             .agg(F.max(F.when(F.col("a") != 0,
                               F.try_divide(F.col("a") - F.col("mean"), F.col("a"))))
                  .alias("basic_score")))
    return (ranked.join(basic, ["event_id", "link_id"], "left")
            .select("event_id", "link_id", "result_score", "confidence",
                    F.col("rank").cast("int").alias("rank"), "basic_score"))
