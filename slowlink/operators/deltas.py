"""Score drops between adjacent bins, their weekly statistics, z-scores and link results.

A drop compares a bin with the next bin *present that day* among all the event's links, not
with the link's own next row, so the drops are taken on a dense grid (links x present bins of
each event day) left-joined to the sparse scores. On comparison days a missing drop counts as 0;
on the event day it stays missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlink.params import DEFAULT, Params

DAY_KEY = ["event_id", "day_off"]


def adjacent_bin_diffs(scores: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """``event_id, day_off, link_id, bin, diff`` with diff = scale * (score[b] - score[next b]).

    ``scores`` has ``event_id, day_off, link_id, bin, score``, one row per key. Per (event,
    day, link) the scores become a bin -> score map, and per (event, day) the present bins a
    sorted array; both hold at most one entry per bin of the window. Their join on (event,
    day) lists, for every link of the day, each present bin with the next present bin.
    """
    by_link = scores.groupBy(*DAY_KEY, "link_id").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "score"))).alias("by_bin"))
    by_day = scores.groupBy(*DAY_KEY).agg(F.array_sort(F.collect_set("bin")).alias("bins"))
    bins = F.col("bins")
    steps = F.transform(F.slice(bins, 1, F.size(bins) - 1),
                        lambda b, i: F.struct(b.alias("bin"),
                                              F.element_at(bins, i + 2).alias("next_bin")))
    grid = by_link.join(by_day, DAY_KEY).select(*DAY_KEY, "link_id", "by_bin",
                                                F.inline(steps))
    raw = ((F.try_element_at("by_bin", F.col("bin"))
            - F.try_element_at("by_bin", F.col("next_bin"))) * F.lit(params.score_scale))
    diff = F.when(F.col("day_off") == 0, raw).otherwise(F.coalesce(raw, F.lit(0.0)))
    return grid.select(*DAY_KEY, "link_id", "bin", diff.alias("diff"))


def diff_summary(diffs: DataFrame) -> DataFrame:
    """One aggregate per (event, link, bin) over all days, event day included:
    ``n, mean, std`` of the non-null drops, the event-day drop ``a`` and ``has_event_day``."""
    return diffs.groupBy("event_id", "link_id", "bin").agg(
        F.count("diff").alias("n"), F.avg("diff").alias("mean"),
        F.stddev_samp("diff").alias("std"),
        F.max(F.when(F.col("day_off") == 0, F.col("diff"))).alias("a"),
        F.max((F.col("day_off") == 0).cast("int")).alias("has_event_day"))


def diff_stats(summary: DataFrame) -> DataFrame:
    """``event_id, link_id, bin, n, mean, std`` (std null when n < 2)."""
    return summary.select("event_id", "link_id", "bin", "n", "mean", "std")


def delta_scores(summary: DataFrame) -> DataFrame:
    """``event_id, link_id, bin, z, basic`` for bins with an event-day drop row.

    z = (a - mean) / std, basic = (a - mean) / a; null when undefined.
    """
    a, mean, std = F.col("a"), F.col("mean"), F.col("std")
    z = F.when(a.isNotNull() & std.isNotNull() & (std != 0), F.try_divide(a - mean, std))
    basic = F.when(a.isNotNull() & (a != 0), F.try_divide(a - mean, a))
    return (summary.filter(F.col("has_event_day") == 1)
            .select("event_id", "link_id", "bin", z.alias("z"), basic.alias("basic")))


def result_scores(scores: DataFrame, deltas: DataFrame, params: Params = DEFAULT,
                  column: str = "z") -> DataFrame:
    """``event_id, link_id, result_score``: per link with an event-day score row, the largest
    ``column`` value over start bins >= horizon; null when there is none."""
    links = scores.filter(F.col("day_off") == 0).select("event_id", "link_id").distinct()
    best = (deltas.filter(F.col("bin") >= params.horizon_bin)
            .groupBy("event_id", "link_id").agg(F.max(column).alias("result_score")))
    return links.join(best, ["event_id", "link_id"], "left")


def slowdown_durations(scores: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """``event_id, link_id, slow_bins, slow_minutes`` for every link with an event-day score.

    A bin is slow when the event-day score is below the mean score of the same bin on the
    comparison days. ``slow_bins`` counts the consecutive slow bins from the horizon bin on;
    the run ends at the first bin that is not slow or has no score. The slow bins of a link
    are at most the bins of its window, kept as a sorted array and scanned in order.
    """
    keys = ["event_id", "link_id", "bin"]
    base = (scores.filter(F.col("day_off") >= 1).groupBy(*keys)
            .agg(F.avg("score").alias("base")))
    day0 = scores.filter((F.col("day_off") == 0) & (F.col("bin") >= params.horizon_bin))
    flags = (day0.join(base, keys, "left")
             .select("event_id", "link_id", "bin", (F.col("score") < F.col("base")).alias("slow")))
    slow_sets = flags.groupBy("event_id", "link_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("slow"), F.col("bin")))).alias("slow_set"))
    links = scores.filter(F.col("day_off") == 0).select("event_id", "link_id").distinct()
    start = F.lit(params.horizon_bin)
    run = F.aggregate(F.coalesce(F.col("slow_set"), F.array().cast("array<int>")), F.lit(0),
                      lambda acc, b: F.when(b == acc + start, acc + 1).otherwise(acc))
    minutes = params.bin_s // 60
    return (links.join(slow_sets, ["event_id", "link_id"], "left")
            .select("event_id", "link_id", run.cast("int").alias("slow_bins"),
                    (run * minutes).cast("int").alias("slow_minutes")))
