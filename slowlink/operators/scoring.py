"""Per-link speed scores of each window, and the data-sufficiency check.

Values are the slowest speed of each (trip, bin) on a link. The median per bin and the
nearest-rank 95th percentile per link window are exact, computed from value counts instead of
sorting raw values: after the first aggregation a (window, link, bin) holds one row per distinct
speed with its count, so no group grows with the number of pings, however busy a link is.
The running count over the sorted distinct values gives each value's rank range.

The window key defaults to (event, day offset, link); the network-wide scores use (link, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowlink.params import DEFAULT, Params

WINDOW_KEY = ("event_id", "day_off", "link_id")
# an event at the weekend, and the five weekdays of its week
MOST_DAYS = 6


def slowest_per_trip_bin(pings: DataFrame, key: Sequence[str] = WINDOW_KEY,
                         bin_col: str = "bin") -> DataFrame:
    """``*key, trip_id, bin, speed`` with the minimum speed; repeated pings do not change it."""
    return pings.groupBy(*key, "trip_id", bin_col).agg(F.min("speed").alias("speed"))


def speed_counts(slowest: DataFrame, key: Sequence[str] = WINDOW_KEY,
                 bin_col: str = "bin") -> DataFrame:
    """``*key, bin, speed, cnt``: how many trips had each slowest speed in the bin.

    The counting shuffle spreads on the full key (with map-side partial counts), so a busy
    link is split across tasks. Its output is bounded by the distinct speeds per bin.
    """
    return slowest.groupBy(*key, bin_col, "speed").agg(F.count(F.lit(1)).alias("cnt"))


def cluster_by(counts: DataFrame, partition_by: Sequence[str] = ("event_id",)) -> DataFrame:
    """Hash-partition the value counts by ``partition_by``, a prefix of every later key.

    Medians, quantiles, scores, drops, statistics and ranks of an event then all reuse this one
    partitioning: none of their groupings, windows or joins shuffles again.
    """
    return counts.repartition(*partition_by)


def _value_at_rank(rank):
    """Smallest speed whose running count reaches ``rank`` (1-based), as an aggregate."""
    return F.min(F.when(F.col("cum") >= rank, F.col("speed")))


def _running(counts: DataFrame, group: Sequence[str], total: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy("speed")
    return (counts
            .withColumn("cum", F.sum("cnt").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn(total, F.sum("cnt").over(Window.partitionBy(*group))))


def bin_medians(counts: DataFrame, key: Sequence[str] = WINDOW_KEY,
                bin_col: str = "bin") -> DataFrame:
    """``*key, bin, trips, median``: trips = distinct trips of the bin; median = middle value,
    or the mean of the middle two for an even count."""
    group = [*key, bin_col]
    ranked = _running(counts, group, "trips")
    lo_rank = F.floor((F.col("trips") + 1) / 2)
    hi_rank = F.floor(F.col("trips") / 2) + 1
    med = ranked.groupBy(*group).agg(F.first("trips").alias("trips"),
                                     _value_at_rank(lo_rank).alias("lo"),
                                     _value_at_rank(hi_rank).alias("hi"))
    return med.select(*group, "trips", ((F.col("lo") + F.col("hi")) / 2.0).alias("median"))


def nearest_rank_position(n, quantile: float):
    """0-based position min(floor(q * n), n - 1) of the nearest-rank quantile."""
    return F.least(F.floor(n * F.lit(quantile)), n - 1)


def window_quantile(counts: DataFrame, params: Params = DEFAULT,
                    key: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """``*key, n, p95``: of all the window's values sorted ascending, the one at 0-based
    position min(floor(q n), n - 1); no interpolation."""
    per_value = counts.groupBy(*key, "speed").agg(F.sum("cnt").alias("cnt"))
    ranked = _running(per_value, key, "n")
    target = nearest_rank_position(F.col("n"), params.quantile) + 1
    return ranked.groupBy(*key).agg(F.first("n").alias("n"),
                                    _value_at_rank(target).alias("p95"))


def link_bin_scores(medians: DataFrame, quantiles: DataFrame, key: Sequence[str] = WINDOW_KEY,
                    bin_col: str = "bin", keep: Sequence[str] = ()) -> DataFrame:
    """``*key, bin, median, p95, score`` and the columns ``keep`` of either side; score =
    median / p95, null when p95 is 0."""
    return (medians.join(quantiles, list(key))
            .select(*key, bin_col, "median", "p95",
                    F.try_divide(F.col("median"), F.col("p95")).alias("score"), *keep))


def window_profiles(counts: DataFrame, params: Params = DEFAULT,
                    key: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """``*key, n, p95, bins``: all that is measured in a window, in one row; ``bins`` lists
    ``bin, trips, median, score`` of the bins with pings."""
    scored = link_bin_scores(bin_medians(counts, key), window_quantile(counts, params, key), key,
                             keep=("trips", "n"))
    return scored.groupBy(*key).agg(
        F.first("n").alias("n"), F.first("p95").alias("p95"),
        F.collect_list(F.struct("bin", "trips", "median", "score")).alias("bins"))


def busy_bin_counts(medians: DataFrame, params: Params = DEFAULT,
                    key: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """``*key, busy_bins``: bins with more than ``min_trips`` distinct trips, for every link
    window with pings (0 when none is busy)."""
    return medians.groupBy(*key).agg(
        F.count(F.when(F.col("trips") > params.min_trips, 1)).alias("busy_bins"))


def sufficient_links(busy: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Link windows with at least ``min_busy_bins`` busy bins."""
    return busy.filter(F.col("busy_bins") >= params.min_busy_bins)


def sufficiency_counts(busy: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """``event_id, day_off, n_thin, n_sufficient``: link windows with pings that have too few busy
    bins, and that have enough."""
    enough = F.col("busy_bins") >= params.min_busy_bins
    return busy.groupBy("event_id", "day_off").agg(
        F.count(F.when(~enough, 1)).alias("n_thin"), F.count(F.when(enough, 1)).alias("n_sufficient"))


def event_coverage(days: DataFrame, candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``event_id, day_off, n_candidates, n_no_pings, n_thin, n_sufficient, is_valid`` for every
    event day; ``counts`` as from :func:`sufficiency_counts`.

    A day is valid when every candidate link is sufficient (so an event without candidates is
    valid): a column, so that invalid events are reported, not raised.
    """
    n_cand = candidates.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_candidates"))
    out = (days.select("event_id", "day_off")
           .join(n_cand, "event_id", "left").join(counts, ["event_id", "day_off"], "left")
           .select("event_id", "day_off",
                   *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                     for c in ("n_candidates", "n_thin", "n_sufficient")]))
    return out.select("event_id", "day_off", "n_candidates",
                      (F.col("n_candidates") - F.col("n_thin") - F.col("n_sufficient"))
                      .alias("n_no_pings"), "n_thin", "n_sufficient",
                      (F.col("n_sufficient") == F.col("n_candidates")).alias("is_valid"))


def present_bins(params: Params = DEFAULT) -> list[Column]:
    """Aggregates over ``day_off, bin``: one bit for each day and bin that is there, in as many
    columns ``bits_0``.. of 64 as the days and bins of a window's week need."""
    before = -(-params.before_s // params.bin_s)
    width = before + params.after_s // params.bin_s + 1
    place = F.col("day_off") * width + F.col("bin") + before
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    return [F.coalesce(F.bit_or(F.when(F.floor(place / 64) == k, bit)), F.lit(0).cast("long"))
            .alias(f"bits_{k}") for k in range(-(-MOST_DAYS * width // 64))]
