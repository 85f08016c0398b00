"""Event windows on the event day and its comparison weekdays, and the ping window join.

A window is ``[t0_d - before, t0_d + after]`` on a candidate link, where ``t0_d`` is the event
hour moved to day ``d``. The join with the pings is an equi-join on (link, time bucket): each
window lists the (at most three, for hour buckets) buckets it overlaps, each ping has one bucket,
so a ping meets a window at most once, and the exact time range is a residual filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlink.functions import timefn
from slowlink.params import DEFAULT, Params


def event_days(events: DataFrame) -> DataFrame:
    """``event_id, day_off, date, t0d``: day 0 is the event date, 1.. its sibling weekdays in
    ascending order; ``t0d`` is the event hour on that date."""
    days = events.select("event_id", "event_date", "t0",
                         F.posexplode(timefn.comparison_days(F.col("event_date")))
                         .alias("day_off", "date"))
    return days.select(
        "event_id", F.col("day_off").cast("int").alias("day_off"), "date",
        (F.col("t0") + F.datediff("date", "event_date").cast("long") * timefn.DAY_S).alias("t0d"))


def numeric_links(candidates: DataFrame) -> DataFrame:
    """``event_id, link_id, link_num`` of the candidate links that pings can name.

    ``link_num`` is the numeric form of the link id; ids that are not canonical decimal text
    cannot equal any ping's link and are left out.
    """
    return (candidates.select("event_id", "link_id")
            .withColumn("link_num", F.col("link_id").try_cast("long"))
            .filter(F.col("link_num").cast("string") == F.col("link_id")))


def candidate_windows(days: DataFrame, candidates: DataFrame) -> DataFrame:
    """``event_id, day_off, link_id, link_num, t0d`` for every candidate link and day."""
    return numeric_links(candidates).join(days.select("event_id", "day_off", "t0d"), "event_id")


def bucket_ranges(buckets: Iterable[int], most: int) -> list[tuple[int, int]]:
    """Ranges (first, last) that hold all ``buckets``, at most ``most``, parted at the widest gaps."""
    found = sorted(buckets)
    gaps = sorted(((b - a, k) for k, (a, b) in enumerate(zip(found, found[1:], strict=False))
                   if b - a > 1), reverse=True)
    cuts = sorted(k for _, k in gaps[:most - 1])
    return [(found[first], found[last]) for first, last in
            zip([0, *[k + 1 for k in cuts]], [*cuts, len(found) - 1], strict=True)]


def window_pings(windows: DataFrame, pings: DataFrame, params: Params = DEFAULT,
                 key: Sequence[str] = ("event_id", "day_off", "link_id")) -> DataFrame:
    """Pings inside each window: ``*key, trip_id, point_time, speed, bin``.

    ``pings`` has ``trip_id, point_time, link_num, speed``. Repeated pings stay repeated, and
    one ping can serve several windows. ``windows`` has ``*key, link_num, t0d``.

    The window side is measured first, in one small job: its rows in each time bucket. The
    buckets become ranges of ``point_time`` in a filter that reaches the Parquet reader, so row
    groups between the windows are skipped, also if some pings have a broken clock. When the
    window side has at most ``params.broadcast_max_rows`` rows it is broadcast and the pings are
    filtered where they are read, with no ping shuffle; beyond that both sides are shuffled on
    (link, bucket), with skewed buckets split by adaptive execution.
    """
    b = params.join_bucket_s
    start = F.col("t0d") - params.before_s
    end = F.col("t0d") + params.after_s
    w = windows.withColumn("bucket", F.explode(F.sequence(F.floor(start / b), F.floor(end / b))))
    # one row for each hour with a window
    sizes = {r[0]: r[1] for r in w.groupBy("bucket").count().collect()}
    n_rows = sum(sizes.values())
    p = pings.withColumn("bucket", F.floor(F.col("point_time") / b))
    if sizes:
        inside = [F.col("point_time").between(lo * b, hi * b + b - 1)
                  for lo, hi in bucket_ranges(sizes, params.scan_ranges)]
        p = p.filter(reduce(or_, inside))
    side = F.broadcast(w) if n_rows <= params.broadcast_max_rows else w.hint("shuffle_merge")
    joined = p.join(side, ["link_num", "bucket"]).filter(F.col("point_time").between(start, end))
    return joined.select(
        *key, "trip_id", "point_time", "speed",
        timefn.relative_bin(F.col("point_time"), F.col("t0d"), params.bin_s).alias("bin"))
