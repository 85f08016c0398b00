"""Laws of the attribution: join strategy, grid size, time zone, partitioning and batching do
not change the result; confidences, ranks, z-scores and metrics keep their bounds."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from table_helpers import data_dir, same_rows
from slowlink.operators import scoring
from slowlink.params import Params
from slowlink.plans import accident_reports as rep
from slowlink.plans.attribution import Attribution, accident_attribution
from slowlink.sources.tables import read_table

SRC = "sf0.001"


def test_shuffled_window_join_equals_broadcast(spark):
    src = data_dir(SRC)
    want = rep.attribute_accidents(spark, src).collect()
    got = rep.attribute_accidents(spark, src, Params(broadcast_max_rows=0)).collect()
    assert want and same_rows(got, want)


def test_small_grid_cells_equal_brute_force(spark):
    src = data_dir(SRC)
    a = accident_attribution(spark, src)
    events = a.events.filter(F.col("x").isNotNull()).collect()
    links = a.links.collect()
    want = set()
    for e in events:
        for link in links:
            pts = [(p["x"], p["y"]) for p in link["pts"]]
            d = min(_seg_dist((e["x"], e["y"]), p, q) for p, q in zip(pts, pts[1:]))
            if d <= 100:
                want.add((e["event_id"], link["link_id"], round(d, 6)))
    for cell in (None, 37.0, 1000.0):
        got = {(r["event_id"], r["link_id"], round(r["distance"], 6))
               for r in rep.candidate_links(spark, src, Params(cell_m=cell)).collect()}
        assert got == want


def _seg_dist(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    ln2 = dx * dx + dy * dy
    t = 0.0 if ln2 == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / ln2))
    return math.dist(p, (a[0] + t * dx, a[1] + t * dy))


def test_independent_of_time_zone_and_partitions(spark):
    src = data_dir(SRC)
    want = rep.attribute_accidents(spark, src).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = rep.attribute_accidents(spark, src).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert same_rows(got, want)


def test_all_at_once_equals_one_at_a_time(spark):
    src = data_dir(SRC)
    a = accident_attribution(spark, src)
    together = a.attributed.collect()
    ids = sorted({r["event_id"] for r in together})
    assert ids
    alone = []
    for event_id in ids:
        one = Attribution(a.events.filter(F.col("event_id") == event_id), a.links, a.pings)
        alone += one.attributed.collect()
    assert same_rows(alone, together)


def test_laws_of_the_ranking(spark):
    src = data_dir("sf0.01")
    a = accident_attribution(spark, src)
    by_event = defaultdict(list)
    for r in a.attributed.collect():
        by_event[r["event_id"]].append(r)
    assert by_event
    for rows in by_event.values():
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
        conf = [r["confidence"] for r in rows if r["result_score"] is not None]
        if conf:
            assert math.isclose(sum(conf), 1.0, rel_tol=1e-9)
        assert all(r["confidence"] is None for r in rows if r["result_score"] is None)
    stats = {(r["event_id"], r["link_id"], r["bin"]): r["n"] for r in a.stats.collect()}
    for r in a.delta.collect():
        if r["z"] is not None:
            n = stats[(r["event_id"], r["link_id"], r["bin"])]
            assert abs(r["z"]) <= (n - 1) / math.sqrt(n) + 1e-9
    timed = a.window_pings.join(a.days.select("event_id", "day_off", "t0d"),
                                ["event_id", "day_off"])
    for r in timed.select("bin", "point_time", "t0d").collect():
        assert -3 <= r["bin"] <= 9
        if r["bin"] == 9:
            assert r["point_time"] == r["t0d"] + 5400


def test_pings_are_measured_once_for_all_accidents_of_a_link_and_hour(spark, monkeypatch):
    src = data_dir(SRC)
    one = accident_attribution(spark, src)
    # made up for the test: every accident is recorded three times, under different numbers
    copies = one.events.withColumn("copy", F.explode(F.array(*map(F.lit, "abc")))).withColumn(
        "event_id", F.concat("event_id", "copy")).drop("copy")
    three = accident_attribution(spark, src, events=copies)
    measured = []
    slowest = scoring.slowest_per_trip_bin
    monkeypatch.setattr(scoring, "slowest_per_trip_bin",
                        lambda pings, *key: measured.append(pings.count()) or slowest(pings, *key))
    want, got = one.scores.collect(), three.scores.collect()
    assert measured[0] == measured[1] > 0
    assert same_rows(got, [(r[0] + copy, *r[1:]) for r in want for copy in "abc"])


def test_accidents_that_are_alike_are_scored_once(spark):
    src = data_dir("sf0.01")
    one = accident_attribution(spark, src)
    # made up for the test: every accident is recorded three times, under different numbers
    copies = one.events.withColumn("copy", F.explode(F.array(*map(F.lit, "abc")))).withColumn(
        "event_id", F.concat("event_id", "copy")).drop("copy")
    many = Params(broadcast_max_rows=0)
    once = accident_attribution(spark, src, many)
    three = accident_attribution(spark, src, many, events=copies)
    assert once.shared.profiles.count() == three.shared.profiles.count() > 0
    want = one.attributed.collect()
    assert same_rows(once.attributed.collect(), want)
    assert same_rows(three.attributed.collect(),
                     [(r[0] + copy, *r[1:]) for r in want for copy in "abc"])
    for stage in ("quantiles", "coverage", "delta"):
        rows = getattr(one, stage).collect()
        assert rows and same_rows(getattr(once, stage).collect(), rows), stage
