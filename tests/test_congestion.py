"""The spread of congestion and its cost, against a plain search over the same cells."""

import math
import random
from collections import defaultdict, deque

from pyspark.sql import functions as F

from table_helpers import data_dir, duck
from slowlink.plans import accident_reports as rep
from slowlink.plans import congestion
from slowlink.plans import network_reports as net
from slowlink.plans.chain_sql import LINKS, accident_sql

BIN = 600


def search(seeds, slow, feeders):
    """{cell: fewest feeding steps} of all slow cells reached from the seeds."""
    steps = {cell: 0 for cell in seeds if cell in slow}
    queue = deque(steps)
    while queue:
        link, b = cell = queue.popleft()
        near = [((link, b + BIN), 0)] + [((f, t), 1) for f in feeders[link] for t in (b, b + BIN)]
        for other, step in near:
            if other in slow and steps[cell] + step < steps.get(other, math.inf):
                steps[other] = steps[cell] + step
                queue.append(other)
    return steps


def by_link(steps):
    """{link: (hops, first_bin, last_bin, bins)}"""
    cells = defaultdict(list)
    for (link, b), n in steps.items():
        cells[link].append((b, n))
    return {link: (min(n for _, n in c), min(c)[0], max(c)[0], len(c)) for link, c in cells.items()}


def test_spread_equals_search_on_random_networks(spark):
    rng = random.Random(5)
    links = [f"L{i}" for i in range(12)]
    feeds = sorted({(a, b) for a in links for b in rng.sample(links, 2) if a != b})
    slow = {(link, b * BIN) for link in links for b in range(40) if rng.random() < 0.6}
    ends = {}
    for link, b in slow:
        end = b
        while (link, end + BIN) in slow:
            end += BIN
        ends[link, b] = end
    seeds = {e: [(links[e], b * BIN) for b in range(e, e + 4)] for e in range(10)}
    runs = congestion.spread_upstream(
        spark.createDataFrame([(e, *c) for e, cells in seeds.items() for c in cells],
                              "event_id int, link_id string, bin_start bigint"),
        spark.createDataFrame([(*c, end) for c, end in ends.items()],
                              "link_id string, bin_start bigint, run_end bigint"),
        spark.createDataFrame(feeds, "link_id string, feeder string")).collect()
    feeders = defaultdict(list)
    for link, feeder in feeds:
        feeders[link].append(feeder)
    for e, cells in seeds.items():
        steps = search(cells, slow, feeders)
        got = {(r.link_id, b) for r in runs if r.event_id == e
               for b in range(r.first_bin, r.run_end + 1, BIN)}
        assert got == set(steps)
        hops = defaultdict(lambda: math.inf)
        for r in runs:
            if r.event_id == e:
                hops[r.link_id] = min(hops[r.link_id], r.hops)
        assert hops == {link: v[0] for link, v in by_link(steps).items()}


def test_opposite_direction_does_not_feed(spark):
    a, b, c = {"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 2.0, "y": 0.0}
    links = spark.createDataFrame(
        [("on", [b, c]), ("back", [c, b]), ("before", [a, b]), ("away", [b, a])],
        "link_id string, pts array<struct<x:double,y:double>>")
    got = {tuple(r) for r in congestion.feeding_links(links).collect()}
    assert got == {("on", "before"), ("away", "back")}


def test_spread_and_cost_equal_search_over_tables(spark):
    src = data_dir("sf0.1")
    con = duck(src)
    normal = {r[:4]: r[5] for r in con.sql(net.LINK_SPEED_PROFILE_SQL).fetchall()}
    slow = {}
    for link, day, b, trips, median in con.sql(
            f"WITH {net.NETWORK_BINS} SELECT link_id, day - CAST(isodow(day) - 1 AS INTEGER), "
            "bin_start, {'w': isodow(day), 'n': trips}, median FROM med").fetchall():
        usual = normal.get((link, day, trips["w"], (b + 9 * 3600) % 86400 // BIN))
        if usual is not None and median < usual / 2:
            slow[link, b] = trips["n"], median, usual
    points = {link: [(p["x"], p["y"]) for p in pts]
              for link, pts in con.sql(f"WITH {LINKS} SELECT link_id, pts FROM links").fetchall()}
    feeders = {link: [f for f, back in points.items() if back[-1] == pts[0] and back[::-1] != pts]
               for link, pts in points.items()}
    length = dict(con.sql("SELECT link_id, length_m FROM road_links").fetchall())
    best = dict(con.sql(f"SELECT event_id, link_id FROM ({rep.BEST_LINK_SQL})").fetchall())
    spread, cost = {}, {}
    for event, t0 in con.sql(accident_sql("SELECT event_id, t0 FROM events")).fetchall():
        steps = search([(best.get(event), b) for b in range(t0, t0 + 5400, BIN)], slow, feeders)
        spread |= {(event, link): v for link, v in by_link(steps).items()}
        cost[event] = sum(
            n * (min(600, 3.6 * length[link] * (1 / median - 1 / usual)) if median else 600)
            for (link, b) in steps for n, median, usual in [slow[link, b]]) / 3600
    got = {(r.event_id, r.link_id): (r.hops, r.first_bin, r.last_bin, r.bins)
           for r in congestion.accident_congestion_spread(spark, src).collect()}
    assert got == spread and got
    delays = {r.event_id: r for r in congestion.accident_delay_cost(spark, src).collect()}
    assert set(delays) == set(cost)
    assert all(math.isclose(delays[e].lost_hours, v, abs_tol=1e-9) for e, v in cost.items())
    assert all((r.trips > 0) == (cost[e] > 0) for e, r in delays.items())


def test_accidents_of_one_link_and_hour_share_a_queue(spark, monkeypatch):
    src = data_dir("sf0.01")
    chain, spread, seeds = congestion.accident_attribution, congestion.spread_upstream, []

    def repeated(*args):  # made up for the test: every accident is recorded under two numbers
        events = chain(*args).events.withColumn("copy", F.explode(F.array(F.lit("a"), F.lit("b"))))
        return chain(*args, events=events.withColumn(
            "event_id", F.concat("event_id", "copy")).drop("copy"))

    monkeypatch.setattr(congestion, "spread_upstream",
                        lambda s, *rest: seeds.append(s.count()) or spread(s, *rest))
    want = congestion.accident_congestion_spread(spark, src).collect()
    monkeypatch.setattr(congestion, "accident_attribution", repeated)
    got = congestion.accident_congestion_spread(spark, src).collect()
    assert seeds[0] == seeds[1] > 0
    assert want and sorted(map(tuple, got)) == sorted(
        (r[0] + copy, *r[1:]) for r in map(tuple, want) for copy in "ab")
