"""Queries without a SQL statement, checked against exact values or brute force in Python."""

import math
from collections import defaultdict

import pandas as pd

from table_helpers import data_dir, duck
from slowlink.plans import accident_reports as rep
from slowlink.plans import network_reports as net
from slowlink.plans import saved_reports as sav
from slowlink.plans.attribution import accident_attribution
from slowlink.sources.tables import read_table

MID = "sf0.01"


def test_approx_trips_within_bounds(spark):
    src = data_dir(MID)
    key = ["event_id", "day_off", "link_id", "bin"]
    exact = {tuple(r[k] for k in key): r["trips"]
             for r in rep.trips_per_link_bin(spark, src).collect()}
    approx = {tuple(r[k] for k in key): r["trips"]
              for r in rep.approx_link_bin_trips(spark, src).collect()}
    assert exact and set(exact) == set(approx)
    assert all(approx[k] == v for k, v in exact.items() if v <= 10)
    close = sum(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_approx_p95_rank_error(spark):
    src = data_dir(MID)
    values = defaultdict(list)
    for r in accident_attribution(spark, src).slowest.collect():
        values[(r["event_id"], r["day_off"], r["link_id"])].append(r["speed"])
    got = {(r["event_id"], r["day_off"], r["link_id"]): (r["n"], r["p95"])
           for r in rep.approx_link_p95(spark, src).collect()}
    assert values and set(got) == set(values)
    for k, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[k][0] == n
        pos = min(math.floor(0.95 * n), n - 1)
        ranks = [i for i, v in enumerate(vals) if v == got[k][1]]
        assert ranks and min(ranks) <= pos + 0.01 * n and max(ranks) >= pos - 0.01 * n


def _wkt_points(wkt):
    body = wkt[wkt.index("(") + 1:wkt.rindex(")")]
    return [tuple(float(v) for v in p.split()) for p in body.split(",")]


def _midpoint(pts):
    lengths = [math.dist(a, b) for a, b in zip(pts, pts[1:])]
    half, run = sum(lengths) / 2, 0.0
    for (a, b), ln in zip(zip(pts, pts[1:]), lengths):
        if run + ln >= half and ln > 0:
            t = (half - run) / ln
            return a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])
        run += ln
    return pts[-1]


def _usable_links(spark, src):
    rows = read_table(spark, src, "road_links").select("link_id", "geom_wkt").collect()
    return {r["link_id"]: _wkt_points(r["geom_wkt"]) for r in rows
            if r["geom_wkt"] and "EMPTY" not in r["geom_wkt"].upper()}


def test_line_midpoint_brute_force(spark):
    src = data_dir("sf0.001")
    links = _usable_links(spark, src)
    got = {r["link_id"]: (r["mid_x"], r["mid_y"]) for r in net.line_midpoint(spark, src).collect()}
    assert set(got) == set(links)
    for lid, pts in links.items():
        want = _midpoint(pts)
        assert math.isclose(got[lid][0], want[0], abs_tol=1e-6)
        assert math.isclose(got[lid][1], want[1], abs_tol=1e-6)
        back = _midpoint(pts[::-1])
        assert math.isclose(back[0], want[0], abs_tol=1e-6)


def _seg_dist(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    ln2 = dx * dx + dy * dy
    t = 0.0 if ln2 == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / ln2))
    return math.dist(p, (a[0] + t * dx, a[1] + t * dy))


def test_attribute_from_saved_scores_brute_force(spark):
    src = data_dir(MID)
    con = duck(src)
    diffs = con.sql(sav.SAVED_DAY_DIFFS_SQL).df()
    means = con.sql(sav.SAVED_SCORE_MEAN_SQL).df()
    day0_links = set(map(tuple, con.sql(
        "SELECT DISTINCT event_key, link_id FROM saved_scores WHERE day_index = 0").fetchall()))
    stats = (diffs.groupby(["event_key", "link_id", "bin"])["diff"]
             .agg(["count", "mean", lambda s: s.std(ddof=1)]).reset_index())
    stats.columns = ["event_key", "link_id", "bin", "n", "mean", "std"]
    a = diffs[diffs.day_index == 0][["event_key", "link_id", "bin", "diff"]]
    z = a.merge(stats, on=["event_key", "link_id", "bin"])
    z["z"] = [(d - m) / s if pd.notna(d) and pd.notna(s) and s != 0 else None
              for d, m, s in zip(z["diff"], z["mean"], z["std"])]
    b = a.merge(means.rename(columns={"mean": "cmp"}), on=["event_key", "link_id", "bin"],
                how="left")
    b["basic"] = [(d - c) / d if pd.notna(d) and d != 0 and pd.notna(c) else None
                  for d, c in zip(b["diff"], b["cmp"])]
    best, basic = {}, {}
    for r in z[z.bin >= 0].itertuples():
        if r.z is not None and not pd.isna(r.z):
            k = (r.event_key, r.link_id)
            best[k] = max(best.get(k, -math.inf), r.z)
    for r in b[b.bin >= 0].itertuples():
        if r.basic is not None and not pd.isna(r.basic):
            k = (r.event_key, r.link_id)
            basic[k] = max(basic.get(k, -math.inf), r.basic)
    got = {(r["event_id"], r["link_id"]): r for r in sav.attribute_from_saved_scores(spark, src).collect()}
    assert set(got) == day0_links
    by_event = defaultdict(list)
    for k, r in got.items():
        want = best.get(k)
        assert (r["result_score"] is None) == (want is None)
        if want is not None:
            assert math.isclose(r["result_score"], want, rel_tol=1e-9, abs_tol=1e-9)
        wb = basic.get(k)
        assert (r["basic_score"] is None) == (wb is None)
        if wb is not None:
            assert math.isclose(r["basic_score"], wb, rel_tol=1e-9, abs_tol=1e-9)
        by_event[k[0]].append(r)
    for rows in by_event.values():
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
        conf = [r["confidence"] for r in rows if r["result_score"] is not None]
        if conf:
            assert math.isclose(sum(conf), 1.0, rel_tol=1e-9)
        order = sorted(rows, key=lambda r: (r["result_score"] is None,
                                            -(r["result_score"] or 0), r["link_id"]))
        assert [r["rank"] for r in order] == list(range(1, len(rows) + 1))
