"""Hand-computed cases of the method's rules, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from slowlink.functions import geo, timefn
from slowlink.operators import deltas, ranking, scoring
from slowlink.sources import accidents as acc


def counts_of(spark, values, key=("event_id", "day_off", "link_id")):
    rows = [("e", 0, "L", 0, float(v)) for v in values]
    slowest = spark.createDataFrame(rows, "event_id string, day_off int, link_id string, "
                                          "bin int, speed double").withColumn("trip_id", F.lit("t"))
    return scoring.speed_counts(slowest, key)


@pytest.mark.parametrize("values, expected", [
    (range(1, 21), 20.0),   # the 0-based position floor(0.95 * 20) = 19 holds 20
    (range(1, 22), 20.0),
    ([1, 2, 4], 4.0),
    ([7], 7.0),
    ([3, 3, 3, 1, 1], 3.0),
])
def test_nearest_rank_p95(spark, values, expected):
    got = scoring.window_quantile(counts_of(spark, values)).collect()
    assert got[0]["p95"] == expected and got[0]["n"] == len(list(values))


@pytest.mark.parametrize("values, expected", [
    ([5, 1, 3], 3.0), ([4, 1, 3, 2], 2.5), ([2, 2], 2.0), ([9], 9.0), ([1, 1, 5, 6], 3.0)])
def test_bin_median(spark, values, expected):
    got = scoring.bin_medians(counts_of(spark, values)).collect()
    assert got[0]["median"] == expected and got[0]["trips"] == len(values)


def test_relative_bin(spark):
    df = spark.createDataFrame([(d,) for d in [-1, -1800, 0, 5399, 5400, -600, -601]], "d long")
    got = [r[0] for r in df.select(timefn.relative_bin(F.col("d") + 1000, F.lit(1000), 600))
           .collect()]
    assert got == [-1, -3, 0, 8, 9, -1, -2]


def test_local_time(spark):
    df = spark.createDataFrame([("2023-12-11 23:59:59", "2024-03-04", 9)], "ts string, d string, h int")
    r = df.select(timefn.local_ts_to_epoch(F.col("ts"), 32400).alias("a"),
                  timefn.local_epoch(timefn.parse_local_date(F.col("d")), F.col("h"), 32400)
                  .alias("b"),
                  timefn.local_date_of_epoch(F.lit(1709510400), 32400).alias("c")).first()
    assert r["a"] == 1702306799 and r["b"] == 1709510400 and r["c"] == dt.date(2024, 3, 4)


@pytest.mark.parametrize("day, expected", [
    ("2023-12-13", [11, 12, 14, 15]), ("2023-12-17", [11, 12, 13, 14, 15]),
    ("2023-12-11", [12, 13, 14, 15]), ("2023-12-16", [11, 12, 13, 14, 15])])
def test_sibling_weekdays(spark, day, expected):
    df = spark.createDataFrame([(day,)], "d string")
    got = df.select(timefn.sibling_weekdays(F.to_date("d"))).first()[0]
    assert [d.day for d in got] == expected


def test_hour_labels(spark):
    labels = ["14시", " 09시", "9 시 ", "7시", "0시", "x시", "24시"]
    df = spark.createDataFrame([(lab,) for lab in labels], "h string")
    assert [r[0] for r in df.select(timefn.hour_from_label(F.col("h"))).collect()] == \
        [14, 9, 9, 7, 0, None, 24]


def test_accident_quarantine(spark):
    # made-up records: a copy, a bad hour, missing coordinates
    rows = [("A1", "2024-03-04", "월", "9시", 1.0, 2.0), ("A1", "2024-03-04", "월", "9시", 1.0, 2.0),
            ("A2", "2024-03-04", "월", "25시", 1.0, 2.0), ("A3", "2024-03-05", "화", "7시", None, 2.0)]
    df = spark.createDataFrame(rows, "acdnt_no string, acdnt_dd_dc string, dfk_dc string, "
                                     "occrrnc_time_dc string, x_crdnt_crdnt double, y_crdnt_crdnt double")
    ev = acc.accident_events(df).collect()
    assert [(r["event_id"], r["t0"]) for r in ev] == [("A1", 1709510400)]
    q = sorted((r["acdnt_no"], r["reason"]) for r in acc.accident_quarantine(df).collect())
    assert q == [("A2", "bad_hour"), ("A3", "missing_xy")]


def scores_frame(spark, rows):
    return spark.createDataFrame(rows, "event_id string, day_off int, link_id string, bin int, "
                                       "score double")


def test_adjacent_diff_uses_next_present_bin(spark):
    # present bins -1, 0, 2 (bin 0 only through link B); link A has -1: 0.9, 2: 0.4
    rows = []
    for d in (0, 1):
        rows += [("e", d, "A", -1, 0.9), ("e", d, "A", 2, 0.4), ("e", d, "B", 0, 0.5)]
    got = {(r["day_off"], r["link_id"], r["bin"]): r["diff"]
           for r in deltas.adjacent_bin_diffs(scores_frame(spark, rows)).collect()}
    assert got[(0, "A", -1)] is None and got[(0, "A", 0)] is None
    assert got[(1, "A", -1)] == 0.0 and got[(1, "A", 0)] == 0.0
    assert (0, "A", 2) not in got


def test_adjacent_diff_dense(spark):
    rows = [("e", 0, "A", -1, 0.9), ("e", 0, "A", 0, 0.5), ("e", 0, "A", 2, 0.4)]
    got = {r["bin"]: r["diff"] for r in deltas.adjacent_bin_diffs(scores_frame(spark, rows)).collect()}
    assert set(got) == {-1, 0}
    assert math.isclose(got[-1], 40.0) and math.isclose(got[0], 10.0)


def test_delta_score(spark):
    diffs = spark.createDataFrame(
        [("e", 0, "L", 0, 50.0)] + [("e", d, "L", 0, 0.0) for d in range(1, 5)]
        + [("e", 0, "M", 0, 0.0)] + [("e", d, "M", 0, 0.0) for d in range(1, 5)],
        "event_id string, day_off int, link_id string, bin int, diff double")
    summary = deltas.diff_summary(diffs)
    st = {r["link_id"]: r for r in deltas.diff_stats(summary).collect()}
    assert st["L"]["n"] == 5 and math.isclose(st["L"]["mean"], 10.0)
    assert math.isclose(st["L"]["std"], 22.360679775, rel_tol=1e-9)
    z = {r["link_id"]: r for r in deltas.delta_scores(summary).collect()}
    assert math.isclose(z["L"]["z"], 1.788854382, rel_tol=1e-9)
    assert math.isclose(z["L"]["basic"], 0.8)
    assert z["M"]["z"] is None and z["M"]["basic"] is None


def test_confidence_softmax(spark):
    res = spark.createDataFrame([("e", "a", 1.0), ("e", "b", 0.5), ("e", "c", 0.0),
                                 ("f", "a", 1.0), ("f", "b", None)],
                                "event_id string, link_id string, result_score double")
    got = {(r["event_id"], r["link_id"]): r["confidence"]
           for r in ranking.with_confidence(res).collect()}
    assert [round(got[("e", k)], 4) for k in "abc"] == [0.6652, 0.2447, 0.0900]
    assert got[("f", "a")] == 1.0 and got[("f", "b")] is None


def test_rank_nulls_last_ties_by_link(spark):
    res = spark.createDataFrame([("e", "c", 1.0), ("e", "b", 1.0), ("e", "a", None),
                                 ("e", "d", 2.0)],
                                "event_id string, link_id string, result_score double")
    got = {r["link_id"]: r["rank"] for r in ranking.with_rank(res).collect()}
    assert got == {"d": 1, "b": 2, "c": 3, "a": 4}


@pytest.mark.parametrize("p, a, b, expected", [
    ((5, 3), (0, 0), (10, 0), 3.0), ((13, 4), (0, 0), (10, 0), 5.0), ((4, 5), (1, 1), (1, 1), 5.0),
    ((-3, 4), (0, 0), (10, 0), 5.0)])
def test_point_segment_distance(spark, p, a, b, expected):
    df = spark.createDataFrame([(*map(float, p), *map(float, a), *map(float, b))],
                               "px double, py double, ax double, ay double, bx double, by double")
    got = df.select(geo.point_segment_distance(*[F.col(c) for c in df.columns])).first()[0]
    assert math.isclose(got, expected)


def test_projection(spark):
    df = spark.createDataFrame([(127.5, 38.0), (126.978, 37.5665)], "lon double, lat double")
    got = geo.with_projection(df).collect()
    assert math.isclose(got[0]["x"], 1_000_000.0, abs_tol=1e-6)
    assert math.isclose(got[0]["y"], 2_000_000.0, abs_tol=1e-6)
    assert abs(got[1]["x"] - 953901.165) < 0.01 and abs(got[1]["y"] - 1952032.081) < 0.01


def test_linestring_parsing(spark):
    wkts = ["LINESTRING (1 2, 3 4)", "linestring(1.5 2,3 4.25, 5 6)", "LINESTRING EMPTY", None,
            "POINT (1 2)", "LINESTRING (1 a, 2 3)"]
    df = spark.createDataFrame([(w,) for w in wkts], "w string")
    got = [r[0] for r in df.select(geo.parse_linestring(F.col("w"))).collect()]
    assert [(p["x"], p["y"]) for p in got[0]] == [(1.0, 2.0), (3.0, 4.0)]
    assert [(p["x"], p["y"]) for p in got[1]] == [(1.5, 2.0), (3.0, 4.25), (5.0, 6.0)]
    assert got[2:] == [None, None, None, None]


def test_midpoint_and_bbox(spark):
    df = spark.createDataFrame([([(0.0, 0.0), (10.0, 0.0), (10.0, 10.0)],),
                                ([(10.0, 10.0), (10.0, 0.0), (0.0, 0.0)],)],
                               "pts array<struct<x:double,y:double>>")
    mids = [(r[0]["x"], r[0]["y"]) for r in df.select(geo.polyline_midpoint(F.col("pts"))).collect()]
    assert mids == [(10.0, 0.0), (10.0, 0.0)]
    box = df.select(geo.polyline_bbox(F.col("pts"), 100.0)).first()[0]
    assert tuple(box) == (-100.0, -100.0, 110.0, 110.0)
