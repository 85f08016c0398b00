"""Physical plans: no nested-loop or Cartesian joins, pushed-down ping filters and pruned
columns, and no shuffle after the value counts except on the small validity side."""

import contextlib
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_helpers import data_dir, same_rows
from slowlink.operators import spatial
from slowlink.operators.interval import bucket_ranges
from slowlink.params import Params
from slowlink.plans import accident_reports as rep
from slowlink.plans.attribution import accident_attribution
from slowlink.sources import accidents as acc
from slowlink.sources import pings as pg
from slowlink.sources.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ping_scan_is_pruned_and_filtered(spark):
    a = accident_attribution(spark, data_dir("sf0.001"))
    plan = plan_of(a.window_pings)
    scans = [s for s in plan.split("\n\n") if "gps_pings" in s and "Scan parquet" in s]
    assert scans
    scan = scans[0]
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == [
        "link_id", "point_time", "speed", "trip_id"]
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    assert "Not(EqualTo(link_id,-1))" in pushed
    assert "GreaterThanOrEqual(point_time" in pushed and "LessThanOrEqual(point_time" in pushed


def test_flagship_shuffles_only_the_small_sides(spark):
    plan = plan_of(rep.attribute_accidents(spark, data_dir("sf0.001")))
    physical = plan.split("\n\n")[0]
    shuffles = [ln for ln in physical.splitlines()
                if re.search(r"\bExchange \(\d+\)", ln) and "BroadcastExchange" not in ln]
    # the accident table's de-duplication and the candidate count per event
    assert len(shuffles) <= 2, physical


def test_pairs_of_points_and_links_are_made_by_many_tasks(spark):
    a = accident_attribution(spark, data_dir("sf0.1"))
    near = spatial.links_within(a.events, a.links, a.params.radius_m)
    assert near.select(F.spark_partition_id()).distinct().count() > 1
    # the accidents are shuffled to be told apart and to be dealt out, their pairs are not
    assert len(re.findall(r"\) Exchange\n", plan_of(near))) == 2


def test_links_meet_their_accidents_before_their_bins_are_listed(spark):
    src = data_dir("sf0.01")
    few = accident_attribution(spark, src)
    many = accident_attribution(spark, src, Params(broadcast_max_rows=0))
    for stage in ("medians", "scores", "diffs", "stats", "delta"):
        rows = getattr(many, stage)
        steps = re.findall(r"\b(Generate|\w+Join)\b", plan_of(rows).split("\n\n")[0])
        assert steps[0] == "Generate", stage
        want = getattr(few, stage).collect()
        assert want and same_rows(rows.collect(), want), stage


def scanned_rows(df, table: str) -> int:
    """Rows the Parquet reader handed on of one table, after skipping row groups."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().executedPlan().collectLeaves()
    scans = [leaves.apply(k) for k in range(leaves.length())]
    return sum(s.metrics().apply("numOutputRows").value() for s in scans
               if s.nodeName().startswith("Scan") and table in s.toString())


def test_row_groups_between_the_windows_are_skipped(spark, workdir):
    src = data_dir("sf0.001")
    pings = pg.land_pings(read_table(spark, src, "gps_pings")).toArrow().sort_by("point_time")
    times = pings["point_time"].to_pylist()
    assert times[0] == 0 and times[-1] > 1.7e9 + 3e7  # broken clocks at both ends
    os.makedirs(f"{workdir}/pings/day=2024-03-04")
    pq.write_table(pings.drop_columns(["day"]), f"{workdir}/pings/day=2024-03-04/a.parquet",
                   row_group_size=50)
    accidents = acc.accident_events(read_table(spark, src, "accidents"))
    one = accidents.orderBy("event_id").limit(1)
    got = accident_attribution(spark, src, events=one, landed=f"{workdir}/pings").window_pings
    want = accident_attribution(spark, src, events=one).window_pings
    assert same_rows(got.collect(), want.collect())
    assert scanned_rows(got, "pings") < len(pings) / 2


def test_ranges_part_at_the_widest_gaps():
    hours = [1, 2, 3, 7, 8, 20, 21, 40]
    assert bucket_ranges(hours, 9) == [(1, 3), (7, 8), (20, 21), (40, 40)]
    assert bucket_ranges(hours, 2) == [(1, 21), (40, 40)]
    assert bucket_ranges([5], 1) == [(5, 5)]
