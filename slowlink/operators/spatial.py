"""Distance joins as grid-cell equi-joins.

Spark has no spatial index, and a distance predicate alone plans as a nested-loop join. Both
joins here cut the plane into square cells and turn "within r" into an equality on the cell,
followed by the exact distance as a residual filter:

* point to polyline: every segment is listed in each cell that its bounding box widened by r
  touches; a point lies in exactly one cell, so each (point, segment) pair meets at most once.
* point to point: one side lists the 3 x 3 cells around it (cell = r), the other its own cell.

The equi-join is planned by Spark: broadcast when adaptive execution measures a small side,
otherwise a shuffle on the cell, with skewed cells split by the adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlink.functions import geo
from slowlink.params import DEFAULT, Params
from slowlink.session import materialize


def _cell(v, size: float):
    return F.floor(v / F.lit(float(size)))


def segment_cells(links: DataFrame, radius: float, cell: float) -> DataFrame:
    """``link_id, ax, ay, bx, by, cx, cy``: each segment in every cell its widened box touches."""
    segs = links.select("link_id", F.inline(geo.segments(F.col("pts"))))
    lo_x = _cell(F.least("ax", "bx") - radius, cell)
    hi_x = _cell(F.greatest("ax", "bx") + radius, cell)
    lo_y = _cell(F.least("ay", "by") - radius, cell)
    hi_y = _cell(F.greatest("ay", "by") + radius, cell)
    return (segs.withColumn("cx", F.explode(F.sequence(lo_x, hi_x)))
            .withColumn("cy", F.explode(F.sequence(lo_y, hi_y))))


def _usable_points(points: DataFrame) -> DataFrame:
    return points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()
                         & ~F.isnan("x") & ~F.isnan("y"))


def links_within(points: DataFrame, links: DataFrame, radius: float,
                 keys: Sequence[str] = ("event_id",), params: Params = DEFAULT) -> DataFrame:
    """Pairs ``(*keys, link_id, distance)`` with the minimum point-to-polyline distance <= radius.

    ``points`` has ``*keys, x, y``; ``links`` has ``link_id, pts``.

    A table of points is small, but where they are dense its pairs are many. So the points are dealt
    out by their keys first: every task then makes the pairs of its own points, and while the links
    are few enough to be broadcast the pairs are not shuffled to find the smallest distance.
    """
    cell = params.grid_cell(radius)
    cells = materialize(segment_cells(links, radius, cell))
    if cells.count() <= params.broadcast_max_rows:
        cells = F.broadcast(cells)
    # one more than the session's count: Spark drops a repartition equal to the one that the points
    # come in, and then merges those small partitions into a single task
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    pts = (_usable_points(points).select(*keys, "x", "y").repartition(parts, *keys)
           .withColumn("cx", _cell(F.col("x"), cell)).withColumn("cy", _cell(F.col("y"), cell)))
    dist = geo.point_segment_distance(F.col("x"), F.col("y"), F.col("ax"), F.col("ay"),
                                      F.col("bx"), F.col("by"))
    return (pts.join(cells, ["cx", "cy"])
            .select(*keys, "link_id", dist.alias("distance"))
            .filter(F.col("distance") <= radius)
            .groupBy(*keys, "link_id").agg(F.min("distance").alias("distance")))


def points_within(left: DataFrame, right: DataFrame, radius: float,
                  left_keys: Sequence[str], right_keys: Sequence[str],
                  on: Sequence[str] = ()) -> DataFrame:
    """Pairs ``(*left_keys, *right_keys, distance)`` of points at most ``radius`` apart.

    Both sides have ``x, y``; key names must differ between the sides. Columns in ``on``, which
    both sides have, must be equal too (a time slot, say, so that a place never meets its past).
    """
    cell = float(radius)
    lp = (_usable_points(left).select(*left_keys, *on, F.col("x").alias("lx"), F.col("y").alias("ly"))
          .withColumn("cx", F.explode(F.sequence(_cell(F.col("lx"), cell) - 1,
                                                 _cell(F.col("lx"), cell) + 1)))
          .withColumn("cy", F.explode(F.sequence(_cell(F.col("ly"), cell) - 1,
                                                 _cell(F.col("ly"), cell) + 1))))
    rp = (_usable_points(right).select(*right_keys, *on, F.col("x").alias("rx"), F.col("y").alias("ry"))
          .withColumn("cx", _cell(F.col("rx"), cell)).withColumn("cy", _cell(F.col("ry"), cell)))
    dist = geo.point_distance(F.col("lx"), F.col("ly"), F.col("rx"), F.col("ry"))
    return (lp.join(rp, [*on, "cx", "cy"]).select(*left_keys, *right_keys, dist.alias("distance"))
            .filter(F.col("distance") <= radius))


def count_nearer_links(points: DataFrame, links: DataFrame, key: str, margin: float,
                       smallest: float = DEFAULT.radius_m) -> DataFrame:
    """``key, nearer_links``: how many links lie nearer to a point than its own ``distance`` by more
    than ``margin``; points without such a link have no row.

    ``points`` has ``key, x, y, distance``. Distances differ widely, so each point searches a grid
    that fits its own: radii double from ``smallest``, and links are listed, by their bounding
    boxes, in the grid of every radius in use. A point meets a link at most once.
    """
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.col("distance") / smallest))).cast("int")
    pts = _usable_points(points).where("distance > 0").withColumn("level", level)
    levels = [r[0] for r in pts.select("level").distinct().collect()]  # a few dozen at most
    if not levels:
        return pts.groupBy(key).agg(F.count(F.lit(1)).alias("nearer_links"))
    radius = F.lit(smallest) * F.pow(F.lit(2.0), F.col("level"))

    def cell(v):
        return F.floor(v / (2 * radius))

    box = geo.polyline_bbox(F.col("pts"))
    cells = (links.select("pts", box.alias("box"))
             .withColumn("level", F.explode(F.array(*map(F.lit, levels))))
             .withColumn("cx", F.explode(F.sequence(cell(F.col("box.min_x") - radius),
                                                    cell(F.col("box.max_x") + radius))))
             .withColumn("cy", F.explode(F.sequence(cell(F.col("box.min_y") - radius),
                                                    cell(F.col("box.max_y") + radius)))))
    pts = pts.withColumn("cx", cell(F.col("x"))).withColumn("cy", cell(F.col("y")))
    near = geo.point_polyline_distance(F.col("x"), F.col("y"), F.col("pts"))
    return (pts.join(cells, ["level", "cx", "cy"]).where(near < F.col("distance") - margin)
            .groupBy(key).agg(F.count(F.lit(1)).alias("nearer_links")))


def nearest_link(candidates: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """The nearest candidate per key, ties to the smallest link_id: ``*keys, link_id, distance``.

    An aggregate (partial per task, then merged), so a key with many candidates never
    gathers them in one place.
    """
    best = F.min(F.struct("distance", "link_id"))
    return (candidates.groupBy(*keys).agg(best.alias("b"))
            .select(*keys, F.col("b.link_id").alias("link_id"),
                    F.col("b.distance").alias("distance")))
