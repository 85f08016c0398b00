"""Near-duplicate vectors: all pairs whose cosine reaches a threshold, by an epsilon grid order join.

For unit vectors the cosine gives the distance, and no rotation or projection makes a distance
larger. So vectors are sorted by the grid cells, as wide as the allowed distance, in which their
leading principal dimensions lie. The sorted sequence is cut into intervals with a bounding box each.
Two intervals are joined by halves, again and again, until a pair of parts is provably too far apart
or small enough to compare every vector with every other.

Equal vectors are compared once, and a cluster's links become counts and one edge for each vector,
so that many copies do not multiply the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.llm.common import keep, read_texts
from slowlink.llm.components import connected_components

COSINE = 0.9
#: Vectors the principal dimensions are learned from, about; these only speed up the join.
SAMPLE = 4000
#: Leading dimensions of the grid and the boxes.
GRID_DIMS = 8
#: Bytes of a leaf of the sequence, leaves of an interval, and leaves compared at once.
LEAF_BYTES, INTERVAL_LEAVES, TILE_LEAVES = 1 << 17, 64, 8
LEAF = ("part int, leaf int, nodes array<long>, weights array<long>, vectors binary, "
        "low array<double>, high array<double>")


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of a list column as vectors of length 1; shorter ones go on with zeros."""
    column = column.cast(pa.list_(pa.float64()))
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    out[np.repeat(np.arange(len(column)), sizes),
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten()
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of very large or small values
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, count: int, dims: int) -> np.ndarray:
    """The leading principal directions of about SAMPLE vectors, as columns."""
    share = F.pmod(F.col("h1"), F.lit(1 << 30)) < SAMPLE / count * (1 << 30)
    rows = vectors.where(share).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(rows):
        return np.eye(dims)[:, :GRID_DIMS]
    sample = _matrix(rows, dims)
    return np.linalg.eigh(np.cov(sample.T, bias=True).reshape(dims, dims))[1][:, ::-1][:, :GRID_DIMS]


def close_parts(one: tuple[int, int], two: tuple[int, int], low: np.ndarray, high: np.ndarray,
                reach: float, size: int) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
    """Pairs of parts of at most ``size`` boxes out of two ranges, but for those provably apart.

    ``low`` and ``high`` hold the corners of a sequence of boxes. A range joined with itself gives
    each pair once.
    """
    (a, b), (c, d) = one, two
    gap = np.maximum(np.maximum(low[a:b].min(0) - high[c:d].max(0),
                                low[c:d].min(0) - high[a:b].max(0)), 0)
    if gap @ gap > reach ** 2:
        return
    if max(b - a, d - c) <= size:
        yield one, two
        return
    half = (a + b) // 2
    if one == two:
        parts = [((a, half), (a, half)), ((a, half), (half, b)), ((half, b), (half, b))]
    elif b - a >= d - c:
        parts = [((a, half), two), ((half, b), two)]
    else:
        half = (c + d) // 2
        parts = [(one, (c, half)), (one, (half, d))]
    for pair in parts:
        yield from close_parts(*pair, low, high, reach, size)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position each of n positions is connected with by the edges a-b."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        if (root[a] == least).all() and (root[b] == least).all():
            return root
        for side in (a, b):
            np.minimum.at(root, root[side], least)
        while (root[root] != root).any():
            root = root[root]


def _links(leaves: pa.Table, cosine: float, reach: float) -> pa.Table:
    """Links within one pair of intervals: per vector their number, and one vector it leads to."""
    leaves = leaves.sort_by([("interval", "ascending"), ("part", "ascending"), ("leaf", "ascending")])
    sizes = [len(nodes) for nodes in leaves["nodes"]]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    nodes, weights = (leaves[name].combine_chunks().flatten().to_numpy()
                      for name in ("nodes", "weights"))
    vectors = np.frombuffer(b"".join(leaves["vectors"].to_pylist())).reshape(len(nodes), -1)
    low, high = (np.array(leaves[name].to_pylist()) for name in ("low", "high"))
    interval = leaves["interval"].to_numpy()
    cut, n = int(np.searchsorted(interval, interval[0], "right")), len(interval)
    same = cut == n
    counts = np.zeros(len(nodes), np.int64)
    edges = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for (a, b), (c, d) in close_parts((0, cut), (0, n) if same else (cut, n), low, high, reach,
                                      TILE_LEAVES):
        a, b, c, d = ends[a], ends[b], ends[c], ends[d]
        x, y = np.nonzero(vectors[a:b] @ vectors[c:d].T >= cosine)
        x, y = x + a, y + c
        if a == c:
            x, y = x[x < y], y[x < y]
        counts += np.bincount(x, weights[y], len(nodes)).astype(np.int64)
        counts += np.bincount(y, weights[x], len(nodes)).astype(np.int64)
        if len(x):  # what is connected stays so with one edge a vector
            linked, at = np.unique(np.concatenate([x, y]), return_inverse=True)
            root = linked[_roots(at[:len(x)], at[len(x):], len(linked))]
            edges.append((linked, root))
    root = _roots(*(np.concatenate(side) for side in zip(*edges, strict=True)), len(nodes))
    linked = counts > 0
    return pa.table({"node": nodes[linked], "n": counts[linked], "root": nodes[root[linked]]})


def _leaves(vectors: DataFrame, axes: np.ndarray, reach: float, parts: int) -> DataFrame:
    """The vectors (node, weight, embedding) in epsilon grid order, packed into leaves."""
    dims = len(axes)
    per_leaf = max(16, LEAF_BYTES // (8 * dims))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = np.floor(_matrix(batch.column("embedding"), dims) @ axes / reach)
                yield batch.append_column("cells", pa.array(cells.astype(np.int32).tolist(),
                                                            pa.list_(pa.int32())))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, rest = 0, None
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = batch if rest is None else pa.concat_batches([rest, batch])
            while rest is not None and len(rest) and (batch is None or len(rest) >= per_leaf):
                some, rest = rest.slice(0, per_leaf), rest.slice(per_leaf)
                unit = _matrix(some.column("embedding"), dims)
                at = unit @ axes
                yield pa.RecordBatch.from_arrays(
                    [pa.array([some.column("part")[0].as_py()], pa.int32()),
                     pa.array([leaf], pa.int32()),
                     pa.array([some.column("node").to_pylist()], pa.list_(pa.int64())),
                     pa.array([some.column("weight").to_pylist()], pa.list_(pa.int64())),
                     pa.array([unit.tobytes()], pa.binary()),
                     pa.array([at.min(0).tolist()], pa.list_(pa.float64())),
                     pa.array([at.max(0).tolist()], pa.list_(pa.float64()))],
                    names=["part", "leaf", "nodes", "weights", "vectors", "low", "high"])
                leaf += 1

    return (vectors.select("node", "weight", "embedding")
            .mapInArrow(place, "node long, weight long, embedding array<double>, cells array<int>")
            .repartitionByRange(parts, "cells", "node").sortWithinPartitions("cells", "node")
            .withColumn("part", F.spark_partition_id()).mapInArrow(pack, LEAF))


def _close_intervals(leaves: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b) of intervals that may hold links, a <= b, from leaves with their interval."""
    corners = [F.array(*[least(F.col(name)[k]) for k in range(GRID_DIMS)]).alias(name)
               for name, least in (("low", F.min), ("high", F.max))]
    boxes = keep(leaves.groupBy("interval").agg(*corners))
    # 136 bytes for each interval of megabytes
    rows = boxes.orderBy("interval").toArrow()
    low, high = (np.array(rows[name].to_pylist(), float) for name in ("low", "high"))

    def partners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in batch.column("interval").to_pylist():
                found = [two[0] for _, two in
                         close_parts((a, a + 1), (a, len(low)), low, high, reach, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a] * len(found), pa.int64()), pa.array(found, pa.int64())],
                    names=["a", "b"])

    return boxes.select("interval").mapInArrow(partners, "a long, b long")


def link_similar(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between all rows of ``vectors`` (vec_id, embedding) with at least this cosine.

    Returns vec_id; n_links, the other rows linked directly; component_id, the smallest vec_id that
    links lead to, itself included; and kept, whether that is the row's own. Vectors that are null,
    empty or zero, or hold a null or a value that is not finite, link with nothing, as do rows
    without vec_id. Repeated rows link with each other. A shorter vector goes on with zeros.
    """
    value = F.col("embedding").cast("array<double>")
    fine = (F.col("vec_id").isNotNull() & F.exists(value, lambda x: x != 0)
            & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    # two 64-bit hashes with different seeds stand for a vector
    rows = vectors.select("vec_id", value.alias("embedding"),
                          F.when(fine, F.xxhash64(value)).alias("h1"),
                          F.when(fine, F.xxhash64(F.lit(2), value)).alias("h2"))
    distinct = keep(rows.where("h1 is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("weight"),
        F.first("embedding").alias("embedding")))
    count, dims = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dims = max(dims or 0, GRID_DIMS)
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    parts = count * dims * 8 // (LEAF_BYTES * INTERVAL_LEAVES) + 1
    leaves = keep(_leaves(distinct, principal_axes(distinct, max(count, 1), dims), reach, parts))
    sizes = sorted(map(tuple, leaves.groupBy("part").count().collect()))
    before = dict(zip([part for part, _ in sizes], accumulate([0, *[n for _, n in sizes]]),
                      strict=False))
    first = leaves.sparkSession.createDataFrame(list(before.items()), "part int, first long")
    leaves = leaves.join(F.broadcast(first), "part").withColumn(
        "interval", F.floor((F.col("first") + F.col("leaf")) / INTERVAL_LEAVES)).drop("first")
    pairs = _close_intervals(leaves, reach)
    members = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("interval"))
    links = keep(members.join(leaves, "interval").groupBy("a", "b").applyInArrow(
        lambda table: _links(table, cosine, reach), "node long, n long, root long"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (distinct.select("h1", "h2", "node", "weight")
             .join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
             .join(components, "node", "left")
             .select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return rows.drop("embedding").join(found, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def link_document_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, component and keep flag of every row of the embeddings."""
    return link_similar(read_texts(spark, source_dir, "embeddings"))
