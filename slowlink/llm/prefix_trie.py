"""The trie of conversation prefixes, with what training could save by sharing them.

Each distinct sequence of first turns is a node, from the textless root down. The distinct
conversations are sorted by the digests of their turns, so that those with a common beginning are
neighbours. The lengths of their common prefixes are the edges of a union-find: taken from the
longest down, every merge of two components is a node where conversations part, and the single
chains between such nodes are filled in afterwards.

Tasks do this for ranges of the sorted list. Only the nodes on the path to a neighbouring range can
continue there; their sums are merged by the digest of their turns, all other nodes are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlink.llm.common import broadcast_small, keep

#: Bytes of a turn's digest.
DIGEST = 16
#: Turns in one range of the sorted list, on average, and nodes handed on at once.
RANGE_TURNS, NODES = 50_000, 20_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
SEQUENCE = "turns binary, sizes array<long>, first_id long, n long, ends string"
NODE = ("node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def turn_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, turns, sizes): the digests of each conversation's turns joined, and their lengths
    in code points. ``conversations`` (conv_id) adds those without turns.

    Turns are ordered by turn, null first, then by role and digest. Of a conversation only digests
    are gathered, 32 letters a turn.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    # the length in front keeps role and text apart
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"),
                    F.length(text).cast("long").alias("size"))
    gathered = (turns.where("conv_id is not null")
                .groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
                .select("conv_id", F.unhex(F.array_join(F.transform("t", lambda t: t["digest"]), "")
                                           ).alias("turns"),
                        F.transform("t", lambda t: t["size"]).alias("sizes")))
    if conversations is None:
        return gathered
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    return (ids.join(gathered, "conv_id", "full")
            .select("conv_id", F.coalesce("turns", F.lit(b"")).alias("turns"),
                    F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes")))


def _merge_equal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal sequences, with a digest of their ids as they pass by."""
    rows: list[tuple] = []
    turns = sizes = first = digest = None
    n = 0

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 5
        rows.clear()
        kinds = (pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
            names=["turns", "sizes", "first_id", "n", "ends"])

    for batch in batches:
        new_sizes = batch.column("sizes")
        for at, (seq, conv_id) in enumerate(zip(batch.column("turns").to_pylist(),
                                                batch.column("conv_id").to_pylist(), strict=True)):
            if seq == turns:
                digest.update(b",%d" % conv_id)
                n += 1
                continue
            if turns is not None:
                rows.append((turns, sizes, first, n, digest.hexdigest()))
            turns, sizes, first, n = seq, new_sizes[at].as_py(), conv_id, 1
            digest = hashlib.sha256(b"%d" % conv_id)
        yield flush()
    if turns is not None:
        rows.append((turns, sizes, first, n, digest.hexdigest()))
        yield flush()


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two sequences share."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = ((middle, high) if a[:middle * DIGEST] == b[:middle * DIGEST]
                     else (low, middle - 1))
    return low


class Forest:
    """The branching nodes over sorted distinct sequences, built by union-find."""

    def __init__(self, depths: list[int], common: list[int]) -> None:
        """``common[k]`` is the length of the prefix that sequences k and k + 1 share."""
        self.depth, self.parent = list(depths), [-1] * len(depths)
        group = list(range(len(depths)))  # union-find over the sequences
        top = list(range(len(depths)))  # the highest node of each group so far

        def find(k: int) -> int:
            while group[k] != k:
                group[k] = group[group[k]]
                k = group[k]
            return k

        for left in sorted(range(len(common)), key=lambda k: -common[k]):
            a, b = find(left), find(left + 1)
            node = top[a]
            if self.depth[node] > common[left]:
                node = len(self.depth)
                self.depth.append(common[left])
                self.parent.append(-1)
                self.parent[top[a]] = node
            self.parent[top[b]] = node
            group[b] = a
            top[a] = node
        root = top[find(0)]
        if self.depth[root]:
            self.parent[root] = len(self.depth)
            self.depth.append(0)
            self.parent.append(-1)


def trie_nodes(turns: list[bytes], sizes: list[list[int]], ids: list[int], counts: list[int],
               ends: list[str], before: int, after: int) -> Iterator[list[tuple]]:
    """The nodes of one sorted range, as rows of NODE, some at a time.

    ``before`` and ``after`` tell how many turns the first and last sequence share with the ranges
    beside (-1: there is none). Nodes on these paths, and the root, get a name in ``node`` and hold
    the share of this range; of a node begun in an earlier range, neither itself nor its text is
    counted again. Nodes below a named one name their parent.
    """
    depths = [len(s) // DIGEST for s in turns]
    common = [common_turns(a, b) for a, b in zip(turns, turns[1:], strict=False)]
    forest = Forest(depths, common)
    n_nodes = len(forest.depth)
    n_convs, least = counts + [0] * (n_nodes - len(ids)), ids + [2 ** 63 - 1] * (n_nodes - len(ids))
    follow = [*common, after]
    leaves = [int(f < d) for f, d in zip(follow, depths, strict=True)] + [0] * (n_nodes - len(ids))
    children, saved = [0] * n_nodes, [0] * n_nodes
    # a sequence below each node, to read its turns from; the first and last one tell of open paths
    some = list(range(len(ids))) + [len(ids)] * (n_nodes - len(ids))
    last = list(range(len(ids))) + [-1] * (n_nodes - len(ids))
    order = sorted(range(n_nodes), key=lambda k: -forest.depth[k])
    for k in order:
        up = forest.parent[k]
        if up >= 0:
            n_convs[up] += n_convs[k]
            least[up] = min(least[up], least[k])
            leaves[up] += leaves[k]
            some[up] = min(some[up], some[k])
            last[up] = max(last[up], last[k])
    out: list[tuple] = []
    n_last = len(ids) - 1

    def named(k: int, depth: int) -> bool:
        return (not depth or (not some[k] and depth <= before)
                or (last[k] == n_last and depth <= after))

    def name(k: int, depth: int) -> str:
        return hashlib.md5(turns[some[k]][:depth * DIGEST]).hexdigest() + str(depth)

    for k in order:
        up, depth = forest.parent[k], forest.depth[k]
        stop = forest.depth[up] if up >= 0 else -1
        text, total, below = sizes[some[k]], saved[k], children[k]
        while depth > stop:  # the node itself, and the chain above it
            begun = int(some[k] > 0 or depth > before)
            total += (n_convs[k] - begun) * (text[depth - 1] if depth else 0)
            parent = k if depth - 1 > stop else up
            parent_open = depth > 0 and named(parent, depth - 1)
            out.append((name(k, depth) if named(k, depth) else None,
                        name(parent, depth - 1) if parent_open else None, least[k], depth,
                        None if parent_open or not depth else least[parent], n_convs[k], below,
                        leaves[k], total,
                        ends[k] if k < len(ids) and depth == depths[k] else None))
            below, depth = begun, depth - 1
            if len(out) >= NODES:
                yield out
                out = []
        if up >= 0:
            saved[up] += total
            children[up] += below
    yield out


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may add some without turns; they belong to the root alone. Turns
    without conv_id are left out, null roles and texts are empty. Without conversations there is no
    node. A node has conv_id, its smallest member; depth; parent_conv_id, that of its parent (root:
    null); n_convs, its members; n_children; n_leaves, the nodes without children in its subtree;
    saved_tokens, the code points that its subtree's members repeat; and ends_sha256, a digest of
    the ids of members with no further turn, in order and comma-joined.
    """
    sequences = turn_sequences(turns, conversations)
    # equal sequences pass through one task as a stream, since their ids go into one digest
    distinct = (sequences.withColumn("hash", F.md5("turns")).repartition("hash")
                .sortWithinPartitions("hash", "turns", "conv_id")
                .select("turns", "sizes", "conv_id").mapInArrow(_merge_equal, SEQUENCE))
    distinct = keep(distinct)
    parts = (distinct.agg(F.sum(F.size("sizes"))).first()[0] or 0) // RANGE_TURNS + 1
    ranges = keep(distinct.repartitionByRange(parts, "turns")
                  .withColumn("part", F.spark_partition_id()))
    # the first and last sequence of each range
    bounds = ranges.groupBy("part").agg(F.min("turns"), F.max("turns")).orderBy("part").collect()
    shared = [-1, *(common_turns(a[2], b[1]) for a, b in zip(bounds, bounds[1:], strict=False)), -1]
    sides = {row[0]: (shared[k], shared[k + 1]) for k, row in enumerate(bounds)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if len(batch)]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        columns = [table.column(name).to_pylist() for name in
                   ("turns", "sizes", "first_id", "n", "ends")]
        names, kinds = zip(*(field.split() for field in NODE.split(", ")), strict=True)
        for rows in trie_nodes(*columns, *sides[table.column("part")[0].as_py()]):
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.string() if kind == "string" else pa.int64())
                     for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=list(names))

    nodes = keep(ranges.sortWithinPartitions("turns").mapInArrow(run, NODE))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    # the nodes that several ranges share: at most their longest common prefix for each range
    merged = keep(nodes.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"), F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in sums], F.max("ends_sha256").alias("ends_sha256")))
    parents = broadcast_small(merged.select(F.col("node").alias("parent"),
                                            F.col("conv_id").alias("_parent_id")))
    return (nodes.where("node is null").unionByName(merged).join(parents, "parent", "left")
            .select("conv_id", "depth",
                    F.coalesce("_parent_id", "parent_conv_id").alias("parent_conv_id"), *sums,
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
