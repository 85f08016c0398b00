"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when their shingle sets overlap by at least 80 % of the union. The join finds
every link between different sets that matters for the groups of linked documents, without
writing out all pairs of a group:

1. Every shingle gets a rank from its frequency in the whole corpus, rare ones first. The counts
   are kept per hash slot, dealt over tasks by slot range, so no task grows with the corpus.
2. Sets that link must share one of their first n - ceil(0.8 n) + 1 shingles in that order. These
   form the index lists. The member of a list with the most frequent shingles is its hub, and all
   lists of a hub make one family; linked sets always meet in a family.
3. Inside a family, index lists are ordered by set size, so each set reads only the block of
   positions whose sizes allow a link. The overlaps of a set are derived from those already
   computed for the set before it: only the lists of shingles in which the two differ are read.
   Large families are dealt over several tasks as pairs of blocks.
4. The links that join sets not yet connected go into a distributed connected-components run.

Copies (equal sets) are represented once throughout. Sets are compared by 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlink.llm.common import blocks, broadcast_small, keep, read_texts, text_bytes
from slowlink.llm.components import connected_components
from slowlink.llm.shingles import mix, shingle_sets

#: The corpus counts use 2**32 slots: RANGES ranges of 2**24.
RANGES = 256
#: Slots that share one bit of the "seen more than once" map (2**28 bits, 32 MB, in every task).
SLOTS_PER_BIT = 16
#: Frequent slots known with their count, at most, per range (the most frequent ones).
FREQUENT_PER_RANGE = 16384
FREQUENT = 8
#: Sets of a family compared within one task.
FAMILY_BLOCK = 1024
U = np.uint64


def _slot_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slot range, the slots of a block's shingles, three bytes each."""
    for block in blocks(batches):
        sets = shingle_sets(*text_bytes(block.column("text")))
        slots = np.sort((np.concatenate(sets) >> U(32)).astype("<u4"))
        cuts = np.searchsorted(slots, np.arange(RANGES + 1, dtype=np.uint64) << U(24))
        low = slots.view(np.uint8).reshape(-1, 4)[:, :3]
        packed = [low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(RANGES, dtype=np.int32)), pa.array(packed, pa.binary())],
            names=["range", "slots"])


def _slot_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each slot range of a partition sorted by range: repeated and frequent slots."""
    current, counts = None, np.zeros(1 << 24, np.uint16)

    def done() -> pa.RecordBatch:
        repeated = np.packbits((counts > 1).reshape(-1, SLOTS_PER_BIT).any(1)).tobytes()
        often = np.flatnonzero(counts >= FREQUENT)
        if len(often) > FREQUENT_PER_RANGE:
            often = np.sort(often[np.argsort(-counts[often].astype(int), kind="stable")
                                  [:FREQUENT_PER_RANGE]])
        levels = np.log2(counts[often]).astype(np.uint8).tobytes()
        return pa.RecordBatch.from_pylist(
            [{"range": current, "repeated": repeated, "often": often.astype("<u4").tobytes(),
              "levels": levels}],
            pa.schema([("range", pa.int32()), ("repeated", pa.binary()), ("often", pa.binary()),
                       ("levels", pa.binary())]))

    for batch in batches:
        for which, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if which != current:
                if current is not None:
                    yield done()
                current = which
                counts[:] = 0
            low = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 3).astype(np.uint32)
            slots, n = np.unique(low[:, 0] | low[:, 1] << 8 | low[:, 2] << 16, return_counts=True)
            counts[slots] = np.minimum(counts[slots] + n, 65535)
    if current is not None:
        yield done()


class ShingleRanks:
    """How frequent each shingle is in the corpus: 0 once, 1 more often, from 3 the log2 of it.

    The size is fixed whatever the corpus holds. In a larger one more shingles share a slot and
    look more frequent than they are; every document still sees the same order, which is all that
    exactness needs.
    """

    def __init__(self, rows: list) -> None:
        self.repeated = np.zeros(RANGES << 20 >> 3, np.uint8)
        often, levels = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint8)]
        for row in sorted(rows, key=lambda r: r["range"]):
            size = len(row["repeated"])
            self.repeated[row["range"] * size:(row["range"] + 1) * size] = np.frombuffer(
                row["repeated"], np.uint8)
            often.append(np.frombuffer(row["often"], "<u4") | np.uint32(row["range"] << 24))
            levels.append(np.frombuffer(row["levels"], np.uint8))
        self.often, self.levels = np.concatenate(often), np.concatenate(levels)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        slots = (shingles >> U(32)).astype(np.uint32)
        bit = slots // SLOTS_PER_BIT
        rank = self.repeated[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1
        some = np.flatnonzero(rank)
        at = np.searchsorted(self.often, slots[some])
        found = at < len(self.often)
        found[found] = self.often[at[found]] == slots[some][found]
        rank[some[found]] = self.levels[at[found]]
        return rank


def shingle_ranks(docs: DataFrame) -> ShingleRanks:
    spark = docs.sparkSession
    tasks = min(RANGES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = (docs.select("text").mapInArrow(_slot_lists, "range int, slots binary")
            .repartition(tasks, "range").sortWithinPartitions("range")
            .mapInArrow(_slot_counts, "range int, repeated binary, often binary, levels binary"))
    return ShingleRanks(rows.collect())  # one row a range, bounded by the constants above


def _summaries(ranks) -> callable:
    """Per document: set size, a hash of the set, its mean rank, and its index shingles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of = ranks.value
        for block in blocks(batches):
            sizes, keys, central, index = [], [], [], []
            for s in shingle_sets(*text_bytes(block.column("text"))):
                n = len(s)
                rank = rank_of(s)
                first = np.argsort(rank, kind="stable")[:n - -(-4 * n // 5) + 1] if n else []
                sizes.append(n)
                keys.append(int(mix(mix(s).sum(keepdims=True) + U(n))[0].view(np.int64)))
                central.append(float(rank.mean()) if n else 0.0)
                # a shingle seen once in the corpus cannot be shared
                index.append(s[first][rank[first] > 0].view(np.int64) if n else [])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(central, pa.float32()), pa.array(index, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "key", "central", "shingles"])

    return run


def _set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingle_sets(*text_bytes(block.column("text")))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["doc_id", "shingles"])


def connecting_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions of ``sets`` (ascending distinct hashes, none empty) that link and join
    sets not connected before; together they connect all that links connect."""
    by_size = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sets = [sets[k] for k in by_size]
    sizes = np.array([len(s) for s in sets])
    shingles, token = np.unique(np.concatenate(sets), return_inverse=True)
    member = np.repeat(np.arange(len(sets)), sizes)
    own = np.split(token, np.cumsum(sizes)[:-1])
    width = len(sets) + 1
    lists = np.sort(token * width + member)  # all index lists, each ordered by position
    position = lists % width
    group = np.arange(len(sets))
    found = []
    answers, answered, base = None, 0, None

    def overlaps(tokens: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of ``tokens`` each set in the positions low..high has; other blocks of the
        lists are skipped."""
        a = np.searchsorted(lists, tokens * width + low)
        n = np.searchsorted(lists, tokens * width + high) - a
        at = np.repeat(a - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        return np.bincount(position[at], minlength=width)

    for k in range(len(sets) - 1):
        high = int(np.searchsorted(sizes, sizes[k] * 5 // 4, "right"))
        if high <= k + 1:
            continue
        derived = False
        if answers is not None and high <= answered:
            more = np.setdiff1d(own[k], base, assume_unique=True)
            less = np.setdiff1d(base, own[k], assume_unique=True)
            if len(more) + len(less) < sizes[k]:
                answers = answers + overlaps(more, k, answered) - overlaps(less, k, answered)
                derived = True
        if not derived:
            # a little further than this set needs, for the similar and slightly larger ones next
            answered = int(np.searchsorted(sizes, sizes[k] * 11 // 8, "right"))
            answers = overlaps(own[k], k, answered)
        base = own[k]
        both = answers[k + 1:high]
        linked = k + 1 + np.flatnonzero(100 * both >= 80 * (sizes[k] + sizes[k + 1:high] - both))
        for other in np.unique(group[linked]):
            if other != group[k]:
                found.append((by_size[k], by_size[int(linked[group[linked] == other][0])]))
                group[group == other] = group[k]
    return found


def _family_links(table: pa.Table) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    sets = [np.frombuffer(s.as_buffer(), U) for s in table.column("shingles")]
    found = np.array(connecting_links(sets), np.int64).reshape(-1, 2)
    return pa.table({"a": pa.array(ids[found[:, 0]], pa.int64()),
                     "b": pa.array(ids[found[:, 1]], pa.int64())})


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group the documents (doc_id: long, text: string) that links connect.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group. Case of A-Z and
    kind of white space do not matter. A text with fewer than five words is one shingle; null,
    empty and blank texts have none and stay alone. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    ranks = spark.sparkContext.broadcast(shingle_ranks(docs))
    summary = keep(docs.mapInArrow(
        _summaries(ranks),
        "doc_id long, n_shingles long, key long, central float, shingles array<long>"))
    ranks.unpersist()
    copies = summary.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"))

    index = summary.select("key", "central", F.explode("shingles").alias("shingle"))
    hubs = (index.groupBy("shingle")
            .agg(F.max(F.struct("central", "key")).alias("hub"), F.min("key").alias("low"),
                 F.max("key").alias("high"))
            .where("low < high").select("shingle", F.col("hub.key").alias("hub")))
    members = keep(index.select("shingle", "key").join(hubs, "shingle").select("hub", "key")
                   .distinct().join(copies, "key").select("hub", "doc_id"))

    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / FAMILY_BLOCK).alias("parts"))
    wanted = broadcast_small(members.select("doc_id").distinct())
    sets = (docs.join(wanted, "doc_id", "left_semi")
            .mapInArrow(_set_rows, "doc_id long, shingles binary"))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    cells = (members.join(sizes, "hub").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("hub", "doc_id", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high")))
    links = (cells.join(sets, "doc_id").groupBy("hub", "low", "high")
             .applyInArrow(_family_links, "a long, b long"))
    groups = connected_components(links)

    labels = (copies.join(groups, copies["doc_id"] == groups["node"], "left")
              .select("key", F.coalesce("component", "doc_id").alias("component_id")))
    # one join on the set's hash, so that adaptive execution can split a large group of copies
    return (summary.select("doc_id", "n_shingles", "key").join(labels, "key", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def group_similar_documents(spark, source_dir: str) -> DataFrame:
    """The groups of near and exact copies over the whole documents table."""
    return similar_groups(read_texts(spark, source_dir))
