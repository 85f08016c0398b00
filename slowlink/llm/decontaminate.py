"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows.

Every item of the benchmark is compared with windows of its own length in words, at every word of
every text where such a window can reach the wanted similarity at all: it must hold enough
shingles of items of that length. The windows are fingerprinted by SimHash over their shingles.
Blocks of the fingerprints serve as join keys that find every item within a Hamming radius, and the
exact similarity of window and item decides: the weighted Jaccard similarity of their five-word
shingles, weighted by how often each occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.llm.common import blocks, keep, read_texts, text_bytes
from slowlink.llm.shingles import SHINGLE, mix, shingle_hashes, word_hashes

SIMILARITY = 0.8
#: Differing bits of 64 allowed. Texts of similarity 0.8 differ in 9.7 on average, with a standard
#: deviation of 2.9, so that about one in a thousand of them lies beyond the radius.
RADIUS = 19
#: Two fingerprints within the radius differ by at most RADIUS // BLOCKS bits in some block.
BLOCKS = 10
CUTS = np.linspace(0, 64, BLOCKS + 1).astype(int)
#: Benchmark shingles sent to the tasks at once; a larger benchmark is searched in several passes.
PASS_SHINGLES = 2_000_000
U = np.uint64


def fingerprint(shingles: np.ndarray) -> int:
    """64-bit SimHash: each occurrence votes on every bit; set where most hashes have a 1."""
    votes = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1,
                          bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(shingles), bitorder="little").view(np.int64)[0])


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger count of every shingle."""
    values, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(which[:len(a)], minlength=len(values))
    y = np.bincount(which[len(a):], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def block_keys(value: int, near: bool) -> list[int]:
    """The blocks of a fingerprint as join keys; with ``near`` also all blocks one bit away."""
    keys = []
    for k in range(BLOCKS):
        low, bits = int(CUTS[k]), int(CUTS[k + 1] - CUTS[k])
        own = (value >> low) & ((1 << bits) - 1)
        for other in [own] + [own ^ (1 << b) for b in range(bits if near else 0)]:
            keys.append(k << 32 | other)
    return keys


class ItemShingles:
    """For each shingle of the benchmark, the lengths (in shingles) of the items that hold it."""

    def __init__(self, items: list[np.ndarray]) -> None:
        pairs = np.unique(np.concatenate(
            [np.stack([s, np.full(len(s), len(s), U)], axis=1) for s in items]), axis=0)
        self.shingles, self.lengths = pairs[:, 0].copy(), pairs[:, 1].astype(np.int64)
        self.known = np.zeros(1 << 24, bool)
        self.known[self.shingles >> U(40)] = True

    def hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and item length of every match; a position may have several."""
        at = np.flatnonzero(self.known[shingles >> U(40)])
        low = np.searchsorted(self.shingles, shingles[at], "left")
        n = np.searchsorted(self.shingles, shingles[at], "right") - low
        which = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        return np.repeat(at, n), self.lengths[which]


def _windows(shared, similarity: float) -> callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in blocks(batches):
            words, first_word = word_hashes(*text_bytes(block.column("text")))
            shingles, first = shingle_hashes(words, first_word)
            at, length = known.hits(shingles)
            row = np.searchsorted(first, at, "right") - 1
            found = []
            for group in np.split(np.lexsort((at, length, row)), np.flatnonzero(np.diff(
                    np.sort(row * (1 << 32) + length))) + 1) if len(at) else []:
                need = int(np.ceil(similarity * length[group[0]] - 1e-9))
                if len(group) < need:
                    continue
                size, doc = int(length[group[0]]), int(row[group[0]])
                places, a, b = at[group], int(first[doc]), int(first[doc + 1])
                size = min(size, b - a)
                # all starts from which a window holds enough of the matches
                ends = places[need - 1:]
                low = np.maximum(ends - size + 1, a)
                high = np.minimum(places[:len(ends)], b - size)
                starts = [np.arange(x, y + 1) for x, y in zip(low, high, strict=True) if x <= y]
                for start in np.unique(np.concatenate(starts)) if starts else []:
                    own = shingles[start:start + size]
                    found.append((doc, int(start - a), int(length[group[0]]), own))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                 pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.int64()),
                 pa.array([fingerprint(f[3]) for f in found], pa.int64()),
                 pa.array([f[3].tobytes() for f in found], pa.binary())],
                names=["doc_id", "start_word", "length", "print", "shingles"])

    return run


def _verify(similarity: float) -> callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(name) for name in ("shingles", "item_shingles"))
            exact = np.array([weighted_jaccard(np.frombuffer(x.as_buffer(), U),
                                               np.frombuffer(y.as_buffer(), U))
                              for x, y in zip(a, b, strict=True)], float)
            batch = batch.select(["shingles", "length", "item_id"]).append_column(
                "similarity", pa.array(exact))
            yield batch.filter(pa.array(exact >= similarity - 1e-9))

    return run


def _search(docs: DataFrame, items: list[tuple[int, np.ndarray]], similarity: float) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ItemShingles([s for _, s in items]))
    windows = keep(docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(
        _windows(shared, similarity),
        "doc_id long, start_word long, length long, print long, shingles binary"))
    shared.unpersist()
    table = spark.createDataFrame(
        [(item, len(s), value, bytearray(s.tobytes()), block_keys(value, near=True))
         for item, s in items for value in [fingerprint(s)]],
        "item_id long, length long, item_print long, item_shingles binary, keys array<long>")
    table = table.withColumn("key", F.explode("keys")).drop("keys")
    blocks_of = F.array(*[
        F.shiftrightunsigned("print", int(CUTS[k]))
        .bitwiseAND(F.lit((1 << int(CUTS[k + 1] - CUTS[k])) - 1)).bitwiseOR(F.lit(k << 32))
        for k in range(BLOCKS)])
    # a passage that many documents share is compared once
    matches = (windows.select("shingles", "length", "print").distinct()
               .withColumn("key", F.explode(blocks_of)).join(table, ["length", "key"])
               .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
               .select("shingles", "length", "item_id", "item_shingles").distinct()
               .mapInArrow(_verify(similarity),
                           "shingles binary, length long, item_id long, similarity double"))
    return windows.join(matches, ["shingles", "length"]).select(
        "doc_id", "item_id", "similarity", "start_word",
        (F.octet_length("shingles") / 8 + SHINGLE - 1).cast("long").alias("n_words"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            similarity: float = SIMILARITY) -> DataFrame:
    """Documents (doc_id, text) that hold items of ``benchmark`` (item_id, text).

    One row per document and item: doc_id, item_id, similarity, start_word and n_words of the most
    similar window, the first one of several. Repeated words count as often as they occur. A text
    shorter than an item is one window. Upper and lower case are alike, in any alphabet. Items with fewer than five words, null and empty texts
    match nothing: so few words occur in ordinary text. Other columns are ignored.
    """
    sets: list[tuple[int, np.ndarray]] = []
    found, size = None, 0

    def search() -> DataFrame:
        part = _search(docs, sets, similarity)
        return part if found is None else found.union(part)

    for row in (benchmark.select("item_id", F.lower("text").alias("text")).distinct()
                .toLocalIterator()):
        data = (row["text"] or "").encode()
        words, first = word_hashes(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        if row["item_id"] is None or len(words) < SHINGLE:
            continue
        sets.append((row["item_id"], shingle_hashes(words, first)[0]))
        size += len(words)
        if size >= PASS_SHINGLES:
            found, sets, size = search(), [], 0
    if sets:
        found = search()
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, similarity double, start_word long, n_words long")
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("before"), "n_words"))
    return (found.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity",
                    (-F.col("best.before")).alias("start_word"), "best.n_words"))


def find_leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return find_benchmark_passages(read_texts(spark, source_dir),
                                   read_texts(spark, source_dir, "benchmark"))
