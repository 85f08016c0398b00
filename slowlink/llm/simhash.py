"""SimHash fingerprints of texts, and search for all fingerprints within a Hamming radius.

The terms of a text are its runs of three words. Each occurrence votes +1 or -1 on every bit of
the fingerprint by the term's hash, so a term weighs as often as it occurs; the signs of the sums
are the bits. Texts that share terms get close fingerprints, equal texts equal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.llm.common import keep, read_texts
from slowlink.llm.shingles import mix, shingle_hashes, word_hashes

BITS = 128
TERM_WORDS = 3
#: Differing bits within which a search finds all fingerprints: a few changed words of a page.
RADIUS = 15
#: Blocks of the search tables: two fingerprints within a radius differ by at most radius // BLOCKS
#: bits in at least one of them.
BLOCKS = 8
BLOCK_BITS = BITS // BLOCKS
U = np.uint64


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of BITS / 8 bytes per text; a text without words has all bits 0."""
    data = [text.encode() for text in texts]
    offsets = np.r_[0, np.cumsum([len(d) for d in data], dtype=np.int64)].astype(np.int64)
    terms, first = shingle_hashes(
        *word_hashes(np.frombuffer(b"".join(data), np.uint8), offsets), TERM_WORDS)
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        votes = np.zeros(BITS, np.int64)
        for k in range(a, b, 1 << 16):
            own = terms[k:min(b, k + (1 << 16))]
            hashes = np.stack([own, mix(own + U(1))], axis=1).view(np.uint8)
            votes += np.unpackbits(hashes, axis=1).sum(0, dtype=np.int64)
        out[row] = np.packbits(2 * votes > b - a)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(1) / BITS


def with_next_document(docs: DataFrame) -> DataFrame:
    """Deal the documents so that each one's next, by descending doc_id, follows it in its task.

    Adds ``part`` (a range of ids, whole within one task) and ``guest``: the largest document of a
    range is also sent to the range above, to follow that range's smallest; the very largest is
    sent to the lowest range. Ranges hold about equally many rows.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts)
    cuts = np.unique(np.array(cuts, np.float64))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.float64)).astype(np.int32))

    tops = sorted(docs.select("doc_id", part_of("doc_id").alias("part"))
                  .groupBy("part").agg(F.max("doc_id").alias("top")).collect())
    moves = [(top["top"], tops[(k + 1) % len(tops)]["part"]) for k, top in enumerate(tops)]
    guests = F.broadcast(spark.createDataFrame(moves, "doc_id long, to int"))  # one row a range
    placed = F.array(F.struct(F.col("part"), F.lit(False).alias("guest")),
                     F.struct(F.col("to").alias("part"), F.lit(True).alias("guest")))
    return (docs.withColumn("part", part_of("doc_id")).join(guests, "doc_id", "left")
            .select("doc_id", "text", F.explode(placed).alias("at"))
            .select("doc_id", "text", "at.part", "at.guest").where("part is not null")
            .repartition(parts, "part")
            .sortWithinPartitions("part", "guest", F.desc("doc_id")))


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = None

    def done(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, following = map(list, zip(*rows, strict=True))
        edited = [_edited(a, b) for a, b in zip(texts, following, strict=True)]
        own, other, after = map(fingerprints, (texts, edited, following))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
             pa.array([f.tobytes().hex() for f in own]),
             pa.array([f.tobytes().hex() for f in other]),
             pa.array(likeness(own, other)), pa.array(likeness(own, after))],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                   "near_edited", "near_next"])

    for batch in batches:
        rows, size = [], 0
        columns = [batch.column(name) for name in ("doc_id", "text", "part", "guest")]
        for at in range(len(batch)):
            doc_id, text, part, guest = (column[at].as_py() for column in columns)
            text = text or ""
            if waiting and waiting[2] == part:
                rows.append((*waiting[:2], text))
                size += len(text)
            waiting = None if guest else (doc_id, text, part)
            if size > 1 << 20:
                yield done(rows)
                rows, size = [], 0
        if rows:
            yield done(rows)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a half-replaced version of it.

    The edited text has the last half (rounded down) of the code points replaced by the first as
    many, or all, of the next document by descending doc_id; the first follows the last. Returns
    doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (hex), near_edited and
    near_next (share of equal bits). A null text counts as empty. doc_id must be unique; other
    columns are ignored.
    """
    if docs.isEmpty():
        return docs.select("doc_id", F.lit(0).cast("long").alias("n_chars"),
                           *[F.lit("").alias(c) for c in ("edited_sha256", "fingerprint",
                                                          "edited_fingerprint")],
                           *[F.lit(0.0).alias(c) for c in ("near_edited", "near_next")])
    return with_next_document(docs.select("doc_id", "text")).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def near_pairs(queries: DataFrame, corpus: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a fingerprint ``a`` of ``queries`` and ``b`` of ``corpus`` within ``radius``
    differing bits, with their ``distance``. Equal fingerprints are compared once.

    For each block of the fingerprint there is a table keyed by that block. A query looks up its own
    block and all that differ from it in as few bits as the radius leaves to the closest block, so
    an equality join finds every pair.
    """
    if not 0 <= radius < 3 * BLOCKS:
        raise ValueError(f"radius must lie in 0..{3 * BLOCKS - 1}")  # more needs longer look-ups
    flips = [sum(1 << bit for bit in bits) for n in range(radius // BLOCKS + 1)
             for bits in combinations(range(BLOCK_BITS), n)]

    def table(df: DataFrame, name: str, changes: list[int]) -> DataFrame:
        halves = [F.conv(F.substring("fingerprint", first, 16), 16, -10).cast("long").alias(column)
                  for first, column in ((1, f"{name}_high"), (17, f"{name}_low"))]
        keys = F.array(*[
            F.shiftrightunsigned(half, shift).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")
            + F.lit(block << BLOCK_BITS)
            for block, (half, shift) in enumerate(
                (f"{name}_{half}", shift) for half in ("high", "low")
                for shift in range(64 - BLOCK_BITS, -1, -BLOCK_BITS))])
        return (df.select("fingerprint").where("fingerprint is not null").distinct().select(*halves)
                .withColumn("key", F.explode(keys))
                .withColumn("key", F.explode(F.array(
                    *[F.col("key").bitwiseXOR(F.lit(flip)) for flip in changes]))))

    def text(name: str) -> Column:
        return F.lower(F.concat(*[F.lpad(F.hex(f"{name}_{half}"), 16, "0")
                                  for half in ("high", "low")])).alias(name)

    distance = sum((F.bit_count(F.col(f"a_{half}").bitwiseXOR(F.col(f"b_{half}")))
                    for half in ("high", "low")), F.lit(0))
    # the look-ups are many times the queries that Spark measures: shuffled, never broadcast
    return (table(queries, "a", flips).hint("merge").join(table(corpus, "b", [0]), "key")
            .withColumn("distance", distance).where(F.col("distance") <= radius)
            .drop("key").distinct().select(text("a"), text("b"), "distance"))


def near_fingerprints(queries: DataFrame, corpus: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All documents of ``corpus`` within ``radius`` differing bits of each query document.

    Both have doc_id and fingerprint. Returns query_id, doc_id and distance.
    """
    return (near_pairs(queries, corpus, radius)
            .join(queries.select(F.col("doc_id").alias("query_id"),
                                 F.col("fingerprint").alias("a")), "a")
            .join(corpus.select("doc_id", F.col("fingerprint").alias("b")), "b")
            .select("query_id", "doc_id", "distance"))


def count_near(queries: DataFrame, corpus: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``queries`` with ``n_near``: how many documents of ``corpus``, which holds the queries too, lie
    within ``radius`` of each, itself not counted. Copies are counted, not listed."""
    copies = corpus.groupBy(F.col("fingerprint").alias("b")).agg(F.count(F.lit(1)).alias("copies"))
    near = (near_pairs(queries, corpus, radius).join(copies, "b")
            .groupBy(F.col("a").alias("fingerprint")).agg((F.sum("copies") - 1).alias("n_near")))
    return queries.join(near, "fingerprint").select(*queries.columns, "n_near")


#: One document in so many is looked up among all others.
QUERY_STEP = 100


def fingerprint_all_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of the whole documents table; for every document whose id is divisible by
    QUERY_STEP also how many others have a fingerprint near its own (``n_near``, else null)."""
    prints = keep(fingerprint_documents(read_texts(spark, source_dir)))
    is_query = F.coalesce(F.col("doc_id") % QUERY_STEP == 0, F.lit(False))
    return count_near(prints.where(is_query), prints).unionByName(
        prints.where(~is_query).withColumn("n_near", F.lit(None).cast("long")))
