"""Fixity of web archives: find the damaged records of a replica by comparing hash trees.

Pages are laid out as WARC records, one after the other, in archive files. Each record has a
digest. The digests of a range of offsets, in order, make a node, FANOUT neighbouring nodes the
next one, up to one root per archive. Replicas compare their roots first and go down only where
nodes differ, so equal archives cost one comparison each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowlink.llm.common import keep

#: Pages of an archive on average, bytes of offsets under a lowest node, nodes under a higher one.
ARCHIVE_PAGES, RANGE_BYTES, FANOUT, LEVELS = 1000, 65_536, 16, 4


def warc_record(page_id: Column, url: Column, html: Column) -> Column:
    """The bytes of a WARC 1.1 resource record; null parts are empty."""
    body = F.coalesce(html, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def lay_out(pages: DataFrame, archives: int | None = None) -> DataFrame:
    """Place every page (page_id, url, html) as a record at an offset of an archive.

    Returns archive, offset, length, page_id and digest (SHA-256). Pages are spread over the
    archives by id and ordered by id, then digest. Repeated pages make repeated records. Other
    columns are ignored.
    """
    archives = archives or -(-pages.count() // ARCHIVE_PAGES) or 1
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"))
    records = pages.select(
        F.pmod(F.xxhash64("page_id", F.when(F.col("page_id").isNull(), F.col("url"))),
               F.lit(archives)).alias("archive"), "page_id",
        F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    before = (Window.partitionBy("archive").orderBy("page_id", "digest")
              .rowsBetween(Window.unboundedPreceding, -1))
    return records.select(
        "archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length",
        "page_id", "digest")


def _parent(children: DataFrame, node: Column, place: str) -> DataFrame:
    ordered = F.transform(F.sort_array(F.collect_list(F.struct(place, "digest"))),
                          lambda c: F.concat_ws(":", c[place], c["digest"]))
    return (children.groupBy("archive", node.alias("node"))
            .agg(F.sha2(F.array_join(ordered, ","), 256).alias("digest")))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Nodes (archive, node, digest) by level, the lowest first, the roots (node 0) last."""
    levels = [keep(_parent(records, F.floor(F.col("offset") / RANGE_BYTES), "offset"))]
    for _ in range(LEVELS - 2):
        levels.append(keep(_parent(levels[-1], F.floor(F.col("node") / FANOUT), "node")))
    levels.append(keep(_parent(levels[-1], F.lit(0).cast("long"), "node")))
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    both = a.join(b.withColumnRenamed("digest", "other"), keys, "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("other")))


def find_damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of two copies of the same archives (archive, offset, length, page_id, digest) that
    differ: archive, offset, length, page_id and damage.

    damage is ``changed``, ``missing`` (not in the replica) or ``added`` (only there). Archives
    that only one side has are reported record by record.
    """
    trees = hash_tree(original), hash_tree(replica)
    bad = _differing(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", "node")
    for level in range(LEVELS - 2, -1, -1):
        below = F.lit(0) if level == LEVELS - 2 else F.floor(F.col("child") / FANOUT)
        sides = [tree[level].select("archive", F.col("node").alias("child"), "digest")
                 .withColumn("node", below.cast("long")).join(bad, ["archive", "node"], "left_semi")
                 .select("archive", F.col("child").alias("node"), "digest") for tree in trees]
        bad = _differing(*sides, ["archive", "node"]).select("archive", "node")
    bad = keep(bad)
    sides = [records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
             .join(bad, ["archive", "node"], "left_semi")
             .select("archive", "offset", "digest", F.struct("length", "page_id").alias(name))
             for records, name in ((original, "a"), (replica, "b"))]
    found = _differing(*sides, ["archive", "offset"])
    damage = (F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "added")
              .otherwise("changed"))
    return found.select("archive", "offset", F.coalesce("a", "b").alias("r"),
                        damage.alias("damage")
                        ).select("archive", "offset", "r.length", "r.page_id", "damage")
