"""Bounded samples of labelled documents, drawn by a hash of the document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(parts: int) -> Column:
    """crc32 of the document id as text, modulo ``parts``: fixed folds for training and testing."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def excerpts(text: Column, count: int, size: int) -> Column:
    """``count`` pieces of ``size`` code points from all over a text, joined; shorter ones whole."""
    step = (F.length(text) - size) / max(count - 1, 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.substring(
        text, F.floor(k * step).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= count * size, text).otherwise(F.array_join(pieces, ""))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, count: int,
                    size: int) -> list:
    """About ``per_label`` rows (doc_id, label, text) of every label, or all there are, by id.

    ``labels`` has doc_id and label. The share taken of each label follows its count, so the
    sample stays as small for any input; only the chosen ids meet the texts. Of a text longer than
    ``count`` times ``size`` code points, as many pieces from all over it are taken.
    """
    labels = labels.where("label is not null")
    shares = labels.groupBy("label").agg((F.lit(per_label) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = (labels.join(F.broadcast(shares), "label").where(chance < F.col("share"))
              .select("doc_id", "label"))
    return (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id")
            .withColumn("text", excerpts(F.col("text"), count, size)).orderBy("doc_id").collect())
