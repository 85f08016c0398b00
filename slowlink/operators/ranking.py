"""Confidence and rank of each event's links.

All windows are partitioned by event; an event's partition holds its candidate links only,
which the candidate radius bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowlink.params import DEFAULT, Params


def with_confidence(results: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Adds ``confidence``: softmax over the event's links of min-max normalised scores.

    Null scores get null confidence and stay out of the sum.
    """
    w = Window.partitionBy("event_id")
    s = F.col("result_score")
    lo, hi = F.min(s).over(w), F.max(s).over(w)
    norm = (s - lo) / (hi - lo + F.lit(params.softmax_epsilon))
    e = F.exp(norm / F.lit(params.softmax_temperature))
    return (results.withColumn("_e", e)
            .withColumn("confidence", F.col("_e") / F.sum("_e").over(w)).drop("_e"))


def with_rank(results: DataFrame) -> DataFrame:
    """Adds ``rank``: 1..n by score descending, nulls last, ties by link_id ascending."""
    w = Window.partitionBy("event_id").orderBy(F.col("result_score").desc_nulls_last(),
                                               F.col("link_id").asc())
    return results.withColumn("rank", F.row_number().over(w))


def top_k(ranked: DataFrame, k: int) -> DataFrame:
    return ranked.filter(F.col("rank") <= k)


def best_links(ranked: DataFrame) -> DataFrame:
    """The rank-1 link of each event."""
    return ranked.filter(F.col("rank") == 1)
