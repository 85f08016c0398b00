"""One-to-one matching of the rows of two tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowlink.session import materialize


def match_one_to_one(pairs: DataFrame, left: str, right: str, order: Sequence[str]) -> DataFrame:
    """The pairs kept when all are taken in ``order`` and a pair is kept if neither of its
    members is in a pair kept before. ``order`` must tell any two pairs apart.

    A pair that comes first for both of its members is kept whatever the others do. Each round
    keeps all such pairs at once and drops the pairs of their members; it always keeps the first of
    what is left. The number of rounds is the longest chain of pairs that wait for each other.
    """
    rank = F.struct(*order)
    waiting, kept = materialize(pairs.dropDuplicates([left, right])), []
    while not kept or not waiting.isEmpty():
        first = materialize(
            waiting.withColumn("_left", F.min(rank).over(Window.partitionBy(left)))
            .withColumn("_right", F.min(rank).over(Window.partitionBy(right)))
            .where((rank == F.col("_left")) & (rank == F.col("_right"))).drop("_left", "_right"))
        kept.append(first)
        waiting = materialize(waiting.join(first.select(left), left, "left_anti")
                              .join(first.select(right), right, "left_anti"))
    return reduce(DataFrame.unionByName, [k.select(*pairs.columns) for k in kept])
