"""Per-link, per-bin score tables saved by an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_saved_scores(saved: DataFrame) -> DataFrame:
    """Saved scores with exact repeats counted once and NaN scores as null, in the long form
    ``event_id, day_off, link_id, bin, median, p95, score``."""
    score = F.when(F.isnan("score"), F.lit(None).cast("double")).otherwise(F.col("score"))
    return (saved.dropDuplicates(["event_key", "day_index", "link_id", "time_bin_index"])
            .select(F.col("event_key").alias("event_id"), F.col("day_index").alias("day_off"),
                    "link_id", F.col("time_bin_index").alias("bin"), "median",
                    F.col("percentile95").alias("p95"), score.alias("score")))
