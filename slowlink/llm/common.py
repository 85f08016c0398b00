"""Reading the text tables, keeping intermediates, and walking Arrow batches in small blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.session import ensure_checkpoint_dir, shared_dir

#: Text bytes handled at once inside a task; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20


#: Bytes that Spark hands to a Python worker at once; by default only rows are counted.
BATCH_BYTES = 8 << 20


def read_texts(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    """A table of the source folder. From here on the session sends texts to Python in batches of
    BATCH_BYTES, so that long texts do not pile up in the workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage, so that a lost
    executor costs nothing that was already computed."""
    spark = df.sparkSession
    shared_dir(spark)  # names a private folder in a single-machine session without one
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``limit`` text bytes, or one row if it is longer."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def broadcast_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a table of few narrow columns for broadcast if it has at most ``rows`` rows.

    A larger one is left to an ordinary join. ``df`` is counted, so it should be cheap or kept.
    """
    return F.broadcast(df) if df.count() <= rows else df
