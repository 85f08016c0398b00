"""Police accident records → one event per accident number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.functions import timefn
from slowlink.params import DEFAULT, Params
from slowlink.sources.native import read_by_header
from slowlink.sources.tables import ACCIDENTS_SCHEMA

EVENT_COLUMNS = ["event_id", "event_date", "hour", "t0", "x", "y"]


def distinct_records(accidents: DataFrame) -> DataFrame:
    """One record per acdnt_no; records sharing a number are copies, so any one is kept."""
    return accidents.filter(F.col("acdnt_no").isNotNull()).dropDuplicates(["acdnt_no"])


def _parsed(accidents: DataFrame, params: Params) -> DataFrame:
    hour = timefn.hour_from_label(F.col("occrrnc_time_dc"))
    date = timefn.parse_local_date(F.col("acdnt_dd_dc"))
    return (distinct_records(accidents)
            .select(F.col("acdnt_no").alias("event_id"), date.alias("event_date"),
                    hour.alias("hour"), F.col("x_crdnt_crdnt").alias("x"),
                    F.col("y_crdnt_crdnt").alias("y"))
            .withColumn("reason",
                        F.when(F.col("event_date").isNull(), F.lit("bad_date"))
                        .when(F.col("hour").isNull() | ~F.col("hour").between(0, 23),
                              F.lit("bad_hour"))
                        .when(F.col("x").isNull() | F.col("y").isNull() | F.isnan("x")
                              | F.isnan("y"), F.lit("missing_xy"))))


def accident_events(accidents: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Events ``(event_id, event_date, hour, t0, x, y)``: one per accident number with a valid
    date, an hour 0..23 and both coordinates; t0 is the local hour start in epoch seconds."""
    parsed = _parsed(accidents, params).filter(F.col("reason").isNull())
    return parsed.select(
        "event_id", "event_date", "hour",
        timefn.local_epoch(F.col("event_date"), F.col("hour"), params.utc_offset_s).alias("t0"),
        "x", "y")


def accident_quarantine(accidents: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Accident numbers left out of the events, with the reason."""
    return (_parsed(accidents, params).filter(F.col("reason").isNotNull())
            .select(F.col("event_id").alias("acdnt_no"), "reason"))


def read_accident_csv(spark: SparkSession, path, encoding: str = "x-windows-949") -> DataFrame:
    """Read accident CSV files in the given text encoding, their columns by each header row.

    Korean exports are usually cp949 (``x-windows-949``) or EUC-KR; these need
    ``spark.sql.legacy.javaCharsets=true``, which is set here when needed.
    """
    return read_by_header(spark, path, ACCIDENTS_SCHEMA, encoding).drop("src_file")


def read_accident_files(spark: SparkSession, path, fallback: str = "x-windows-949",
                        first: str = "UTF-8", file_glob: str = "*") -> DataFrame:
    """Accident records of CSV files whose encoding varies by file, with their ``src_file``."""
    return read_by_header(spark, path, ACCIDENTS_SCHEMA, first, fallback, file_glob)
