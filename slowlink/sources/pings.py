"""Probe-vehicle GPS pings, already matched to a link.

Pings are the largest input. Every job reads only the columns it needs and filters unmatched
pings in the scan, so both reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowlink.functions import timefn
from slowlink.params import DEFAULT, Params

# the native delivery: one headerless CSV per local day, named alltraj_YYYYMMDD.txt
PING_CSV_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("point_time", T.LongType()),
    T.StructField("point_x", T.DoubleType()),
    T.StructField("point_y", T.DoubleType()),
    T.StructField("link_id", T.LongType()),
    T.StructField("speed", T.DoubleType()),
])

LANDED_COLUMNS = ["day", "trip_id", "point_time", "point_x", "point_y", "link_id", "speed"]

# the landed ping table, partitioned by day
LANDED_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("point_time", T.LongType()),
    T.StructField("point_x", T.DoubleType()),
    T.StructField("point_y", T.DoubleType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def file_day(src_file: Column) -> Column:
    """Local day written in a ping file name: the 8 digits after 'alltraj_'."""
    return timefn.ymd_to_date(F.regexp_extract(src_file, r"alltraj_(\d{8})", 1))


def read_ping_csv(spark: SparkSession, path: str, file_glob: str = "*") -> DataFrame:
    """Read native ping files with a declared schema, adding ``src_file`` from the file name."""
    return (spark.read.schema(PING_CSV_SCHEMA).option("header", "false")
            .option("pathGlobFilter", file_glob).csv(path)
            .withColumn("src_file", F.col("_metadata.file_name")))


def land_pings(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Typed ping table keyed by file day, without unmatched pings.

    Repeated rows, null speeds and broken clocks are kept as delivered; the day comes from the
    file name, so late rows stay with the file that holds them.
    """
    return (raw.filter(F.col("link_id") != params.unmatched_link)
            .select(file_day(F.col("src_file")).alias("day"), "trip_id", "point_time",
                    "point_x", "point_y", F.col("link_id").cast("string").alias("link_id"),
                    "speed"))


def matched_pings(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Pings usable for scoring: matched, with a speed. Link id stays numeric (``link_num``)."""
    return (raw.filter((F.col("link_id") != params.unmatched_link) & F.col("speed").isNotNull())
            .select("trip_id", "point_time", F.col("link_id").alias("link_num"), "speed"))
