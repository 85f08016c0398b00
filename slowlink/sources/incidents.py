"""Traffic-centre incident records: the labelled set with operator-assigned links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowlink.functions import geo, timefn
from slowlink.params import DEFAULT, Params
from slowlink.session import materialize
from slowlink.sources.native import read_by_header


def project_incidents(incidents: DataFrame) -> DataFrame:
    """``incident_id, x, y``: incident positions on the projected grid."""
    return geo.with_projection(incidents.select("incident_id", "lon", "lat")).select(
        "incident_id", "x", "y")


def incident_hours(incidents: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """``t0, x, y`` of every incident; t0 is the start of its hour."""
    t0 = timefn.local_epoch(timefn.parse_local_date(F.substring("occur_ts", 1, 10)),
                            F.substring("occur_ts", 12, 2).try_cast("int"), params.utc_offset_s)
    return geo.with_projection(incidents).select(t0.alias("t0"), "x", "y")


def labelled_events(incidents: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Incidents recorded close to their link, as accident-style events with an answer link.

    ``event_id, event_date, hour, t0, x, y, answer_link``; the hour drops minutes and seconds.
    """
    date = timefn.parse_local_date(F.substring("occur_ts", 1, 10))
    hour = F.substring("occur_ts", 12, 2).try_cast("int")
    kept = incidents.filter(F.col("dist_m") < params.label_distance_m)
    return (geo.with_projection(kept)
            .select(F.col("incident_id").alias("event_id"), date.alias("event_date"),
                    hour.alias("hour"),
                    timefn.local_epoch(date, hour, params.utc_offset_s).alias("t0"),
                    "x", "y", F.col("link_id").cast("string").alias("answer_link")))


def as_accident_records(labelled: DataFrame) -> DataFrame:
    """The labelled set in the accident-record layout, with the answer link."""
    return labelled.select(
        F.col("event_id").cast("string").alias("acdnt_no"),
        F.date_format("event_date", "yyyy-MM-dd").alias("acdnt_dd_dc"),
        F.concat(F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit("시")).alias("occrrnc_time_dc"),
        F.col("x").alias("x_crdnt_crdnt"), F.col("y").alias("y_crdnt_crdnt"),
        F.col("answer_link").alias("link_id"))


LABELLED_CSV_SCHEMA = T.StructType([
    T.StructField("acdnt_dd_dc", T.StringType()),
    T.StructField("occrrnc_time_dc", T.StringType()),
    T.StructField("x_crdnt_crdnt", T.DoubleType()),
    T.StructField("y_crdnt_crdnt", T.DoubleType()),
    T.StructField("link_id", T.StringType()),
])


def read_labelled_csv(spark: SparkSession, path: str, encoding: str = "EUC-KR",
                      params: Params = DEFAULT) -> DataFrame:
    """Labelled events from CSV files in the accident-record layout with the answer in link_id.

    Columns go by the header row. The files need no record number: every record is an event of
    its own, even if it equals another, so the numbers given here are kept for the whole job.
    """
    rows = read_by_header(spark, path, LABELLED_CSV_SCHEMA, encoding)
    date, hour = (timefn.parse_local_date(F.col("acdnt_dd_dc")),
                  timefn.hour_from_label(F.col("occrrnc_time_dc")))
    return materialize(rows.select(
        F.monotonically_increasing_id().alias("event_id"), date.alias("event_date"),
        hour.alias("hour"), timefn.local_epoch(date, hour, params.utc_offset_s).alias("t0"),
        F.col("x_crdnt_crdnt").alias("x"), F.col("y_crdnt_crdnt").alias("y"),
        F.trim("link_id").alias("answer_link")))


# the traffic-centre export: UTF-8 CSV with a header row in Korean
# 돌발일시 = occurrence time, 링크아이디 = link id, 거리 = distance to the link (m), X = lon, Y = lat
INCIDENT_CSV_SCHEMA = T.StructType([
    T.StructField("돌발일시", T.StringType()),
    T.StructField("링크아이디", T.LongType()),
    T.StructField("거리", T.DoubleType()),
    T.StructField("X", T.DoubleType()),
    T.StructField("Y", T.DoubleType()),
    T.StructField("incident_id", T.LongType()),
    T.StructField("incident_type", T.StringType()),
    T.StructField("lane_blocked", T.IntegerType()),
])


def read_incident_csv(spark: SparkSession, path, encoding: str = "UTF-8",
                      file_glob: str = "*") -> DataFrame:
    """Read traffic-centre incident CSV files into the incidents layout, with their ``src_file``.

    A record without incident_id gets a hash of its file and fields: stable across reruns, and
    equal only for records that repeat exactly.
    """
    raw = read_by_header(spark, path, INCIDENT_CSV_SCHEMA, encoding, file_glob=file_glob)
    fields = [F.col(f.name) for f in INCIDENT_CSV_SCHEMA.fields[:5]]
    return raw.select(
        F.coalesce("incident_id", F.xxhash64("src_file", *fields)).alias("incident_id"),
        F.col("돌발일시").alias("occur_ts"), F.col("링크아이디").alias("link_id"),
        F.col("거리").alias("dist_m"), F.col("X").alias("lon"), F.col("Y").alias("lat"),
        "incident_type", "lane_blocked", "src_file")
