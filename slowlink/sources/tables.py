"""Source tables: a source folder holds one Parquet table per name, ``<folder>/<name>.parquet``.

Every reader declares its schema, so no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROAD_LINKS_SCHEMA = T.StructType([
    T.StructField("link_id", T.StringType()),
    T.StructField("road_rank", T.StringType()),
    T.StructField("sido_id", T.StringType()),
    T.StructField("sgg_id", T.StringType()),
    T.StructField("road_name", T.StringType()),
    T.StructField("max_spd", T.IntegerType()),
    T.StructField("lanes", T.IntegerType()),
    T.StructField("length_m", T.DoubleType()),
    T.StructField("geom_wkt", T.StringType()),
])

GPS_PINGS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("point_time", T.LongType()),
    T.StructField("point_x", T.DoubleType()),
    T.StructField("point_y", T.DoubleType()),
    T.StructField("link_id", T.LongType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("src_file", T.StringType()),
])

ACCIDENTS_SCHEMA = T.StructType([
    T.StructField("acdnt_no", T.StringType()),
    T.StructField("acdnt_year", T.IntegerType()),
    T.StructField("acdnt_dd_dc", T.StringType()),
    T.StructField("dfk_dc", T.StringType()),
    T.StructField("occrrnc_time_dc", T.StringType()),
    T.StructField("legaldong_name", T.StringType()),
    T.StructField("acdnt_hdc", T.StringType()),
    T.StructField("acdnt_dc", T.StringType()),
    T.StructField("x_crdnt_crdnt", T.DoubleType()),
    T.StructField("y_crdnt_crdnt", T.DoubleType()),
    T.StructField("wether_sttus_dc", T.StringType()),
    T.StructField("road_stle_dc", T.StringType()),
    T.StructField("dprs_cnt", T.IntegerType()),
    T.StructField("sep_cnt", T.IntegerType()),
    T.StructField("slp_cnt", T.IntegerType()),
])

INCIDENTS_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("occur_ts", T.StringType()),
    T.StructField("link_id", T.LongType()),
    T.StructField("dist_m", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("incident_type", T.StringType()),
    T.StructField("lane_blocked", T.IntegerType()),
])

SAVED_SCORES_SCHEMA = T.StructType([
    T.StructField("event_key", T.StringType()),
    T.StructField("day_index", T.IntegerType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("time_bin_index", T.IntegerType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("percentile95", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])

SCHEMAS = {
    "road_links": ROAD_LINKS_SCHEMA,
    "gps_pings": GPS_PINGS_SCHEMA,
    "accidents": ACCIDENTS_SCHEMA,
    "incidents": INCIDENTS_SCHEMA,
    "saved_scores": SAVED_SCORES_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))

