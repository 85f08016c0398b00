"""Road network layer → links with ordered vertex lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlink.functions import geo


def _parsed(road_links: DataFrame) -> DataFrame:
    return road_links.withColumn("pts", geo.parse_linestring(F.col("geom_wkt")))


def parse_links(road_links: DataFrame) -> DataFrame:
    """Links with usable geometry: ``link_id, road_rank, sido_id, sgg_id, pts, n_vertices``."""
    return (_parsed(road_links).filter(F.col("pts").isNotNull())
            .select("link_id", "road_rank", "sido_id", "sgg_id", "pts",
                    F.size("pts").alias("n_vertices")))


def link_quarantine(road_links: DataFrame) -> DataFrame:
    """Links without usable geometry, with the reason."""
    return (_parsed(road_links).filter(F.col("pts").isNull())
            .select("link_id",
                    F.when(F.col("geom_wkt").isNull(), F.lit("null_geometry"))
                    .when(F.col("geom_wkt").rlike(r"(?i)^\s*LINESTRING\s+EMPTY\s*$"),
                          F.lit("empty_geometry"))
                    .otherwise(F.lit("unparsable_geometry")).alias("reason")))


def link_geometry(road_links: DataFrame) -> DataFrame:
    """``link_id, pts`` of the links with usable geometry: the input of distance joins."""
    return _parsed(road_links).filter(F.col("pts").isNotNull()).select("link_id", "pts")
