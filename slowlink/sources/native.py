"""CSV files as agencies deliver them: a header row, columns in any order, text in quotes.

Every file has a layout of its own: another column order, further columns, another encoding. All
files are read in one scan as plain cells, and each file's own header row says which cell is which
column. Text may hold commas, doubled quotes and line breaks.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowlink.session import allow_charset

#: Most columns a delivered file may have; cells beyond are not read.
MAX_COLUMNS = 80
#: What a decoder puts for bytes that are not valid in its encoding.
REPLACEMENT_CHAR = "�"


def _cells(spark: SparkSession, path, encoding: str, file_glob: str) -> DataFrame:
    """``file`` and ``cells`` of every record, header rows included."""
    allow_charset(spark, encoding)
    names = [f"c{k}" for k in range(MAX_COLUMNS)]
    rows = (spark.read.schema(", ".join(f"{name} string" for name in names))
            .option("encoding", encoding).option("multiLine", True).option("escape", '"')
            .option("pathGlobFilter", file_glob).csv(path))
    return rows.select(F.col("_metadata.file_path").alias("file"), F.array(*names).alias("cells"))


def _name(cell: Column) -> Column:
    return F.trim(F.ltrim(cell, F.lit("﻿")))


def read_by_header(spark: SparkSession, path, schema: T.StructType, encoding: str = "UTF-8",
                   fallback: str | None = None, file_glob: str = "*") -> DataFrame:
    """The columns of ``schema``, picked by each file's own header row, and ``src_file``, its name.

    Absent columns and cells that do not fit their type are null. With ``fallback``, a file that is
    not valid in ``encoding`` is read again in that one. The header is the record that holds at
    least two of the column names; a file without one gives no rows.
    """
    rows = _cells(spark, path, encoding, file_glob)
    if fallback:
        broken = F.exists("cells", lambda c: c.contains(REPLACEMENT_CHAR))
        # the names of the files in the other encoding
        other = [r[0] for r in rows.where(broken).select("file").distinct().collect()]
        if other:
            rows = rows.where(~F.col("file").isin(other)).union(
                _cells(spark, list(map(unquote, other)), fallback, file_glob))
    names = F.transform("cells", lambda c: _name(c))
    wanted = F.array(*[F.lit(f.name) for f in schema.fields])
    is_header = F.size(F.array_intersect(names, wanted)) >= 2
    headers = rows.where(is_header).groupBy("file").agg(F.first(names).alias("header"))

    def pick(field: T.StructField) -> Column:
        at = F.nullif(F.array_position("header", F.lit(field.name)), F.lit(0)).cast("int")
        return F.try_element_at("cells", at).try_cast(field.dataType).alias(field.name)

    # one short row for each file
    return (rows.where(~is_header).join(F.broadcast(headers), "file")
            .select(F.element_at(F.split("file", "/"), -1).alias("src_file"),
                    *map(pick, schema.fields))
            .withColumn("src_file", F.url_decode(F.replace("src_file", F.lit("+"), F.lit("%2B")))))
