"""Landing a delivery of native text files, with an account of what each file brought.

A delivery folder holds daily pings (``alltraj_YYYYMMDD.txt``, no header), accident records
(``YYYYMMDD.csv``) and incident records (``gt_YYYYMMDD.csv``), any of them or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlink.params import DEFAULT, Params
from slowlink.plans import jobs
from slowlink.session import materialize
from slowlink.sources import accidents as acc
from slowlink.sources import incidents as inc
from slowlink.sources import pings as pg

PING_FILES, ACCIDENT_FILES, INCIDENT_FILES = "alltraj_*.txt", "[0-9]*.csv", "gt_*.csv"


def _account(records: DataFrame, landed: DataFrame, on: str, time: Column) -> DataFrame:
    """Per file: its records, and what is found of them in the landed table.

    ``records`` has src_file, ``on`` and n, the number of records; ``landed`` has ``on``.
    """
    found = landed.groupBy(on).agg(F.count("*").alias("landed"), F.min(time).alias("first"),
                                   F.max(time).alias("last"))
    # equal records of several files give one event, which counts for the first of them
    first_file = F.min("src_file").over(Window.partitionBy(on)) == F.col("src_file")
    mine = records.withColumn("counts", first_file).join(found, on, "left")
    return mine.groupBy(F.col("src_file").alias("file")).agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("counts"), F.col("landed"))), F.lit(0)).alias("landed"),
        F.min(F.when(F.col("counts"), F.col("first"))).alias("first_time"),
        F.max(F.when(F.col("counts"), F.col("last"))).alias("last_time"))


def land_delivery(spark: SparkSession, folder: str, out: str,
                  params: Params = DEFAULT) -> DataFrame:
    """Land all files of a delivery in ``out``, and report one row for each file.

    ``pings/`` is partitioned by file day, ``events/`` and ``events_quarantine/`` hold the accidents
    and what is wrong with the others, ``labelled_events/`` the incidents near their link. A rerun
    replaces what it landed. The report counts what is read back: file, records (repeats included),
    landed (rows in the landed table), first_time and last_time (epoch seconds; null if none landed).
    """
    raw = pg.read_ping_csv(spark, folder, PING_FILES)
    pings = jobs.save_pings(raw, out, params)
    # records are counted without parsing a column
    counts = (raw.groupBy("src_file").agg(F.count("*").alias("n"))
              .withColumn("day", pg.file_day(F.col("src_file"))))
    reports = [_account(counts, pings, "day", F.col("point_time"))]

    accidents = materialize(acc.read_accident_files(spark, folder, file_glob=ACCIDENT_FILES))
    events = jobs.save_events(accidents, out, params)
    incidents = materialize(inc.read_incident_csv(spark, folder, file_glob=INCIDENT_FILES))
    labelled = jobs.save_labelled(incidents, out, params=params)
    for records, table, key in ((accidents, events, "acdnt_no"), (incidents, labelled, "incident_id")):
        ids = (records.groupBy("src_file", F.col(key).alias("event_id"))
               .agg(F.count("*").alias("n")))
        reports.append(_account(ids, table, "event_id", F.col("t0")))
    return reports[0].union(reports[1]).union(reports[2])
