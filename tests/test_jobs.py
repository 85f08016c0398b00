"""The writing jobs: layout of what they write, read-back equality, and rerun safety."""

import datetime as dt
import glob
import os
from pyspark.sql import types as T

from table_helpers import data_dir, same_rows
from slowlink.plans import accident_reports as rep
from slowlink.sources.tables import read_table

SMALL = "sf0.001"


def parts(path, column):
    return sorted(os.path.basename(p) for p in glob.glob(f"{path}/{column}=*"))


def test_command_line_sample_and_report(spark, workdir):
    from slowlink.__main__ import main
    src = data_dir(SMALL)
    main(["sample", src, workdir])
    assert glob.glob(f"{workdir}/sample/part-*")
    out = os.path.join(workdir, "best")
    main(["report", "best_link", src, out])
    got = spark.read.parquet(out)
    assert same_rows(got.collect(), rep.best_link(spark, src).collect())
