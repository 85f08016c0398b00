"""Command line: ``python -m slowlink JOB SOURCE_DIR OUT_DIR`` or ``python -m slowlink report
NAME SOURCE_DIR [OUT_DIR]``.

JOB is one of ``ingest``, ``attribute``, ``label``, ``sample``, or ``land``, which takes a folder of
native text files instead of a source folder and reports what each file brought. A report is any function of
the ``slowlink.plans`` report modules; it is shown, or written as Parquet to OUT_DIR.
"""

from __future__ import annotations

import argparse
import importlib

from slowlink.plans import deliveries, jobs
from slowlink.session import build_session

REPORT_MODULES = ["accident_reports", "accident_records", "labelled_reports",
                  "network_reports", "saved_reports", "congestion", "label_reports",
                  "learned_ranking"]


def find_report(name: str):
    for mod in REPORT_MODULES:
        module = importlib.import_module(f"slowlink.plans.{mod}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    stream = importlib.import_module("slowlink.streaming.stream_jobs")
    if callable(getattr(stream, name, None)):
        return getattr(stream, name)
    raise SystemExit(f"no report named {name}")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="slowlink")
    ap.add_argument("job", choices=["ingest", "land", "attribute", "label", "sample", "report"])
    ap.add_argument("args", nargs="+")
    ap.add_argument("--master", default=None)
    ns = ap.parse_args(argv)
    spark = build_session(ns.master)
    if ns.job == "report":
        name, source = ns.args[0], ns.args[1]
        df = find_report(name)(spark, source)
        if len(ns.args) > 2:
            df.write.mode("overwrite").parquet(ns.args[2])
        else:
            df.show(50, truncate=False)
        return
    if ns.job == "land":
        deliveries.land_delivery(spark, ns.args[0], ns.args[1]).orderBy("file").show(1000, False)
        return
    jobs.run(spark, ns.job, ns.args[0], ns.args[1])


if __name__ == "__main__":
    main()
