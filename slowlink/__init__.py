"""slowlink: attribute traffic accidents to road links from probe-vehicle speeds, on Spark.

For every accident at once, the library finds the road links near the accident point, collects
the GPS pings on those links around the accident hour on the accident day and on the other
weekdays of its week, turns them into per-link 10-minute speed scores, and ranks the links by how
unusual the score drop after the accident is (a z-score against the week). Rankings are evaluated
against operator-labelled incidents with recall@N and MRR.

Subpackages
-----------
functions   column expressions: local time, WKT geometry, projection, distances
sources     readers and writers for the source tables (accidents, pings, links, incidents, scores)
operators   DataFrame operators: distance join, window join, scoring, deltas, ranking, evaluation
plans       the jobs, one function per report, each taking (spark, source_dir)
streaming   Structured Streaming forms of ping landing, trip counting and attribution
"""

from slowlink.params import Params, DEFAULT

__all__ = ["Params", "DEFAULT"]
