"""SQL text of the attribution chain, used to state what the reports return.

Each report module builds its SQL statement as a top-level constant from these common table
expressions, over tables named ``road_links``, ``gps_pings``, ``accidents``, ``incidents`` and
``saved_scores``. The SQL is written for DuckDB and computes distances by brute force, so it is
an independent check of the grid and bucket joins the Spark jobs use.
"""

from __future__ import annotations

from slowlink.functions.geo import project_tm_sql
from slowlink.params import DEFAULT

P = DEFAULT
OFF = P.utc_offset_s


def seg_dist(px: str, py: str, ax: str, ay: str, bx: str, by: str) -> str:
    """Point-to-segment distance with the same arithmetic as the Spark expression."""
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (f"(CASE WHEN {len2} > 0 THEN greatest(0.0, least(1.0, "
         f"(({px} - {ax}) * {dx} + ({py} - {ay}) * {dy}) / {len2})) ELSE 0.0 END)")
    qx, qy = f"({ax} + {t} * {dx})", f"({ay} + {t} * {dy})"
    return f"sqrt(({px} - {qx}) * ({px} - {qx}) + ({py} - {qy}) * ({py} - {qy}))"


def epoch_of(date: str, hour: str) -> str:
    return (f"(CAST(date_diff('day', DATE '1970-01-01', {date}) AS BIGINT) * 86400 "
            f"+ CAST({hour} AS BIGINT) * 3600 - {OFF})")


TM_X, TM_Y = project_tm_sql("lon", "lat")

ACCIDENT_EVENTS = f"""
acc AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY acdnt_no ORDER BY acdnt_no) AS rn_
    FROM accidents WHERE acdnt_no IS NOT NULL) WHERE rn_ = 1),
acc_parsed AS (
  SELECT acdnt_no AS event_id, TRY_CAST(acdnt_dd_dc AS DATE) AS event_date,
         TRY_CAST(regexp_replace(occrrnc_time_dc, '[시\\s]', '', 'g') AS INTEGER) AS hour,
         x_crdnt_crdnt AS x, y_crdnt_crdnt AS y, dfk_dc
  FROM acc),
events AS (
  SELECT event_id, event_date, hour, {epoch_of('event_date', 'hour')} AS t0, x, y
  FROM acc_parsed
  WHERE event_date IS NOT NULL AND hour BETWEEN 0 AND 23 AND x IS NOT NULL AND y IS NOT NULL
    AND NOT isnan(x) AND NOT isnan(y))"""

LABELLED_EVENTS = f"""
lab AS (
  SELECT incident_id AS event_id, TRY_CAST(substr(occur_ts, 1, 10) AS DATE) AS event_date,
         TRY_CAST(substr(occur_ts, 12, 2) AS INTEGER) AS hour,
         {TM_X} AS x, {TM_Y} AS y, CAST(link_id AS VARCHAR) AS answer_link
  FROM incidents WHERE dist_m < {P.label_distance_m}),
events AS (
  SELECT event_id, event_date, hour, {epoch_of('event_date', 'hour')} AS t0, x, y, answer_link
  FROM lab)"""

LINKS = """
links_raw AS (
  SELECT *, regexp_extract(geom_wkt, '(?i)^\\s*LINESTRING\\s*\\(\\s*(.*?)\\s*\\)\\s*$', 1) AS body
  FROM road_links),
links_pts AS (
  SELECT *, list_transform(string_split_regex(body, '\\s*,\\s*'), lambda p: {
      'x': TRY_CAST(string_split_regex(trim(p), '\\s+')[1] AS DOUBLE),
      'y': TRY_CAST(string_split_regex(trim(p), '\\s+')[2] AS DOUBLE)}) AS pts
  FROM links_raw WHERE geom_wkt IS NOT NULL AND body <> ''),
links AS (
  SELECT link_id, road_rank, sido_id, sgg_id, pts FROM links_pts
  WHERE list_bool_and(list_transform(pts, lambda q: q.x IS NOT NULL AND q.y IS NOT NULL))),
segs AS (
  SELECT link_id, pts[i].x AS ax, pts[i].y AS ay,
         pts[least(i + 1, len(pts))].x AS bx, pts[least(i + 1, len(pts))].y AS by
  FROM (SELECT link_id, pts, unnest(generate_series(1, greatest(len(pts) - 1, 1))) AS i
        FROM links))"""


def link_distances(points: str, radius: float, keys: str = "event_id") -> str:
    """CTE body: (keys, link_id, distance) of links within ``radius`` of ``points``."""
    d = seg_dist("e.x", "e.y", "s.ax", "s.ay", "s.bx", "s.by")
    return (f"SELECT {', '.join('e.' + k.strip() for k in keys.split(','))}, s.link_id, "
            f"min({d}) AS distance FROM {points} e, segs s "
            f"WHERE e.x IS NOT NULL AND e.y IS NOT NULL "
            f"GROUP BY ALL HAVING min({d}) <= {radius}")


def chain(radius: float = P.radius_m) -> str:
    """The chain's common table expressions over ``events``, with links within ``radius``."""
    return f"""
cands AS ({link_distances('events', radius)}),
days AS (
  SELECT event_id, 0 AS day_off, event_date AS date, t0 AS t0d FROM events
  UNION ALL
  SELECT event_id, CAST(row_number() OVER (PARTITION BY event_id ORDER BY d) AS INTEGER),
         d, t0 + CAST(date_diff('day', event_date, d) AS BIGINT) * 86400
  FROM (SELECT event_id, event_date, t0,
               event_date - CAST(isodow(event_date) - 1 AS INTEGER) + CAST(k AS INTEGER) AS d
        FROM events CROSS JOIN range(5) AS r(k))
  WHERE d <> event_date),
pings AS (
  SELECT trip_id, point_time, point_x, point_y, CAST(link_id AS VARCHAR) AS link_id, speed
  FROM gps_pings WHERE link_id <> {P.unmatched_link} AND speed IS NOT NULL),
wp AS (
  SELECT d.event_id, d.day_off, c.link_id, p.trip_id, p.point_time, p.speed,
         CAST(floor((p.point_time - d.t0d) / {P.bin_s}) AS INTEGER) AS bin
  FROM days d JOIN cands c ON c.event_id = d.event_id
  JOIN pings p ON p.link_id = c.link_id
   AND p.point_time BETWEEN d.t0d - {P.before_s} AND d.t0d + {P.after_s}),
slow AS (
  SELECT event_id, day_off, link_id, trip_id, bin, min(speed) AS speed FROM wp GROUP BY ALL),
med AS (
  SELECT event_id, day_off, link_id, bin, count(*) AS trips,
         (list_sort(list(speed))[CAST(floor((count(*) + 1) / 2) AS BIGINT)]
          + list_sort(list(speed))[CAST(floor(count(*) / 2) + 1 AS BIGINT)]) / 2.0 AS median
  FROM slow GROUP BY ALL),
q95 AS (
  SELECT event_id, day_off, link_id, n, speed AS p95 FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, day_off, link_id ORDER BY speed) AS rn,
           count(*) OVER (PARTITION BY event_id, day_off, link_id) AS n FROM slow)
  WHERE rn = least(floor(n * {P.quantile}), n - 1) + 1),
scores AS (
  SELECT m.event_id, m.day_off, m.link_id, m.bin, m.median, q.p95,
         CASE WHEN q.p95 = 0 THEN NULL ELSE m.median / q.p95 END AS score
  FROM med m JOIN q95 q USING (event_id, day_off, link_id)),
busy AS (
  SELECT event_id, day_off, link_id, count(*) FILTER (WHERE trips > {P.min_trips}) AS busy_bins
  FROM med GROUP BY ALL),
suff AS (SELECT * FROM busy WHERE busy_bins >= {P.min_busy_bins}),
validity AS (
  SELECT d.event_id, d.day_off, coalesce(nc.n, 0) AS n_candidates,
         coalesce(ns.n, 0) AS n_sufficient, coalesce(nc.n, 0) = coalesce(ns.n, 0) AS is_valid
  FROM days d
  LEFT JOIN (SELECT event_id, count(*) AS n FROM cands GROUP BY 1) nc USING (event_id)
  LEFT JOIN (SELECT event_id, day_off, count(*) AS n FROM suff GROUP BY ALL) ns
    USING (event_id, day_off)),
present AS (
  SELECT event_id, day_off, bin,
         lead(bin) OVER (PARTITION BY event_id, day_off ORDER BY bin) AS nb
  FROM (SELECT DISTINCT event_id, day_off, bin FROM scores)),
grid AS (
  SELECT l.event_id, l.day_off, l.link_id, p.bin, p.nb
  FROM (SELECT DISTINCT event_id, day_off, link_id FROM scores) l
  JOIN present p USING (event_id, day_off) WHERE p.nb IS NOT NULL),
diffs AS (
  SELECT g.event_id, g.day_off, g.link_id, g.bin,
         CASE WHEN g.day_off = 0 THEN (a.score - b.score) * {P.score_scale}
              ELSE coalesce((a.score - b.score) * {P.score_scale}, 0.0) END AS diff
  FROM grid g
  LEFT JOIN scores a ON a.event_id = g.event_id AND a.day_off = g.day_off
   AND a.link_id = g.link_id AND a.bin = g.bin
  LEFT JOIN scores b ON b.event_id = g.event_id AND b.day_off = g.day_off
   AND b.link_id = g.link_id AND b.bin = g.nb),
stats AS (
  SELECT event_id, link_id, bin, count(diff) AS n, avg(diff) AS mean,
         stddev_samp(diff) AS std, bool_or(day_off = 0) AS has0,
         max(CASE WHEN day_off = 0 THEN diff END) AS a
  FROM diffs GROUP BY ALL),
delta AS (
  SELECT event_id, link_id, bin,
         CASE WHEN a IS NULL OR std IS NULL OR std = 0 THEN NULL ELSE (a - mean) / std END AS z,
         CASE WHEN a IS NULL OR a = 0 THEN NULL ELSE (a - mean) / a END AS basic
  FROM stats WHERE has0),
results AS (
  SELECT l.event_id, l.link_id,
         max(CASE WHEN d.bin >= {P.horizon_bin} THEN d.z END) AS result_score
  FROM (SELECT DISTINCT event_id, link_id FROM scores WHERE day_off = 0) l
  LEFT JOIN delta d USING (event_id, link_id) GROUP BY ALL),
conf AS (
  SELECT *, ex / sum(ex) OVER (PARTITION BY event_id) AS confidence FROM (
    SELECT *, exp(((result_score - min(result_score) OVER (PARTITION BY event_id))
                   / (max(result_score) OVER (PARTITION BY event_id)
                      - min(result_score) OVER (PARTITION BY event_id) + {P.softmax_epsilon}))
                  / {P.softmax_temperature}) AS ex
    FROM results)),
ranked AS (
  SELECT event_id, link_id, result_score, confidence,
         CAST(row_number() OVER (PARTITION BY event_id
              ORDER BY result_score DESC NULLS LAST, link_id) AS INTEGER) AS rank
  FROM conf),
attributed AS (
  SELECT r.event_id, r.link_id, r.result_score, r.confidence, r.rank, v.is_valid
  FROM ranked r LEFT JOIN validity v ON v.event_id = r.event_id AND v.day_off = 0)"""


def accident_sql(select: str) -> str:
    """SQL over the accident events and the full chain."""
    return f"WITH {ACCIDENT_EVENTS},{LINKS},{chain()}\n{select}"


def labelled_sql(select: str, radius: float = P.radius_m) -> str:
    """SQL over the labelled incident events and the full chain."""
    return f"WITH {LABELLED_EVENTS},{LINKS},{chain(radius)}\n{select}"
