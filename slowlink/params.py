"""Tunable constants of the attribution method, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """All constants of the method.

    The defaults are the values the method is defined with; change them only to study the method.
    """

    # candidate links: minimum point-to-polyline distance <= radius_m (metres, EPSG:5179)
    radius_m: float = 100.0
    # pings from t0 - before_s to t0 + after_s, both ends included
    before_s: int = 1800
    after_s: int = 5400
    # relative bins: floor((point_time - t0) / bin_s)
    bin_s: int = 600
    # a bin is busy when it has more than min_trips distinct trips; a link is sufficient
    # with at least min_busy_bins busy bins
    min_trips: int = 5
    min_busy_bins: int = 6
    # nearest-rank quantile of the link's window speeds
    quantile: float = 0.95
    # score drops are scaled by this factor before statistics
    score_scale: float = 100.0
    # result score: maximum z over start bins >= horizon_bin
    horizon_bin: int = 0
    # confidence: softmax of min-max normalised scores
    softmax_temperature: float = 0.5
    softmax_epsilon: float = 1e-8
    # local time is UTC + utc_offset_s (fixed, no daylight saving)
    utc_offset_s: int = 9 * 3600
    # evaluation cut-off
    top_n: int = 5
    # labelled incidents are kept when their recorded distance is below this
    label_distance_m: float = 100.0
    # radius of map extracts and of the incident cross-check
    map_radius_m: float = 300.0
    # link id of unmatched pings
    unmatched_link: int = -1
    # seed of the reproducible per-day sample
    sample_seed: int = 33
    # time bucket of the window join, seconds
    join_bucket_s: int = 3600
    # largest window table (rows, one per window and time bucket, about 60 bytes each)
    # broadcast to the ping scan; beyond it both sides shuffle
    broadcast_max_rows: int = 1_000_000
    # time ranges that the ping scan is filtered by, at most
    scan_ranges: int = 32
    # grid cell of the distance join, metres; None means twice the radius
    cell_m: float | None = None

    def grid_cell(self, radius: float) -> float:
        return float(self.cell_m) if self.cell_m else 2.0 * float(radius)


DEFAULT = Params()
