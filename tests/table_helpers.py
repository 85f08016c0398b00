"""Where the test data lie, DuckDB views over them, and comparison of result rows."""

import math
import os

import duckdb

TABLES = ["road_links", "gps_pings", "accidents", "incidents", "saved_scores"]


def data_dir(name: str) -> str:
    """A source folder of the test data (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def _coarse(v):
    if isinstance(v, float) and not math.isnan(v):
        return f"{v:.5g}"
    if isinstance(v, (list, tuple)):
        return tuple(_coarse(x) for x in v)
    return str(v)


def rows_of(rows):
    """Rows normalised and sorted on a coarse form, for :func:`same_rows`."""
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, _coarse(x)) for x in r))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-7)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want) -> bool:
    """Equal multisets of rows, floats equal to about 8 significant digits."""
    a, b = rows_of(got), rows_of(want)
    return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
