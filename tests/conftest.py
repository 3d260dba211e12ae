"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from ballotgrid.session import build_session
from ballotgrid.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app="ballotgrid-tests")
    yield s


def data_dir(name: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for t in SCHEMAS:
        p = table_path(root, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def assert_same(sdf, ddf, float_tol: float = 1e-9):
    """Rows of a Spark result equal the DuckDB result as multisets, floats within a relative tolerance."""
    import numpy as np

    cols = list(sdf.columns)
    ddf = ddf[cols]
    assert len(sdf) == len(ddf), f"row counts differ: {len(sdf)} vs {len(ddf)}"

    def norm(df):
        out = df.copy()
        for c in cols:
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        return out.sort_values(cols, key=lambda s: s.astype(str)).reset_index(drop=True)

    s, d = norm(sdf), norm(ddf)
    for c in cols:
        a, b = s[c], d[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=float_tol, atol=1e-12, equal_nan=True)
        else:
            ok = [(x == y) or (x is None and y is None) or (x != x and y != y) for x, y in
                  zip(a.astype(object).where(a.notna(), None), b.astype(object).where(b.notna(), None))]
        bad = int(len(ok) - sum(bool(v) for v in ok))
        assert bad == 0, f"column {c}: {bad} rows differ"
