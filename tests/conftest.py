"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tendero.session import build_session


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g",
                                   "spark.checkpoint.dir":
                                       tempfile.mkdtemp(prefix="tendero-test-ckpt-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def sorted_frame(pdf, keys=None):
    """A pandas frame sorted on the given (or all) columns, index reset."""
    return pdf.sort_values(keys or list(pdf.columns), na_position="first").reset_index(drop=True)


def _text(v):
    """Cell as comparable text: nulls alike, dates without a midnight time."""
    import datetime as dt
    import math

    import pandas as pd
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return str(v.date()) if v.time() == dt.time(0) else str(v)
    return str(v)


def assert_same_rows(a, b, rtol=1e-9):
    """Two pandas frames hold the same rows (any order; nulls alike; floats close)."""
    import numpy as np
    import pandas as pd

    b = b[list(a.columns)]

    def norm(df):
        out = pd.DataFrame()
        for c in df.columns:
            col = df[c]
            if pd.api.types.is_numeric_dtype(col) and not pd.api.types.is_bool_dtype(col):
                out[c] = col.astype(float)
            else:
                out[c] = col.map(_text)
        return out

    a, b = norm(a), norm(b)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first").reset_index(drop=True)
    assert len(a) == len(b)
    for c in keys:
        if a[c].dtype == float:
            np.testing.assert_allclose(a[c].to_numpy(), b[c].to_numpy(), rtol=rtol,
                                       equal_nan=True)
        else:
            assert a[c].tolist() == b[c].tolist(), c
