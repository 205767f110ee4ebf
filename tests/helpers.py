"""Collecting Spark results and test tables as plain Python values."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brute import close


def rows_of(df: DataFrame) -> list[dict]:
    """Collect with timestamps as epoch microseconds (zone-independent)."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return [r.asDict() for r in df.select(*cols).collect()]


def table_rows(folder: str, name: str) -> list[dict]:
    """A test table read with pyarrow; timestamps as epoch microseconds."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    out = table.to_pylist()
    for f in table.schema:
        if str(f.type).startswith("timestamp"):
            for r in out:
                v = r[f.name]
                if v is not None:
                    r[f.name] = _micros(v)
    return out


def _micros(v) -> int:
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return (v - epoch) // dt.timedelta(microseconds=1)


def norm(v):
    """Hashable, exact form of a value for multiset comparison."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows, cols) -> Counter:
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def assert_keyed_equal(actual: dict, expected: dict, what: str = "") -> None:
    """Same keys; values equal up to double tolerance."""
    missing = set(expected) - set(actual)
    extra = set(actual) - set(expected)
    assert not missing and not extra, f"{what}: {len(missing)} missing e.g. {list(missing)[:3]}, {len(extra)} extra e.g. {list(extra)[:3]}"
    bad = []
    for k, exp in expected.items():
        got = actual[k]
        if not all(_close_any(a, b) for a, b in zip(got, exp)):
            bad.append((k, got, exp))
    assert not bad, f"{what}: {len(bad)} differ, e.g. {bad[:3]}"


def _close_any(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close_any(x, y) for x, y in zip(a, b))
    return close(a, b)
