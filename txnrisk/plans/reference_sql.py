"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and reads
the tables as views named after them. The tests compare each query with its
SQL; queries that need JSON decoding with Spark's leniency, streams or model
fitting have none.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name → DuckDB SQL text."""
    folder = resources.files("txnrisk.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
