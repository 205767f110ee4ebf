"""Small helpers for functions that accept a column or a column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    """Return ``c`` as a Column, looking a name up with ``F.col``."""
    return F.col(c) if isinstance(c, str) else c


def select_once(df: DataFrame, keep: tuple[str, ...], **exprs: Column) -> DataFrame:
    """Select ``keep`` plus named expressions that are evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected
    expression, so a filter on a parsed field would parse every row a second
    time. Expressions produced by a generator (here, one struct per row) are
    not inlined, which keeps an expensive parse to a single evaluation.
    """
    packed = F.inline(F.array(F.struct(*[e.alias(name) for name, e in exprs.items()])))
    return df.select(*keep, packed)
