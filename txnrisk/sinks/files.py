"""File sinks, read-back checks and previews."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


class OverlappingPathError(ValueError):
    """An output path lies inside an input path, or the other way round."""


#: Written and read back, these keep every text: empty ones, quotes, backslashes and line breaks.
CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _norm(path: str) -> str:
    """The path in full, with its file system, as Hadoop resolves it."""
    spark = SparkSession.active()
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    uri = system.makeQualified(where).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}".rstrip("/")


def check_no_overlap(output: str, inputs: Iterable[str]) -> None:
    """Refuse an output that would overwrite, or sit inside, one of its inputs."""
    out = _norm(output)
    for src in inputs:
        s = _norm(src)
        if out == s or out.startswith(s + "/") or s.startswith(out + "/"):
            raise OverlappingPathError(f"output {output!r} overlaps input {src!r}")


def write_table(df: DataFrame, path: str, inputs: Iterable[str] = (), partition_by: tuple[str, ...] = ()) -> None:
    """Write Parquet, replacing earlier output at ``path``."""
    check_no_overlap(path, inputs)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append Parquet files to a table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(
    df: DataFrame, path: str, order_by: str | None = None, inputs: Iterable[str] = (), single_file: bool = False
) -> None:
    """CSV with a header row, replacing earlier output.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files, read in name order, hold the rows in key order. ``single_file``
    funnels the sorted rows into one file: meant for small exports only, as
    one task writes everything. Values are written
    as they are: Spark's CSV writer would otherwise trim white space around
    text, merging ids such as ``"u7 "`` and ``"u7"``.
    """
    check_no_overlap(path, inputs)
    out = df.orderBy(F.col(order_by).asc_nulls_last()) if order_by else df
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def preview(df: DataFrame, n: int = 10, order_by: str | Column | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given (nulls last)."""
    if order_by is None:
        return df.limit(n)
    key = F.col(order_by) if isinstance(order_by, str) else order_by
    return df.orderBy(key.asc_nulls_last()).limit(n)


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: position (from 1), column_name, data_type."""
    out = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, out)


@dataclass
class OutputCheck:
    """What a read-back check found at a path."""

    path: str
    exists: bool
    schema: T.StructType | None = None
    rows: list[Row] = field(default_factory=list)
    message: str = ""


def check_output(spark: SparkSession, path: str, n: int = 10, reader=None) -> OutputCheck:
    """Re-read an output; report its schema and up to ``n`` rows, or that it is missing.

    A missing path is reported, not raised. ``reader`` (path → DataFrame)
    defaults to a Parquet scan.
    """
    read = reader or spark.read.parquet
    try:
        df = read(path)
        schema = df.schema
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            msg = f"output does not exist: {path}; run the job that writes it first"
            log.warning(msg)
            return OutputCheck(path, False, message=msg)
        raise
    rows = df.limit(n).collect()
    shown = "\n".join(str(r) for r in rows)
    msg = f"output at {path}: schema {schema.simpleString()}, first {len(rows)} rows:\n{shown}"
    log.info(msg)
    return OutputCheck(path, True, schema, rows, msg)
