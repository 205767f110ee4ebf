"""JSON-lines files read directly from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import parse_json_lines


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``.jsonl`` files to transaction rows with every field as text.

    The text source splits files into lines in parallel; each line is parsed
    with the fixed schema, and ``file_name`` records where it came from.
    Junk lines give no row.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    return parse_json_lines(lines, keep=("file_name",))
