"""Streams of stored topic records.

Stored topic records (the columns of a Kafka source row) in Parquet can feed
the streaming jobs in place of a live topic: each new file is a new
delivery. The schema is fixed, so nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schemas import TOPIC_RECORD


def topic_file_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    base: str | None = None,
) -> DataFrame:
    """Stream the topic-record Parquet files of ``folder``.

    ``glob`` limits the files read (a stream cannot point at one file, only at
    a folder). ``max_files_per_trigger`` caps each micro-batch.
    ``min_partitions`` redistributes each micro-batch over that many tasks
    before decoding, like the Kafka source's ``minPartitions``; it costs a
    shuffle, so use it only for stores of few, large files. ``folder`` can be a
    pattern; ``base`` is then the folder below which names such as ``day=1``
    are columns.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if base:
        reader = reader.option("basePath", base)
    stream = reader.parquet(folder)
    return stream.repartition(int(min_partitions)) if min_partitions else stream
