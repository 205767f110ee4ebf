"""Decoding of topic records into typed transactions, and their quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import select_once
from txnrisk.functions.payloads import marked_fields, parse_marked, payload_text, typed_value, undecodable_reason
from txnrisk.schemas import TXN_FIELDS

RECORD_ID = ("partition", "offset")


def decode(
    records: DataFrame, keep: Sequence[str] = RECORD_ID, fields: Sequence[str] = tuple(TXN_FIELDS)
) -> DataFrame:
    """One typed transaction row per topic record; works on tables and streams.

    ``keep`` names record columns carried through (by default the record id).
    Only the transaction ``fields`` named are parsed and returned.
    Payloads that are not one JSON object give all-null fields. The payload is
    parsed once per record.
    """
    parsed = select_once(records, tuple(keep), _parsed=parse_marked(payload_text("value"), fields))
    values = marked_fields(F.col("_parsed"), fields)
    return parsed.select(*keep, *[typed_value(name, marked).alias(name) for name, marked in values.items()])


def quarantine(records: DataFrame) -> DataFrame:
    """Records whose event time cannot be decoded, with the first reason.

    Columns: partition, offset, reason, payload. These are the records the
    windowed jobs drop without a trace; the reason is only worked out for them.
    """
    parsed = select_once(records, (*RECORD_ID, "value"), _parsed=parse_marked(payload_text("value"), ("event_time",)))
    time = typed_value("event_time", marked_fields(F.col("_parsed"), ("event_time",))["event_time"])
    return parsed.where(time.isNull()).select(
        *RECORD_ID,
        undecodable_reason("value", F.col("_parsed")).alias("reason"),
        payload_text("value").alias("payload"),
    )
