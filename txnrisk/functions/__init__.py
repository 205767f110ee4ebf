"""Column-level functions: conversions, decoding, encoding and scoring."""
from txnrisk.functions.payloads import (
    decode_text_transaction,
    decode_transaction,
    encode_json,
    is_json_object,
    payload_text,
    undecodable_reason,
)
from txnrisk.functions.scoring import fraud_probability, margin, predicted_class, probability_pair
from txnrisk.functions.times import parse_event_time, truncate_to_millis

__all__ = [
    "decode_text_transaction",
    "decode_transaction",
    "encode_json",
    "fraud_probability",
    "is_json_object",
    "margin",
    "parse_event_time",
    "payload_text",
    "predicted_class",
    "probability_pair",
    "truncate_to_millis",
    "undecodable_reason",
]
