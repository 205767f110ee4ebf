"""Column functions on small hand-built inputs, odd values included."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

import brute
from txnrisk.functions import (
    decode_text_transaction,
    decode_transaction,
    encode_json,
    is_json_object,
    parse_event_time,
    truncate_to_millis,
    undecodable_reason,
)

# Made-up amount texts, deliberately dirty, as landed files may carry them.
AMOUNT_TEXTS = [
    " 7.5 ", "1e2", "+12.40", "0", "-3", "abc", "", "1,000", "12.5 INR", "1.2.3", "NaN", "nan", "-NaN",
    "Infinity", "-inf", "+INF", "infinity ", "\t42\r\n", "١٢٣", "—", ".5", "5.", "1.5d", "0x10", "1e", None,
]


EVENT_TIMES = [
    "2024-01-01T00:00:01.123456", "2024-01-01T00:00:01.5", "2024-01-01T00:00:01", "2024-01-01T00:00:01.123",
    "2024-01-01T00:00:01Z", "2024-01-01 00:00:01", "2024-01-01T00:00:01.123456789", "2024-01-01T00:00:01.1234567",
    "junk", "", " 2024-01-01T00:00:01", "2023-02-29T00:00:00", "2026-13-45T99:00:00.000000", "2024-02-29T23:59:59",
    "1769120674", "2024-01-01T00:00:01+01:00", None,
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_parse_event_time_is_utc_whatever_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in EVENT_TIMES], "t string")
        got = [r.us for r in df.select(F.unix_micros(parse_event_time("t")).alias("us")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [brute.parse_time(t) for t in EVENT_TIMES]
    assert got[1] - got[2] == 500_000


def test_truncate_to_millis(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:01.123999",)], "t string")
    (r,) = df.select(F.unix_micros(truncate_to_millis(parse_event_time("t"))).alias("us")).collect()
    assert r.us % 1_000_000 == 123_000


# Made-up payloads, several deliberately broken, as a topic may deliver them.
PAYLOADS = [
    '{"event_id":"e1","user_id":"u1","amount":12.5,"device":"ios","location":"IT","event_time":"2026-01-01T00:00:01"}',
    '{"event_id":"e2","user_id":7,"amount":150,"event_time":"2026-01-01T00:00:02.5"}',
    '{"event_id":"e3","user_id":" U7 ","amount":"12.5","event_time":"2026-01-01T00:00:03Z"}',
    '{"event_id":"e4","amount":NaN,"event_time":"2026-01-01 00:00:04"}',
    '{"event_id":"e5","amount":"NaN","currency":"EUR","event_time":"2026-01-01T00:00:05"}',
    '{"event_id":"e6","amount":"Infinity"}',
    '{"event_id":"e7","user_id":"u7"} trailing',
    '{"event_id":"e8","user_id":"u8"',
    "[]",
    '"ok"',
    "null",
    "",
    "   ",
    "{'event_id':'e9'}",
    '{"event_id":"e10","event_time":null}',
    '{"event_id":"e11","event_time":1767225600}',
    '{"event_id":true,"user_id":{"a":1},"device":["x"],"location":"[not a list]","event_time":"2026-01-01T00:00:13"}',
    '{"event_id":"true","user_id":7.5,"device":"{}","location":false}',
    # Nested objects that repeat the names of top-level fields.
    '{"meta":{"amount":5},"amount":5.0}',
    '{"x":{"user_id":true,"y":{"z":{"q":1}}},"user_id":"true"}',
    '{"user_id":"u1","x":[{"user_id":[1,{"amount":"NaN"}]}],"amount":NaN}',
    '{"event_id":"e}13|","device":"|","location":"1|","user_id":"\\\\"}',
    '{"event_id":"e14"},{"event_id":"e15"}',
    '{"event_id":"e16"}]',
    '{"event_id":01}',
    '{"event_id":10000000.0,"user_id":-1E5,"amount":-1E5,"event_time":"0000-01-01T00:00:00"}',
    '  {"event_id":"e12","user_id":"u1\\u200b","location":"S\\u00e3o Paulo","event_time":"2026-01-01T00:00:12"}\r\n',
    None,
]


def test_decode_transaction_matches_rules(spark):
    df = spark.createDataFrame([(None if p is None else bytearray(p.encode()),) for p in PAYLOADS], "value binary")
    fields = decode_transaction("value")
    out = df.select(*[c.alias(n) for n, c in fields.items()], F.unix_micros(fields["event_time"]).alias("us")).collect()
    for payload, row in zip(PAYLOADS, out):
        exp = brute.decode_value(None if payload is None else payload.encode())
        got = {**row.asDict(), "event_time": row.us}
        for name in brute.FIELDS:
            assert brute.close(got[name], exp[name]), (payload, name, got[name], exp[name])
    assert out[1].user_id == "7" and out[1].amount == 150.0
    assert out[2].user_id == " U7 " and out[2].amount is None and out[2].event_time is None
    assert math.isnan(out[3].amount) and out[4].amount is None and out[5].amount is None
    assert all(v is None for v in out[6].asDict().values())
    assert all(v is None for v in out[13].asDict().values())
    assert (out[16].event_id, out[16].user_id, out[16].device, out[16].location) == (None, None, None, "[not a list]")
    assert (out[17].event_id, out[17].user_id, out[17].device, out[17].location) == ("true", "7.5", "{}", None)


def test_undecodable_reasons(spark):
    df = spark.createDataFrame([(None if p is None else bytearray(p.encode()),) for p in PAYLOADS], "value binary")
    fields = decode_transaction("value")
    rows = df.select(fields["event_time"].alias("t"), undecodable_reason("value").alias("r")).collect()
    for payload, row in zip(PAYLOADS, rows):
        if row.t is None:
            assert row.r == brute.undecodable_reason(None if payload is None else payload.encode()), payload
    reasons = {p: r.r for p, r in zip(PAYLOADS, rows)}
    assert reasons[PAYLOADS[17]] == "no_event_time"
    assert reasons[""] == "no_payload" and reasons[None] == "no_payload"
    assert reasons["[]"] == "not_json_object" and reasons["null"] == "not_json_object"
    assert reasons[PAYLOADS[6]] == "not_json_object" and reasons[PAYLOADS[7]] == "not_json_object"
    assert reasons[PAYLOADS[14]] == "no_event_time" and reasons[PAYLOADS[15]] == "bad_event_time"


def test_is_json_object(spark):
    texts = ['{"a":1}', " {} ", '{"a":1} x', "[1]", "1", "null", "", '{"a":', '{"a":NaN}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.o for r in df.select(is_json_object("t").alias("o")).collect()] == [
        True, True, False, False, False, False, False, False, True
    ]


# Made-up landed lines: a byte-order mark, padding, junk and a repeated line.
LINES = [
    '﻿{"event_id":"e1","user_id":"u1","amount":136.6,"event_time":"2026-01-01T00:00:01"}',
    '{"event_id":"e2","user_id":"u2","amount":" 71.76 ","event_time":"x"}\r',
    '{"event_id":"e3","amount":150} \t',
    "",
    "\\N",
    "<html>",
    "}{",
    "[1, 2]",
    "null",
    '{"event_id":"e4","user_id":null,"amount":null}',
    '{"event_id":"e5","amount":136.60,"device":"has \\"amount\\": 9 inside"}',
    '{"event_id":"e6","amount" : 1.50e2}',
    '{"event_id":"e7","amount":NaN}',
    '{"event_id":"e8","amount":-0.0}',
    '{"event_id":"e9","meta":{"amount":5},"amount":"7"}',
    '{"event_id":10,"user_id":true,"device":"123","location":{"c":"IT"},"amount":5}',
    '{"meta":{"amount":5},"amount":"5.0"}',
    '{"meta":{"amount":136.6},"amount":136.60}',
    '{"meta":{"amount":true},"amount":"true"}',
    '{"amount":{"amount":7},"meta":[{"amount":{"amount":8}}]}',
]


def test_decode_text_transaction_lines(spark):
    df = spark.createDataFrame([(t,) for t in LINES], "line string")
    ok, fields = decode_text_transaction("line")
    rows = df.select(ok.alias("ok"), *[c.alias(n) for n, c in fields.items()]).collect()
    for line, row in zip(LINES, rows):
        exp = brute.parse_line(line)
        assert row.ok == (exp is not None), line
        if exp is not None:
            assert {n: row[n] for n in brute.FIELDS} == exp
    assert rows[0].amount == "136.6" and rows[1].amount == " 71.76 " and rows[2].amount == "150"
    assert [r.amount for r in rows[10:]] == [
        "136.60", "1.50e2", "NaN", "-0.0", "7", "5", "5.0", "136.60", "true", None
    ]
    assert (rows[15].event_id, rows[15].user_id, rows[15].device, rows[15].location) == (None, None, "123", None)


def test_encode_json_leaves_out_nulls_and_keeps_order(spark):
    df = spark.createDataFrame([(None, 2.5, 3, [0.25, 0.75])], "user_id string, total_spend double, n long, probability array<double>")
    (row,) = df.select(encode_json("user_id", "total_spend", "n", "probability").alias("v")).collect()
    assert list(json.loads(row.v)) == ["total_spend", "n", "probability"]
    assert json.loads(row.v)["probability"] == [0.25, 0.75]
