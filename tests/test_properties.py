"""Generated inputs: conversions and decoding agree with the brute-force rules.

All inputs here are generated for the test, deliberately malformed ones included.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from txnrisk.functions import parse_event_time
from txnrisk.operators.decode import decode
from txnrisk.schemas import TOPIC_RECORD

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

amount_text = st.one_of(
    st.text(alphabet="0123456789.eE+- \t\nnaifty,NIF١", max_size=12),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(min_value=-10**20, max_value=10**20).map(str),
    st.sampled_from(["NaN", "-nan", "+Inf", "infinity", " 1e3 ", ".5", "5.", "1,000", "", "1.5d", "0x1p3"]),
)


def _time_text(draw_parts):
    y, mo, d, h, mi, s, frac, sep, tail = draw_parts
    base = f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}"
    return base + (f".{frac}" if frac is not None else "") + tail


time_text = st.one_of(
    st.tuples(
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24), st.integers(0, 60),
        st.integers(0, 60), st.one_of(st.none(), st.text(alphabet="0123456789", min_size=0, max_size=9)),
        st.sampled_from(["T", "T", "T", " ", "t"]), st.sampled_from(["", "", "", "Z", "+01:00", " "]),
    ).map(_time_text),
    st.text(alphabet="0123456789-T:. Z", max_size=28),
)


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), time_text), min_size=1, max_size=60))
def test_parse_event_time_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.us for r in df.select(F.unix_micros(parse_event_time("t")).alias("us")).collect()]
    assert got == [brute.parse_time(t) for t in texts]


scalar = st.one_of(
    st.none(), st.booleans(), st.integers(-10**12, 10**12), st.text(max_size=8),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
)
# Nested values of any depth, often under the names of top-level fields.
names = st.one_of(st.sampled_from(["event_id", "user_id", "amount", "event_time"]), st.text(max_size=3))
nested = st.recursive(
    scalar, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(names, inner, max_size=3)), max_leaves=8
)
field_value = st.one_of(scalar, nested)
payload = st.fixed_dictionaries(
    {},
    optional={
        "event_id": field_value,
        "user_id": st.one_of(field_value, st.sampled_from(["u7", " u7", "U7", "u7​", ""])),
        "amount": st.one_of(scalar, st.sampled_from(["12.5", "NaN"])),
        "device": field_value,
        "location": field_value,
        "event_time": st.one_of(time_text, scalar),
        "currency": nested,
        "Amount": nested,
    },
)


def _render(obj, how):
    # Nested values stand before the fields whose names they repeat.
    text = json.dumps(dict(reversed(obj.items())))
    return {"plain": text, "cut": text[: max(1, len(text) // 2)], "junk": text + " x", "array": f"[{text}]", "pad": f"  {text}\r\n"}[how]


@SETTINGS
@given(cases=st.lists(st.tuples(payload, st.sampled_from(["plain", "plain", "plain", "cut", "junk", "array", "pad"])), min_size=1, max_size=40))
def test_decode_property(spark, cases):
    values = [_render(obj, how) for obj, how in cases]
    rows = [(None, bytearray(v.encode()), "t", 0, i, None, 0) for i, v in enumerate(values)]
    out = decode(spark.createDataFrame(rows, TOPIC_RECORD))
    got = {r.offset: r for r in out.select("offset", *[c for c in brute.FIELDS if c != "event_time"], F.unix_micros("event_time").alias("event_time")).collect()}
    for i, v in enumerate(values):
        exp = brute.decode_value(v.encode())
        for name in brute.FIELDS:
            assert brute.close(got[i][name], exp[name]), (v, name, got[i][name], exp[name])


line_amount = st.one_of(
    nested,
    st.none(), st.integers(-10**9, 10**9), st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(alphabet="0123456789. -eNa", max_size=8), st.booleans(),
)
line_object = st.fixed_dictionaries(
    {},
    optional={
        "event_id": field_value,
        "user_id": field_value,
        "amount": line_amount,
        "device": field_value,
        "location": field_value,
        "event_time": st.one_of(time_text, scalar),
        "meta": nested,
    },
)


def _line(obj, how):
    text = json.dumps(dict(reversed(obj.items())))
    return {
        "plain": text, "bom": "﻿" + text, "pad": f" \t{text}\r", "cut": text[: max(1, len(text) // 2)],
        "junk": "<html>", "blank": "", "null": "null", "array": f"[{text}]",
    }[how]
