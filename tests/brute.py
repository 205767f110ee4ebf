"""Brute-force, single-process versions of the jobs, for comparison in tests.

Written in plain Python from the stated rules, with no Spark, so that the
distributed plans are checked against an independent implementation.
Timestamps are microseconds since the epoch (UTC).
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

FIELDS = ("event_id", "user_id", "amount", "device", "location", "event_time")
EPOCH = dt.datetime(1970, 1, 1)

_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?")
_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
ASCII_SPACE = " \t\n\x0b\x0c\r"

MINUTE = 60 * 1_000_000


def parse_time(text):
    """Event-time text to UTC microseconds, or None."""
    if not isinstance(text, str):
        return None
    m = _TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int((frac or "").ljust(6, "0") or 0)
    return (t - EPOCH) // dt.timedelta(microseconds=1) + micros


def coerce_amount(text):
    """Lenient amount text to float, or None."""
    if text is None:
        return None
    t = text.strip(ASCII_SPACE)
    if _NUMBER.fullmatch(t):
        return float(t)
    m = _SPECIAL.fullmatch(t)
    if m:
        word = t.lstrip("+-").lower()
        if word == "nan":
            return math.nan
        return -math.inf if t.startswith("-") else math.inf
    return None


def valid_amount(a):
    return a is not None and not math.isnan(a) and a > 0


def _text_field(v):
    """A JSON string as written, or a number's text; other values are null."""
    if isinstance(v, Literal):
        return None if str(v) in ("NaN", "Infinity", "-Infinity") else str(v)
    if isinstance(v, str):
        return v
    return None


class Literal(str):
    """A JSON number kept as the text it was written with."""


def load_object(text, literal_numbers=False):
    """One JSON object or None (JSON null counts as not an object)."""
    if text is None:
        return None
    hooks = {"parse_float": Literal, "parse_int": Literal, "parse_constant": Literal} if literal_numbers else {}
    try:
        obj = json.loads(text, **hooks)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode_value(value):
    """Topic payload bytes to the six decoded fields."""
    out = dict.fromkeys(FIELDS)
    if value is None:
        return out
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return out
    obj = load_object(text)
    if obj is None:
        return out
    lit = load_object(text, literal_numbers=True)
    for name in ("event_id", "user_id", "device", "location"):
        out[name] = _text_field(lit.get(name))
    a = obj.get("amount")
    out["amount"] = float(a) if isinstance(a, (int, float)) and not isinstance(a, bool) else None
    out["event_time"] = parse_time(obj.get("event_time"))
    return out


def undecodable_reason(value):
    if value is None or len(value) == 0:
        return "no_payload"
    try:
        obj = load_object(bytes(value).decode("utf-8"))
    except UnicodeDecodeError:
        obj = None
    if obj is None:
        return "not_json_object"
    if obj.get("event_time") is None:
        return "no_event_time"
    return "bad_event_time"


def parse_line(line):
    """JSON-lines row to text fields, or None for a line that is not an object."""
    text = line[1:] if line.startswith("\ufeff") else line
    obj = load_object(text.strip(" \t\r\n"), literal_numbers=True)
    if obj is None:
        return None
    # Strings are kept as text, and an amount's number literal too; other values are null.
    out = {}
    for name in FIELDS:
        v = obj.get(name)
        if name == "amount":
            out[name] = str(v) if isinstance(v, str) else None
        else:
            out[name] = v if isinstance(v, str) and not isinstance(v, Literal) else None
    return out


def fsum(values):
    """Sum that propagates NaN like a running double sum; None when empty."""
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    return sum(vals)


def window_features(rows, width_us, average="non_null"):
    """rows: (time_us, user, amount). Returns {(start, user): (sum, count, avg)}."""
    groups = defaultdict(list)
    for t, user, amount in rows:
        if t is None:
            continue
        groups[(t - t % width_us, user)].append(amount)
    out = {}
    for key, amounts in groups.items():
        total = fsum(amounts)
        nn = [a for a in amounts if a is not None]
        if average == "non_null":
            avg = None if not nn else total / len(nn)
        else:
            avg = None if total is None else total / len(amounts)
        out[key] = (total, len(amounts), avg)
    return out


def user_spend(rows):
    """rows: (user, amount) already filtered. Returns {user: (sum, count)}."""
    groups = defaultdict(list)
    for user, amount in rows:
        groups[user].append(amount)
    return {u: (sum(a), len(a)) for u, a in groups.items()}


def stream_by_batches(batches, width_us, lateness_us=10 * MINUTE, average="non_null"):
    """Simulate a watermarked append-mode window stream fed in batches.

    batches: list of lists of (time_us, user, amount) in arrival order.
    Returns ({(start, user): (sum, count, avg)}, dropped_rows).
    """
    watermark = None
    latest = None
    state = defaultdict(list)
    dropped = 0
    for batch in batches:
        for t, user, amount in batch:
            if t is None:
                continue
            start = t - t % width_us
            if watermark is not None and start + width_us <= watermark:
                dropped += 1
                continue
            state[(start, user)].append((t, user, amount))
        times = [t for t, _, _ in batch if t is not None]
        if times:
            latest = max(latest or times[0], max(times))
            watermark = (latest - latest % 1000) - lateness_us
    rows = [r for key, rs in state.items() if watermark is not None and key[0] + width_us <= watermark for r in rs]
    return window_features(rows, width_us, average), dropped


def score(features, weights, intercept, threshold):
    x = features
    m = sum(w * v for w, v in zip(weights, x)) + intercept
    p = 1.0 / (1.0 + math.exp(-m))
    return (1.0 if p > threshold else 0.0), [1.0 - p, p]


def usable(*values):
    return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in values)


def close(a, b, rel=1e-9):
    """Equality for doubles: NaN equals NaN, relative tolerance otherwise."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b
