"""JSON payload decoding and encoding.

A field's value depends on how it was written: the string "true" is text, the
literal ``true`` is not; ``136.60`` keeps its last digit. Spark's ``from_json``
gives both as the same text. So every string and number is marked before
parsing: ``"x"`` becomes ``"|x"`` and ``136.60`` becomes ``"136.60|"``. One
regular expression, which reads strings whole, does this at any depth of
nesting, and one parse then gives fields whose mark tells their kind.

Nothing may follow the first object. A text whose only closing brace ends it is
parsed as it is; any other as the first element of an array that ends with an
element of our own, so that whatever follows the object shows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.columns import as_column
from txnrisk.functions.times import parse_event_time
from txnrisk.schemas import TXN_FIELDS

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|NaN|-?Infinity"
# A whole JSON string, or a number that stands alone.
_STRING_OR_NUMBER = (
    r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"' rf"|(?<![^ \t\r\n,:\[])({_NUMBER})(?![^ \t\r\n,\]}}])"
)
_MARK = "|"
# Keys without the mark, which no marked text can hold.
_CORRUPT, _END = "corrupt", "end"
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": _CORRUPT}
# One closing brace, then only JSON white space to the end.
_ENDS_WITH_ONLY_BRACE = "^[^}]*[}][ \\t\\r\\n]*$"


def payload_text(value: Column | str) -> Column:
    """Kafka ``value`` bytes read as UTF-8 text (null stays null)."""
    return as_column(value).cast("string")


def strip_bom(text: Column | str) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(as_column(text), "^\\uFEFF", "")


def parse_marked(text: Column | str, fields: Sequence[str] = TXN_FIELDS) -> Column:
    """First step of decoding: the marked values of ``fields``, for :func:`marked_fields`.

    This is the costly step; evaluate it once per row.
    """
    t = as_column(text)
    marked = F.regexp_replace(t, _STRING_OR_NUMBER, f'"$2{_MARK}$1"')
    record = f"struct<{''.join(f'`{_MARK}{name}`: string, ' for name in fields)}{_CORRUPT}: string, {_END}: string>"
    items = F.from_json(F.concat(F.lit("["), marked, F.lit(f',{{"{_END}":""}}]')), f"array<{record}>", _OPTIONS)
    # A function of an array's element, so that the parse is evaluated once.
    alone = lambda x: F.when((F.size(x) == 2) & F.get(x, F.lit(1))[_END].isNotNull(), F.get(x, F.lit(0)))
    return (
        F.when(~F.is_valid_utf8(t), None)
        .when(t.rlike(_ENDS_WITH_ONLY_BRACE), F.from_json(marked, record, _OPTIONS))
        .otherwise(F.get(F.transform(F.array(items), alone), F.lit(0)))
    )


def is_object(parsed: Column) -> Column:
    """Whether the parsed text was exactly one JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def marked_fields(parsed: Column, fields: Sequence[str] = TXN_FIELDS) -> dict[str, Column]:
    """Marked value of each field; null where it is missing or null, or the text is not one object."""
    return {name: parsed[_MARK + name] for name in fields}


def string_value(marked: Column) -> Column:
    """A JSON string as written, escapes decoded; null for any other value."""
    return F.when(marked.startswith(_MARK), F.substring(marked, 2, 2**31 - 1))


def number_text(marked: Column) -> Column:
    """A JSON number, or bare NaN or Infinity, as written; null for any other value."""
    is_number = marked.endswith(_MARK) & marked.rlike("^-?[0-9NI]")
    return F.when(is_number, F.substring_index(marked, _MARK, 1))


def text_or_digits(marked: Column) -> Column:
    """A JSON string, or a finite number's text, as written."""
    return F.coalesce(string_value(marked), F.when(marked.rlike("^-?[0-9]"), number_text(marked)))


def typed_value(name: str, marked: Column) -> Column:
    """A topic field from its marked value: amounts are numbers, times UTC timestamps, the others text."""
    if name == "amount":
        # What stands before the mark: a number, nothing for a string, or no number at all.
        return F.substring_index(marked, _MARK, 1).try_cast("double")
    if name == "event_time":
        return parse_event_time(string_value(marked))
    return text_or_digits(marked)


def line_value(name: str, marked: Column) -> Column:
    """A landed line's field from its marked value: strings, and an amount's number too, as written."""
    return F.coalesce(string_value(marked), number_text(marked)) if name == "amount" else string_value(marked)


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is exactly one JSON object (null text gives false)."""
    return is_object(parse_marked(text, ()))


def decode_transaction(value: Column | str) -> dict[str, Column]:
    """Decode a topic payload into the six transaction fields, as name and column.

    A payload that is not one JSON object gives all nulls. For DataFrames
    prefer :func:`txnrisk.operators.decode.decode`, which parses once per row.
    """
    marked = marked_fields(parse_marked(payload_text(value)))
    return {name: typed_value(name, m) for name, m in marked.items()}


def decode_text_transaction(text: Column | str) -> tuple[Column, dict[str, Column]]:
    """Parse one JSON-lines row whose every field is kept as text.

    Returns ``(is_object, fields)``. A leading byte-order mark and surrounding
    white space are ignored. For DataFrames prefer
    :func:`txnrisk.operators.cleaning.parse_json_lines`, which parses once per row.
    """
    parsed = parse_marked(strip_bom(text))
    return is_object(parsed), {name: line_value(name, m) for name, m in marked_fields(parsed).items()}


def undecodable_reason(value: Column | str, parsed: Column | None = None) -> Column:
    """Why a payload yields no event time: the first reason that applies.

    ``no_payload``, ``not_json_object``, ``no_event_time`` or
    ``bad_event_time``. Meant for rows whose decoded event time is null.
    ``parsed`` is the payload's :func:`parse_marked`, if there already.
    """
    v = as_column(value)
    parsed = parse_marked(payload_text(v), ("event_time",)) if parsed is None else parsed
    return (
        F.when(v.isNull() | (F.octet_length(v) == 0), F.lit("no_payload"))
        .when(~is_object(parsed), F.lit("not_json_object"))
        .when(marked_fields(parsed, ("event_time",))["event_time"].isNull(), F.lit("no_event_time"))
        .otherwise(F.lit("bad_event_time"))
    )


def encode_json(*columns: str | Column) -> Column:
    """Pack columns into one JSON object per row; null fields are left out."""
    return F.to_json(F.struct(*[as_column(c) for c in columns]))
