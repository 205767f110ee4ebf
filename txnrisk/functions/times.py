"""Event-time parsing.

Event times are written without a zone and mean UTC. Appending an explicit
``+00:00`` offset makes the result independent of the session time zone. A
regular expression rejects text that already carries a zone (``Z``, ``+01:00``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.columns import as_column

# Whole seconds with an optional fraction of 1 to 6 digits; there is no year 0.
EVENT_TIME_SHAPE = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"


def parse_event_time(text: Column | str) -> Column:
    """Event-time text to a timestamp; any other form gives null, never an error.

    Accepts exactly ``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6 digit
    fraction and a real calendar date and time: a regular expression checks
    the shape, the cast the calendar.
    """
    t = as_column(text)
    return F.when(t.rlike(EVENT_TIME_SHAPE), F.concat(t, F.lit("+00:00")).try_cast("timestamp"))


def truncate_to_millis(ts: Column | str) -> Column:
    """Cut a timestamp to whole milliseconds, as event-time watermarks do."""
    return F.timestamp_millis(F.unix_millis(as_column(ts)))
