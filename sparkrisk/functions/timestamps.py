"""Event times written as text, read as wall-clock timestamps.

Accepted forms, after trimming white space: ``YYYY-MM-DD``, or that followed by
`` HH:MM:SS`` or ``THH:MM:SS``, optionally ending in ``Z`` or ``+HH:MM`` /
``-HH:MM``. The result is the date and time as written, with any zone suffix
ignored, so it does not depend on the session time zone. A bare date is
midnight. Impossible dates or times are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkrisk.functions.ids import trim_space

# Shape of an accepted event time; fixed field widths let the parts be cut by position.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def event_time(c: Column | str, strict: bool = False) -> Column:
    """Parse event-time text into ``timestamp_ntz``.

    The shape is checked first; the date and time, cut by position so any
    zone suffix is dropped, are then cast natively to ``timestamp_ntz``, which
    rejects impossible dates and times. Null, empty, malformed or impossible
    values give null, or fail the job when ``strict`` (null input always stays
    null).
    """
    text = F.col(c) if isinstance(c, str) else c
    s = trim_space(text)
    has_clock = (F.length(s) >= 19) & F.substring(s, 11, 1).isin(" ", "T")
    wall_clock = F.when(has_clock, F.substring(s, 1, 19)).otherwise(F.substring(s, 1, 10))
    value = F.when(s.rlike(TIME_PATTERN), wall_clock.try_cast("timestamp_ntz"))
    if not strict:
        return value
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.when(value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit("malformed event time: "), text)).cast("timestamp_ntz")
        )
    )
