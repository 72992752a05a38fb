"""Parsing of update-time texts.

Daily report files wrote their update time in four shapes over the months.
Each shape is tried with ``try_to_timestamp`` so junk gives null instead of an
error under ANSI mode; the first shape that matches wins.  The patterns are
strict: a two-digit year only matches ``yy`` and a four-digit year only
``yyyy``, so a value matches at most one shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four update-time shapes of the daily report files, in the order they are
# tried: "1/22/2023 17:00", "3/2/23 7:05", "2023-03-23T12:13:33",
# "2023-07-02 04:40:01".
UPDATE_TIME_FORMATS = (
    "M/d/yyyy H:mm",
    "M/d/yy H:mm",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
)

# Shape of the update time in the state-level files.
STATE_UPDATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Date text of the mobility report, e.g. "8/25/23".
MOBILITY_DATE_FORMAT = "M/d/yy"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_with_format(c: Column | str, fmt: str) -> Column:
    """Timestamp of ``c`` read with one pattern, null when it does not fit."""
    return F.try_to_timestamp(_as_col(c), F.lit(fmt))


def parse_update_time(c: Column | str, formats=UPDATE_TIME_FORMATS) -> Column:
    """First successful parse of ``c`` among ``formats`` (null if none).

    With the default shapes, a cheap look at the text picks the one shape
    that can match it (a ``T``, else a ``-``, else the length of the year
    after the last ``/``), so a row costs one parse instead of up to four
    failing ones.  Texts no test recognises still try every shape in order.
    """
    if tuple(formats) != UPDATE_TIME_FORMATS:
        return F.coalesce(*[parse_with_format(c, f) for f in formats])
    text = _as_col(c)
    slash_yyyy, slash_yy, iso_t, iso_space = (parse_with_format(text, f) for f in formats)
    year = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    return (F.when(text.contains("T"), iso_t)
            .when(text.contains("-") & ~text.contains("/"), iso_space)
            .when(text.contains("/") & (F.length(year) == 4), slash_yyyy)
            .when(text.contains("/") & (F.length(year) == 2), slash_yy)
            .otherwise(F.coalesce(slash_yyyy, slash_yy, iso_t, iso_space)))


def update_time_shape(c: Column | str, formats=UPDATE_TIME_FORMATS) -> Column:
    """1-based index of the first format that parses ``c``; null if none."""
    expr = F.lit(None).cast("int")
    for i, f in reversed(list(enumerate(formats, start=1))):
        expr = F.when(parse_with_format(c, f).isNotNull(), F.lit(i)).otherwise(expr)
    return expr


def parse_date(c: Column | str, fmt: str = MOBILITY_DATE_FORMAT) -> Column:
    """Date of ``c`` read with ``fmt``, null when it does not parse."""
    return F.to_date(F.try_to_timestamp(_as_col(c), F.lit(fmt)))
