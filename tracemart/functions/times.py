"""Strict timestamp parsing and date arithmetic.

Timestamps are ``timestamp_ntz`` and are never cast to a time-zone-aware type, so results do not depend
on the session time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Spark's cast is more lenient: it parses '2023' as 2023-01-01.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_LOCAL_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"
_UTC_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]{{6}})?\+00:00\z"

# Regex for each supported format directive.
_DIRECTIVE_PATTERNS = {"Y": "(?!0000)[0-9]{4}", "f": "[0-9]{1,6}"} | dict.fromkeys(
    "mdHMS", "[0-9]{2}"
)


def _parse_with_format(text: Column, time_format: str) -> Column:
    """Normalize a string matching ``time_format`` to ISO format, then cast it. Invalid timestamps become null."""
    tokens = re.split("%(.)", time_format)
    directives = tokens[1::2]
    if (
        len(set(directives)) < len(directives)
        or not set("Ymd") <= set(directives) <= _DIRECTIVE_PATTERNS.keys()
    ):
        raise ValueError(
            f"a time format has %Y, %m and %d, and may have %H, %M, %S and %f, once each: {time_format!r}"
        )
    tokens[::2], tokens[1::2] = map(re.escape, tokens[::2]), (
        f"(?<{name}>{_DIRECTIVE_PATTERNS[name]})" for name in directives
    )
    pattern = rf"\A{''.join(tokens)}\z"
    group_refs = {
        name: f"${{{name}}}" if name in directives else "0"
        for name in _DIRECTIVE_PATTERNS
    }
    iso_replacement = "{Y}-{m}-{d} {H}:{M}:{S}.{f}".format_map(group_refs)
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, iso_replacement).try_cast("timestamp_ntz"),
    )


def parse_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` (midnight) as a timestamp. Invalid input becomes null.

    Additional ``formats`` use ``%d/%m/%Y %H:%M:%S.%f`` syntax and must match exactly: four digits for the year,
    one to six for fractional seconds and two for other fields. The first valid result is used.
    """
    default_parsed = F.when(
        text.rlike(_LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    return (
        F.coalesce(
            default_parsed,
            *(_parse_with_format(text, time_format) for time_format in formats),
        )
        if formats
        else default_parsed
    )


def parse_utc_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` as a timestamp. Invalid input becomes null."""
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        F.substring_index(text, "+", 1).try_cast("timestamp_ntz"),
    )


def format_utc_time(time: Column) -> Column:
    """Format a UTC timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, which sorts chronologically as a string."""
    text = time.cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    date_part = F.substring(text, 1, 10)
    time_part = F.substring(text, 12, 8)
    return F.concat(
        date_part, F.lit("T"), time_part, F.lit("."), fraction, F.lit("+00:00")
    )


def month_start(time: Column) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.trunc(time.cast("date"), "month").cast("timestamp_ntz")


def month_label(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)


def days_between(start: Column, end: Column) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:00 to 01:00 is one day. The result may be negative."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("bigint")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return microseconds from ``start`` to ``end``. Spark's ``timestamp_diff`` would apply the session's DST rules."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")
