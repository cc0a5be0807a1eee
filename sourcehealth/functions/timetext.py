"""Datetime text handling.

Source datetimes arrive as zone-less UTC text with seven fraction digits
(``YYYY-MM-DDTHH:MM:SS.fffffff``, 100 ns resolution).  Spark holds microseconds,
so the text itself is what gets fingerprinted and the typed value is derived
from it, truncated (never rounded) to microseconds.

Every helper here is a plain Column expression: no Python runs per row, and
none depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly seven fraction digits, nothing before or after, no zone.  ``\A`` and
# ``\z`` anchor at the very ends (``$`` would accept a trailing newline).
DATETIME_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}\z"

MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c



def utc_timestamp_from_text(c: Column | str) -> Column:
    """Valid datetime text read as a UTC timestamp truncated to microseconds; null otherwise."""
    text = _col(c)
    # The explicit 'Z' makes the cast read the text as UTC whatever the session
    # zone is; the cast keeps microseconds and drops the seventh digit.
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(_shape_ok(text), parsed)


def _shape_ok(text: Column) -> Column:
    # Year 0 exists for Spark's calendar but names no real date.
    return text.rlike(DATETIME_TEXT_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000"))


def is_valid_datetime_text(c: Column | str) -> Column:
    """True for a real date and time in the exact seven-digit form, false for other text, null for null."""
    text = _col(c)
    # Each term is null only when the text is null, so the result is too.
    return _shape_ok(text) & F.concat(text, F.lit("Z")).try_cast("timestamp").isNotNull()


def is_invalid_datetime_text(c: Column | str) -> Column:
    """True only for non-null text that is not a valid datetime; false for null and valid text."""
    text = _col(c)
    return text.isNotNull() & ~is_valid_datetime_text(text)


def valid_text_or_null(c: Column | str) -> Column:
    """The text itself when it is a valid datetime, else null (for ranges and comparisons)."""
    text = _col(c)
    return F.when(is_valid_datetime_text(text), text)


def utc_date_of_text(c: Column | str) -> Column:
    """UTC calendar date of a valid datetime text; null for null or invalid text."""
    text = _col(c)
    return F.when(is_valid_datetime_text(text), F.to_date(F.substring(text, 1, 10)))


def ticks_of_text(c: Column | str) -> Column:
    """Valid datetime text as a whole number of 100 ns since 1970; null otherwise."""
    text = _col(c)
    return F.unix_micros(utc_timestamp_from_text(text)) * 10 + F.substring(text, 27, 1).try_cast("bigint")


def text_of_ticks(c: Column | str) -> Column:
    """The datetime text that ``ticks_of_text`` read."""
    ticks = _col(c)
    day = F.lit(10 * MICROS_PER_DAY)
    rest = F.pmod(ticks, day)
    date = F.date_from_unix_date(((ticks - rest) / day).cast("int")).cast("string")
    seconds = F.floor(rest / F.lit(10_000_000))
    return F.when(ticks.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%07d", date, F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, rest % 10_000_000))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = _col(c)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in fractional minutes, rounded half up to 9 decimals, as decimal(38,9).

    Operand precisions are kept small so that Spark's decimal division keeps
    scale 9 (it rounds half up) instead of cutting the scale to 6.
    """
    diff = (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("decimal(20,0)")
    return (diff / F.lit(60_000_000).cast("decimal(8,0)")).cast("decimal(38,9)")


def micros_to_utc(micros: int) -> dt.datetime:
    """A timezone-aware UTC datetime from microseconds since the epoch (collected values stay exact)."""
    return _EPOCH + dt.timedelta(microseconds=int(micros))
