"""The windowed extraction of the source.

A window is a closed interval [lo, hi] of UTC timestamps.  A row is extracted
when its watermark text is a valid datetime whose microsecond value lies in the
window, or when the text is present but invalid: such a row cannot be placed in
time, so every window takes it and the batch quarantines it.  Rows with a null
watermark are never extracted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.contract import Contract
from sourcehealth.functions.timetext import is_invalid_datetime_text, utc_timestamp_from_text

SYNC_TIME = "sync_time"


def _as_utc(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is None:
        raise ValueError("window bounds must be timezone-aware UTC timestamps")
    return ts.astimezone(dt.timezone.utc)


def window_scan(source: DataFrame, contract: Contract, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Contract columns of the rows in the window, plus ``sync_time`` (null for an invalid watermark text)."""
    lo, hi = _as_utc(lo), _as_utc(hi)
    if lo > hi:
        raise ValueError("window start is after window end")
    mark = F.col(f"`{contract.watermark}`")
    sync_time = utc_timestamp_from_text(mark)
    in_window = sync_time.between(F.lit(lo), F.lit(hi))
    selected = source.where(in_window | is_invalid_datetime_text(mark))
    return selected.select(*[f"`{n}`" for n in contract.names], sync_time.alias(SYNC_TIME))
