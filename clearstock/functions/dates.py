"""Date and time expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(moment: datetime) -> Column:
    """A TIMESTAMP_NTZ literal; independent of the session and Python time zones."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970; independent of the session time zone."""
    seconds = (ts - ts_literal(datetime(1970, 1, 1))).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def month_key(ts: Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def parse_day_first(text: Column) -> Column:
    """A 'dd/mm/yyyy' date string; day first, month as a number, not minutes."""
    return F.to_date(text, "d/M/yyyy")
