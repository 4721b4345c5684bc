"""Column expressions for money, time and identifiers shared by the operators.

Money is ``decimal(18,2)``: a double from a feed is rounded half up on its shortest
decimal text form (so 2.675 becomes 2.68), which makes every sum independent of how
Spark partitions the rows. Time parsing never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Order export time text: date, ' ' or 'T', time, then an optional '.' with 1 to 6
# fractional digits.
ORDER_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?\z"


def money(col: Column) -> Column:
    """A double amount as decimal(18,2), rounded half up on its decimal text."""
    return F.round(col.try_cast(T.DecimalType(38, 10)), 2).cast(MONEY)


def money_text(col: Column) -> Column:
    """A decimal(18,2) amount as text with two decimals, e.g. ``100.00``."""
    return col.cast(MONEY).cast("string")


def utc(ts: dt.datetime | str) -> Column:
    """A timestamp literal for an instant given in UTC (naive values are UTC)."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(ts).cast(T.TimestampType())


def parse_utc_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ T]HH:MM:SS[.f{1,6}]`` as a UTC instant; anything else is null.

    Impossible dates and times (Feb 30, hour 24, second 60) are null too.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, ORDER_TIME_PATTERN, i)

    matched = text.rlike(ORDER_TIME_PATTERN)
    frac = F.rpad(F.when(part(7) == "", F.lit("0")).otherwise(part(7)), 6, "0")
    secs = F.concat(part(6), F.lit("."), frac).try_cast(T.DecimalType(8, 6))
    ts = F.try_make_timestamp(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), secs, F.lit("UTC"))
    return F.when(matched & (part(6).try_cast("int") < 60), ts)


def id_text(number: Column) -> Column:
    """A whole number held as a double (``6.0``) as integer text (``6``); null stays null."""
    return number.try_cast(T.DecimalType(38, 0)).cast("string")


def stable_id(*cols: Column) -> Column:
    """A deterministic text id derived from a natural key (SHA-256, hex)."""
    return F.sha2(F.concat_ws("\u0001", *[c.cast("string") for c in cols]), 256)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (23:00 to 01:00 is 0)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("int")
