"""Column expressions shared by several jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only: no spaces, hex, decimals
# or full-width digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
NEG_DIGITS = r"^-?[0-9]+\z"


def strict_bigint(col: Column, pattern: str = SIGNED_DIGITS) -> Column:
    """The bigint value of text that matches ``pattern`` and fits 64 bits,
    else null."""
    return F.when(col.rlike(pattern), col.try_cast("bigint"))


def calendar_day(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.next_day(F.date_sub(day, 7), "Mon")


def clean_address(ip: Column) -> Column:
    """Visitor address with surrounding spaces removed and lower-cased; null
    for missing placeholders (empty, ``-`` and ``unknown``)."""
    a = F.lower(F.trim(ip))
    return F.when(~a.isin("", "-", "unknown"), a)


def checked_sum(col: Column | str, what: str = "sum") -> Column:
    """Sum of a bigint column that raises instead of wrapping on overflow,
    whatever the session's ANSI setting."""
    c = F.col(col) if isinstance(col, str) else col
    # Wide enough for any order of adding: only the whole sum has to fit.
    s = F.sum(c.cast("decimal(19,0)"))
    fits = s.isNull() | s.between(F.lit(-(2**63)).cast("decimal(19,0)"), F.lit(2**63 - 1).cast("decimal(19,0)"))
    return F.when(fits, s.cast("bigint")).otherwise(F.raise_error(F.lit(f"bigint overflow in {what}")))


def checked_add(a: Column, b: Column, what: str = "addition") -> Column:
    """a + b for bigints, raising on overflow."""
    s = F.try_add(a, b)
    return F.when(s.isNull() & a.isNotNull() & b.isNotNull(), F.raise_error(F.lit(f"bigint overflow in {what}"))).otherwise(s)


def ntz_literal(value: datetime.datetime) -> Column:
    """A zone-less timestamp literal with exactly the wall-clock value given.

    ``F.lit`` of a Python datetime reads it in the Python process's zone and
    a cast to ``timestamp_ntz`` then applies the session zone; going through
    text avoids both."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_instant(ntz: Column) -> Column:
    """The instant whose UTC wall-clock time is the zone-less ``ntz``."""
    return F.concat(ntz.cast("string"), F.lit("+00:00")).cast("timestamp")


def utc_wall_clock(instant: Column) -> Column:
    """UTC wall-clock time of ``instant``, without zone. No session time zone
    takes part, so hours that a clock shows twice stay apart."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
