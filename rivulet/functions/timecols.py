"""Epoch-aligned windows and batch keys.

Windows are ``[start, end)`` with ``start`` a whole multiple of the length
since 1970-01-01 00:00 UTC, and are labelled by ``end``.  The arithmetic is done
on epoch microseconds as 64-bit integers, so it does not depend on the session
time zone and never rounds through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_of(duration) -> float:
    """Seconds in a duration given as a number of seconds or as text like '45 seconds', '1 hour', '2 s'."""
    if isinstance(duration, (int, float)):
        return float(duration)
    amount, _, unit = str(duration).strip().partition(" ")
    unit = unit.strip().lower().rstrip("s") or "second"
    scale = {"": 1, "second": 1, "sec": 1, "minute": 60, "min": 60, "m": 60, "hour": 3600, "h": 3600, "day": 86400, "d": 86400}
    if unit not in scale:
        raise ValueError(f"unknown duration unit in {duration!r}")
    return float(amount) * scale[unit]


def micros_of(duration) -> int:
    micros = round(seconds_of(duration) * MICROS_PER_SECOND)
    if micros <= 0:
        raise ValueError(f"duration must be positive: {duration!r}")
    return micros


def epoch_window_end_micros(ts, length) -> Column:
    """End of the epoch-aligned window of ``length`` holding timestamp ``ts``, as epoch microseconds."""
    us = F.unix_micros(_col(ts))
    step = F.lit(micros_of(length)).cast("bigint")
    return us - F.pmod(us, step) + step


def epoch_window_end(ts, length) -> Column:
    """End of the epoch-aligned window of ``length`` holding ``ts``, as a TIMESTAMP."""
    return F.timestamp_micros(epoch_window_end_micros(ts, length))


def batch_key(ts, length) -> Column:
    """Batch key of the window holding ``ts``: its end as epoch milliseconds followed by ' ms'."""
    end_ms = F.floor(epoch_window_end_micros(ts, length) / 1000).cast("bigint")
    return F.concat(end_ms.cast("string"), F.lit(" ms"))


def key_millis(key) -> Column:
    """Milliseconds named by a key of the form '<digits> ms', else NULL (also when out of range)."""
    key = _col(key)
    return F.when(key.rlike(r"^[0-9]+ ms\z"), F.regexp_extract(key, r"^([0-9]+) ms\z", 1).try_cast("bigint"))


def key_time(key) -> Column:
    """The instant a '<digits> ms' key names, as a TIMESTAMP; NULL for any other key."""
    ms = key_millis(key)
    return F.when(ms <= F.lit(253402300799999), F.timestamp_millis(ms))


def millis_day(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    ms = _col(ms)
    days = ((ms - F.pmod(ms, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def micros_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    us = F.unix_micros(_col(ts))
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
