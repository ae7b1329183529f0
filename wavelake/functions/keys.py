"""Hashing, ordering and time expressions shared by the jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9223372036854775807
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def md5_bucket32(text: Column) -> Column:
    """The first 8 hex digits of MD5 over the UTF-8 bytes, as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8), 16, 10).cast("bigint")


def md5_sample_predicate(text: Column, percent: float) -> Column:
    """Repeatable sampling: keep a key when its MD5 bucket is below ``percent`` of 2^32."""
    threshold = int(round(percent / 100.0 * 2 ** 32))
    return md5_bucket32(text) < F.lit(threshold)


def utc_instant(value: str | datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time, independent of the session zone."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def _held(epoch_ms: Column) -> Column:
    return F.abs(epoch_ms.cast("decimal(20,0)")) < F.lit(LONG_MAX // 1000 - 3_600_000)


def instant_of_millis(epoch_ms: Column) -> Column:
    """An epoch-millisecond time as a timestamp, NULL beyond what a timestamp holds."""
    return F.when(_held(epoch_ms), F.timestamp_millis(epoch_ms))


def utc_hour_start_of_millis(epoch_ms: Column) -> Column:
    """The start of the UTC hour containing an epoch-millisecond time, NULL beyond what a timestamp holds."""
    return F.when(_held(epoch_ms), F.timestamp_millis(F.floor(epoch_ms / F.lit(3_600_000)) * F.lit(3_600_000)))


def reverse_time(ts: Column) -> Column:
    """``LONG_MAX`` minus epoch milliseconds: ascending order lists the newest first."""
    return F.lit(LONG_MAX) - F.unix_millis(ts)
