"""Column expressions for percentages, deterministic hash buckets and UTC time periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio like ``66.6667%``, rounding half up. Return null if ``denominator`` is 0."""
    percent = F.try_divide(numerator.cast("decimal(19,0)") * 100, denominator)
    return F.concat(percent.cast("decimal(7,4)").cast("string"), F.lit("%"))


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def hash_bucket(key: Column, num_buckets: int, seed: int) -> Column:
    """Deterministically hash ``key`` and ``seed`` to a bucket in ``[0, num_buckets)``.

    Uses the first eight hex digits of an MD5 digest so other tools can reproduce the result.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets
    ).cast("int")


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of periods from the Unix epoch to ``timestamp``, rounded down."""
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    micros = F.unix_micros(timestamp)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))
