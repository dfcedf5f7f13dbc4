"""Column expressions. All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Minutes-played text: one or two digits, a colon, two digits ('48:00', '9:59').
CLOCK_PATTERN = r"^[0-9]{1,2}:[0-9]{2}$"
# The strict form: exactly two digits, a colon, two digits.
CLOCK_PATTERN_STRICT = r"^[0-9]{2}:[0-9]{2}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC in every job)."""
    return F.to_date(col_of(ts))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(d)), "month")


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col_of(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def clock_minutes(text: str | Column, pattern: str = CLOCK_PATTERN) -> Column:
    """Decimal minutes of 'M:SS' / 'MM:SS' text: minutes plus seconds / 60; NULL when malformed."""
    t = col_of(text)
    ok = t.rlike(pattern)
    minutes = F.split_part(t, F.lit(":"), F.lit(1)).cast("double")
    seconds = F.split_part(t, F.lit(":"), F.lit(2)).cast("double")
    return F.when(ok, minutes + seconds / F.lit(60.0))


def is_well_formed_clock(text: str | Column) -> Column:
    """True only for exactly two digits, a colon and two digits; NULL text is not well formed."""
    return F.coalesce(col_of(text).rlike(CLOCK_PATTERN_STRICT), F.lit(False))


def epoch_seconds_of_date(d: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the date's midnight UTC, as bigint."""
    return F.unix_date(col_of(d)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def property_map(props: Mapping[str, str | Column]) -> Column:
    """A map<string,string> of name -> value; values are cast to string, NULL stays NULL."""
    parts: list[Column] = []
    for key, value in props.items():
        parts.extend([F.lit(key), col_of(value).cast("string")])
    return F.create_map(*parts)


def one_decimal(rating: str | Column) -> Column:
    """A float rating read as its one-decimal value, so threshold tests are exact."""
    return col_of(rating).cast("decimal(4,1)")


def hash_bucket(salt: str | Column, key: str | Column, buckets: int = 100) -> Column:
    """Stable bucket in [0, buckets): the first 8 hex digits of md5('<salt>:<key>') mod buckets."""
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat(salt_col, F.lit(":"), col_of(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets)).cast("int")


def cell_of_bucket(bucket: str | Column, cells: list[tuple[str, int]]) -> Column:
    """Map a bucket to a cell name from (name, upper bound exclusive) pairs in ascending order."""
    b = col_of(bucket)
    expr = None
    for name, upper in cells:
        expr = F.when(b < upper, F.lit(name)) if expr is None else expr.when(b < upper, F.lit(name))
    return expr


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))
