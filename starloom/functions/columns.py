"""Column rules used by the load: lenient casts, date and time keys, flags.

All rules are built-in Spark expressions, so they run inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.config import SENTINEL_DATE_ID

_MS_PER_DAY = 86_400_000
# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999 (UTC); outside
# this range a client time cannot become a timestamp.
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999

# A number with a fraction: optional sign, digits, a dot, digits; at least one digit.
_FRACTION = r"^\s*([+-]?)([0-9]*)[.]([0-9]*)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """String to 32-bit int the forgiving way.

    Surrounding white space is ignored and a fraction is truncated toward zero
    (`12.7` is 12, `-0.9` is 0, `.5` is 0, `5.` is 5).  Exponents, junk, empty
    text and values outside 32 bits give NULL.  Plain integers take the fast
    cast; only text holding a dot goes through the pattern.
    """
    v = _col(c)
    sign = F.regexp_extract(v, _FRACTION, 1)
    whole = F.regexp_extract(v, _FRACTION, 2)
    frac = F.regexp_extract(v, _FRACTION, 3)
    has_digit = (F.length(whole) + F.length(frac)) > 0
    truncated = F.concat(sign, F.when(whole == "", F.lit("0")).otherwise(whole))
    return F.coalesce(
        v.try_cast("int"),
        F.when(v.contains(".") & v.rlike(_FRACTION) & has_digit, truncated.try_cast("int")),
    )


def lenient_bool(c: Column | str) -> Column:
    """`t, true, y, yes, 1` and `f, false, n, no, 0`, trimmed, any case; else NULL."""
    return _col(c).try_cast("boolean")


def flag_is_one(c: Column | str) -> Column:
    """True when the lenient int of the value is 1; everything else, NULL included, is false."""
    return F.coalesce(lenient_int(c) == F.lit(1), F.lit(False))


def purchase_status(c: Column | str) -> Column:
    """`success` (any case) is true, `error` is false, otherwise the lenient boolean."""
    v = _col(c)
    low = F.lower(v)
    return (
        F.when(low == "success", F.lit(True))
        .when(low == "error", F.lit(False))
        .otherwise(lenient_bool(v))
    )


def price_decimal(c: Column | str) -> Column:
    """Price text to decimal(10,2), rounded half up; NULL when not a number or too large."""
    return F.trim(_col(c)).try_cast("decimal(10,2)")


def platform_key(c: Column | str) -> Column:
    """Platform id: 2 for `android` in any case (untrimmed), else 1, NULL included."""
    return F.when(F.upper(_col(c)) == "ANDROID", F.lit(2)).otherwise(F.lit(1))


def transaction_type(event_name: Column | str) -> Column:
    """`sink` for resource_sink, `source` for every other resource event."""
    return F.when(_col(event_name) == "resource_sink", F.lit("sink")).otherwise(F.lit("source"))


def safe_ms(ts_ms: Column | str) -> Column:
    """The epoch-millisecond value when it can become a timestamp, else NULL."""
    v = _col(ts_ms)
    return F.when(v.between(_MIN_MS, _MAX_MS), v)


def event_timestamp(ts_ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; NULL when absent or out of range."""
    return F.timestamp_millis(safe_ms(ts_ms))


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(safe_ms(ts_ms) / _MS_PER_DAY).cast("int"))


def date_id_of(d: Column) -> Column:
    """yyyyMMdd integer of a date column."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def date_key(ts_ms: Column | str) -> Column:
    """UTC yyyyMMdd of the event time; the sentinel when the time is NULL."""
    return F.coalesce(date_id_of(utc_date(ts_ms)), F.lit(SENTINEL_DATE_ID))


def time_key(ts_ms: Column | str) -> Column:
    """UTC second of the day (hour*3600 + minute*60 + second); 0 when NULL."""
    v = safe_ms(ts_ms)
    return F.coalesce((F.pmod(v, F.lit(_MS_PER_DAY)) / 1000).cast("int"), F.lit(0))


def clamp_date_key(date_id: Column, floor_date_id: int, as_of_date_id: int) -> Column:
    """Keep a date key inside (floor, as_of]; anything else becomes the sentinel."""
    return F.when(
        (date_id > F.lit(floor_date_id)) & (date_id <= F.lit(as_of_date_id)), date_id
    ).otherwise(F.lit(SENTINEL_DATE_ID))


def spine_date_key(ts_ms: Column | str, floor_date_id: int, as_of_date_id: int) -> Column:
    """Date key of a fact row: the UTC day of the event, clamped to the trusted range."""
    return clamp_date_key(date_key(ts_ms), floor_date_id, as_of_date_id)


def registration_date_key(day_text: Column | str, floor_date_id: int, as_of_date_id: int) -> Column:
    """Install day text (yyyyMMdd) to a date key.

    Eight digits forming a real date inside (floor, as_of] keep their value;
    anything else, NULL included, is the sentinel.
    """
    v = _col(day_text)
    parsed = F.when(v.rlike(r"^[0-9]{8}$"), F.try_to_date(v, "yyyyMMdd"))
    return clamp_date_key(
        F.coalesce(date_id_of(parsed), F.lit(SENTINEL_DATE_ID)), floor_date_id, as_of_date_id
    )


def is_staging_topic(topic: Column | str, marker: str = "test") -> Column:
    """True when one dot-separated part of the topic equals the staging marker."""
    return F.array_contains(F.split(_col(topic), r"\."), marker)


def environment(topic: Column | str, marker: str = "test") -> Column:
    """`stag` for staging topics, `prod` otherwise."""
    return F.when(is_staging_topic(topic, marker), F.lit("stag")).otherwise(F.lit("prod"))


def repair_latin1_text(c: Column | str) -> Column:
    """Undo UTF-8 text that was misread as Latin-1 (`SÃ£o` back to `São`).

    Applies only when every character is in U+0000..U+00FF, at least one is
    U+0080 or above, and the Latin-1 bytes form valid UTF-8; other text,
    correctly encoded names included, is returned unchanged.
    """
    v = _col(c)
    latin1_only = v.rlike(r"^[\x{0000}-\x{00FF}]*$") & v.rlike(r"[\x{0080}-\x{00FF}]")
    redecoded = F.try_validate_utf8(F.encode(v, "ISO-8859-1").cast("string"))
    return F.when(latin1_only, F.coalesce(redecoded, v)).otherwise(v)
