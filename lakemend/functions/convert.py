"""Text-to-type conversion of row-image values, one rule set shared by ingest, bulk load and repair.

Each rule returns a typed value, or NULL when the text does not convert. A caller flags a
non-null input that comes out NULL as a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_TEXT = "^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?$"
_SECONDS_TEXT = "^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$"
_DATE_TEXT = "^\\d{4}-\\d{2}-\\d{2}$"


def utc_timestamp(text: Column, fraction: bool = True) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.f{1,9}]`` as a UTC instant, truncating to microseconds.

    The zone is appended to the text, so the result never depends on the session time zone.
    With ``fraction=False`` only whole seconds are accepted.
    """
    shape = _TS_TEXT if fraction else _SECONDS_TEXT
    return F.when(text.rlike(shape), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def strict_date(text: Column) -> Column:
    """A valid calendar date written exactly as yyyy-MM-dd."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def convert(text: Column, data_type: str) -> Column:
    """Typed value of ``text`` for a Spark SQL type name, or NULL when it does not convert.

    Integers, floating point and decimals use ``try_cast`` (decimals round half up).
    boolean: true only for the text ``true`` in any case, else false (never fails).
    date: yyyy-MM-dd that names a real day. timestamp: see :func:`utc_timestamp`.
    binary: the UTF-8 bytes. string and any other type name keep the text.
    """
    t = data_type.strip().lower()
    if t == "boolean":
        return F.when(text.isNotNull(), F.lower(text) == F.lit("true"))
    if t == "date":
        return strict_date(text)
    if t in ("timestamp", "timestamp_ltz"):
        return utc_timestamp(text)
    if t == "timestamp_ntz":
        return F.when(text.rlike(_TS_TEXT), text.try_cast("timestamp_ntz"))
    if t == "binary":
        return F.encode(text, "UTF-8")
    if t == "string":
        return text
    return text.try_cast(t)


def to_text(value: Column, data_type: str) -> Column:
    """Render a typed value as image text: decimals keep their scale, booleans are
    true/false, dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss.ffffff in UTC."""
    t = data_type.strip().lower()
    if t in ("timestamp", "timestamp_ltz"):
        # Shift the instant so that the session zone prints its UTC wall-clock time.
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if t == "timestamp_ntz":
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if t == "date":
        return F.date_format(value, "yyyy-MM-dd")
    if t == "boolean":
        return F.when(value, F.lit("true")).when(~value, F.lit("false"))
    return value.cast("string")


def utc_trunc(unit: str, ts: Column) -> Column:
    """``date_trunc`` in UTC, whatever the session zone."""
    shifted = F.to_utc_timestamp(ts, F.current_timezone())
    return F.from_utc_timestamp(F.date_trunc(unit, shifted), F.current_timezone())


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
