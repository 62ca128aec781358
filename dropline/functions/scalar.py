"""Scalar column functions.

All of them compile to JVM expressions, so they stay inside whole-stage
code generation.  The raw drops mark a missing value with the two characters
backslash and N; numeric readers must turn it, empty text and malformed text
into NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The source's text marker for "missing".
MISSING_MARKER = "\\N"

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str, to: str = "int") -> Column:
    """Integer text to an integer; the marker, blank or malformed text gives NULL."""
    c = _col(c)
    text = c.cast("string")
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(to))


def lenient_double(c: Column | str) -> Column:
    """Decimal text to a double; the marker, blank or malformed text gives NULL."""
    c = _col(c)
    text = c.cast("string")
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def lenient_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text in ``fmt`` to a DATE; anything that does not parse gives NULL."""
    return F.call_function("try_to_date", _col(c).cast("string"), F.lit(fmt))


def null_marker(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """Text column with the missing marker replaced by NULL."""
    c = _col(c)
    return F.when(c != F.lit(marker), c)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def combine_date_time(date: Column | str, time: Column | str,
                      fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A date and a clock time as text to one timestamp in the session zone.

    NULL when either part is NULL, the marker, or not a valid date or time.
    """
    return F.try_to_timestamp(F.concat(_col(date), F.lit(" "), _col(time)), F.lit(fmt))


def utc_midnight(date_text: Column | str) -> Column:
    """``YYYY-MM-DD`` text to the instant of midnight UTC that day."""
    return F.to_timestamp(F.concat(_col(date_text), F.lit("T00:00:00Z")))


def audit_timestamp(now: _dt.datetime | None = None) -> Column:
    """Time of a write.  Pass one ``now`` to every write of a batch."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def position_score(position: Column | str, top_n: int = 10) -> Column:
    """Score of a finishing position: ``top_n + 1 - position``."""
    return (F.lit(top_n + 1) - _col(position)).cast("int")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Casts and orders columns to a target schema, as a typed write would.

    Floats truncate toward zero on the way to integers and timestamps lose
    their time of day on the way to dates.  Target columns missing from
    ``df`` become typed NULLs.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
