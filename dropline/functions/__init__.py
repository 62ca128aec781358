"""Column-level helpers built from Spark's own functions (no Python UDFs)."""

from dropline.functions.scalar import (
    audit_timestamp,
    cast_to_schema,
    combine_date_time,
    full_name,
    lenient_date,
    lenient_double,
    lenient_int,
    null_marker,
    position_score,
    utc_midnight,
)

__all__ = [
    "audit_timestamp",
    "cast_to_schema",
    "combine_date_time",
    "full_name",
    "lenient_date",
    "lenient_double",
    "lenient_int",
    "null_marker",
    "position_score",
    "utc_midnight",
]
