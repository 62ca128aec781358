"""Conforming raw rows: names, lineage, column order, nesting."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.functions import audit_timestamp

LINEAGE_COLUMNS = ("data_source", "file_date", "ingestion_date")

_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """``circuitId`` -> ``circuit_id``; names already in snake case are kept."""
    return _CAMEL.sub("_", name).lower()


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Renames to snake case, with explicit renames taking precedence."""
    mapping = mapping or {}
    renames = {c: mapping.get(c, snake_case(c)) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k != v})


def stamp_lineage(df: DataFrame, data_source: str, now: _dt.datetime | None = None,
                  file_date: str | None = None) -> DataFrame:
    """Adds ``data_source``, ``file_date`` and ``ingestion_date``.

    ``file_date`` keeps the rows' own drop date when present.  Passing one
    ``now`` to every write of a batch gives the batch a single write time.
    """
    cols = {"data_source": F.lit(data_source), "ingestion_date": audit_timestamp(now)}
    if file_date is not None or "file_date" not in df.columns:
        cols["file_date"] = F.lit(file_date)
    out = df.withColumns(cols)
    rest = [c for c in out.columns if c not in LINEAGE_COLUMNS]
    return out.select(*rest, *LINEAGE_COLUMNS)


def strip_lineage(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in LINEAGE_COLUMNS if c != "file_date"])


def align_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Orders columns as a target table does, for positional inserts."""
    return df.select(*columns)


def partition_last(df: DataFrame, partition_col: str) -> DataFrame:
    """Moves the partition column to the end, as a partitioned table stores it."""
    return df.select(*[c for c in df.columns if c != partition_col], partition_col)


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Lifts the fields of a struct column to the top level."""
    return df.select(*[c for c in df.columns if c != col], f"{col}.*")
