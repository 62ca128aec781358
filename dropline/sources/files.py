"""Raw file readers: typed CSV and JSON, nested JSON, JSON arrays, inferred schemas.

Schemas are applied on read (a DDL string or ``StructType``).  No parse mode
is set, so a malformed field becomes NULL and the rest of the row survives.
CSV binds columns by position, JSON by (case-sensitive) name.  A multi-line
JSON file is read whole by one task; :mod:`dropline.sources.json_arrays` reads
a large array with many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_csv(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """Typed CSV; ``path`` may be a file, folder or glob of split files."""
    return spark.read.schema(schema).option("header", str(header).lower()).csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """One JSON object per line; nested structs come from the schema."""
    return spark.read.schema(schema).json(path)


def scan_json_array(spark: SparkSession, path: str, schema) -> DataFrame:
    """Files each holding a JSON array; one row per element."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_inferred(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Reads with a schema inferred from the values (one extra pass over the data).

    The missing marker makes numeric text columns infer as strings; convert
    them with :func:`dropline.functions.lenient_int` before comparing.
    """
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    return reader.format(fmt).load(path)
