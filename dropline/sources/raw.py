"""Raw drops.

A drop is one dated delivery.  Two layouts are read:

* ``DropTables``: one Parquet table per dataset whose rows carry the drop
  date in a ``file_date`` column (drops appended over time).
* ``LandingFolders``: a folder per drop, ``<root>/<file_date>/<file>``, holding
  CSV or JSON as delivered.  The drop date is taken from each file's path.

Both return the raw camelCase columns plus ``file_date``.  Filters on
``file_date`` are pushed to the scan (row-group statistics, or folder pruning
for partitioned layouts).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropline.sources.json_arrays import scan_large_json_array


def rows_of_drop(raw: DataFrame, file_date: str) -> DataFrame:
    """Rows of one drop and no other."""
    return raw.where(F.col("file_date") == F.lit(file_date))


def rows_up_to(raw: DataFrame, file_date: str) -> DataFrame:
    """Rows of every drop on or before ``file_date``."""
    return raw.where(F.col("file_date") <= F.lit(file_date))


def snapshot_as_of(raw: DataFrame, file_date: str) -> DataFrame:
    """Rows of the latest snapshot on or before ``file_date``; none gives no rows.

    The latest date is a one-row aggregate joined back as a semi join, so the
    plan stays declarative and the date never passes through Python.
    """
    upto = rows_up_to(raw, file_date)
    latest = upto.agg(F.max("file_date").alias("file_date"))
    return upto.join(F.broadcast(latest), "file_date", "left_semi")


def drop_dates(*raws: DataFrame) -> DataFrame:
    """Distinct drop dates across datasets, as a one-column DataFrame."""
    dates = None
    for r in raws:
        d = r.select("file_date")
        dates = d if dates is None else dates.unionByName(d)
    return dates.distinct()


class DropTables:
    """Raw datasets stored as ``<root>/<name>.parquet``, each row tagged with its drop."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """A dataset's rows; its files are asked for their schema only the first time."""
        if name not in self._schemas:
            self._schemas[name] = self.spark.read.parquet(self.path(name)).schema
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))


#: How delivered CSV is read: quotes inside a value are doubled, outer blanks belong to it.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class LandingFolders:
    """Raw datasets as delivered: one folder per drop with CSV or JSON files.

    ``specs`` maps a dataset name to its landing spec (file, folder of split
    files or glob, format, DDL schema and reader options); ``layout`` says where
    a dataset's files of one drop lie below ``root``.  Schemas are applied on
    read; no parse mode is set, so a malformed field becomes NULL and the row
    survives.  Empty CSV text is NULL; leading and trailing spaces are kept.
    """

    def __init__(self, spark: SparkSession, root: str, specs: dict, layout: str = "{file_date}/{file}",
                 drop: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = specs
        self.layout = layout
        self.drop = drop

    def only(self, file_date: str) -> LandingFolders:
        """The same folders, of which one drop's is read and no other listed."""
        return LandingFolders(self.spark, self.root, self.specs, self.layout, file_date)

    def path(self, name: str, file_date: str = "*") -> str:
        place = self.layout.format(file_date=file_date, file=self.specs[name].landing_file, name=name)
        return f"{self.root}/{place}"

    def drops(self, name: str) -> list[str]:
        """Dates of the drops that hold a dataset, from the names of its files alone."""
        files = _if_found(lambda: self.spark.read.format("binaryFile").load(self.path(name)))
        if files is None:
            return []
        return sorted(r[0] for r in files.select(_drop_date(F.col("path"))).distinct().collect())

    def read(self, name: str, file_date: str | None = None) -> DataFrame:
        """A dataset's rows with their ``file_date``; none if no file of it was delivered."""
        spec, drop = self.specs[name], file_date or self.drop
        csv = spec.landing_format == "csv"
        path, file = self.path(name, drop or "*"), F.col("_metadata.file_path")
        if spec.landing_format == "json" and spec.landing_options.get("multiLine") == "true":
            file = F.col("_file")
            df = _if_found(lambda: scan_large_json_array(self.spark, path, spec.raw_ddl))
        else:
            reader = (self.spark.read.format(spec.landing_format).schema(spec.raw_ddl)
                      .options(**spec.landing_options, **(CSV_OPTIONS if csv else {})))
            df = _if_found(lambda: reader.load(path))
        if df is None:
            return self.spark.createDataFrame([], spec.raw_ddl).withColumn("file_date", F.lit(drop).cast("string"))
        columns = [F.nullif(c, F.lit("")).alias(c) if csv and t == "string" else F.col(c) for c, t in df.dtypes if c != "_file"]
        return df.select(*columns, (F.lit(drop) if drop else _drop_date(file)).alias("file_date"))


class IntactLines:
    """Landing folders whose damaged lines are kept aside instead of loaded in part.

    A line is damaged if it can't be read as a whole: broken JSON, or CSV with too few or too many values.  A
    value that doesn't fit its column's type is NULL, as elsewhere, and no damage.  Only formats of one row
    per line have lines to reject.
    """

    def __init__(self, source: LandingFolders):
        self.source, self.spark = source, source.spark

    def lines(self, name: str) -> DataFrame:
        """Every delivered line: the raw columns, ``file_date``, ``file``, and ``rejected``, its text if it's damaged."""
        spec = self.source.specs[name]
        if spec.landing_options.get("multiLine") == "true":
            raise ValueError(f"{name} isn't delivered in lines")
        kinds = self.spark.createDataFrame([], spec.raw_ddl).dtypes
        # Values are read as text first: a wrong type would make a reader call the line damaged.
        text = ", ".join(f"`{c}` {t if t.startswith('struct') else 'string'}" for c, t in kinds)
        csv = spec.landing_format == "csv"
        options = {**spec.landing_options, **(CSV_OPTIONS if csv else {}), "mode": "PERMISSIVE",
                   "columnNameOfCorruptRecord": "rejected"}
        rows = (self.spark.read.format(spec.landing_format).schema(f"{text}, rejected string").options(**options)
                .load(self.source.path(name)))
        value = lambda c, t: (F.nullif(c, F.lit("")) if csv else F.col(c)) if t == "string" else (
            F.col(c) if t.startswith("struct") else F.col(c).try_cast(t))
        return rows.select(*[value(c, t).alias(c) for c, t in kinds], _drop_date(F.col("_metadata.file_path")).alias("file_date"),
                           F.col("_metadata.file_path").alias("file"), "rejected")

    def read(self, name: str) -> DataFrame:
        """The intact lines' rows, as :meth:`LandingFolders.read` returns them."""
        return self.lines(name).where("rejected is null").drop("file", "rejected")


def _drop_date(path: Column) -> Column:
    """The date in the last folder name that ends with one."""
    return F.regexp_extract(path, r"^.*[/=](\d{4}-\d{2}-\d{2})/", 1)


def _if_found(load: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return load()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
