"""Writing tables into zones.

A zone is a catalog database whose folder lies under one storage root.  All
writes go through the catalog, so partitions stay registered and readers see
consistent tables.  Plain Parquet has no transactions: assume one writer per
table.  A write that reads the table it replaces first cuts its lineage with a
reliable ``checkpoint()`` in the shared checkpoint folder.
"""

from __future__ import annotations

import contextlib
import uuid
from itertools import islice
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.operators.changes import latest_per_key, merge_upsert
from dropline.session import limit_listing_tasks

_IDENT_OK = set("abcdefghijklmnopqrstuvwxyz0123456789_")


def _check_ident(name: str) -> str:
    if not name or set(name.lower()) - _IDENT_OK:
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class Zone:
    """One database (raw, processed or presentation) with a folder of its own."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _check_ident(database)
        self.location = location.rstrip("/")
        limit_listing_tasks(spark)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{_check_ident(name)}`"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def drop_table(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")

    def drop(self) -> None:
        """Drops the database and every table in it (managed files included)."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Sets a session option for the duration of a block, then restores it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder, so a write may
    replace the very table the plan read.  Survives executor loss."""
    return df.checkpoint(eager=True)


def restrict_to_partitions(target: DataFrame, keys: DataFrame, by: str) -> DataFrame:
    """Rows of ``target`` in the partitions that ``keys[by]`` names, reading only those.

    An equality semi join whose key side is filtered lets Spark prune the target's folders at run
    time, whatever the number of partitions; only the least and greatest value reach the driver.
    ``keys`` is read twice, so cut its lineage first.  A NULL value names the NULL partition.
    """
    low, high, nulls = keys.agg(F.min(by), F.max(by), F.count_if(F.col(by).isNull())).first()
    wanted = keys.select(F.col(by).alias("__touched")).where(F.col("__touched").between(low, high)).distinct()
    rows = target.join(wanted, F.col(by) == F.col("__touched"), "left_semi")
    return rows.unionByName(target.where(F.col(by).isNull())) if nulls else rows


def write_snapshot(df: DataFrame, table: str) -> None:
    """Replaces a whole table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def writer_count(spark: SparkSession) -> int:
    """Tasks for a write dealt out by ranges: the shuffle width, at least one per core."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def cluster_by(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of one partition folder together, unless they are many: then several tasks share them.

    Adaptive execution splits a partition beyond ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` by its
    measured size, so a folder gets one file, or several large ones.  Write inside :func:`shared_writes`.
    """
    return df.hint("rebalance", *cols)


@contextlib.contextmanager
def shared_writes(spark: SparkSession) -> Iterator[None]:
    """Keeps all cores busy with a small write too, rather than one task that creates every partition folder."""
    with session_conf(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"):
        yield


def write_partitioned(df: DataFrame, table: str, by: str | list[str], spread: str | None = None) -> None:
    """Replaces a whole table, laid out in folders by ``by``.

    Rows are clustered by the partition columns first, so the folders are written by
    parallel tasks and a large one by several (:func:`cluster_by`).  ``spread`` names a
    column by whose ranges the rows of a folder are dealt out instead, whatever their size,
    so that a filter on it skips files.
    """
    cols = [by] if isinstance(by, str) else list(by)
    rows = df.repartitionByRange(writer_count(df.sparkSession), *cols, spread) if spread else cluster_by(df, cols)
    with shared_writes(df.sparkSession):
        rows.write.mode("overwrite").format("parquet").partitionBy(*cols).saveAsTable(table)


def write_path(df: DataFrame, path: str, by: list[str] | None = None) -> None:
    """Writes Parquet files with no catalog entry."""
    w = df.write.mode("overwrite")
    if by:
        w = w.partitionBy(*by)
    w.parquet(path)


def write_external(df: DataFrame, table: str, path: str) -> None:
    """Writes to a chosen folder and registers it; dropping the table keeps the files."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)


def register_external(spark: SparkSession, table: str, location: str, fmt: str,
                      ddl: str | None = None, options: dict[str, str] | None = None) -> None:
    """Registers files where they lie as a catalog table, without copying them."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    schema = f"({ddl})" if ddl else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {schema} USING {fmt} "
              + (f"OPTIONS ({opts}) " if opts else "") + f"LOCATION '{location}'")


def register_drop_folders(spark: SparkSession, table: str, root: str, ddl: str, fmt: str, options: dict[str, str],
                          folders: dict[str, str], chunk: int = 500) -> None:
    """An external table over files in folders below ``root``, each the partition of its ``file_date``.

    Nothing is copied, a filter on ``file_date`` reads only those folders, and dropping the table
    leaves the files.
    """
    opts = ", ".join(f"{_sql_literal(k)} {_sql_literal(v)}" for k, v in {**options, "path": root}.items())
    spark.sql(f"CREATE TABLE {table} ({ddl}, file_date STRING) USING {fmt} OPTIONS ({opts}) PARTITIONED BY (file_date)")
    found = iter(folders.items())
    while part := list(islice(found, chunk)):
        specs = " ".join(f"PARTITION (file_date = {_sql_literal(d)}) LOCATION {_sql_literal(p)}" for d, p in part)
        spark.sql(f"ALTER TABLE {table} ADD {specs}")


def create_table_as(df: DataFrame, table: str) -> None:
    """Materialises a query as a new table; fails if the table exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)


def append_rows(spark: SparkSession, df: DataFrame, table: str, ddl: str) -> None:
    """Creates an empty typed table if absent, then appends by column name.

    Appends keep duplicates: the table is a bag of rows.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet")
    view = f"__append_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table.replace("`", "")) if c.isPartition]


def _insert_overwrite_dynamic(df: DataFrame, table: str) -> None:
    spark = df.sparkSession
    cols = spark.table(table).columns
    by = partition_columns(spark, table)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), shared_writes(spark):
        cluster_by(df.select(*cols), by).write.insertInto(table, overwrite=True)


def replace_partitions(df: DataFrame, table: str, by: str) -> None:
    """Creates the table, or replaces only the partitions present in ``df``.

    Partitions that ``df`` has no rows for are left alone, so a change that
    empties a partition must drop it with :func:`drop_partitions`.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table.replace("`", "")):
        write_partitioned(df, table, by)
        return
    _insert_overwrite_dynamic(df, table)


def drop_partitions(spark: SparkSession, table: str, by: str, values: DataFrame,
                    chunk: int = 500) -> int:
    """Drops the named partitions of a table, files and catalog entries.

    ``values`` holds the partition values (one column).  Only partition
    values travel to the driver, never rows; they are sent as DDL in chunks.
    """
    dropped = 0
    found = (r[0] for r in values.distinct().toLocalIterator())
    while part := list(islice(found, chunk)):
        specs = ", ".join(f"PARTITION ({by} = {_sql_literal(v)})" for v in part)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
        dropped += len(part)
    return dropped


def reload_partitions(df: DataFrame, table: str, by: str, partitions: DataFrame) -> None:
    """Drops the named partitions, then appends ``df``: clears emptied partitions too."""
    spark = df.sparkSession
    kept = cut_lineage(df)
    drop_partitions(spark, table, by, partitions)
    cols = spark.table(table).columns
    with shared_writes(spark):
        cluster_by(kept.select(*cols), [by]).write.insertInto(table)


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return str(v)
    return "'" + str(v).replace("'", "''") + "'"


def upsert_table(batch: DataFrame, table: str, keys: list[str], by: str,
                 order_col: str = "file_date", presorted: bool = False, null_safe: bool = False,
                 repeats: bool = False) -> None:
    """Keyed upsert into a partitioned table: create on first load, merge afterwards.

    The batch may hold several drops: per key the row with the greatest
    ``order_col`` wins, which equals merging the drops one at a time in that
    order.  Only the partitions the batch touches are read and rewritten, so
    the keys must fix the partition (the partition column is a key or a
    function of one).  A NULL key never matches and is always inserted,
    unless ``null_safe`` makes NULL match NULL.

    Several rows of one drop for a stored row are an error that leaves the table
    as it was; ``repeats`` accepts them, for tables whose key isn't unique.
    """
    spark = batch.sparkSession
    source = batch if presorted else latest_per_key(batch, keys, order_col, null_safe)
    if not spark.catalog.tableExists(table.replace("`", "")):
        write_partitioned(source, table, by)
        return
    source = cut_lineage(source)
    target = spark.table(table)
    touched = restrict_to_partitions(target, source, by)
    merged = merge_upsert(touched, source.select(*target.columns), keys, null_safe, repeats)
    _insert_overwrite_dynamic(cut_lineage(merged), table)


def temp_view(df: DataFrame, name: str) -> str:
    df.createOrReplaceTempView(name)
    return name


def global_temp_view(df: DataFrame, name: str) -> str:
    df.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"


def permanent_view(spark: SparkSession, name: str, query: str) -> str:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return name


def merge_columns_table(batch: DataFrame, table: str, keys: list[str], by: str, update_cols: list[str],
                        on_update: dict | None = None, on_insert: dict | None = None,
                        columns: tuple[str, ...] | None = None) -> None:
    """Column-selective merge into a partitioned table: create if absent, merge afterwards.

    Only the partitions the batch touches are read and rewritten; the keys
    must fix the partition.
    """
    from dropline.operators.changes import merge_columns
    spark = batch.sparkSession
    if not spark.catalog.tableExists(table.replace("`", "")):
        empty_cols = []
        types = dict(batch.dtypes)
        for c in columns or batch.columns:
            if c in batch.columns:
                empty_cols.append(F.col(c))
            else:
                empty_cols.append(F.lit(None).cast("timestamp").alias(c))
        target = batch.select(*empty_cols).limit(0)
        del types
    else:
        batch = cut_lineage(batch)
        target = restrict_to_partitions(spark.table(table), batch, by)
    merged = merge_columns(target, batch, keys, update_cols, on_update, on_insert)
    if not spark.catalog.tableExists(table.replace("`", "")):
        write_partitioned(merged, table, by)
    else:
        _insert_overwrite_dynamic(cut_lineage(merged), table)
