"""Warehouse table storage on Parquet, plus an optional JDBC sink.

Two layouts are used:

* Batch-partitioned tables (dimensions, facts, raw archive) are written one
  load batch at a time into their own `batch_id` partition with dynamic
  partition overwrite, so replaying a batch replaces its rows instead of
  appending them again.
* Snapshot tables keep whole versions side by side (`v=<n>` folders) and a
  small append-only commit log.  A version becomes visible only after it is
  fully written and its commit row is appended, so readers see the old or the
  new snapshot and never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list Parquet data at `path`."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at `path`, or an empty frame of `schema` when nothing is stored yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def count_rows(spark: SparkSession, path: str, column: str | None = None, value=None) -> int:
    """Rows stored at `path` (those with `column == value` when given); 0 when nothing is stored."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return 0
    if column is not None:
        df = df.where(F.col(column) == F.lit(value))
    return df.count()


def write_batch(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str] | None = None) -> None:
    """Write one load batch, replacing exactly the partitions it touches.

    `partition_cols` must end with the batch column so that a replay of the
    same batch rewrites only its own partitions.  With `sort_cols`, rows are
    rebalanced on the partition columns (adaptive execution packs each table
    partition into files of the advisory size and splits skewed ones, such as
    a busy user's month) and sorted inside each file.
    """
    out = df
    if sort_cols:
        out = out.hint("rebalance", *partition_cols).sortWithinPartitions(*partition_cols, *sort_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace a whole table (use a snapshot table when readers must never see a gap)."""
    df.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- snapshots

_COMMITS = "_commits"


def snapshot_version(spark: SparkSession, path: str) -> int | None:
    """Latest committed version of a snapshot table, or None when there is none."""
    log = f"{path}/{_COMMITS}"
    if not path_exists(spark, log):
        return None
    row = spark.read.parquet(log).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_snapshot(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The committed snapshot (the latest one unless a version is given)."""
    v = snapshot_version(spark, path) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no committed snapshot at {path}")
    return spark.read.parquet(f"{path}/v={v}")


def write_snapshot(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> int:
    """Write `df` as the next version and commit it; returns the new version number.

    The data is fully written before the commit row is appended; a failed
    write leaves an uncommitted folder that readers never see.
    """
    spark = df.sparkSession
    current = snapshot_version(spark, path)
    v = 0 if current is None else current + 1
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{path}/v={v}")
    spark.createDataFrame([(v,)], "version long").withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode(
        "append"
    ).parquet(f"{path}/{_COMMITS}")
    return v


# ---------------------------------------------------------------- JDBC


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A warehouse table over JDBC, split on `partition_column` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a JDBC table; columns the frame lacks take the database defaults."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a JDBC table's rows, truncating instead of dropping so the table's DDL stays."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table).option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
