"""Writers: partitioned and bucketed tables, sorted layouts, overwrites and a JDBC upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.session import reliable_checkpoint


def cluster_for_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns before a partitioned write.

    Each task then holds few partition values, so it writes a file for one or two of them
    instead of one for every value it happens to hold (tasks x days small files). Adaptive
    execution splits a value that is too large into several tasks and merges small ones, using
    the measured shuffle sizes; unlike a range partitioning it needs no sampling pass over the
    input.
    """
    return df.hint("rebalance", *partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite", dynamic: bool = False) -> str:
    """Write Parquet; ``dynamic`` replaces only the partitions present in ``df``."""
    if partition_by:
        df = cluster_for_partitions(df, partition_by)
    writer = df.write.mode(mode).format("parquet")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = (),
            columns: Sequence[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table as stored (lineage ends at the files)."""
    write_parquet(df, path, partition_by)
    stored = spark.read.parquet(path)
    return stored.select(*(columns or df.columns))


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # Spark raises AnalysisException (PATH_NOT_FOUND) for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return None
        raise


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended well."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int = 16, path: str | None = None,
                   partition_by: Sequence[str] = (), tasks_per_bucket: int | None = None) -> str:
    """Overwrite ``table`` hashed into ``buckets`` buckets on ``key``, sorted by key in each file.

    Rows are first hash-partitioned into ``buckets * tasks_per_bucket`` tasks. Spark's bucket
    id is pmod(hash, buckets) and a task's id is pmod(hash, buckets * k), so every task holds
    rows of exactly one bucket: each task writes one file (per output partition), and the
    write still runs in as many tasks as the data needs rather than in ``buckets`` tasks.
    ``tasks_per_bucket`` defaults to the shuffle parallelism divided by the bucket count.
    Joins of two tables bucketed alike on the join key need no shuffle.
    """
    if tasks_per_bucket is None:
        parallelism = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(buckets)))
        tasks_per_bucket = max(1, -(-parallelism // buckets))
    staged = df.repartition(buckets * tasks_per_bucket, F.col(key))
    if partition_by:
        # One task per partition value and bucket: as few files, and as many tasks as there is data for.
        staged = df.repartition(*partition_by, F.pmod(F.hash(key), F.lit(buckets)))
    writer = staged.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return table


def write_sorted(df: DataFrame, path: str, sort_by: Sequence[str],
                 partition_by: Sequence[str] = ()) -> str:
    """Write Parquet sorted within each file by ``sort_by`` (partition columns lead the sort).

    No global sort: each task sorts its own rows, which is what run-length and dictionary
    encoding profit from.
    """
    ordered = df.sortWithinPartitions(*partition_by, *sort_by)
    return write_parquet(ordered, path, partition_by)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace the rows of an existing catalog table, matching columns by position.

    Raises ValueError if the number of columns differs; nothing is dropped silently."""
    target_cols = df.sparkSession.table(table).columns
    if len(df.columns) != len(target_cols):
        raise ValueError(f"{table} has columns {target_cols}, the rows have {df.columns}")
    df.write.insertInto(table, overwrite=True)


def upsert_rows(current: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """``current`` with the rows whose ``key`` appears in ``batch`` replaced by ``batch``'s rows."""
    kept = current.join(batch.select(*key).distinct(), list(key), "left_anti")
    return kept.unionByName(batch.select(*current.columns))


def jdbc_table_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> bool:
    """Whether the database lists ``table`` (``schema.table`` or just a name), in any case of letters."""
    jvm = spark.sparkContext._jvm
    given = jvm.java.util.Properties()
    for name, value in properties.items():
        given.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, given)
    try:
        tables = connection.getMetaData().getTables(None, None, "%", None)
        wanted = table.replace('"', "").lower().split(".")
        while tables.next():
            if wanted in ([tables.getString(3).lower()], [(tables.getString(2) or "").lower(), tables.getString(3).lower()]):
                return True
        return False
    finally:
        connection.close()


def jdbc_upsert(batch: DataFrame, url: str, table: str, key: Sequence[str],
                properties: dict[str, str] | None = None) -> None:
    """Replace the rows of ``table`` whose ``key`` appears in ``batch`` and add new keys.

    Meant for ``foreachBatch``: replaying a batch writes the same rows again, so the table
    ends up the same (at-least-once delivery becomes effectively once). The merged table is
    checkpointed before the target is truncated, so the rewrite never reads what it is
    replacing. Only a table that the database does not list is created; any other error is
    passed on and leaves the target as it is.
    """
    spark = batch.sparkSession
    props = dict(properties or {})
    if not jdbc_table_exists(spark, url, table, props):
        batch.write.jdbc(url, table, mode="error", properties=props)
        return
    merged = reliable_checkpoint(upsert_rows(spark.read.jdbc(url, table, properties=props), batch, key))
    merged.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=props)


def run_job(spark: SparkSession, source: str, transform, target: str) -> None:
    """Read catalog table ``source``, apply ``transform`` (DataFrame -> DataFrame) and replace
    the rows of catalog table ``target`` with the result."""
    insert_overwrite(spark.table(source).transform(transform), target)
