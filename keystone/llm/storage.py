"""Helpers of the corpus jobs: stored tables, size-checked broadcasts and values bound in SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystone.session import shared_dir

#: Rows up to which a join sends a table to every executor.
BROADCAST_ROWS = 200_000
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table under a new name in the shared folder and read it back.

    Later steps read only the columns they need, and a lost executor costs no recomputation. What
    was shuffled for the table leaves the disks as soon as it is written.
    """
    path = f"{shared_dir(df.sparkSession)}/keystone/tables/{name}-{uuid.uuid4().hex}"
    before = df.sparkSession.conf.get(REMOVE_SHUFFLES, "false")
    df.sparkSession.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        df.sparkSession.conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a key in column ``name`` that differs in every row and is the same whenever it is read.

    A row read from a Parquet table is known by its file and its place there; any other table is
    first stored with its rows numbered.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.children().head()
    if plan.nodeName() == "LogicalRelation" and plan.relation().getClass().getSimpleName() == "HadoopFsRelation":
        files = plan.relation()
        # Of several paths, two may name the same file.
        if files.fileFormat().toString() == "Parquet" and files.location().rootPaths().size() == 1:
            place = df.metadataColumn("_metadata")
            return df.select("*", F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")).alias(name))
    return store(df.withColumn(name, F.monotonically_increasing_id()), "rows")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column has it."""
    while name.lower() in [c.lower() for c in df.columns]:
        name = f"_{name}"
    return name


def let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``, also inside lambda functions."""
    return f"transform(array({value}), {name} -> {body})[0]"


def join_counted(df: DataFrame, other: DataFrame, on, how: str = "inner", rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join that broadcasts ``other`` if it has at most ``rows`` rows, and shuffles both sides beyond that."""
    small = other.limit(rows + 1).count() <= rows
    return df.join(F.broadcast(other) if small else other, on, how)
