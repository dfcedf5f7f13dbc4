"""Day-by-day (or year-by-year) loads that store one partition per step and resume after a stop.

Steps run in chunks: one Spark job computes the states of several consecutive steps from
the stored state of the step before, writes them with dynamic partition overwrite (a rerun
replaces exactly those partitions and never appends), and then records the chunk as done.
A run that stops mid-chunk redoes that chunk; finished chunks are never recomputed. Each
stored state also cuts the lineage, so the plan does not grow with the number of steps.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.sources.sinks import try_read_parquet, write_parquet


#: Part of every stored state's path. Raise it when stored states can no longer be read or continued.
STATE_VERSION = "v1"


def input_version(spark: SparkSession, *paths: str) -> str:
    """Digest of the names, sizes and times of the files under ``paths``.

    Stored results keep it in their path, so they are used again only while their input is unchanged.
    """
    found = []
    for path in paths:
        system, root = _fs(spark, path)
        files = system.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path``, or None when the JVM is not reachable."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _parse_step(text: str, step_type: str):
    return dt.date.fromisoformat(text) if step_type == "date" else int(text)


def completed_through(spark: SparkSession, path: str, step_type: str):
    """The last step recorded as complete under ``path``, or None.

    Progress is a folder of empty marker files named ``through=<step>``, read from file-system
    metadata; no Spark job is needed.
    """
    fs = _fs(spark, path + "/_progress")
    if fs is not None:
        system, folder = fs
        if not system.exists(folder):
            return None
        steps = [_parse_step(st.getPath().getName().split("=", 1)[1], step_type)
                 for st in system.listStatus(folder) if st.getPath().getName().startswith("through=")]
        return max(steps) if steps else None
    progress = try_read_parquet(spark, path + "/_progress")
    if progress is None:
        return None
    return progress.agg(F.max("through").cast(step_type)).first()[0]


def _mark_done(spark: SparkSession, path: str, step, step_type: str) -> None:
    fs = _fs(spark, f"{path}/_progress/through={step}")
    if fs is not None:
        system, marker = fs
        system.create(marker, True).close()
        return
    spark.createDataFrame([(step,)], f"through {step_type}").write.mode("append").parquet(path + "/_progress")


def run_steps(spark: SparkSession, path: str, steps: list, chunk: int, step_col: str,
              compute: Callable[[DataFrame | None, object, object], DataFrame],
              step_type: str = "date") -> DataFrame:
    """Run ``compute(previous_state, first_step, last_step)`` over ``steps`` in chunks.

    ``compute`` returns the rows of every step in [first_step, last_step], with ``step_col``
    holding the step. ``previous_state`` is the stored state of the step before
    ``first_step`` (None for the very first). Returns all stored steps.
    """
    data_path = path + "/data"
    done = completed_through(spark, path, step_type)
    pending = [s for s in steps if done is None or s > done]
    for i in range(0, len(pending), chunk):
        block = pending[i:i + chunk]
        first, last = block[0], block[-1]
        position = steps.index(first)
        previous = None
        if position > 0:
            prev_step = steps[position - 1]
            previous = (spark.read.parquet(data_path)
                        .where(F.col(step_col) == F.lit(prev_step).cast(step_type)).drop(step_col))
        out = compute(previous, first, last)
        write_parquet(out, data_path, [step_col], mode="overwrite", dynamic=True)
        _mark_done(spark, path, last, step_type)
    return spark.read.parquet(data_path)


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
