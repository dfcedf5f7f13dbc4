"""Type-2 slowly changing dimensions: build history from snapshots and merge a new snapshot."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changed(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """True when any tracked attribute differs, comparing NULL-safely."""
    diff = None
    for o, n in zip(old, new):
        d = ~o.eqNullSafe(n)
        diff = d if diff is None else (diff | d)
    return diff


def runs_from_snapshots(snapshots: DataFrame, key: str, period: str, tracked: Sequence[str],
                        last_period: int) -> DataFrame:
    """Collapse per-period snapshots into maximal runs of consecutive periods with equal
    ``tracked`` values: (key, tracked..., first_period, last_period_of_run, is_open).

    A key's periods must be consecutive from its first snapshot on. The window is per key and
    holds one row per period, so its size is bounded by the number of periods.
    """
    ordered = Window.partitionBy(key).orderBy(period)
    prev = [F.lag(c).over(ordered) for c in tracked]
    is_new = F.when(F.lag(period).over(ordered).isNull(), F.lit(True)).otherwise(
        changed(prev, [F.col(c) for c in tracked]))
    marked = snapshots.withColumn("_new_run", is_new.cast("int"))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_run", F.sum("_new_run").over(running))
    runs = marked.groupBy(key, "_run").agg(
        *[F.first(c).alias(c) for c in tracked],
        F.min(period).alias("_first"), F.max(period).alias("_last"))
    return runs.withColumn("_open", F.col("_last") == F.lit(last_period))


def scd2_merge(history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str],
               as_of: dt.date, carry: Sequence[str] = ()) -> DataFrame:
    """Merge ``snapshot`` (one row per key) into type-2 ``history`` as of ``as_of``.

    Open rows (``end_date`` NULL) are compared with the snapshot NULL-safely on ``tracked``:
    unchanged rows stay open; changed rows close on ``as_of - 1`` and a row with the snapshot
    values opens on ``as_of`` (a version that itself opened on ``as_of`` is replaced instead).
    Keys only in the snapshot open a row; keys missing from it stay open; closed rows pass.
    ``carry`` columns (such as a display name) are taken from the snapshot when present.
    Re-applying the same snapshot changes nothing.

    One full outer join of the history with the snapshot (matching open rows only); every
    joined row emits its one or two output rows through an array, so the history is read once.
    """
    day = F.lit(as_of).cast("date")
    values = [*carry, *tracked]
    h = history.select(key, *values, "start_date", "end_date", "is_current").withColumn(
        "_open", F.col("end_date").isNull())
    s = snapshot.select(F.col(key).alias("_s_key"), *[F.col(c).alias(f"_s_{c}") for c in values])
    j = h.join(s, (F.col(key) == F.col("_s_key")) & F.col("_open"), "full")
    in_history, in_snapshot = F.col("start_date").isNotNull(), F.col("_s_key").isNotNull()
    diff = changed([F.col(c) for c in tracked], [F.col(f"_s_{c}") for c in tracked])
    k = F.coalesce(F.col(key), F.col("_s_key"))
    no_date = F.lit(None).cast("date")

    def version(vals, start, end, current):
        return F.struct(k.alias(key), *[v.alias(c) for c, v in zip(values, vals)],
                        start.alias("start_date"), end.alias("end_date"), current.alias("is_current"))

    old = [F.col(c) for c in values]
    new = [F.col(f"_s_{c}") for c in values]
    kept_with_carry = [F.coalesce(F.col(f"_s_{c}"), F.col(c)) for c in carry] + [F.col(c) for c in tracked]
    as_is = version(old, F.col("start_date"), F.col("end_date"), F.col("is_current"))
    rows = (F.when(~in_snapshot, F.array(as_is))
            .when(~in_history, F.array(version(new, day, no_date, F.lit(True))))
            .when(~diff, F.array(version(kept_with_carry, F.col("start_date"), no_date, F.lit(True))))
            .when(F.col("start_date") >= day, F.array(version(new, F.col("start_date"), no_date, F.lit(True))))
            .otherwise(F.array(
                version([F.col(f"_s_{c}") for c in carry] + [F.col(c) for c in tracked], F.col("start_date"),
                        F.date_sub(day, 1), F.lit(False)),
                version(new, day, no_date, F.lit(True)))))
    return j.select(F.explode(rows).alias("_v")).select("_v.*")
