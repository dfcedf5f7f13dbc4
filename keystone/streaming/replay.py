"""Replaying a stored table as the deliveries it arrived in, for streams that must catch up on history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystone.sources.sinks import is_written, write_parquet


def deliveries(events: DataFrame, folder: str, arrived: str = "received_at", months: int = 3) -> Iterator[str]:
    """Write the rows of each period of ``months`` calendar months below ``folder``, in order of arrival, and yield its path.

    Run the stream job for every path yielded, so that it never meets a later delivery first.
    Periods that are there from an earlier run are passed over. No rows: no deliveries.
    """
    first, last = events.agg(F.to_date(F.min(arrived)), F.to_date(F.max(arrived))).first()
    start = first and first.replace(day=1)
    while start and start <= last:
        ahead = start.month - 1 + months
        end = dt.date(start.year + ahead // 12, ahead % 12 + 1, 1)
        path = f"{folder}/{start:%Y-%m}"
        if not is_written(events.sparkSession, path):
            inside = [F.lit(d).cast("timestamp") for d in (start, end)]
            write_parquet(events.where((F.col(arrived) >= inside[0]) & (F.col(arrived) < inside[1])), path)
            yield path
        start = end
