"""Structured Streaming jobs: validated ingest with quarantine, first-arrival deduplication,
event-time sessionization with a watermark, host averages into a relational table, the
order-dependent running average, and daily active users that accept late rows.

Every job reads files as a stream with a declared schema and keeps its progress in a
checkpoint under the shared folder; the micro-batch writers are idempotent, so a batch that
is replayed after a failure leaves the sinks unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keystone.functions.columns import utc_day
from keystone.operators.dedup import pick_one
from keystone.session import reliable_checkpoint
from keystone.sources.sinks import jdbc_upsert, try_read_parquet, write_parquet
from keystone.sources.tables import TABLE_SCHEMAS

EVENT_TYPES = ["pageview", "click", "content_view", "feed_impression", "feed_click", "connection_request",
               "connection_accept", "profile_complete", "signup"]
EVENT_COLUMNS = ["event_id", "user_id", "device_id", "ip", "host", "url", "referrer", "event_type", "event_time",
                 "received_at"]


def read_event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Web events arriving as Parquet files in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["web_events"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def is_valid(df: DataFrame):
    """Both timestamps present, received no earlier than it happened, and a known event type."""
    return (F.col("event_time").isNotNull() & F.col("received_at").isNotNull()
            & (F.col("received_at") >= F.col("event_time")) & F.col("event_type").isin(*EVENT_TYPES))


def _append_first_arrivals(batch: DataFrame, table_path: str, grain: str = "day") -> None:
    """Append the first arrival of each event_id not yet in the table, which is partitioned by
    the UTC ``grain`` ('day' or 'month') of event_time.

    Copies of an event share its event_time, hence its partition, so only the partitions
    present in the batch are read back (partition pruning) to drop ids that earlier batches
    already wrote.
    """
    spark = batch.sparkSession
    part = utc_day("event_time") if grain == "day" else F.trunc(utc_day("event_time"), "month")
    firsts = pick_one(batch.withColumn(grain, part), ["event_id"], ["received_at", "url"],
                      columns=[*EVENT_COLUMNS, grain])
    existing = try_read_parquet(spark, table_path)
    if existing is not None:
        touched = batch.select(part.alias(grain)).distinct()
        seen = existing.join(F.broadcast(touched), grain, "left_semi").select("event_id")
        firsts = firsts.join(seen, "event_id", "left_anti")
    write_parquet(firsts.select(*EVENT_COLUMNS, grain), table_path, [grain], mode="append")


def ingest_web_events(spark: SparkSession, folder: str, clean_path: str, quarantine_path: str,
                      checkpoint: str, file_glob: str = "*.parquet") -> StreamingQuery:
    """Validate, quarantine, deduplicate and store events in a day-partitioned clean table.

    Invalid rows go unchanged to the quarantine table; valid rows keep their first arrival per
    event_id (earliest received_at, then smaller url). Runs until the available files are done.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("_valid", F.coalesce(is_valid(batch), F.lit(False)))
        bad = marked.where(~F.col("_valid")).drop("_valid").withColumn("batch_id", F.lit(batch_id))
        write_parquet(bad, quarantine_path, ["batch_id"], mode="overwrite", dynamic=True)
        _append_first_arrivals(marked.where(F.col("_valid")).drop("_valid"), clean_path)

    stream = read_event_stream(spark, folder, file_glob)
    return run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def dedup_click_stream(spark: SparkSession, folder: str, sink_path: str, checkpoint: str,
                       file_glob: str = "*.parquet") -> StreamingQuery:
    """Append the first arrival of every event_id to ``sink_path`` (partitioned by month) as
    the stream comes in."""
    stream = read_event_stream(spark, folder, file_glob)
    return run(stream.writeStream.foreachBatch(lambda b, _: _append_first_arrivals(b, sink_path, "month"))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def dedup_click_stream_with_state(spark: SparkSession, folder: str, sink_path: str, checkpoint: str,
                                  redelivery_window: str = "4 days", file_glob: str = "*.parquet",
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Drop repeated deliveries with the state store instead of reading the sink back.

    Each event_id is remembered until the event-time watermark passes its event_time plus
    ``redelivery_window``, so every micro-batch does point lookups in the state store (held
    by the partition of its key) rather than scanning recent partitions of the sink; use it
    when the sink grows too large to read back per batch. Copies arriving in different
    batches keep the earlier arrival; of copies inside one micro-batch any one is kept, which
    is the same row when copies differ only in received_at.
    """
    stream = read_event_stream(spark, folder, file_glob, max_files_per_trigger)
    firsts = (stream.withWatermark("event_time", redelivery_window)
              .dropDuplicatesWithinWatermark(["event_id"])
              .withColumn("month", F.trunc(utc_day("event_time"), "month")))
    return run(firsts.writeStream.format("parquet").outputMode("append").partitionBy("month")
               .option("path", sink_path).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def sessionize_stream(spark: SparkSession, folder: str, sink_path: str, checkpoint: str,
                      gap: str = "5 minutes", delay: str = "10 seconds",
                      file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count events per (ip, host) session with Spark's session windows and a watermark,
    appending each session once the watermark closes it. Rows behind the watermark are
    dropped; ``dropped_rows`` reads the count from the query's progress."""
    stream = read_event_stream(spark, folder, file_glob, max_files_per_trigger)
    sessions = (stream.withWatermark("event_time", delay)
                .groupBy("ip", "host", F.session_window("event_time", gap).alias("w"))
                .agg(F.count(F.lit(1)).alias("events"))
                .select("ip", "host", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"),
                        "events"))
    return run(sessions.writeStream.format("parquet").outputMode("append").option("path", sink_path)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def dropped_rows(query: StreamingQuery) -> int:
    """Rows the watermark dropped, summed over the stateful operators of the recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.stateOperators or []:
            total += int(getattr(op, "numRowsDroppedByWatermark", 0) or 0)
    return total


def host_averages_to_jdbc(spark: SparkSession, sessions_path: str, url: str, table: str,
                          checkpoint: str, properties: dict[str, str] | None = None) -> StreamingQuery:
    """Mean events per session of every host touched by a batch of new sessions, recomputed
    from all stored sessions of those hosts and upserted into ``table`` by host."""
    schema = "ip STRING, host STRING, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT"

    def write_batch(batch: DataFrame, _: int) -> None:
        hosts = batch.select("host").distinct()
        stored = batch.sparkSession.read.schema(schema).parquet(sessions_path)
        means = (stored.join(F.broadcast(hosts), "host", "left_semi").groupBy("host")
                 .agg(F.avg("events").alias("avg_events_per_session")))
        jdbc_upsert(means, url, table, ["host"], properties)

    stream = spark.readStream.schema(schema).parquet(sessions_path)
    return run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def _halving_average(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per host: value <- (value + events) / 2 over sessions in (session_end, ip) order; the
    first session seeds the value."""
    value = state.get[0] if state.exists else None
    frame = pd.concat(list(batches)).sort_values(["session_end", "ip"])
    for x in frame["events"].astype(float):
        value = x if value is None else (value + x) / 2.0
    state.update((value,))
    yield pd.DataFrame({"host": [key[0]], "pairwise_avg": [value]})


def pairwise_average_stream(spark: SparkSession, sessions_path: str, sink_path: str,
                            checkpoint: str) -> StreamingQuery:
    """The order-dependent running 'average' per host, kept as keyed state."""
    schema = "ip STRING, host STRING, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT"
    stream = spark.readStream.schema(schema).parquet(sessions_path)
    out = stream.groupBy("host").applyInPandasWithState(
        _halving_average, "host STRING, pairwise_avg DOUBLE", "value DOUBLE", "update",
        GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, _: int) -> None:
        current = try_read_parquet(batch.sparkSession, sink_path)
        merged = batch if current is None else current.join(batch.select("host"), "host", "left_anti").unionByName(batch)
        write_parquet(reliable_checkpoint(merged), sink_path)

    return run(out.writeStream.outputMode("update").foreachBatch(write_batch)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def counted_for_day(df: DataFrame, grace_hours: int = 72) -> DataFrame:
    """Rows received at most ``grace_hours`` after the midnight UTC that starts their event day."""
    day_start = F.to_timestamp(utc_day("event_time"))
    return df.where(F.col("received_at") <= day_start + F.expr(f"INTERVAL {int(grace_hours)} HOURS"))


def daily_active_users_stream(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                              file_glob: str = "*.parquet", grace_hours: int = 72) -> StreamingQuery:
    """Daily distinct active users per host, updated as late rows arrive.

    Each batch adds its unseen (day, host, user) triples to a member table, then recounts the
    months the batch touched and overwrites only those months of the daily table, so a
    replayed batch neither loses nor double counts a user. Both tables are partitioned by
    month: late rows reach back at most a few days, so a batch touches one or two months,
    and a month holds few enough files to rewrite cheaply.
    """
    members_path = table_path + "/_members"
    counts_path = table_path + "/daily"

    def write_batch(batch: DataFrame, _: int) -> None:
        spark_ = batch.sparkSession
        day = utc_day("event_time")
        fresh = (counted_for_day(batch, grace_hours).where(F.col("user_id").isNotNull())
                 .select(F.trunc(day, "month").alias("month"), day.alias("day"), "host", "user_id").distinct())
        months = batch.select(F.trunc(day, "month").alias("month")).distinct()
        existing = try_read_parquet(spark_, members_path)
        if existing is not None:
            known = existing.join(F.broadcast(months), "month", "left_semi")
            fresh = fresh.join(known, ["month", "day", "host", "user_id"], "left_anti")
        write_parquet(fresh, members_path, ["month"], mode="append")
        members = spark_.read.parquet(members_path).join(F.broadcast(months), "month", "left_semi")
        counts = members.groupBy("month", "day", "host").agg(F.count(F.lit(1)).alias("active_users"))
        write_parquet(counts, counts_path, ["month"], mode="overwrite", dynamic=True)

    stream = read_event_stream(spark, folder, file_glob)
    return run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
