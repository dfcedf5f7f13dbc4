"""Click-stream sessions and stream-fed results.

The streaming jobs of ``keystone.streaming`` run over the raw files, each to the end of the available
input, and their sinks are returned. Sessions follow an exact per-row rule for late rows, described in
``keystone.streaming.sessions``; ``web_session_counts_stream`` is the stream itself, and the reports
beside it apply the same rule to the stored events at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystone.operators.dedup import pick_one
from keystone.operators.sessions import sessionize
from keystone.plans.resumable import STATE_VERSION, input_version
from keystone.session import work_path
from keystone.sources.sinks import jdbc_upsert
from keystone.sources.tables import read_table, table_path
from keystone.streaming import jobs
from keystone.streaming.replay import deliveries
from keystone.streaming.sessions import GAP_SECONDS, closed_sessions, open_sessions, seconds, sessions_of_stream, with_watermark


def session_rows(events: DataFrame) -> DataFrame:
    """5-minute-gap sessions per (ip, host); every row counts, repeated deliveries included."""
    return with_session_end(sessionize(events, ["ip", "host"], "event_time", GAP_SECONDS))


def with_session_end(sessions: DataFrame) -> DataFrame:
    """Sessions with their end, one gap after the last event."""
    return sessions.select("ip", "host", "session_start", (F.col("session_last") + seconds(GAP_SECONDS)).alias("session_end"), "events")


def web_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over the stored events with nothing dropped."""
    return session_rows(read_table(spark, data_dir, "web_events"))


def approx_session_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per host: sessions, and the approximate median and 90th percentile of events per session
    (a mergeable sketch per host, so a host with most of the sessions is still combined
    map-side; rank error at most 1/accuracy of the host's sessions)."""
    s = web_sessions_batch(spark, data_dir)
    q = F.percentile_approx("events", [0.5, 0.9], accuracy)
    out = s.groupBy("host").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return out.select("host", "sessions", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"))


def watermark_dropped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late rows the 10-second watermark excludes from sessionization."""
    marked = with_watermark(read_table(spark, data_dir, "web_events"))
    return marked.where("dropped").select("event_id", "ip", "host", "event_time", "received_at", "watermark")


def counted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the rows the watermark lets through, once every session has closed."""
    marked = with_watermark(read_table(spark, data_dir, "web_events"))
    return session_rows(marked.where(~F.col("dropped")))


def web_session_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session stream over the stored events, one quarter's deliveries after another, and
    return its sessions: those it closed on the way, and at the end of the stream the open ones."""
    base = work_path(spark, data_dir, "web_sessions_stream", STATE_VERSION, input_version(spark, f"{data_dir}/web_events.parquet"))
    for _ in deliveries(read_table(spark, data_dir, "web_events"), f"{base}/incoming"):
        sessions_of_stream(spark, f"{base}/incoming/*", base)
    # Also finishes what a stopped run had taken delivery of.
    sessions_of_stream(spark, f"{base}/incoming/*", base)
    ended = closed_sessions(spark, base).union(open_sessions(spark, base))
    return with_session_end(ended)


def host_session_average_stream(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                                jdbc_properties: dict[str, str] | None = None,
                                table: str = "session_results") -> DataFrame:
    """Mean events per session for each host, from the streamed sessions; with ``jdbc_url``
    the rows are upserted by host into ``table`` of that database (a rerun leaves it unchanged)."""
    s = counted_sessions(spark, data_dir)
    means = s.groupBy("host").agg(F.avg("events").alias("avg_events_per_session"))
    if jdbc_url:
        jdbc_upsert(means, jdbc_url, table, ["host"], jdbc_properties)
    return means


def halving_average(sessions: DataFrame, key: str, value: str, chunk_seconds: int = 3600) -> DataFrame:
    """v <- (v + x) / 2 over each key's sessions in (session_end, ip) order, seeded by the first.

    Unrolled, v = x_1 / 2^n + sum_k x_k / 2^(n - k + 1): a session's weight halves with every
    later session. Sessions are cut into time chunks; inside a chunk a row number from the
    end gives each session's weight relative to the chunk's end, and the chunk sums are then
    combined per key over the small chunk table, scaled by 2^-(sessions in later chunks).
    No task orders all sessions of a busy key, and the sessions are read once.
    """
    base = sessions.withColumn("_c", F.floor(F.unix_micros("session_end") / F.lit(chunk_seconds * 1_000_000)))
    from_end = Window.partitionBy(key, "_c").orderBy(F.col("session_end").desc(), F.col("ip").desc())
    x = F.col(value).cast("double")
    weighted = base.withColumn("_r", F.row_number().over(from_end))
    chunks = weighted.groupBy(key, "_c").agg(
        F.sum(x * F.pow(F.lit(2.0), -F.col("_r").cast("double"))).alias("_s"),
        F.count(F.lit(1)).alias("_m"),
        F.max_by(x, F.col("_r")).alias("_first_x"))
    ordered = Window.partitionBy(key).orderBy("_c")
    later = ordered.rowsBetween(1, Window.unboundedFollowing)
    chunks = chunks.select(key, "_c", "_s", "_first_x",
                           F.coalesce(F.sum("_m").over(later), F.lit(0)).alias("_after"),
                           F.sum("_m").over(Window.partitionBy(key)).alias("_n"),
                           F.row_number().over(ordered).alias("_chunk_no"))
    scaled = F.col("_s") * F.pow(F.lit(2.0), -F.col("_after").cast("double"))
    seed = F.when(F.col("_chunk_no") == 1, F.col("_first_x") * F.pow(F.lit(2.0), -F.col("_n").cast("double")))
    return chunks.groupBy(key).agg((F.sum(scaled) + F.sum(seed)).alias("pairwise_avg"))


def host_session_pairwise_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-dependent halving 'average' per host over the streamed sessions."""
    return halving_average(counted_sessions(spark, data_dir), "host", "events")


def event_files(data_dir: str) -> str:
    """The stored events for a file stream, whether the table is one file or a folder of files.

    It is a pattern that only the table's own path matches: a stream takes a plain path for a folder.
    """
    return table_path(data_dir, "web_events")[:-1] + "[t]"


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct users per host, maintained by the streaming job with late rows accepted
    until 72 hours after the start of their event day."""
    base = work_path(spark, data_dir, "stream_daily_active_users", STATE_VERSION, input_version(spark, f"{data_dir}/web_events.parquet"))
    jobs.daily_active_users_stream(spark, event_files(data_dir), base + "/table", base + "/checkpoint", file_glob="*")
    daily = spark.read.parquet(base + "/table/daily")
    return daily.select(F.col("day").cast("date"), "host", F.col("active_users").cast("bigint"))


def web_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest (validation, quarantine, first-arrival dedup, day partitions,
    checkpointed) over the raw events and return the clean table."""
    base = work_path(spark, data_dir, "web_events_ingest", STATE_VERSION, input_version(spark, f"{data_dir}/web_events.parquet"))
    jobs.ingest_web_events(spark, event_files(data_dir), base + "/clean", base + "/quarantine", base + "/checkpoint", file_glob="*")
    clean = spark.read.parquet(base + "/clean")
    return clean.select(*jobs.EVENT_COLUMNS, F.col("day").cast("date"))


def click_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming first-arrival deduplication and return the deduplicated table."""
    base = work_path(spark, data_dir, "click_stream_dedup", STATE_VERSION, input_version(spark, f"{data_dir}/web_events.parquet"))
    jobs.dedup_click_stream(spark, event_files(data_dir), base + "/events", base + "/checkpoint", file_glob="*")
    return spark.read.parquet(base + "/events").select(*jobs.EVENT_COLUMNS)


def first_arrivals(events: DataFrame) -> DataFrame:
    """Batch form of the deduplication: earliest received_at per event_id, then smaller url."""
    return pick_one(events, ["event_id"], ["received_at", "url"], columns=jobs.EVENT_COLUMNS)


_WM_SQL = """
WITH o AS (SELECT *, MAX(event_time) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 10 SECOND AS watermark FROM web_events),
m AS (SELECT *, COALESCE(event_time + INTERVAL 5 MINUTE <= watermark, FALSE) AS dropped FROM o)
"""
_SESSIONS_OF = """
t0 AS (SELECT DISTINCT ip, host, event_time FROM {src}),
s0 AS (SELECT *, CASE WHEN LAG(event_time) OVER w IS NULL OR event_time - LAG(event_time) OVER w > INTERVAL 5 MINUTE
                 THEN 1 ELSE 0 END AS brk FROM t0 WINDOW w AS (PARTITION BY ip, host ORDER BY event_time)),
s1 AS (SELECT *, SUM(brk) OVER (PARTITION BY ip, host ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM s0),
ss AS (SELECT r.ip, r.host, MIN(r.event_time) AS session_start, MAX(r.event_time) + INTERVAL 5 MINUTE AS session_end,
              COUNT(*) AS events FROM {src} r JOIN s1 USING (ip, host, event_time) GROUP BY r.ip, r.host, s1.sid)
"""
WEB_SESSIONS_BATCH_SQL = "WITH " + _SESSIONS_OF.format(src="web_events") + " SELECT * FROM ss"
WATERMARK_DROPPED_EVENTS_SQL = _WM_SQL + """
SELECT event_id, ip, host, event_time, received_at, watermark FROM m WHERE dropped
"""
WEB_SESSION_COUNTS_STREAM_SQL = _WM_SQL + ", kept AS (SELECT * FROM m WHERE NOT dropped), " + \
    _SESSIONS_OF.format(src="kept") + " SELECT * FROM ss"
HOST_SESSION_AVERAGE_STREAM_SQL = _WM_SQL + ", kept AS (SELECT * FROM m WHERE NOT dropped), " + \
    _SESSIONS_OF.format(src="kept") + " SELECT host, AVG(events) AS avg_events_per_session FROM ss GROUP BY host"
STREAM_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_time AS DATE) AS day, host, COUNT(DISTINCT user_id) AS active_users FROM web_events
WHERE user_id IS NOT NULL AND received_at <= CAST(CAST(event_time AS DATE) AS TIMESTAMPTZ) + INTERVAL 72 HOUR
GROUP BY 1, 2
"""
WEB_EVENTS_INGEST_SQL = """
SELECT event_id, user_id, device_id, ip, host, url, referrer, event_type, event_time, received_at,
       CAST(event_time AS DATE) AS day
FROM web_events
WHERE event_time IS NOT NULL AND received_at IS NOT NULL AND received_at >= event_time
  AND event_type IN ('pageview', 'click', 'content_view', 'feed_impression', 'feed_click', 'connection_request',
                     'connection_accept', 'profile_complete', 'signup')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, url) = 1
"""
CLICK_STREAM_DEDUP_SQL = """
SELECT * FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, url) = 1
"""
