"""Sessions of an event stream whose late rows are told by an exact rule, row by row.

A row meets the watermark W(r): the greatest event time among rows received strictly earlier, minus
a delay. It is dropped if its event time plus the session gap is at or before W(r). Spark's own
watermark moves once per micro-batch, so this job carries what the rule needs from batch to batch: the
greatest event times seen, and the sessions that a row still to come may join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystone.operators.prefix import max_before
from keystone.operators.sessions import sessionize
from keystone.sources.sinks import try_read_parquet, write_parquet
from keystone.streaming.jobs import read_event_stream, run

GAP_SECONDS, DELAY_SECONDS = 300, 10
KEYS = ["ip", "host"]
#: What a batch hands on: the last arrival, the greatest event time up to it and before it (microseconds), and its row counts.
CLOCK = "last_received long, seen long, seen_before long, rows long, dropped_rows long"


def seconds(n: int):
    return F.expr(f"INTERVAL {n} SECONDS")


def join_pieces(pieces: DataFrame, keys: Sequence[str], gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions from parts of sessions (keys, session_start, session_last, events) at most the gap apart; parts may overlap."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_last")
    reached = F.max("session_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = pieces.withColumn("_new", F.coalesce(F.col("session_start") > reached + seconds(gap_seconds), F.lit(True)))
    parts = parts.withColumn("_session", F.count_if("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy(*keys, "_session").agg(F.min("session_start").alias("session_start"), F.max("session_last").alias("session_last"),
                                                F.sum("events").alias("events")).drop("_session")


def with_watermark(batch: DataFrame, clock=None, delay_seconds: int = DELAY_SECONDS, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Add ``seen`` (greatest event time received strictly earlier), ``watermark`` and ``dropped``; ``clock`` is what earlier batches saw."""
    marked = max_before(batch, "received_at", "event_time", "seen")
    if clock:
        # Rows received at the very moment the last batch ended don't count for each other.
        last_received, seen, seen_before = (F.timestamp_micros(F.lit(x).cast("long")) for x in clock[:3])
        earlier = F.when(F.col("received_at") > last_received, seen).otherwise(seen_before)
        marked = marked.withColumn("seen", F.greatest("seen", earlier))
    marked = marked.withColumn("watermark", F.col("seen") - seconds(delay_seconds))
    return marked.withColumn("dropped", F.coalesce(F.col("event_time") + seconds(gap_seconds) <= F.col("watermark"), F.lit(False)))


def sessions_of_stream(spark: SparkSession, folder: str, base: str, file_glob: str = "*.parquet") -> StreamingQuery:
    """Take in the files that are new in ``folder``, and append every session that can't grow any more.

    Deliveries must come in order of ``received_at``; inside one, rows may have any order. Below ``base``,
    each batch writes its sessions to ``sessions/batch_id=N``, closed ones apart from those still
    open, and then its clock to ``clock/batch_id=N``. A batch reads only the open sessions and the
    clock of the one before it, so a batch that is repeated after a failure writes the same again.
    """
    def write_batch(batch: DataFrame, number: int) -> None:
        clock = batch.sparkSession.read.schema(CLOCK).parquet(f"{base}/clock/batch_id={number - 1}").first() if number else None
        marked = with_watermark(batch, clock)
        now = marked.agg(F.unix_micros(F.max("received_at")), F.unix_micros(F.max("event_time")), F.unix_micros(F.max_by("seen", "received_at")),
                         F.count("*"), F.count_if("dropped")).first()
        last_received, seen, seen_before = now[:3] if now[3] or not clock else clock[:3]
        seen = max(filter(None, (seen, clock and clock.seen)), default=None)
        pieces = sessionize(marked.where("not dropped"), KEYS, "event_time", GAP_SECONDS)
        if number:
            pieces = pieces.unionByName(_stored(batch.sparkSession, base).where(f"batch_id = {number - 1} and open").select(*pieces.columns))
        # A row to come has an event time after the watermark less one gap, and joins sessions one gap away.
        grows = F.col("session_last") + seconds(2 * GAP_SECONDS + DELAY_SECONDS) > F.timestamp_micros(F.lit(seen_before).cast("long"))
        write_parquet(join_pieces(pieces, KEYS).withColumn("open", F.coalesce(grows, F.lit(True))), f"{base}/sessions/batch_id={number}", ["open"])
        row = (last_received, seen, seen_before, *now[3:])
        write_parquet(batch.sparkSession.createDataFrame([row], CLOCK).coalesce(1), f"{base}/clock/batch_id={number}")

    stream = read_event_stream(spark, folder, file_glob)
    return run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())


def _stored(spark: SparkSession, base: str) -> DataFrame:
    kind = "ip string, host string, session_start timestamp, session_last timestamp, events long, batch_id int, open boolean"
    return spark.read.schema(kind).parquet(f"{base}/sessions")


def closed_sessions(spark: SparkSession, base: str) -> DataFrame:
    """(ip, host, session_start, session_last, events) of every session that has closed so far."""
    return _stored(spark, base).where("not open").drop("batch_id", "open")


def open_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The sessions that later rows may still join, as of the last batch; all of them are closed once the stream has ended."""
    clocks = try_read_parquet(spark, f"{base}/clock")
    last = clocks.agg(F.max("batch_id")).first()[0] if clocks else -1
    return _stored(spark, base).where(f"open and batch_id = {last}").drop("batch_id", "open")


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """(batch_id, rows, dropped_rows) for every batch."""
    return spark.read.parquet(f"{base}/clock").select("batch_id", "rows", "dropped_rows")
