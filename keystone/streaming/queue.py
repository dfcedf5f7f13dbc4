"""Click events from a message queue: binary JSON messages in, typed rows out, damaged messages kept aside."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystone.session import shared_dir
from keystone.sources.sinks import write_parquet
from keystone.sources.tables import TABLE_COLUMNS
from keystone.streaming.jobs import run

#: Columns that every event has; the others may be left out of a message.
REQUIRED = ("event_id", "ip", "host", "url", "event_type", "event_time", "received_at")
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
#: JSON values that may fill a column of each type; one left out or null has none of them.
JSON_KINDS = {"BIGINT": "BIGINT", "STRING": "STRING", "TIMESTAMP": "STRING"}


def decode(messages: DataFrame, columns: Sequence[tuple[str, str]] = tuple(TABLE_COLUMNS["web_events"]), required: Sequence[str] = REQUIRED,
           value: str = "value") -> DataFrame:
    """``messages`` with the declared ``columns`` and ``reason``, which is NULL for a message in order.

    ``columns`` are pairs of a name and BIGINT, STRING or TIMESTAMP. A message is damaged if it is

    - ``not one object``: cut short, followed by anything else, not UTF-8, with a name twice, or no object at all;
    - ``wrong type``: text for a number, a number for text, a fraction, a number beyond 64 bits, or a time that isn't ISO text;
    - ``missing value``: a required column is left out or null.

    Columns that aren't declared are ignored. Parsing stays in the JVM; no row is lost or repeated.
    """
    text = F.col(value).cast("string")
    # In brackets, since a parser stops at the end of the first object and doesn't see what follows.
    listed = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    found = messages.withColumn("_listed", listed).withColumn("_shape", F.schema_of_variant("_listed"))
    kinds = [F.regexp_extract("_shape", f"[<,] ?{name}: (\\w+)", 1).isin("", "VOID", JSON_KINDS[kind]) for name, kind in columns]
    options = {"timestampFormat": TIME_FORMAT, "columnNameOfCorruptRecord": "_damaged"}
    row = F.from_json(text, ", ".join(f"{name} {kind}" for name, kind in columns) + ", _damaged STRING", options)
    found = found.withColumn("_row", row)
    fits = F.col("_row._damaged").isNull()
    for kind in kinds:
        fits = fits & kind
    present = F.lit(True)
    for name in required:
        present = present & F.col(f"_row.{name}").isNotNull()
    alone = F.col("_shape").startswith("ARRAY<OBJECT<") & F.try_variant_get("_listed", "$[1]", "variant").isNull()
    reason = (F.when(~F.coalesce(alone, F.lit(False)), "not one object").when(~F.coalesce(fits, F.lit(False)), "wrong type").when(~present, "missing value"))
    return found.select(*messages.columns, *[F.col(f"_row.{name}").alias(name) for name, _ in columns], reason.alias("reason"))


def decode_click_queue(messages: DataFrame, accepted_path: str, rejected_path: str, checkpoint: str) -> StreamingQuery:
    """Decode a stream of messages (a binary ``value``, as queue sources give it) up to its present end.

    Accepted rows get the columns of web_events. Rejected messages are stored with their original
    bytes and the reason. Each batch writes folders of its own, so repeating one adds nothing.
    Messages are decoded once, into a stored table that both outputs are read from: held in
    memory, all the text of a large compressed file would be read back by one task.
    """
    names = [name for name, _ in TABLE_COLUMNS["web_events"]]

    def write_batch(batch: DataFrame, number: int) -> None:
        stored = f"{shared_dir(batch.sparkSession)}/keystone/tables/decoded-{uuid.uuid4().hex}"
        found = decode(batch.select("value"))
        write_parquet(found.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))), stored)
        decoded = batch.sparkSession.read.schema(found.schema).parquet(stored)
        write_parquet(decoded.where("reason is null").select(*names), f"{accepted_path}/batch_id={number}")
        write_parquet(decoded.where("reason is not null").select("value", "reason"), f"{rejected_path}/batch_id={number}")

    return run(messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrive as Parquet files with a binary column ``value``; a broker's stream has the same column."""
    return spark.readStream.schema("value binary").parquet(folder)
