"""Decoding of queue messages. All messages are made up for the test."""

import datetime as dt
import json

from keystone.streaming import queue

EVENT = {"event_id": 7, "user_id": 1, "ip": "10.0.0.1", "host": "é.example", "url": "/a?q=日", "event_type": "click",
         "event_time": "2023-03-31T09:05:00.123456Z", "received_at": "2023-03-31T09:05:01Z"}


def message(**changes) -> bytes:
    return json.dumps({k: v for k, v in (EVENT | changes).items() if v != "left out"}, ensure_ascii=False).encode()


GOOD = [message(), message(), message(user_id=None), message(user_id="left out", more={"x": [1]}), b" " + message() + b"\n"]
BAD = {
    "not one object": [message()[:60], message()[:-1], message() + b" x", message() + message(), message() + b"," + message(), b"[" + message() + b"]",
                       b"", b"null", b"7", b"\xff\xfe", message().replace(b"click", b"\xffck"), message()[:-1] + b', "host": "again"}', None],
    "wrong type": [message(event_time="unknown"), message(event_time=5), message(event_id="7"), message(event_id=7.5), message(event_id=1 << 70),
                   message(host=5), message(url={"a": 1}), message(user_id=True)],
    "missing value": [message(host="left out"), message(event_time=None), b"{}"],
}


def test_damaged_messages_are_set_aside_with_their_bytes(spark, tmp_path):
    rows = [(m and bytearray(m),) for m in GOOD + sum(BAD.values(), [])]
    for number, part in enumerate((rows[::2], rows[1::2])):
        spark.createDataFrame(part, "value binary").write.parquet(f"{tmp_path}/in/{number}")
        paths = [str(tmp_path / name) for name in ("accepted", "rejected", "checkpoint")]
        queue.decode_click_queue(queue.read_messages(spark, f"{tmp_path}/in/*"), *paths)
        queue.decode_click_queue(queue.read_messages(spark, f"{tmp_path}/in/*"), *paths)  # a restart without news
    accepted = spark.read.parquet(paths[0]).selectExpr("event_id", "host", "url", "user_id", "unix_micros(event_time) t").collect()
    time = int(dt.datetime(2023, 3, 31, 9, 5, tzinfo=dt.timezone.utc).timestamp()) * 10**6 + 123456
    assert sorted(map(str, map(tuple, accepted))) == sorted(str((7, "é.example", "/a?q=日", u, time)) for u in (1, 1, 1, None, None))
    rejected = spark.read.parquet(paths[1]).collect()
    key = lambda x: (x[0], x[1] or b"")
    assert sorted([(r.reason, r.value and bytes(r.value)) for r in rejected], key=key) == sorted([(why, m or None) if m is None else (why, m) for why, ms in BAD.items() for m in ms], key=key)


def test_no_output_is_read_from_messages_held_in_memory(spark, tmp_path, monkeypatch):
    plans, write = [], queue.write_parquet
    monkeypatch.setattr(queue, "write_parquet", lambda df, path: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, path)))
    spark.createDataFrame([(bytearray(message()),), (bytearray(b"{}"),)], "value binary").write.parquet(f"{tmp_path}/in")
    queue.decode_click_queue(queue.read_messages(spark, f"{tmp_path}/in"), *[str(tmp_path / name) for name in ("accepted", "rejected", "checkpoint")])
    assert [spark.read.parquet(str(tmp_path / name)).count() for name in ("accepted", "rejected")] == [1, 1]
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)
