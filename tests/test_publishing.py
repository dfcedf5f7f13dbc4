"""Audited publishing: checks at their limits, and tables that a rerun replaces."""

import datetime as dt

from keystone.plans import publishing

DAY = dt.datetime(2023, 1, 1, 12, tzinfo=dt.timezone.utc)


def events(spark, per_day, late=()):
    """Made-up events: ``per_day`` numbers for the days from 1 January on; those of ``late`` days come 49 hours after."""
    rows = [(day * 1000 + n, DAY + dt.timedelta(days=day), DAY + dt.timedelta(days=day, hours=49 if (day, n) in late else 48)) for day, count in enumerate(per_day) for n in range(count)]
    return spark.createDataFrame(rows, "event_id long, event_time timestamp, received_at timestamp")


def test_limits_of_both_checks(spark):
    found = publishing.audit_days(events(spark, [20, 1, 20, 20, 20, 20, 39, 10, 9, 0, 40], late={(0, 3), (2, 1), (2, 2)})).orderBy("day").collect()
    assert [r.failed_checks for r in found] == ["", "", "delivery", "", "", "", "", "", "volume", "volume", ""]
    assert [r.published for r in found] == [r.failed_checks == "" for r in found]


def test_a_rerun_replaces_days_in_both_tables(spark, tmp_path):
    per_day = [20] * 7 + [5, 20]
    for count in (5, 20):  # the missing rows of the eighth day arrive later
        per_day[7] = count
        rows = events(spark, per_day)
        audit = publishing.publish_audited(rows, str(tmp_path))
        stored = spark.read.parquet(f"{tmp_path}/events")
        assert stored.count() == rows.count() and stored.select(*rows.columns).exceptAll(rows).count() == 0
        held = stored.where("not published").select("day").distinct().count()
        assert held == audit.where("not published").count() == (1 if count == 5 else 0)
