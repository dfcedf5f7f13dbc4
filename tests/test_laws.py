"""Laws the stored tables must keep: type-2 history is gap-free with one current row per key,
reruns change nothing, and results do not depend on how many partitions Spark uses."""

import datetime as dt

import pytest

from keystone.plans import actors, activity, games, web
from tests.oracle import assert_same_rows, spark_rows


def test_history_runs_are_contiguous_with_one_current_row(spark, odd):
    rows = actors.actor_history_backfill(spark, odd).collect()
    by_actor = {}
    for r in rows:
        by_actor.setdefault(r.actorid, []).append(r)
    for versions in by_actor.values():
        versions.sort(key=lambda r: r.start_date)
        assert sum(r.is_current for r in versions) == 1 and versions[-1].is_current
        for a, b in zip(versions, versions[1:]):
            assert a.end_date + dt.timedelta(days=1) == b.start_date
            assert (a.quality_class, a.is_active) != (b.quality_class, b.is_active)


def test_increment_reapplied_changes_nothing(spark, odd):
    first = spark_rows(actors.actor_history_increment(spark, odd))
    again = spark_rows(actors.actor_history_increment(spark, odd))
    assert_same_rows(again, first, "increment rerun")


@pytest.mark.parametrize("job", [web.users_cumulated_daily, actors.actor_cumulative_dimension, games.game_details_dedup])
def test_rerun_gives_the_same_rows(spark, odd, job):
    assert_same_rows(spark_rows(job(spark, odd)), spark_rows(job(spark, odd)), job.__name__)


@pytest.mark.parametrize("job", [activity.engagement_time, games.scoring_streaks, web.host_activity_reduced,
                                 activity.cohort_retention])
def test_partition_count_does_not_change_results(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(job(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(many, one, job.__name__)


def test_chained_daily_steps_equal_a_one_shot_build(spark, odd):
    day = dt.date(2023, 3, 31)
    web.users_cumulated_daily(spark, odd, day - dt.timedelta(days=1))
    chained = spark_rows(web.users_cumulated_daily(spark, odd, day))
    days = web._user_days(spark, odd, dt.date(2023, 1, 1), day)
    assert_same_rows(chained, spark_rows(web.users_cumulated_state(days, day)), "chained daily steps")
