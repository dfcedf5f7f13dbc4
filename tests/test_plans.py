"""Physical plans: co-bucketed joins skip the shuffle, fixed dimensions broadcast, filters
and column pruning reach the Parquet scan, and batch jobs never call Python."""

import datetime as dt

from pyspark.sql import functions as F

from keystone.operators.dimensions import classify_mean
from keystone.plans import activity, finance, games, matches, web


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_co_bucketed_join_has_no_exchange(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(matches.bucketed_match_join_day(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_medals_are_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan_of(matches.match_medal_awards(spark, sf0001))


def test_classification_adds_no_shuffle(spark):
    df = spark.createDataFrame([(1, [7.5, None])], "k int, r array<float>")
    plan = plan_of(df.select(classify_mean(F.col("r"), [("good", 7.0)], "bad")))
    assert "Exchange" not in plan


def test_day_filter_reaches_the_scan(spark, sf0001):
    ev = web.between_days(spark.read.parquet(f"{sf0001}/web_events.parquet"), dt.date(2023, 3, 1), dt.date(2023, 3, 2))
    plan = plan_of(ev.select("host"))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<host:string,event_time:timestamp>" in plan


def test_batch_jobs_stay_in_the_jvm(spark, sf0001):
    for job in [activity.engagement_time, activity.cohort_retention, games.scoring_streaks,
                finance.subscription_growth, web.host_activity_reduced]:
        plan = plan_of(job(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_dedup_is_a_partial_aggregate(spark, sf0001):
    plan = plan_of(web.events_once(spark, sf0001, "host"))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan
