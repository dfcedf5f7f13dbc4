"""User accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.operators.groups import connected_through
from keystone.sources.tables import read_table


def device_groups(events: DataFrame) -> DataFrame:
    """(user_id, group_id, group_users, group_devices) for every user of ``events`` (user_id, device_id).

    Users who share a device, directly or over other users, form a group named after its smallest
    user. Events without a user or device link nothing.
    """
    seen = events.where("user_id is not null")
    links = seen.where("device_id is not null").select("user_id", "device_id").distinct()
    groups = connected_through(seen.select("user_id").distinct(), links, "user_id", "device_id")
    devices = links.join(groups, "user_id").groupBy("device_id").agg(F.min("group").alias("group")).groupBy("group").agg(F.count("*").alias("group_devices"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_users")).join(devices, "group", "left").fillna(0, ["group_devices"])
    return groups.join(sizes, "group").select("user_id", F.col("group").alias("group_id"), "group_users", "group_devices")


def user_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that are connected through shared devices."""
    return device_groups(read_table(spark, data_dir, "web_events"))
