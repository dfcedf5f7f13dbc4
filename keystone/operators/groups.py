"""Groups of entities that are connected through things they share, over chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystone.session import reliable_checkpoint


def connected_through(members: DataFrame, links: DataFrame, member: str, shared: str) -> DataFrame:
    """(member, group) for each row of ``members``; the group is the smallest member that can be reached.

    ``links`` has distinct rows (member, shared) without NULLs. In each round everyone takes the smallest
    group among those they share something with, hands it on to the member their group is named after, and
    then follows that member's own group. Chains thus halve from round to round. Only minima are
    gathered for a shared thing, so one that very many members share costs no pairs and no large group.
    """
    state = reliable_checkpoint(members.select(F.col(member).alias("member"), F.col(member).alias("group")))
    links = reliable_checkpoint(links.select(F.col(member).alias("member"), F.col(shared).alias("shared")))
    before, total = None, _total(state)
    while total != before:
        lowest = links.join(state, "member").groupBy("shared").agg(F.min("group").alias("low"))
        offered = links.join(lowest, "shared").groupBy("member").agg(F.min("low").alias("low"))
        offers = state.join(offered, "member").where("low < group")
        told = state.union(offers.select("member", "low")).union(offers.select("group", "low"))
        taken = told.groupBy("member").agg(F.min("group").alias("group"))
        named = taken.select(F.col("member").alias("group"), F.col("group").alias("next"))
        state = reliable_checkpoint(taken.join(named, "group").select("member", F.col("next").alias("group")))
        before, total = total, _total(state)
    return state.select(F.col("member").alias(member), "group")


def _total(state: DataFrame):
    """Sum of all groups' numbers: they only ever get smaller, so an equal sum means that nothing changed."""
    return state.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
