"""Groups of members that are connected through what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrisk.config import materialize


def connected_groups(shared: DataFrame, member: str) -> DataFrame:
    """Number the groups of members that are linked by common values, directly or in a chain.

    ``shared`` has one row per member (bigint ``member``, not null) and thing it has; the other
    columns name the thing, and a null in any of them links nobody. Returns ``member`` and
    ``group_id``, the smallest member of the group; members that share nothing are left out.

    Each round, a group joins the smallest group that it shares something with; groups that
    still share something go on to the next. Chains of any length shrink by at least half in
    each round. All steps are grouped minimums and joins, so a thing that most members have
    is never gathered in one task.
    """
    things = [c for c in shared.columns if c != member]
    links = _still_shared(shared.dropna().withColumnRenamed(member, "group"), things)
    groups = materialize(links.select(F.col("group").alias(member), F.col("group").alias("group_id")).distinct())
    while not links.isEmpty():
        lowest = links.groupBy(things).agg(F.min("group").alias("lowest"))
        joins = links.join(lowest, things).groupBy("group").agg(F.min("lowest").alias("into"))
        joins = _followed_to_the_end(joins)
        groups = materialize(
            groups.join(joins, F.col("group_id") == F.col("group"), "left").select(
                member, F.coalesce("into", "group_id").alias("group_id")
            )
        )
        links = _still_shared(links.join(joins, "group").select(F.col("into").alias("group"), *things), things)
    return groups


def _still_shared(links: DataFrame, things: list[str]) -> DataFrame:
    """Distinct links to things that more than one group has."""
    links = links.distinct()
    several = links.groupBy(things).agg(F.count("*").alias("groups")).where("groups > 1")
    return materialize(links.join(several, things, "left_semi"))


def _followed_to_the_end(joins: DataFrame) -> DataFrame:
    """Replace ``into`` by the group that is reached in the end, doubling the steps each time."""
    joins = materialize(joins)
    while True:
        further = joins.toDF("into", "next")
        moved = materialize(joins.join(further, "into").select("group", F.col("next").alias("into"), (F.col("next") < F.col("into")).alias("moved")))
        joins = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return joins
