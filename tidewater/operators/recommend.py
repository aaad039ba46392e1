"""Recommendations from what customers with shared tastes order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recommend_items(orders: DataFrame, user: str, item: str, size: int = 3) -> DataFrame:
    """Per user, the ``size`` items not ordered yet that are most often ordered along with theirs.

    An item's score sums, over the items the user has ordered, how many users
    ordered both; equal scores go by item.  Repeated orders count once, rows without
    a user or item not at all, and items never ordered along with the user's are
    left out.  Users who ordered the same set of items are counted and scored as
    one, so the work grows with the different sets.  A set is held in one row: this
    is meant for items from a catalogue of limited size, such as a menu.
    """
    baskets = (
        orders.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna()
        .groupBy("user").agg(F.sort_array(F.collect_set("item")).alias("basket"))
    )
    tastes = baskets.groupBy("basket").agg(F.count("*").alias("users"))
    owned = tastes.select("basket", "users", F.explode("basket").alias("owned"))
    together = (
        owned.select("users", "owned", F.explode("basket").alias("other")).where("owned != other")
        .groupBy("owned", "other").agg(F.sum("users").alias("together"))
    )
    scores = (
        owned.join(together, "owned").where(~F.array_contains("basket", F.col("other")))
        .groupBy("basket", "other").agg(F.sum("together").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("basket").orderBy(F.desc("score"), "other"))
    best = scores.select("basket", rank.alias("rank"), "other", "score").where(F.col("rank") <= size)
    return baskets.join(best, "basket").select(F.col("user").alias(user), "rank", F.col("other").alias(item), "score")
