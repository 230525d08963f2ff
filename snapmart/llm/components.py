"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import cut


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): every linked id and the smallest id it can reach, as (id, component).

    Each pass sends every id to its smallest neighbour's smallest neighbour and
    draws the links anew between the ids reached, until none is left. Links
    never leave the cluster; ids with many links are reduced before each shuffle.
    """
    links = cut(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("component", F.col("id"))
    while not links.isEmpty():
        near = (
            links.union(links.select("b", "a"))
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("b").alias("least"))
            .select("id", F.least("id", "least").alias("least"))
        )
        near = cut(near)
        far = near.select(F.col("id").alias("least"), F.col("least").alias("to"))
        step = cut(near.join(far, "least").select("id", "to"))
        labels = cut(
            labels.join(step.select(F.col("id").alias("component"), "to"), "component", "left").select(
                "id", F.coalesce("to", "component").alias("component")
            )
        )
        a, b = step.select(F.col("id").alias("a"), F.col("to").alias("x")), step.select(F.col("id").alias("b"), F.col("to").alias("y"))
        links = cut(
            links.join(a, "a").join(b, "b").filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
    return labels
