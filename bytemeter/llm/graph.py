"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Columns id and component (the smallest id it reaches) for every id in ``links`` (columns a and b).

    Each round every id takes the smallest label among its neighbours and then
    the label of its label, so that long chains shorten by half or more.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed("a", "id"))
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        closer = labels.join(near, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("beyond"))
        moved = checkpointed(closer.join(jump, "component").select("id", F.least("component", "beyond").alias("component"), "before"))
        labels = moved.select("id", "component")
        if moved.where(F.col("component") != F.col("before")).isEmpty():
            return labels
