"""Connected components of a table of links, for grouping near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.llm.text import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every id in ``links`` (a, b); a component's id is its smallest.

    In each round an id takes the label of its smallest neighbour, and the links are then drawn
    between labels.  Links within a group fall together at once, so dense groups cost little, and a
    chain's length halves with every round.
    """
    links, labels = stage(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        both = links.select(F.col("a").alias("id"), "b").union(links.select("b", "a"))
        nearest = both.groupBy("id").agg(F.min("b").alias("other")).select("id", F.least("id", "other").alias("near"))
        further = nearest.select(F.col("id").alias("near"), F.col("near").alias("label"))
        step = stage(nearest.join(further, "near").select("id", "label"), "labels")
        if labels is None:
            labels = step.withColumnRenamed("label", "component_id")
        else:
            moved = step.select(F.col("id").alias("component_id"), "label")
            labels = labels.join(moved, "component_id", "left").select("id", F.coalesce("label", "component_id").alias("component_id"))
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("label", end)
        links = stage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "links")
        if links.isEmpty():
            return labels
