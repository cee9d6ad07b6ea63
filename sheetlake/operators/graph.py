"""Connected components of an undirected graph held as an edge table.

Minimum-label propagation: every vertex starts with its own id as label, and each round
takes the smallest label among itself and its neighbours, until no label changes.  A round is
a join and a grouped ``min`` (partial before the shuffle), so no vertex's neighbourhood is
ever collected.  Lineage is cut with ``checkpoint()`` every few rounds, in the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", checkpoint_every: int = 4) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges``; component = smallest vertex id."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.select(F.col("a").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    round_no = 0
    while True:
        round_no += 1
        offers = both.join(labels.withColumnRenamed("vertex", "b"), "b").select(F.col("a").alias("vertex"), "component")
        new = labels.unionByName(offers).groupBy("vertex").agg(F.min("component").alias("component"))
        new = new.checkpoint() if round_no % checkpoint_every == 0 else new.cache()
        changed = new.join(labels.withColumnRenamed("component", "old"), "vertex").where(F.col("component") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
