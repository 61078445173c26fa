"""Connected components of a bipartite graph by iterated min-label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label of every left node ``p`` of a bipartite graph.

    ``nodes`` has column ``p``; ``edges`` has columns ``p`` and ``a`` (right
    nodes). The label is the smallest ``p`` in the component. Each round
    pushes labels to right nodes and back with two joins and two grouped
    minimums (partially aggregated, so a node with many edges is combined
    map-side), then jumps each label to its own label's label, which halves
    chain lengths and keeps the number of rounds near the logarithm of the
    component diameter. Labels only decrease, and the loop stops when a
    round changes none. Each round's labels are checkpointed to the shared
    folder (the mid-round labels are only cached), so the lineage stays one
    round deep.
    """
    labels = nodes.select("p", F.col("p").alias("label"))
    while True:
        right = edges.join(labels, "p").groupBy("a").agg(F.min("label").alias("label"))
        pushed = edges.join(right, "a").groupBy("p").agg(F.min("label").alias("pushed"))
        new = (labels.join(pushed, "p", "left")
               .select("p", F.least("label", F.coalesce("pushed", "label")).alias("label")))
        new = new.persist()
        hop = new.select(F.col("p").alias("label"), F.col("label").alias("hop"))
        jumped = (new.join(hop, "label", "left")
                  .select("p", F.least("label", F.coalesce("hop", "label")).alias("label")))
        jumped = cut_lineage(spark, jumped)
        new.unpersist()
        new = jumped
        changed = new.join(labels.withColumnRenamed("label", "old"), "p") \
            .where(F.col("label") < F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
