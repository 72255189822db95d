"""Connected components of a link table, with every step a join or an aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.llm.text_arrays import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: (node, component).

    ``links`` has BIGINT columns a and b; direction, repeats and self-links don't matter.
    Each pass maps every node to its smallest neighbour and contracts the links
    accordingly, so both tables shrink until no link is left. Ids without links, or with
    null, don't appear.
    """
    links = links.select("a", "b").filter("a <> b").distinct()
    labels = None
    while True:
        links = stored(links, "links")
        if links.isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "contraction")
        if labels is None:
            labels = step.toDF("node", "component")
        else:
            labels = stored(
                labels.join(step, F.col("component") == F.col("a"), "left").select("node", F.coalesce("to", "component").alias("component")),
                "components",
            )
        near, far = step.toDF("a", "a_to"), step.toDF("b", "b_to")
        links = links.join(near, "a").join(far, "b").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).filter("a <> b").distinct()
    return labels if labels is not None else links.toDF("node", "component")
