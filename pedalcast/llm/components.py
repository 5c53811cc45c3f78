"""Connected components of a link table, by hooking to the smallest neighbour and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is the smallest node reachable.

    Each round takes the smallest root among a node's neighbours and then the
    root of that root, so long chains shorten by half. Every round is written
    out. An empty link table gives an empty result.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    roots = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")), "roots")
    while True:
        offered = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hooked = roots.join(offered, "node").select("node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
        moved = staged(hooked.join(above, "next").select("node", F.least("next", "top").alias("root"), "root"
                       ).toDF("node", "root", "before"), "roots")
        roots = moved.select("node", "root")
        if moved.where("root <> before").isEmpty():
            return roots
