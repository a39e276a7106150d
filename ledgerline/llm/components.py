"""Connected components of a large graph, without gathering a component anywhere.

Every round first points all larger neighbours of a node at its smallest one, then does
the same among its smaller neighbours. Edges turn into stars around the smallest members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import Intermediates


def _to_smallest(edges: DataFrame, keep_node: bool) -> DataFrame:
    """For rows (node, near): link each ``near`` to the smallest id around ``node``; a frequent
    node's rows are reduced where they lie before they meet, and its join can be split."""
    smallest = edges.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("root"))
    linked = edges.join(smallest, "node").select(F.col("near").alias("node"), F.col("root").alias("near"))
    if keep_node:
        linked = linked.union(smallest.select("node", F.col("root").alias("near")))
    return linked.filter("node > near").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a, b) that is not the smallest of its component.

    Loops and repeated edges do no harm; nulls are left out.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    rounds = Intermediates()
    stars = rounds.saved(pairs.filter("node > near").distinct(), "components")
    state = None
    while True:
        both = stars.union(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        smallest = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("root"))
        outer = (both.filter("near > node").join(smallest, "node").select(F.col("near").alias("node"), F.col("root").alias("near"))
                 .union(smallest.select("node", F.col("root").alias("near"))).filter("node > near").distinct())
        stars = rounds.saved(_to_smallest(outer, keep_node=True), "components")
        rounds.keep_only(stars)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select("node", F.col("near").alias("root"))
        state = now
