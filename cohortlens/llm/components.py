"""Connected components of a table of links, computed by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import remove_stored, stored


def components(links: DataFrame) -> DataFrame:
    """Columns id and root for every id in ``links`` (a, b); root is the same for ids that links connect.

    Each round every id joins its smallest neighbour if that is smaller, and the
    links between the groups so formed go on to the next round.  A round at
    least halves the ids that still have links, so few rounds are needed.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a <> b").distinct()
    left = stored(both, "links")
    roots = stored(left.select(F.col("a").alias("id"), F.col("a").alias("root")).distinct(), "roots")
    while not left.isEmpty():
        joined = stored(left.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to")), "joined")
        above = joined.select(F.col("a").alias("to"), F.col("to").alias("top"))
        joined_twice = stored(joined.join(above, "to").select("a", "top"), "joined")
        moved = roots.join(joined_twice, roots.root == joined_twice.a, "left")
        new_roots = stored(moved.select("id", F.coalesce("top", "root").alias("root")), "roots")
        ends = left.join(joined_twice, "a").select(F.col("top").alias("new_a"), F.col("b").alias("a"))
        ends = ends.join(joined_twice, "a").select(F.col("new_a").alias("a"), F.col("top").alias("b"))
        new_left = stored(ends.where("a <> b").distinct(), "links")
        remove_stored(left, roots, joined, joined_twice)
        left, roots = new_left, new_roots
    remove_stored(left)
    return roots
