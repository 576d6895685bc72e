"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every id of ``edges`` (``a, b``): ``id, component``.

    Every edge points from the larger id to the smaller.  A round moves all of
    an id's edges to its smallest neighbour and follows that neighbour's own
    pointer, until each id has one edge, to an id that has none.  Rounds are
    checkpointed in the shared folder, so lineage stays short; so are the
    smallest neighbours, because Spark splits the rows of a frequent id over
    tasks only if both sides of a join come straight from a shuffle.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct()
    pairs = pairs.checkpoint()
    while True:
        least = pairs.groupBy("id").agg(F.min("to").alias("least")).checkpoint()
        following = least.select(F.col("id").alias("least"), F.col("least").alias("next"))
        jumped = least.join(following, "least", "left")
        moved = pairs.join(least, "id").where("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        pairs = jumped.select("id", F.coalesce("next", "least").alias("to"), F.col("next").isNotNull().alias("changed")).union(
            moved.select("*", F.lit(True))
        ).groupBy("id", "to").agg(F.max("changed").alias("changed")).checkpoint()
        if pairs.where("changed").isEmpty():
            break
        pairs = pairs.select("id", "to")
    roots = pairs.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    return pairs.select("id", F.col("to").alias("component")).union(roots)
