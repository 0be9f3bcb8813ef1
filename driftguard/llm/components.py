"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftguard.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component_id``.

    ``links`` has two id columns, ``a`` and ``b``, in either order. In every turn each vertex joins the one of
    its neighbours, or itself, that comes first in a random order of that turn; the links between the merged
    vertices are the next turn's table. This shrinks chains and stars alike by a constant factor a turn. A hub
    with very many links is one group of a pre-aggregated minimum and one splittable key of a join.
    """
    edges, owner, turn = links.select("a", "b").where("a != b"), None, 0
    while True:
        ends = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda vertex, turn=turn: F.struct(F.xxhash64(F.lit(turn), vertex).alias("rank"), vertex.alias("vertex"))
        joined = scratch.save(
            ends.groupBy("a").agg(F.min(rank(F.col("b"))).alias("first")).select("a", F.least("first", rank(F.col("a")))["vertex"].alias("root")),
            f"{name}-joined-{turn}",
        )
        if owner is None:
            owner = joined.select(F.col("a").alias("id"), "root")
        else:
            step = joined.select(F.col("a").alias("root"), F.col("root").alias("next"))
            owner = owner.join(step, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
        left, right = joined.toDF("a", "root_a"), joined.toDF("b", "root_b")
        edges = scratch.save(
            edges.join(left, "a").join(right, "b").where("root_a != root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(),
            f"{name}-edges-{turn}",
        )
        turn += 1
        if edges.isEmpty():
            break
    smallest = owner.groupBy("root").agg(F.min("id").alias("component_id"))
    return scratch.save(owner.join(smallest, "root").select("id", "component_id"), name)
