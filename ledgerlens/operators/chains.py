"""Following links from row to row, such as owners of owners, to their end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def chain_ends(links: DataFrame) -> DataFrame:
    """(node, end, steps, in_ring) for ``links(node, next)``, which has one row a node.

    ``end`` is the first node on the way that has no link, ``steps`` the links up to it. A
    way that never ends runs into a ring: then ``end`` is the ring's smallest node and
    ``steps`` is NULL. Each round doubles the distance that is covered, so chains of any
    length take a number of joins that grows with its logarithm; only ways that go on take part.
    """
    linked = links.select(F.col("node").alias("next"), F.lit(True).alias("open"))
    state = links.join(linked, "next", "left").select(
        "node", F.col("next").alias("at"), F.lit(1).cast("long").alias("steps"), F.col("next").alias("least"), F.coalesce("open", F.lit(False)).alias("open")
    )
    state, reach = cut_lineage(state), 1
    # a way that is still open after as many steps as there are open ways has gone round a ring
    while (going := state.where("open")).count() > reach:
        moved = going.join(_ahead(state), F.col("at") == F.col("up")).select(
            "node", F.col("further").alias("at"), (F.col("steps") + F.col("more")).alias("steps"),
            F.least("least", "lower").alias("least"), F.col("higher").alias("open"),
        )
        state, reach = cut_lineage(state.where("not open").unionByName(moved)), 2 * reach
    # one more look ahead settles short ways, and goes round the whole ring from a node inside it
    ahead = going.join(_ahead(state), F.col("at") == F.col("up"))
    ring = F.col("higher")
    ended = ahead.select(
        "node", F.when(ring, F.col("lower")).otherwise(F.col("further")).alias("end"),
        F.when(~ring, F.col("steps") + F.col("more")).alias("steps"), ring.alias("in_ring"),
    )
    return state.where("not open").select("node", F.col("at").alias("end"), "steps", F.lit(False).alias("in_ring")).unionByName(ended)


def _ahead(state: DataFrame) -> DataFrame:
    """What each node has found so far, under names for a join with those that point at it."""
    return state.select(
        F.col("node").alias("up"), F.col("at").alias("further"), F.col("steps").alias("more"),
        F.col("least").alias("lower"), F.col("open").alias("higher"),
    )
