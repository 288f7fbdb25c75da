"""Connected components of a graph held as a table of edges.

Alternates two star contractions: first every larger neighbour of a node is
tied to the node's smallest neighbour, then every smaller one.  Each pass
replaces paths by shortcuts, so the number of passes grows with the
logarithm of the longest path, not with its length.  A pass is two
aggregations and two joins; the minima side has one row per node, so a node
with very many neighbours is pre-aggregated and its join can be split.
Every pass ends in a checkpoint in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def _tie_larger_neighbours(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _tie_smaller_neighbours(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    tied = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns node and component: the smallest node reachable from each node.

    Nodes are the values of the two edge columns, of one orderable type.
    Edges with a null end are ignored; a node linked only to itself is not
    returned, nor is the smallest node of each component listed twice.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    seen = _fingerprint(current)
    while True:
        current = _tie_smaller_neighbours(_tie_larger_neighbours(current)).checkpoint(eager=True)
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
