"""Connected components as iterated DataFrame joins.

Every round first points each node's larger neighbours at the smallest node it
knows, then does the same with its smaller neighbours.  Edges never become more,
and paths shorten at both ends, so even a long chain in an unlucky order settles
in a few rounds.  Rounds go on until every node points straight at the smallest
one of its component.  Every round is checkpointed, so a lost executor recomputes
one round only.  All steps are aggregations or equi-joins: a node with very many
edges is combined map-side and its join partition can be split by adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``label``) for every node of ``edges`` but the smallest of each
    component, which is the label of the others.  NULL ends are left out."""
    links = edges.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links = materialize(links)
    while not _settled(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = materialize(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")).distinct())
        links = materialize(small)
    return links.select(F.col("u").alias("node"), F.col("v").alias("label"))


def _settled(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which itself has none."""
    ends = links.unionByName(links.select(F.col("v").alias("u"), "v"))
    return ends.groupBy("u").agg(F.min("v").alias("x"), F.max("v").alias("y")).filter("x < y").isEmpty()


def bipartite_components(edges: DataFrame, left: str, right: str,
                         nodes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Component label (the smallest left node) of every left and right node.

    ``edges`` holds (left, right) pairs without NULLs; ``nodes`` may add left
    nodes without edges.  Returns (left, label) and (right, label)."""
    e = materialize(edges.select(left, right).distinct())
    hubs = e.groupBy(right).agg(F.min(left).alias("hub"))
    found = components(e.join(hubs, right), left, "hub").withColumnRenamed("node", left)
    lefts = e.select(left) if nodes is None else e.select(left).unionByName(nodes.select(left))
    labels = lefts.distinct().join(found, left, "left").withColumn("label", F.coalesce("label", F.col(left)))
    labels = materialize(labels.select(left, "label"))
    return labels, hubs.join(labels.withColumnRenamed(left, "hub"), "hub").select(right, "label")
