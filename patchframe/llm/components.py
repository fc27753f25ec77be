"""Distributed connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchframe.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps start from the files: nothing upstream runs twice, and a lost executor
    costs the tasks it was running.
    """
    path = new_output_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex[:6]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node still has two parents, or a parent that has one itself."""
    ends = edges.select(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not counts.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def _towards_lowest(links: DataFrame) -> DataFrame:
    """Each (node, other) link with the lowest neighbour of ``node``.

    The lowest is an aggregate joined back, so a node with a third of all links is
    combined before the shuffle and split by the skew join, not gathered in one task.
    """
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    return links.join(lowest, "node")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Name every linked node by the smallest node it is connected to.

    Returns ``node`` and ``component`` for all nodes of ``edges`` that have a link to
    another node; nulls and links from a node to itself are ignored, and repeated links
    change nothing.  Alternates two steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): link all larger neighbours of a node to its lowest one,
    then all smaller ones, until every node hangs from its component's smallest.
    The number of links never grows, whatever the size of a component.
    """
    a, b = F.col(left), F.col(right)
    current = written(edges.where(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
                      .distinct(), "links")
    while _unsettled(current):
        both = current.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionByName(
            current.select(F.col("parent").alias("node"), F.col("child").alias("other")))
        larger = (_towards_lowest(both).where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.least("lowest", "node").alias("other")).distinct())
        smaller = _towards_lowest(larger)
        steps = smaller.select(F.col("node").alias("child"), F.col("lowest").alias("parent")).unionByName(
            smaller.where(F.col("other") != F.col("lowest"))
            .select(F.col("other").alias("child"), F.col("lowest").alias("parent")))
        current = written(steps.distinct(), "links")
    roots = current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return current.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)
