"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildmeter.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is not the
    smallest of its component; ``component`` is that smallest node.

    Each round points every node to its smallest neighbour, follows the
    pointers to their ends and replaces all links by links between the ends.
    The link table at least halves its nodes per round, so a few rounds do.
    Links with a null end and links of a node to itself are ignored."""
    links = saved(_between(links.select(F.col("a"), F.col("b"))), "links")
    labels = None
    while not links.isEmpty():
        up = saved(links.groupBy("high").agg(F.min("low").alias("root")), "pointers")
        while True:
            further = up.select(F.col("high").alias("root"), F.col("root").alias("next"))
            up = saved(
                up.join(further, "root", "left").select(
                    "high", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
                ),
                "pointers",
            )
            if up.where("moved").isEmpty():
                break
            up = up.drop("moved")
        up = up.drop("moved")
        moves = lambda end: up.select(F.col("high").alias(end), F.col("root").alias(f"{end}_root"))
        labels = (
            up.select(F.col("high").alias("node"), F.col("root").alias("component"))
            if labels is None
            else saved(
                labels.join(moves("component"), "component", "left")
                .select("node", F.coalesce("component_root", "component").alias("component"))
                .unionByName(up.select(F.col("high").alias("node"), F.col("root").alias("component"))),
                "components",
            )
        )
        links = saved(
            _between(
                links.join(moves("low"), "low", "left")
                .join(moves("high"), "high", "left")
                .select(F.coalesce("low_root", "low").alias("a"), F.coalesce("high_root", "high").alias("b"))
            ),
            "links",
        )
    return links.select(F.col("low").alias("node"), F.col("high").alias("component")) if labels is None else labels


def _between(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where("a != b")
        .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .distinct()
    )
