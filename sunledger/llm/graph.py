"""Connected components of links that are stored as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): the smallest node it is connected with.

    Labels spread to neighbours and then jump to their own label, so the rounds
    grow with the logarithm of the longest chain.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.explode(ways).alias("way")).select("way.*").distinct(), "links")
    label = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    label = stored(label, "labels")
    while True:
        near = both.join(label, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        spread = label.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        own = label.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = stored(spread.join(own, F.col("label") == F.col("_n")).select("node", "old", F.least("label", "_l").alias("label")), "labels")
        label = jumped.select("node", "label")
        if jumped.filter("label < old").isEmpty():
            return label


def joined_classes(label: DataFrame, links: DataFrame) -> DataFrame:
    """The labels (node, label) after further links (a, b) join some of the classes.

    Links are first drawn between classes, where many of them coincide, so the
    labels spread over that smaller graph only.  Nodes without a label are
    classes of their own until now.
    """
    for end in ("a", "b"):
        known = label.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        links = links.join(known, F.col(end) == F.col("_n"), "left").withColumn(end, F.coalesce("_l", end)).drop("_n", "_l")
    merged = components(links.filter("a != b"))
    new = merged.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
    moved = label.join(new, F.col("label") == F.col("_n"), "left").select("node", F.coalesce("_l", "label").alias("label"))
    return stored(moved.unionByName(merged.join(label, "node", "left_anti")), "labels")
