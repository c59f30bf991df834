"""Connected components of records, in a number of rounds that grows with the logarithm
of the longest chain.

``connected_components`` takes links between nodes. Each round has two steps. First every
node tells its larger neighbours about its smallest neighbour; then every node links its
smaller neighbours, and itself, to the smallest of them. Both steps keep what is connected
connected and shorten every path, until each group is a star around its smallest node.
Groups that have become stars leave after the round, so later rounds handle only what is
still moving.

No group is ever gathered in one task: a step is a grouped minimum with map-side combining
and a join with it, whose hot keys adaptive execution splits. The links are written to the
checkpoint folder after every round, which cuts the lineage.

``record_components`` groups records that share identifying values (a number, a phone, a
normalised name): every record links to the smallest record with the same value, never to
all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.sources.storage import checkpointed


def _shorten(links: DataFrame) -> DataFrame:
    """One round over ``links`` (high, low; high > low), giving links of the same kind."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("least"))
    outward = (
        both.filter("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )
    lowest = outward.groupBy("high").agg(F.min("low").alias("least"))
    inward = outward.join(lowest, "high").select(
        F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link")
    )
    return inward.select("link.*").filter("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node but the smallest of each: node, component (that smallest node).

    ``links`` has two columns of one type; direction, repeats, links of a node to itself and
    nulls do not matter. Nodes without a link to another node are not in the result.
    """
    a, b = links.columns
    ends = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    moving = checkpointed(ends.distinct())
    settled: list[DataFrame] = []
    while True:
        # In a finished star the centre is no link's "high" and each other node has one link.
        centres = moving.select(F.col("low").alias("high")).distinct()
        restless = (
            moving.groupBy("high").agg(F.count(F.lit(1)).alias("n")).join(centres.withColumn("inner", F.lit(True)), "high", "left")
        ).filter("n > 1 or inner").select("high")
        busy = moving.join(restless, "high").select("low").union(restless.toDF("low")).distinct()
        busy = checkpointed(busy)
        if busy.isEmpty():
            settled.append(moving)
            return reduce(DataFrame.union, settled).toDF("node", "component")
        settled.append(moving.join(busy, "low", "left_anti").select("high", "low"))
        moving = checkpointed(_shorten(moving.join(busy, "low", "left_semi").select("high", "low")))


def record_components(links: DataFrame, records: DataFrame) -> DataFrame:
    """Group records that share values, transitively.

    ``links``: item, value (a record and a value it carries; null values are ignored).
    ``records``: item, label for every record (label may be null). Returns item, label
    with label the smallest label in the record's group.
    """
    pairs = links.filter("value is not null and item is not null").select("item", "value").distinct()
    shared = pairs.groupBy("value").agg(F.min("item").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups = checkpointed(connected_components(pairs.join(shared, "value").select("item", "first")))
    groups = groups.union(groups.select("component", "component").distinct())
    records, groups = records.select("item", "label"), groups.toDF("item", "part")
    lowest = groups.join(records, "item").groupBy("part").agg(F.min("label").alias("lowest"))
    # Records without a group meet no join by group: they would all go to one task.
    grouped = groups.join(lowest, "part").select("item", "lowest")
    return records.join(grouped, "item", "left").select("item", F.coalesce("lowest", "label").alias("label"))
