"""Merging deliveries into keyed tables.

A delivery carries a sequence value (its arrival position); the merge keeps, per key,
the row of the latest delivery, and rows already in the table lose to any delivery of
the same key. The merge is a grouped maximum over the union of table and deliveries,
combined map-side, so a key delivered millions of times is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_latest(
    table: DataFrame | None, deliveries: DataFrame, keys: list[str], seq_col: str
) -> DataFrame:
    """One row per key: the latest delivery's row, else the table's row.

    ``deliveries`` must carry ``seq_col``, any orderable column (larger is later), such
    as a load time or a (file, row position) struct; ``table`` rows rank below every
    delivery. Ties of equal sequence are broken by the row values, so the result never
    depends on task order. Returns the table's columns.
    """
    cols = [c for c in deliveries.columns if c != seq_col]
    values = [c for c in cols if c not in keys]
    seq_type = deliveries.schema[seq_col].dataType
    incoming = deliveries.select(*cols, F.lit(1).alias("_src"), F.col(seq_col).alias("_seq"))
    rows = incoming
    if table is not None:
        rows = table.select(*cols, F.lit(0).alias("_src"), F.lit(None).cast(seq_type).alias("_seq")).unionByName(
            incoming
        )
    best = rows.groupBy(*keys).agg(
        F.max(F.struct("_src", "_seq", *values)).alias("_r")
    )
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values]).select(*cols)
