"""Changes that a database applies through constraints: cascades and surrogate keys.

Parquet tables are immutable files, so a change produces new snapshots of the affected
tables; a table is never overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochal.sources.storage import checkpointed

def cascade_delete(
    parent: DataFrame, child: DataFrame, key: str, deleted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove the parents whose ``key`` is listed in ``deleted`` and every child row
    referring to them. Children with a null or unknown reference stay unless listed."""
    gone = deleted.select(key).filter(F.col(key).isNotNull())
    return parent.join(gone, key, "left_anti"), child.join(gone, key, "left_anti")


def cascade_update(
    parent: DataFrame, child: DataFrame, key: str, mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace ``key`` values found in ``mapping.old_key`` by ``mapping.new_key`` in both
    tables; nulls and unmapped values stay. A value mapped to two others is refused. Row order of columns is kept."""
    m = mapping.filter("old_key is not null").groupBy(F.col("old_key").alias(key)).agg(
        F.min("new_key").alias("_new_key"), F.max("new_key").alias("_other")
    )
    conflict = m.filter("_new_key != _other").first()
    if conflict:
        raise ValueError(f"{key} {conflict[key]} is mapped to {conflict['_new_key']} and {conflict['_other']}")

    def apply(df: DataFrame) -> DataFrame:
        cols = [F.coalesce("_new_key", key).alias(key) if c == key else F.col(c) for c in df.columns]
        return df.join(m, key, "left").select(*cols)

    return apply(parent), apply(child)


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: list[str] | None = None, existing: DataFrame | None = None
) -> DataFrame:
    """Give each row with a null ``key`` a new number above the current maximum.

    The maximum is that of ``df`` and of the table ``existing``, if given. Numbers follow
    ``order_by``: rows are dealt to tasks by range and sorted there, so no task sees all of them
    and, where no two rows are equal in these columns, every run gives the same numbers.

    Supplied keys are kept. With M the largest supplied key (0 when none) and n rows
    lacking one, those rows get exactly the numbers M+1 to M+n. A global row number
    would run in one task; instead each task numbers its own rows (the low bits of
    ``monotonically_increasing_id``), the per-task counts (one row per input partition)
    give each task its starting offset, and the offsets join back by broadcast, their
    size being bounded by the number of partitions. The numbered rows are checkpointed
    once, so a recomputation after a lost executor reuses the same numbers.
    """
    known = df.select(key) if existing is None else df.select(key).union(existing.select(key))
    top = known.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
    missing = df.filter(F.col(key).isNull())
    if order_by:
        missing = missing.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    missing = missing.withColumn("_mid", F.monotonically_increasing_id())
    missing = checkpointed(
        missing.withColumns({"_task": F.shiftright("_mid", 33), "_pos": F.col("_mid").bitwiseAND((1 << 33) - 1)})
    )
    per_task = missing.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("_task", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = missing.join(F.broadcast(offsets), "_task", "inner").withColumn(
        key, (top + F.col("_offset") + F.col("_pos") + 1).cast("long")
    )
    kept = df.filter(F.col(key).isNotNull())
    return kept.unionByName(numbered.select(*df.columns))
