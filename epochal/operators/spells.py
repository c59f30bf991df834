"""Merging a person's validity periods into maximal continuous spells.

Each usable period [from_date, to_date] covers the half-open day range
[from_date, to_date + 1). It becomes two events: +1 on from_date and -1 on the day after
to_date. Summed per (person, day) and run in date order, the coverage drops to zero
exactly where a spell ends; a period starting the day after another ends puts its +1 on
the same day as the other's -1, so touching periods merge.

The events are first summed per (person, day) with map-side combining, so copies and
repeated boundaries collapse inside each task. The running window then sees one row per
distinct boundary day of a person, a number bounded by the calendar rather than by how
many rows the person has; the final grouping reuses the window's
partitioning on the person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def continuous_spells(periods: DataFrame, key: str = "emp_no") -> DataFrame:
    """Maximal spells of overlapping or touching periods per ``key``.

    Rows with a null to_date or a reversed period are ignored. Columns: key, spell_from,
    spell_to, n_periods (rows merged, copies counted).
    """
    usable = periods.filter(
        F.col("to_date").isNotNull() & (F.col("from_date") <= F.col("to_date"))
    )
    events = usable.select(
        key,
        F.explode(
            F.array(
                F.struct(F.col("from_date").alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("starts")),
                F.struct(
                    F.date_add("to_date", 1).alias("day"), F.lit(-1).alias("delta"), F.lit(0).alias("starts")
                ),
            )
        ).alias("e"),
    ).select(key, "e.day", "e.delta", "e.starts")
    per_day = events.groupBy(key, "day").agg(
        F.sum("delta").alias("delta"), F.sum("starts").alias("starts")
    )
    w = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cover = F.sum("delta").over(w)
    marked = per_day.select(
        key, "day", "starts", (cover - F.col("delta") == 0).cast("int").alias("opens")
    )
    numbered = marked.select(key, "day", "starts", F.sum("opens").over(w).alias("spell"))
    return numbered.groupBy(key, "spell").agg(
        F.min("day").alias("spell_from"),
        F.date_sub(F.max("day"), 1).alias("spell_to"),
        F.sum("starts").cast("long").alias("n_periods"),
    ).select(key, "spell_from", "spell_to", "n_periods")
