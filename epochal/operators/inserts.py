"""What a database does on insert: read values as declared types, look for keys and references,
and decide batches one after another, each whole or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochal.sources.storage import checkpointed


def day_from_text(text: Column) -> Column:
    """The day written exactly as YYYY-MM-DD, from year 1 on; null for anything else."""
    written = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.length(text) == 10) & ~text.startswith("0000")
    return F.when(written, text.try_cast("date"))


def cast_columns(raw: DataFrame, schema: T.StructType) -> tuple[DataFrame, Column]:
    """``raw`` with the types of ``schema``, and the values that could not be read.

    The second result is an array of column_name and rule (``unreadable``) over the first one's
    columns; such values are null. White space around numbers does not matter.
    """
    given = raw.schema
    typed, lost = [], []
    for f in schema.fields:
        value = F.col(f.name)
        if given[f.name].dataType == f.dataType:
            typed.append(value)
            continue
        is_day = isinstance(f.dataType, T.DateType) and isinstance(given[f.name].dataType, T.StringType)
        read = day_from_text(value) if is_day else value.try_cast(f.dataType)
        typed.append(read.alias(f.name))
        lost.append(F.when(value.isNotNull() & read.isNull(), F.struct(F.lit(f.name).alias("column_name"), F.lit("unreadable").alias("rule"))))
    if not lost:
        return raw.select(*typed), F.array().cast("array<struct<column_name:string,rule:string>>")
    found = F.filter(F.array(*lost), lambda x: x.isNotNull()).alias("_unreadable")
    return raw.select(*typed, found), F.col("_unreadable")


def stored_keys(table: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of ``batch`` that ``table`` holds too.

    Only files and row groups whose first key column overlaps the batch's range are read.
    """
    low, high = batch.agg(F.min(keys[0]), F.max(keys[0])).first()
    near = table.filter(F.col(keys[0]).between(F.lit(low), F.lit(high))) if low is not None else table.limit(0)
    return batch.select(*keys).dropna().distinct().join(near.select(*keys), keys, "left_semi")


def unknown_values(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, other than null, that ``parent`` lacks."""
    return child.select(column).dropna().distinct().join(parent.select(column), column, "left_anti")


def refused_claims(claims: DataFrame, owner: str) -> DataFrame:
    """Owners that come too late for one of their keys.

    ``claims`` holds an owner and the columns of a key per row. Owners come in ascending order;
    each gets all of its keys or, where one is taken, none, which leaves the others free. Only keys
    with several owners matter. In every round those owners win that come first for all of their
    keys, and whoever shares a key with them is refused: rounds are as many as the longest chain of
    owners that depend on each other, not as many as owners.
    """
    keys = [c for c in claims.columns if c != owner]
    several = claims.groupBy(*keys).agg(F.min(owner).alias("low"), F.max(owner).alias("high")).filter("low < high")
    waiting = checkpointed(claims.distinct().join(several.select(*keys), keys))
    refused = [waiting.select(owner).limit(0)]
    while not waiting.isEmpty():
        first = waiting.join(waiting.groupBy(*keys).agg(F.min(owner).alias("first")), keys)
        leads = F.bool_and(F.col(owner) == F.col("first"))
        winners = first.groupBy(owner).agg(leads.alias("wins")).filter("wins").select(F.col(owner).alias("first"))
        decided = checkpointed(first.join(winners, "first").groupBy(owner).agg(leads.alias("wins")))
        refused.append(decided.filter("not wins").select(owner))
        waiting = checkpointed(waiting.join(decided, owner, "left_anti"))
    return reduce(DataFrame.union, refused)
