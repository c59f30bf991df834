"""Table-scale integrity checks: duplicates, column rules, keys and references.

A database enforces these row by row on insert; Parquet enforces none of them, so each
is a Spark job over the whole table. Key checks are grouped counts with partial
aggregation, so a key carried by a third of all rows still reduces to one row per task
before the shuffle. Reference checks are anti-joins against the distinct parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.sources.schemas import TableSpec


def key_counts(df: DataFrame, keys: list[str], count_name: str = "n_rows") -> DataFrame:
    """Rows per key value, nulls grouped together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "n_rows") -> DataFrame:
    """Key values carried by two or more rows, with their row counts."""
    return key_counts(df, keys, count_name).filter(F.col(count_name) > 1)


# Largest number of surplus rows generated from one array; bigger groups are first split
# into chunks of this size so no task builds an array as long as a hot group.
SURPLUS_CHUNK = 100_000


def duplicate_surplus_rows(df: DataFrame, key: str, number_name: str = "row_num") -> DataFrame:
    """For each key on c >= 2 rows, the occurrences numbered 2 to c.

    Which physical row is the first does not matter, so the rows are generated from
    the grouped counts instead of numbering raw rows in a window, which would send a
    hot key to a single task. A large count is split into chunks that are spread over
    tasks before they are expanded.
    """
    counts = duplicate_keys(df, [key], "c")
    chunks = counts.select(
        key,
        "c",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.floor((F.col("c") - 2) / SURPLUS_CHUNK).cast("long"))
        ).alias("chunk"),
    )
    start = F.col("chunk") * SURPLUS_CHUNK + 2
    stop = F.least(start + SURPLUS_CHUNK - 1, F.col("c"))
    spread = chunks.repartition(key, "chunk")
    numbered = spread.select(key, F.explode(F.sequence(start, stop)).alias(number_name))
    return numbered.select(key, F.col(number_name).cast("long").alias(number_name))


def keep_one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Exactly one unchanged row per key value.

    The survivor is the row that sorts first on all columns, so the result is the same
    on every run; the reduction is an aggregate with map-side combining, safe for hot
    keys.
    """
    others = [c for c in df.columns if c != key]
    kept = df.groupBy(key).agg(F.min(F.struct(*others)).alias("row"))
    return kept.select(key, *[F.col(f"row.{c}").alias(c) for c in others]).select(*df.columns)


def column_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Each broken NOT NULL or maximum-length rule: row key, column_name, rule.

    One pass over the table and no shuffle. Length counts characters; an empty string is
    not null; a null breaks only NOT NULL, so a row breaks at most one rule per column.
    """
    checks = []
    for col in spec.columns:
        c = F.col(col)
        rules = []
        if col in spec.not_null:
            rules.append((c.isNull(), "not_null"))
        if col in spec.max_length:
            rules.append((F.length(c) > spec.max_length[col], "max_length"))
        broken = None
        for cond, name in rules:
            broken = F.when(cond, F.lit(name)) if broken is None else broken.when(cond, F.lit(name))
        if broken is not None:
            checks.append(
                F.when(
                    broken.isNotNull(),
                    F.struct(F.lit(col).alias("column_name"), broken.alias("rule")),
                )
            )
    failures = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        df.select(spec.row_key, F.explode(failures).alias("v"))
        .select(spec.row_key, "v.column_name", "v.rule")
    )


def broken_rules(spec: TableSpec) -> F.Column:
    """Array of (column_name, rule) structs for the rules a row breaks."""
    checks = []
    for col in spec.columns:
        c = F.col(col)
        if col in spec.not_null:
            checks.append(F.when(c.isNull(), F.struct(F.lit(col).alias("column_name"), F.lit("not_null").alias("rule"))))
        if col in spec.max_length:
            checks.append(
                F.when(
                    F.length(c) > spec.max_length[col],
                    F.struct(F.lit(col).alias("column_name"), F.lit("max_length").alias("rule")),
                )
            )
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def rows_passing_rules(df: DataFrame, spec: TableSpec) -> F.Column:
    """True for rows that break none of the column rules of ``spec``."""
    ok = F.lit(True)
    for col in spec.not_null:
        ok = ok & F.col(col).isNotNull()
    for col, n in spec.max_length.items():
        ok = ok & (F.col(col).isNull() | (F.length(F.col(col)) <= n))
    return ok


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Primary-key breaches: key groups (nulls equal) with a null part or several rows."""
    counts = key_counts(df, keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return counts.filter(any_null | (F.col("n_rows") > 1))


def unique_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Unique-key breaches: fully non-null key values on several rows (nulls may repeat)."""
    all_set = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return key_counts(df.filter(all_set), keys).filter(F.col("n_rows") > 1)


def period_violations(df: DataFrame) -> DataFrame:
    """Period rows that can never be current: rule 'null_to_date' or 'reversed'."""
    rule = (
        F.when(F.col("to_date").isNull(), F.lit("null_to_date"))
        .when(F.col("from_date") > F.col("to_date"), F.lit("reversed"))
    )
    return df.select("emp_no", "from_date", "to_date", rule.alias("rule")).filter(
        F.col("rule").isNotNull()
    )


def unknown_references(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Key values of ``child`` absent from ``parent``, with the child's row count."""
    counts = key_counts(child, [key])
    return counts.join(parent.select(key).distinct(), key, "left_anti")
