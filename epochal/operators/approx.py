"""Bounded-error aggregates for very large groups.

All of them are single-pass aggregates with mergeable partial states (a quantile
summary, a HyperLogLog++ sketch, a count), so a group holding a third of the rows is
summarised inside each task and only the small partial states are shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile summary: the returned value's rank is within
# n / MEDIAN_ACCURACY of the true median rank.
MEDIAN_ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_median_by(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Per group: exact row count ``n_pairs`` and an approximate median of ``value``
    that is one of the group's values."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.percentile_approx(value, 0.5, MEDIAN_ACCURACY).alias(out),
    )


def approx_distinct_by(df: DataFrame, group: F.Column, value: str, out: str) -> DataFrame:
    """Per group: an estimate of the number of distinct ``value``, at least 1."""
    return df.groupBy(group).agg(
        F.greatest(F.approx_count_distinct(value, DISTINCT_RSD), F.lit(1)).cast("long").alias(out)
    )


def heavy_hitters(df: DataFrame, key: str, share: float, count_name: str = "est_rows") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    The count per key is a partial aggregate, so each task keeps one counter per key
    it sees, the same footprint as a frequent-items summary over a catalogue-sized key,
    and the counts are exact, which meets any error bound. The total is the sum of the
    per-key counts, a scalar subquery over the same aggregate, so the table is scanned
    once and the shuffled counts are reused. The share is compared in exact decimal
    arithmetic, so a key at exactly the share is always kept.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    threshold = total.cast("decimal(38,0)") * F.lit(Decimal(str(share)))
    return counts.filter(F.col(count_name).cast("decimal(38,0)") >= threshold)
