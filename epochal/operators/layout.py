"""Physical layouts: range partitions by birth year and files clustered on a lookup key.

Range partitions become directory partitions (``part=p0`` ... ``part=p6``), so a read
that names partitions, or filters on the partition label, lists and opens only those
directories (``PartitionFilters`` in the plan). A filter on ``year(birth_date)`` alone
cannot be pruned, so the year read adds the matching label predicate next to the date
range.

A clustered layout puts rows in hash-bucket directories of the lookup column and sorts
each file by it. An equality lookup then lists and opens only the bucket of its value,
and Parquet's min/max statistics skip the row groups inside it that cannot hold the
value: the columnar stand-in for a B-tree index.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from epochal.sources.schemas import STUDENTS
from epochal.sources.storage import write_parquet_once
from epochal.sources.tables import read_declared


@dataclass(frozen=True)
class YearRanges:
    """Named range partitions on the year of a date column.

    ``upper_bounds[i]`` is the exclusive upper year of partition ``names[i]``; the last
    name takes every later year. A null date goes to the first partition.
    """

    names: tuple[str, ...]
    upper_bounds: tuple[int, ...]
    label_col: str = "part"

    def label(self, date_col: str) -> Column:
        y = F.year(F.col(date_col))
        expr = F.when(F.col(date_col).isNull(), F.lit(self.names[0]))
        for name, bound in zip(self.names, self.upper_bounds):
            expr = expr.when(y < bound, F.lit(name))
        return expr.otherwise(F.lit(self.names[-1]))

    def label_of_year(self, year: int) -> str:
        for name, bound in zip(self.names, self.upper_bounds):
            if year < bound:
                return name
        return self.names[-1]


# The seven birth-year partitions of the students table: p0 before 1998, p1 to p5 for
# the single years 1998 to 2002, p6 for 2003 and later.
BIRTH_YEAR_RANGES = YearRanges(
    names=("p0", "p1", "p2", "p3", "p4", "p5", "p6"),
    upper_bounds=(1998, 1999, 2000, 2001, 2002, 2003),
)


def with_range_label(df: DataFrame, date_col: str, ranges: YearRanges = BIRTH_YEAR_RANGES) -> DataFrame:
    return df.withColumn(ranges.label_col, ranges.label(date_col))


def write_range_partitioned(
    df: DataFrame, date_col: str, path: str, ranges: YearRanges = BIRTH_YEAR_RANGES
) -> None:
    """Write ``df`` partitioned by its range label.

    Rows are not shuffled by label: a label can hold a third of the table, and sending
    it to one task would serialise the write. Each task writes its own rows into the
    label folders; ``spark.sql.files.maxRecordsPerFile`` bounds file sizes.
    """
    write_parquet_once(with_range_label(df, date_col, ranges), path, [ranges.label_col])


def read_range_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, ranges: YearRanges = BIRTH_YEAR_RANGES
) -> DataFrame:
    """The range-partitioned table with its declared columns and the label last."""
    full = T.StructType(list(schema.fields) + [T.StructField(ranges.label_col, T.StringType())])
    return read_declared(spark, path, full)


def read_partitions(
    spark: SparkSession,
    path: str,
    names: list[str],
    schema: T.StructType = STUDENTS,
    ranges: YearRanges = BIRTH_YEAR_RANGES,
) -> DataFrame:
    """Only the named partitions; the label filter prunes the other directories."""
    df = read_range_partitioned(spark, path, schema, ranges)
    return df.filter(F.col(ranges.label_col).isin(list(names)))


def read_year(
    spark: SparkSession,
    path: str,
    date_col: str,
    year: int,
    schema: T.StructType = STUDENTS,
    ranges: YearRanges = BIRTH_YEAR_RANGES,
) -> DataFrame:
    """Rows whose date falls in ``year``, reading only the partition that holds it.

    The date range is pushed into the Parquet scan; the label predicate, derived from the
    same ranges, prunes the directories.
    """
    df = read_range_partitioned(spark, path, schema, ranges)
    rows = df.filter(
        (F.col(ranges.label_col) == ranges.label_of_year(year))
        & (F.col(date_col) >= F.lit(dt.date(year, 1, 1)))
        & (F.col(date_col) <= F.lit(dt.date(year, 12, 31)))
    )
    return rows.select(*[f.name for f in schema.fields])


# Number of hash buckets of a clustered layout; each is its own directory.
CLUSTER_BUCKETS = 64
BUCKET_COL = "bucket"


def cluster_bucket(value: Column, buckets: int = CLUSTER_BUCKETS) -> Column:
    """Directory bucket of a lookup value: a hash of the value modulo ``buckets``."""
    return F.pmod(F.xxhash64(value), F.lit(buckets)).cast("int")


def write_clustered(
    df: DataFrame, column: str, path: str, buckets: int = CLUSTER_BUCKETS, also: tuple[str, ...] = ()
) -> None:
    """Write ``df`` so that an equality lookup on ``column`` opens one directory.

    Rows go to ``bucket=<hash of column mod buckets>`` directories and are sorted by the
    column inside each file, so the lookup prunes every other directory at planning
    time and Parquet min/max statistics skip the row groups that cannot hold the value.
    The write is range-partitioned on (bucket, column, row hash): each task covers a
    contiguous range of buckets, so files stay few and sized, and the row hash lets a
    value carried by a third of all rows spread over several tasks. Adaptive execution
    sizes the tasks by the data.

    The columns in ``also`` get Parquet Bloom filters, so ``lookup_filtered`` can look for their
    values in the same files: no second copy of the table is needed.
    """
    keyed = df.withColumn(BUCKET_COL, cluster_bucket(F.col(column), buckets))
    laid_out = keyed.repartitionByRange(
        F.col(BUCKET_COL), F.col(column), F.xxhash64(*[F.col(c) for c in df.columns])
    ).sortWithinPartitions(BUCKET_COL, column)
    write_parquet_once(laid_out, path, [BUCKET_COL], {f"parquet.bloom.filter.enabled#{c}": "true" for c in also})


def lookup_equal(
    spark: SparkSession, path: str, schema: T.StructType, column: str, value, buckets: int = CLUSTER_BUCKETS
) -> DataFrame:
    """Rows of a clustered table whose ``column`` equals ``value``.

    The bucket of the literal is folded to a constant, so only its directory is listed
    and read; the equality itself is pushed into the Parquet scan. A null never matches.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BUCKET_COL, T.IntegerType())])
    typed = F.lit(value).cast(schema[column].dataType)
    rows = read_declared(spark, path, full).filter(
        (F.col(BUCKET_COL) == cluster_bucket(typed, buckets)) & (F.col(column) == typed)
    )
    return rows.select(*[f.name for f in schema.fields])


def lookup_filtered(spark: SparkSession, path: str, schema: T.StructType, column: str, value) -> DataFrame:
    """Rows of a clustered table whose ``column``, one with a Bloom filter, equals ``value``.

    Every file's footer is read, but only row groups whose filter may hold the value are.
    """
    return read_declared(spark, path, schema).filter(F.col(column) == F.lit(value).cast(schema[column].dataType))
