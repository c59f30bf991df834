"""Named jobs that merge deliveries into keyed tables.

Corrected salary deliveries repeat a (person, start date) with a new amount; late
enrolment rows repeat a (student, birth date). Replaying the deliveries in arrival order
into a keyed table leaves one row per key, the latest delivery winning. The table is
versioned: each merge writes a new version once and never rewrites the one it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epochal.operators.upsert import merge_latest
from epochal.sources.schemas import SALARIES, STUDENTS
from epochal.sources.storage import fresh_dir
from epochal.sources.tables import read_declared
from epochal.streaming.sinks import committed_epochs, epoch_path, write_epoch_once

SALARY_KEYS = ["emp_no", "from_date"]
ENROLMENT_KEYS = ["student_no", "birth_date"]


def read_version(spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest version of a table (older than ``before`` if given); empty when there is none."""
    versions = [v for v in committed_epochs(spark, table_dir) if before is None or v < before]
    return read_declared(spark, epoch_path(table_dir, versions[-1]), schema) if versions else spark.createDataFrame([], schema)


def upsert_version(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    deliveries: DataFrame,
    keys: list[str],
    seq_col: str,
    version: int | None,
) -> DataFrame:
    """Merge ``deliveries`` into the newest version of the keyed table below
    ``version`` and commit the result as ``version``, by default the next one; returns
    that version."""
    if version is None:
        version = max(committed_epochs(spark, table_dir), default=0) + 1
    current = read_version(spark, table_dir, schema, before=version)
    merged = merge_latest(current, deliveries.select(*[f.name for f in schema.fields], seq_col), keys, seq_col)
    write_epoch_once(merged, table_dir, version)
    return read_version(spark, table_dir, schema)


def salary_history_upsert(
    spark: SparkSession, deliveries: DataFrame, seq_col: str, table_dir: str | None = None, version: int | None = None
) -> DataFrame:
    """Merge salary deliveries so each (emp_no, from_date) holds one amount: the latest
    delivered salary and to_date for the key."""
    path = table_dir or fresh_dir(spark, "salary_history")
    return upsert_version(spark, path, SALARIES, deliveries, SALARY_KEYS, seq_col, version)


def student_enrolment_upsert(
    spark: SparkSession, deliveries: DataFrame, seq_col: str, table_dir: str | None = None, version: int | None = None
) -> DataFrame:
    """Merge student deliveries keyed by (student_no, birth_date): the latest delivery of
    a key replaces the stored row, a new key is inserted."""
    path = table_dir or fresh_dir(spark, "student_enrolments")
    return upsert_version(spark, path, STUDENTS, deliveries, ENROLMENT_KEYS, seq_col, version)
