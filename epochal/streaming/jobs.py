"""Structured Streaming jobs that keep HR and enrolment results up to date.

Each job reads a folder of Parquet files as a stream (files may arrive in any order and
any number per trigger), keeps its progress and aggregation state in a checkpoint
folder, and writes through the exactly-once sinks of ``epochal.streaming.sinks``. Runs
use the available-now trigger: everything present is processed in bounded micro-batches
and the query stops; a later run with the same checkpoint continues where the last one
ended, counting no row twice.

Aggregates keep per-key state in Spark's state store and emit, per epoch, only the keys
that changed (update mode), which are written as plain Parquet. Counts and maxima only
grow, so the current value of a key is its largest written one: a single grouping reads it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochal.functions.exact import exact_mean
from epochal.functions.temporal import DateLike, is_current
from epochal.functions.text import dept_key
from epochal.operators.snapshot import current_memberships
from epochal.sources.schemas import DEPT_EMP, SALARIES, STUDENTS
from epochal.sources.storage import write_parquet_once
from epochal.streaming.sinks import read_log, write_epoch_once

# Files taken per micro-batch by default; bounds the batch size whatever the backlog.
# Each job takes ``max_files`` to size batches for its cluster.
MAX_FILES_PER_TRIGGER = 1000

def parquet_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir``, read with ``schema``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
        .select(*[f.name for f in schema.fields])
    )


def _run(
    stream: DataFrame,
    checkpoint_dir: str,
    output_mode: str,
    handle: Callable[[DataFrame, int], None],
    name: str,
) -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name} failed: {error}")


def fixed_as_of(spark: SparkSession, as_of: DateLike) -> dt.date:
    """The as-of date pinned for a whole run; None means the run date."""
    if as_of is None:
        return spark.range(1).select(F.current_date()).first()[0]
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


DEPT_TOTALS = T.StructType(
    [
        T.StructField("dept_no", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def salary_stream_current_avg_by_dept(
    spark: SparkSession,
    salary_source: str,
    dept_emp: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    as_of: DateLike = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Mean current salary per department, maintained while salary files arrive.

    Arriving salary rows current at the pinned ``as_of`` are paired with the current
    spells of the static dept_emp table (a stream-static join; the spells are filtered
    once and cached for the run) and summed per department in the state store. Each epoch writes the changed department totals; the
    result is the exact mean of each department's latest totals.
    """
    first_day = spark.createDataFrame([(fixed_as_of(spark, as_of),)], "day date")
    write_parquet_once(first_day, f"{out_dir}/as_of")  # a restart on another day keeps the first date
    day = spark.read.parquet(f"{out_dir}/as_of").first()["day"]
    spells = current_memberships(dept_emp, day).select("emp_no", "dept_no").persist(StorageLevel.MEMORY_AND_DISK)
    pay = parquet_stream(spark, salary_source, SALARIES, max_files).filter(is_current(day)).select("emp_no", "salary")
    totals = pay.join(spells, "emp_no", "inner").groupBy("dept_no").agg(
        F.sum("salary").cast("long").alias("total"), F.count(F.lit(1)).alias("n")
    )

    def latest(df: DataFrame) -> DataFrame:
        best = df.groupBy("dept_no").agg(F.max(F.struct("n", "total")).alias("t"))
        return best.select("dept_no", "t.total", "t.n")

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch_once(batch, out_dir, epoch)

    try:
        _run(totals, checkpoint_dir, "update", handle, "salary_current_avg_by_dept")
    finally:
        spells.unpersist()
    return latest(read_log(spark, out_dir, DEPT_TOTALS)).select("dept_no", exact_mean(F.col("total"), F.col("n"), 2).alias("avg_salary")).orderBy(
        "dept_no"
    )


ARRIVALS = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("dept_no", T.StringType()),
        T.StructField("quantity", T.LongType()),
    ]
)


def dept_arrivals_stream(
    spark: SparkSession,
    spell_source: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Running count of spells starting per year and department from a spell stream.

    No watermark is set, so rows of old years arriving late still count; the state
    holds one counter per (year, department).
    """
    spells = parquet_stream(spark, spell_source, DEPT_EMP, max_files)
    counts = spells.groupBy(
        F.year("from_date").cast("long").alias("year"), dept_key("dept_no").alias("dept_no")
    ).agg(F.count(F.lit(1)).alias("quantity"))

    def latest(df: DataFrame) -> DataFrame:
        return df.groupBy("year", "dept_no").agg(F.max("quantity").alias("quantity"))

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch_once(batch, out_dir, epoch)

    _run(counts, checkpoint_dir, "update", handle, "dept_arrivals")
    return latest(read_log(spark, out_dir, ARRIVALS))


KEY_COUNTS = T.StructType(
    [T.StructField("student_no", T.LongType()), T.StructField("dublicate", T.LongType())]
)


def student_duplicate_keys_stream(
    spark: SparkSession,
    student_source: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Flag student numbers once a second row with the number arrives.

    The state store keeps a row count per student number across batches; an epoch logs
    the numbers whose count changed and is now at least two, so a flag appears in the
    epoch of the second arrival and is raised again as later copies arrive.
    """
    students = parquet_stream(spark, student_source, STUDENTS, max_files)
    counts = students.groupBy("student_no").agg(F.count(F.lit(1)).alias("dublicate"))

    def latest(df: DataFrame) -> DataFrame:
        return df.groupBy("student_no").agg(F.max("dublicate").alias("dublicate"))

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch_once(batch.filter(F.col("dublicate") > 1), out_dir, epoch)

    _run(counts, checkpoint_dir, "update", handle, "student_duplicate_keys")
    return latest(read_log(spark, out_dir, KEY_COUNTS))


TEACHER_COUNTS = T.StructType(
    [T.StructField("teacher_no", T.LongType()), T.StructField("count", T.LongType())]
)


def students_per_teacher_stream(
    spark: SparkSession,
    student_source: str,
    teachers: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Running number of student rows per teacher, with the teachers' names.

    Counts per teacher number are kept in the state store and logged as they change;
    names are attached when the result is read, so a renamed teacher shows the current
    name.
    """
    students = parquet_stream(spark, student_source, STUDENTS, max_files).filter(F.col("teacher_no").isNotNull())
    counts = students.groupBy("teacher_no").agg(F.count(F.lit(1)).alias("count"))

    def latest(df: DataFrame) -> DataFrame:
        return df.groupBy("teacher_no").agg(F.max("count").alias("count"))

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch_once(batch, out_dir, epoch)

    _run(counts, checkpoint_dir, "update", handle, "students_per_teacher")
    named = teachers.filter(F.col("teacher_no").isNotNull())
    return latest(read_log(spark, out_dir, TEACHER_COUNTS)).join(named, "teacher_no").select("teacher_no", "teacher_name", "count")

def _newest_per_person(df: DataFrame) -> DataFrame:
    """Per emp_no, the row with the greatest from_date (then salary, then to_date)."""
    best = df.groupBy("emp_no").agg(F.max(F.struct("from_date", "salary", "to_date")).alias("r"))
    return best.select("emp_no", "r.salary", "r.from_date", "r.to_date")


def latest_salary_per_employee(
    spark: SparkSession,
    salary_source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep each person's most recently starting salary period.

    Every epoch writes the newest usable period per person in its batch (from_date not after
    to_date; an open null to_date is allowed). Reading takes per person the row with the greatest
    from_date, so an older row never replaces a newer one, whatever the arrival order.
    """
    pay = parquet_stream(spark, salary_source, SALARIES, max_files).filter(
        F.col("to_date").isNull() | (F.col("from_date") <= F.col("to_date"))
    )
    cols = [f.name for f in SALARIES.fields]

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch_once(_newest_per_person(batch.select(*cols)), table_dir, epoch)

    _run(pay, checkpoint_dir, "append", handle, "latest_salary_per_employee")
    return _newest_per_person(read_log(spark, table_dir, SALARIES))


QUARANTINE = T.StructType(list(SALARIES.fields) + [T.StructField("rule", T.StringType())])


def salary_stream_validated_sink(
    spark: SparkSession,
    salary_source: str,
    employees: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Write arriving salary rows to a clean table, diverting unusable ones.

    A row is diverted with its rule when to_date is null ('null_to_date'), the period
    runs backwards ('reversed') or the person is unknown ('unknown_emp_no'); the known
    people are computed once and cached for the run. Clean rows
    go to ``out_dir/clean`` and diverted ones to ``out_dir/quarantine``, each epoch
    committed once. Returns the clean table.
    """
    pay = parquet_stream(spark, salary_source, SALARIES, max_files)
    people = (
        employees.select("emp_no")
        .filter(F.col("emp_no").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cols = [f.name for f in SALARIES.fields]

    def handle(batch: DataFrame, epoch: int) -> None:
        tagged = batch.join(people, "emp_no", "left").select(
            *cols,
            F.when(F.col("to_date").isNull(), F.lit("null_to_date"))
            .when(F.col("from_date") > F.col("to_date"), F.lit("reversed"))
            .when(F.col("_known").isNull(), F.lit("unknown_emp_no"))
            .alias("rule"),
        )
        tagged = tagged.persist()
        try:
            write_epoch_once(tagged.filter(F.col("rule").isNull()).select(*cols), f"{out_dir}/clean", epoch)
            write_epoch_once(tagged.filter(F.col("rule").isNotNull()), f"{out_dir}/quarantine", epoch)
        finally:
            tagged.unpersist()

    try:
        _run(pay, checkpoint_dir, "append", handle, "salary_validated_sink")
    finally:
        people.unpersist()
    return read_log(spark, f"{out_dir}/clean", SALARIES)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows diverted by ``salary_stream_validated_sink``, with their rule."""
    return read_log(spark, f"{out_dir}/quarantine", QUARANTINE)
