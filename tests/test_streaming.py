"""Streaming jobs: results equal the batch jobs after all files arrive, whatever the
arrival order, and a stop followed by a restart from the checkpoint counts nothing twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epochal.operators import aggregates as agg
from epochal.operators import integrity
from epochal.plans.school import teacher_counts
from epochal.sources.tables import read_table
from epochal.streaming import jobs
from epochal.streaming.sinks import committed_epochs, read_log, write_epoch_once
from epochal.sources.schemas import SALARIES
from tests.helpers import canonical

AS_OF = dt.date(2000, 6, 15)


def land_in_parts(df, landing, parts):
    """Write ``df`` as ``parts`` files, each in its own write, so they arrive in turn."""
    split = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        split.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def run_in_two_stops(spark, scratch, table, parts, run):
    """Land the first half of the files, run, land the rest, run again on the same
    checkpoint, then run once more with nothing new."""
    landing = f"{scratch}/landing"
    split = table.withColumn("_part", F.pmod(F.xxhash64(*table.columns), F.lit(parts)))
    half = parts // 2
    land_in_parts(split.filter(F.col("_part") < half).drop("_part"), landing, half)
    run(landing)
    land_in_parts(split.filter(F.col("_part") >= half).drop("_part"), landing, parts - half)
    run(landing)
    return run(landing)


def test_current_avg_stream_equals_batch_after_restart(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    salaries = read_table(spark, folder, "salaries")
    dept_emp = read_table(spark, folder, "dept_emp")

    def run(landing):
        return jobs.salary_stream_current_avg_by_dept(
            spark, landing, dept_emp, f"{scratch}/out", f"{scratch}/ckpt", as_of=AS_OF
        )

    got = run_in_two_stops(spark, scratch, salaries, 4, run)
    expected = agg.current_dept_means(dept_emp, salaries, AS_OF)
    assert canonical(got.collect()) == canonical(expected.collect())


def test_arrivals_stream_counts_late_years(spark, data_root, scratch):
    dept_emp = read_table(spark, f"{data_root}/odd", "dept_emp")
    # Newest years arrive first, the oldest last.
    landing = f"{scratch}/landing"
    for lo, hi in [(2000, 3000), (1990, 2000), (1000, 1990)]:
        dept_emp.filter((F.year("from_date") >= lo) & (F.year("from_date") < hi)).coalesce(1).write.mode(
            "append"
        ).parquet(landing)
    got = jobs.dept_arrivals_stream(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")
    assert canonical(got.collect()) == canonical(agg.arrivals_by_year(dept_emp).collect())
    assert got.agg(F.sum("quantity")).first()[0] == dept_emp.count()


def test_duplicate_keys_stream_after_restart(spark, data_root, scratch):
    students = read_table(spark, f"{data_root}/odd", "students")

    def run(landing):
        return jobs.student_duplicate_keys_stream(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")

    got = run_in_two_stops(spark, scratch, students, 6, run)
    expected = integrity.duplicate_keys(students, ["student_no"], "dublicate")
    assert canonical(got.collect()) == canonical(expected.collect())


def test_students_per_teacher_stream(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    students = read_table(spark, folder, "students")
    teachers = read_table(spark, folder, "teachers")

    def run(landing):
        return jobs.students_per_teacher_stream(spark, landing, teachers, f"{scratch}/out", f"{scratch}/ckpt")

    got = run_in_two_stops(spark, scratch, students, 4, run)
    assert canonical(got.collect()) == canonical(teacher_counts(students, teachers).collect())


def test_latest_salary_never_replaced_by_older(spark, scratch):
    newer = [(1, 300, dt.date(2003, 1, 1), None), (2, 50, dt.date(2001, 1, 1), dt.date(2002, 1, 1))]
    older = [(1, 100, dt.date(2001, 1, 1), dt.date(2003, 1, 1)), (1, 999, dt.date(2005, 1, 1), dt.date(2004, 1, 1)),
             (3, 7, dt.date(2009, 1, 1), dt.date(2001, 1, 1))]
    landing = f"{scratch}/landing"
    spark.createDataFrame(newer, SALARIES).coalesce(1).write.mode("append").parquet(landing)
    run = lambda: jobs.latest_salary_per_employee(spark, landing, f"{scratch}/table", f"{scratch}/ckpt")
    run()
    spark.createDataFrame(older, SALARIES).coalesce(1).write.mode("append").parquet(landing)
    got = sorted(tuple(r) for r in run().collect())
    assert got == [(1, 300, dt.date(2003, 1, 1), None), (2, 50, dt.date(2001, 1, 1), dt.date(2002, 1, 1))]
    assert sorted(tuple(r) for r in run().collect()) == got


def test_latest_salary_over_many_batches(spark, data_root, scratch):
    salaries = read_table(spark, f"{data_root}/odd", "salaries")
    landing = f"{scratch}/landing"
    land_in_parts(salaries, landing, 5)
    got = jobs.latest_salary_per_employee(spark, landing, f"{scratch}/table", f"{scratch}/ckpt", max_files=1)
    assert committed_epochs(spark, f"{scratch}/table") == [0, 1, 2, 3, 4]
    usable = salaries.filter(F.col("to_date").isNull() | (F.col("from_date") <= F.col("to_date")))
    newest = usable.groupBy("emp_no").agg(F.max("from_date").alias("from_date"))
    assert canonical(got.select("emp_no", "from_date").collect()) == canonical(newest.collect())
    assert got.count() == got.select("emp_no").distinct().count()


def test_validated_sink_splits_without_loss(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    salaries = read_table(spark, folder, "salaries")
    employees = read_table(spark, folder, "employees")

    def run(landing):
        return jobs.salary_stream_validated_sink(spark, landing, employees, f"{scratch}/out", f"{scratch}/ckpt")

    clean = run_in_two_stops(spark, scratch, salaries, 4, run)
    diverted = jobs.read_quarantine(spark, f"{scratch}/out")
    assert clean.count() + diverted.count() == salaries.count()
    known = employees.select("emp_no").distinct()
    expected = salaries.filter(F.col("to_date").isNotNull() & (F.col("from_date") <= F.col("to_date"))).join(
        known, "emp_no", "left_semi"
    )
    assert canonical(clean.collect()) == canonical(expected.collect())
    assert {r.rule for r in diverted.select("rule").distinct().collect()} <= {"null_to_date", "reversed", "unknown_emp_no"}


def test_epoch_writes_are_idempotent(spark, scratch):
    df = spark.createDataFrame([(1, 1, dt.date(2000, 1, 1), None)], SALARIES)
    assert write_epoch_once(df, f"{scratch}/t", 3)
    assert not write_epoch_once(df.union(df), f"{scratch}/t", 3)
    assert committed_epochs(spark, f"{scratch}/t") == [3]
    assert read_log(spark, f"{scratch}/t", SALARIES).count() == 1
    assert read_log(spark, f"{scratch}/none", SALARIES).count() == 0


@pytest.mark.parametrize("name", ["salaries"])
def test_parquet_stream_uses_declared_schema(spark, data_root, name, scratch):
    path = f"{scratch}/src"
    read_table(spark, f"{data_root}/sf0.001", name).write.parquet(path)
    stream = jobs.parquet_stream(spark, path, SALARIES)
    assert stream.isStreaming and stream.schema == SALARIES
