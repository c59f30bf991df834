"""Loads, layouts and changes: round trips, restarts, pruning and plan shape."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epochal.plans import changes, layouts, loading, upserts
from epochal.sources.schemas import STUDENTS, STUDENTS_SPEC
from epochal.sources.storage import is_committed, write_parquet_once
from epochal.sources.tables import read_table
from tests.helpers import canonical, scan_metrics


def test_layout_round_trip_and_pruned_reads(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    path = f"{scratch}/students_by_birth"
    stored = layouts.write_students_by_birth_range(spark, folder, path)
    students = read_table(spark, folder, "students")
    assert Counter(tuple(r)[:6] for r in stored.collect()) == Counter(tuple(r) for r in students.collect())

    p5 = layouts.read_student_partitions(spark, folder, ["p5"], layout_dir=path)
    plan = p5._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "p5" in plan
    assert [m["numPartitions"] for m in scan_metrics(p5)] == [1]

    born = layouts.students_born_in_year(spark, folder, 2002, layout_dir=path)
    assert [m["numPartitions"] for m in scan_metrics(born)] == [1]
    expected = students.filter(F.year("birth_date") == 2002)
    assert canonical(born.collect()) == canonical(expected.collect())
    edges = layouts.students_born_in_year(spark, folder, 1996, layout_dir=path)
    assert [m["numPartitions"] for m in scan_metrics(edges)] == [1]
    assert edges.count() == students.filter(F.year("birth_date") == 1996).count()


def test_phone_lookup_pushes_equality_into_the_scan(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    path = layouts.write_teachers_by_phone(spark, folder, f"{scratch}/teachers_by_phone")
    teachers = read_table(spark, folder, "teachers")
    phone = teachers.filter(F.col("phone_no").isNotNull()).first().phone_no
    found = layouts.teacher_by_phone(spark, folder, phone, layout_dir=path)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(phone_no," in plan
    assert "PartitionFilters" in plan
    assert [m["numPartitions"] for m in scan_metrics(found)] == [1]
    assert canonical(found.collect()) == canonical(teachers.filter(F.col("phone_no") == phone).collect())


def test_second_lookup_column_needs_no_second_copy(spark, scratch):
    teachers = spark.range(40_000).selectExpr("id * 3 teacher_no", "concat('Made Up ', id) teacher_name", "cast(id * 7919 % 40000 as int) phone_no")
    teachers.write.parquet(f"{scratch}/teachers.parquet")
    path = layouts.write_teachers_by_phone(spark, scratch, f"{scratch}/by_phone")
    find = lambda number: layouts.teacher_by_number(spark, scratch, number, path)
    assert [r.teacher_name for r in find(30_000).collect()] == ["Made Up 10000"]
    # Absent, though within the range of every row group: nothing is read.
    assert [m["numOutputRows"] for m in scan_metrics(find(30_001))] == [0]
    (scan,) = scan_metrics(find(30_000))
    assert 0 < scan["numOutputRows"] < 4000


def test_load_rerun_does_not_load_twice(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    out = f"{scratch}/school"
    first = loading.load_school_tables(spark, folder, out).collect()
    again = loading.load_school_tables(spark, folder, out).collect()
    assert canonical(first) == canonical(again)
    students = read_table(spark, folder, "students")
    written = {r.table_name: (r.rows_written, r.rows_quarantined) for r in again}
    assert sum(written["students"]) == students.count()
    quarantined = loading.read_quarantined(spark, out, "students", STUDENTS)
    assert quarantined.count() == written["students"][1]
    rules = quarantined.select(F.explode("rules").alias("r"))
    assert {r.r.rule for r in rules.collect()} <= {"not_null", "max_length"}
    loaded = read_table(spark, out, "students")
    assert loaded.count() == written["students"][0]
    assert [m["numPartitions"] for m in scan_metrics(loaded)] == [1]


def test_interrupted_write_is_redone_without_deleting(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1,), (2,)], "x long")
    # What a stopped run leaves behind: a hidden attempt folder, nothing at the path.
    df.limit(1).write.parquet(f"{scratch}/_attempt-t-stopped")
    assert not is_committed(spark, path)
    assert write_parquet_once(df, path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2]
    assert spark.read.parquet(f"{scratch}/_attempt-t-stopped").count() == 1
    assert not write_parquet_once(df.union(df), path)
    assert spark.read.parquet(path).count() == 2


def test_foreign_incomplete_folder_is_refused_and_kept(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1,)], "x long")
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration()).delete(
        jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"), False
    )
    with pytest.raises(RuntimeError):
        write_parquet_once(df, path)
    assert spark.read.parquet(path).count() == 1


def test_hr_ingest_counts_add_up(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    report = {r.table_name: r for r in loading.ingest_hr_history(spark, folder, f"{scratch}/hr").collect()}
    for name in ("employees", "salaries", "dept_emp", "dept_manager"):
        assert report[name].rows_written + report[name].rows_quarantined == read_table(spark, folder, name).count()


def test_append_refuses_a_bad_batch_and_keeps_copies(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    students = read_table(spark, folder, "students")
    good = students.filter(F.col("student_name").isNotNull() & (F.length("student_name") <= 255)
                           & (F.col("email").isNull() | (F.length("email") <= 65))).limit(5)
    bad = students.filter(F.col("student_name").isNull()).limit(1)
    table = f"{scratch}/students"
    changes.create_batch_table(students, table)
    assert not changes.append_batch(table, good.unionByName(bad), "1", STUDENTS_SPEC)
    assert changes.append_batch(table, changes.copies_of(good, 2), "2", STUDENTS_SPEC)
    assert changes.append_batch(table, changes.copies_of(good, 2), "2", STUDENTS_SPEC)
    assert changes.read_batch_table(spark, table, STUDENTS).count() == students.count() + 10
    positional = good.limit(1).toDF("a", "b", "c", "d", "e", "f")
    assert changes.append_batch(table, positional, "3", STUDENTS_SPEC, by_position=True)
    assert changes.read_batch_table(spark, table, STUDENTS).count() == students.count() + 11


def test_cascade_delete_keeps_unlisted_rows(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    students = read_table(spark, folder, "students")
    deleted = spark.createDataFrame([(41000,), (41007,)], "course_no long")
    kept = changes.cascade_delete_courses(spark, folder, deleted, f"{scratch}/cascade")
    expected = students.filter(~F.col("course_no").isin(41000, 41007))
    assert canonical(kept.collect()) == canonical(expected.collect())
    courses = spark.read.parquet(f"{scratch}/cascade/courses")
    assert courses.filter(F.col("course_no").isin(41000, 41007)).count() == 0


def test_cascade_update_reports_collisions(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    mapping = spark.createDataFrame([(2, 3)], "old_key long, new_key long")
    out = f"{scratch}/renumber"
    moved = changes.cascade_update_teacher_numbers(spark, folder, mapping, out)
    students = read_table(spark, folder, "students")
    assert moved.count() == students.count()
    assert moved.filter(F.col("teacher_no") == 2).count() == 0
    assert moved.filter(F.col("teacher_no") == 3).count() == students.filter(F.col("teacher_no").isin(2, 3)).count()
    report = spark.read.parquet(f"{out}/teacher_key_violations")
    assert report.filter((F.col("key_name") == "teacher_no") & (F.col("key_value") == 3)).count() == 1


def test_upsert_replays_to_the_latest_delivery(spark, scratch):
    rows = [(1, 10, dt.date(2000, 1, 1), dt.date(2001, 1, 1), 0), (1, 11, dt.date(2000, 1, 1), dt.date(2001, 1, 1), 5),
            (1, 12, dt.date(2001, 1, 1), None, 2), (2, 20, dt.date(2000, 1, 1), None, 1)]
    deliveries = spark.createDataFrame(rows, "emp_no long, salary int, from_date date, to_date date, seq long")
    table = f"{scratch}/salary_history"
    first = upserts.salary_history_upsert(spark, deliveries.filter(F.col("seq") < 3), "seq", table, version=1)
    assert sorted(r.salary for r in first.collect()) == [10, 12, 20]
    second = upserts.salary_history_upsert(spark, deliveries.filter(F.col("seq") >= 3), "seq", table, version=2)
    assert sorted(r.salary for r in second.collect()) == [11, 12, 20]


def test_cleanup_removes_exactly_the_surplus_rows(spark, data_root, scratch):
    from epochal.plans import school

    folder = f"{data_root}/odd"
    students = read_table(spark, folder, "students")
    cleaned = changes.student_duplicate_cleanup(spark, folder, f"{scratch}/clean")
    surplus = school.duplicate_student_surplus_rows(spark, folder)
    assert students.count() - cleaned.count() == surplus.count()
    assert cleaned.select("student_no").distinct().count() == cleaned.count()
