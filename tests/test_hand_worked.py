"""Answers worked out by hand on a few rows, and tables that receive a second input."""

from __future__ import annotations

import datetime as dt

import pytest

from epochal.operators.changes import cascade_update
from epochal.plans import changes, loading, school
from epochal.sources.schemas import SCHEMAS

OPEN = dt.date(9999, 1, 1)


def day(year, month=1):
    return dt.date(year, month, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Employee 3 was hired before 2, who heads a department for longer."""
    rows = {
        "employees": [(1, "Ann", "A", day(1990)), (2, "Bob", "B", day(1995)), (3, "Cid", "C", day(1992))],
        "dept_manager": [(1, "d001", day(1991), day(1996)), (2, "d001", day(1996), OPEN), (3, "d002", day(1999, 6), OPEN)],
        "dept_emp": [(1, "d001", day(1990), day(1995, 6)), (2, "d001", day(1995), OPEN), *((e, "d002", day(1992 if e == 3 else 1995), OPEN) for e in (3, 4, 5))],
        "salaries": [(1, 60000, day(1990), day(1991)), (2, 70000, day(1995), OPEN), (3, 50000, day(1992), day(1993)), (3, 80000, day(1995), OPEN), (4, 40000, day(1995), OPEN)],
        "students": [(n, 1, 1, "x", None, None) for n in (1, 2, 1, 1)],
    }
    path = str(tmp_path_factory.mktemp("tables"))
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_surplus_rows(spark, folder):
    assert [r.student_no for r in school.duplicate_student_surplus_rows(spark, folder).collect()] == [1, 1]


def test_second_batch_is_added_and_a_rerun_is_not(spark, folder, scratch):
    batch = lambda *numbers: spark.createDataFrame([(n, 1, 1, "x", None, None) for n in numbers], SCHEMAS["students"])
    store = lambda b: changes.append_and_audit_students(spark, folder, b, table_dir=f"{scratch}/t").count()
    assert store(batch(10, 11)) == 1
    assert store(batch(10, 12)) == 2
    assert store(batch(12, 10)) == 2


def test_second_load_is_added_and_a_rerun_is_not(spark, data_root, scratch):
    load = lambda scale: {r.table_name: r.rows_written for r in loading.load_school_tables(spark, f"{data_root}/{scale}", f"{scratch}/s").collect()}
    first = load("sf0.001")
    both = load("odd")
    assert load("sf0.001") == both and both["students"] > first["students"]


def test_conflicting_numbers_are_refused(spark):
    keys = spark.createDataFrame([(1,)], "k long")
    with pytest.raises(ValueError, match="1 is mapped to"):
        cascade_update(keys, keys, "k", spark.createDataFrame([(1, 2), (1, 3)], "old_key long, new_key long"))


def test_queries_read_the_loaded_tables(spark, data_root, scratch):
    loading.load_school_tables(spark, f"{data_root}/odd", f"{scratch}/loaded")
    n = school.read_students_sorted(spark, f"{scratch}/loaded").filter("course_no is not null").count()
    report = loading.load_school_tables(spark, f"{data_root}/odd", f"{scratch}/loaded")
    assert n == report.filter("table_name = 'students'").first().rows_written
    assert school.students_per_teacher(spark, f"{scratch}/loaded").count() > 0


def test_deliveries_are_stored_once(spark, data_root, scratch):
    runs = [loading.load_student_deliveries(spark, f"{data_root}/sf0.001", f"{scratch}/late").collect() for _ in "12"]
    assert sorted(runs[0]) == sorted(runs[1])


def test_hot_teacher_is_split_in_the_reference_check(spark, scratch):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    students = spark.range(0, 200_000, 1, 8).selectExpr(
        "id as student_no", "if(id % 3 = 0, 1, id % 5000) as teacher_no", "id % 5000 as course_no"
    )
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        found = school.foreign_key_report(
            students, spark.range(1, 5000).toDF("teacher_no"), spark.range(5000).toDF("course_no")
        )
        assert found.count() == 200_000 // 5000 - len([i for i in range(0, 200_000, 5000) if i % 3 == 0])
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
