"""Inserts with all constraints in force, casting, numbering and merging, against plain versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from epochal.operators.changes import assign_surrogate_keys
from epochal.operators.inserts import refused_claims
from epochal.plans import changes, enrolments, loading
from epochal.sources.schemas import COURSES, KEYED_STUDENTS_SPEC, SCHEMAS, STUDENTS, STUDENTS_SPEC, TEACHERS, TEACHERS_SPEC
from epochal.sources.tables import read_table


def day_of(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") else None
    except ValueError:
        return None


def insert_one_by_one(forms, students, teachers, courses):
    """Each batch in turn, as a database would do it."""
    stored = {(s.student_no, s.birth_date) for s in students if s.birth_date}
    inserted, faults = [], []
    for _, batch in groupby(sorted(forms, key=lambda f: f.batch_no), key=lambda f: f.batch_no):
        batch = list(batch)
        keys = [(f.student_no, day_of(f.birth_date)) for f in batch]
        found = []
        for f, key in zip(batch, keys, strict=True):
            own = [("student_name", "not_null")] * (f.student_name is None) + [("student_name", "max_length")] * (len(f.student_name or "") > 255)
            own += [("email", "max_length")] * (len(f.email or "") > 65) + [("birth_date", "bad_date")] * (key[1] is None)
            own += [("teacher_no", "unknown")] * (f.teacher_no is not None and f.teacher_no not in teachers)
            own += [("course_no", "unknown")] * (f.course_no not in courses)
            own += [("student_no", "repeated_key")] * (key[1] is not None and (key in stored or keys.count(key) > 1))
            found += [(f.form_no, f.batch_no, *fault) for fault in own]
        faults += found
        if not found:
            stored.update(keys)
            inserted += [(f.form_no, f.student_no, f.teacher_no, f.course_no, f.student_name, f.email, k[1]) for f, k in zip(batch, keys, strict=True)]
    return inserted, faults


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inserts_in_order_of_batches(spark, data_root, scratch, scale):
    folder = f"{data_root}/{scale}"
    rows = {t: read_table(spark, folder, t).collect() for t in ("enrolment_forms", "students", "teachers", "courses")}
    inserted, faults = insert_one_by_one(rows["enrolment_forms"], rows["students"], {t.teacher_no for t in rows["teachers"]}, {c.course_no for c in rows["courses"]})
    got = enrolments.insert_enrolment_batches(spark, folder, f"{scratch}/a")
    assert got.columns == ["form_no", *STUDENTS.names]
    assert sorted(map(tuple, got.collect())) == sorted(inserted)
    assert sorted(map(tuple, enrolments.enrolment_form_faults(spark, folder, f"{scratch}/a").collect())) == sorted(faults)
    assert changes.read_batch_table(spark, f"{scratch}/a/students", STUDENTS).count() == len(rows["students"]) + len(inserted)


def test_claims_wait_for_earlier_ones(spark):
    claims = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (5, "z"), (6, "c"), (7, "d"), (7, "d"), (8, "d")]
    late = refused_claims(spark.createDataFrame(claims, "owner long, k string"), "owner")
    assert sorted(r.owner for r in late.collect()) == [2, 4, 6, 8]


def test_append_with_keys_and_references_in_force(spark, scratch):
    row = lambda no, teacher=1, day=dt.date(2000, 1, 2): (no, teacher, 5, "Made Up", None, day)
    frame = lambda *rows: spark.createDataFrame(list(rows), STUDENTS)
    parents = {"teacher_no": spark.createDataFrame([(1, "T", 7)], TEACHERS), "course_no": spark.createDataFrame([(5, "C", None, None)], COURSES)}
    changes.create_batch_table(frame(row(1), row(2)), scratch)
    add = lambda batch, name, spec=KEYED_STUDENTS_SPEC: changes.append_batch(scratch, batch, name, spec, parents=parents)
    assert not add(frame(row(3), row(2)), "stored")
    assert not add(frame(row(3), row(3)), "repeated")
    assert not add(frame(row(3), row(4, day=None)), "incomplete")
    assert not add(frame(row(3), row(4, teacher=9)), "unknown")
    assert add(frame(row(3, teacher=None), row(1, day=dt.date(2001, 1, 1))), "good")
    assert add(frame(row(3, teacher=None), row(1, day=dt.date(2001, 1, 1))), "good"), "a rerun is not a repeat"
    assert add(frame(row(2), row(2)), "keyless", STUDENTS_SPEC)
    assert changes.read_batch_table(spark, scratch, STUDENTS).count() == 6


def test_refused_batch_returns_without_its_faults(spark, data_root, scratch):
    rows = [(1, 1, 5, "Made Up", None, None), (2, 1, 5, None, None, None)]
    folder = f"{data_root}/sf0.001"
    table = changes.append_student_batch(spark, folder, spark.createDataFrame(rows, STUDENTS), "b", scratch)
    assert table.count() == read_table(spark, folder, "students").count() + 1


def test_numbers_follow_their_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("place"), F.lit(None).cast("long").alias("no"))
    existing = spark.createDataFrame([(40,), (None,)], "no long")
    for parts in (1, 6):
        numbered = assign_surrogate_keys(rows.repartition(parts), "no", ["place"], existing).collect()
        assert all(r.no == r.place + 41 for r in numbered)


def test_text_is_cast_and_unreadable_values_are_kept_apart(spark, scratch):
    texts = ["2001-02-28", "2001-02-29", "28.2.2001", "2001-2-8", "0000-01-01", "2001-02-28\n", None]
    students = [(str(i), " 7 " if i else "x", 5, "Made Up", None, t) for i, t in enumerate(texts)]
    written = "student_no string, teacher_no string, course_no int, student_name string, email string, birth_date string"
    spark.createDataFrame(students, written).write.parquet(f"{scratch}/raw/students.parquet")
    spark.createDataFrame([], TEACHERS).write.parquet(f"{scratch}/raw/teachers.parquet")
    spark.createDataFrame([], COURSES).write.parquet(f"{scratch}/raw/courses.parquet")
    kinds = {"students": spark.createDataFrame([], written).schema}
    report = {r.table_name: r[1:] for r in loading.load_school_tables(spark, f"{scratch}/raw", f"{scratch}/out", kinds).collect()}
    assert report == {"teachers": (0, 0), "courses": (0, 0), "students": (1, 6)}
    bad = {r.student_no: {(f.column_name, f.rule) for f in r.rules} for r in loading.read_quarantined(spark, f"{scratch}/out", "students", STUDENTS).collect()}
    assert bad[0] == {("teacher_no", "unreadable")}
    assert set(bad) == {0, 1, 2, 3, 4, 5} and all(bad[i] == {("birth_date", "unreadable")} for i in range(1, 6))
    (good,) = read_table(spark, f"{scratch}/out", "students").collect()
    assert tuple(good) == (6, 7, 5, "Made Up", None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_teachers_against_plain_search(spark, data_root, scratch, scale):
    folder = f"{data_root}/{scale}"
    teachers = [tuple(t) for t in read_table(spark, folder, "teachers").collect()]
    students = read_table(spark, folder, "students").collect()
    name = lambda n: re.sub(r"\s+", " ", n or "").strip(" ").lower()
    root = list(range(len(teachers)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holder = {}
    for i, (no, called, phone) in enumerate(teachers):
        for value in [no] * (no is not None) + [(phone, name(called))] * (phone is not None and name(called) != ""):
            root[find(i)] = find(holder.setdefault(value, i))
    numbers = defaultdict(set)
    for i, t in enumerate(teachers):
        numbers[find(i)].add(t[0])
    numbers = [n - {None} for n in numbers.values() if n - {None}]
    taught = defaultdict(int)
    for s in students:
        taught[s.teacher_no] += 1
    got = enrolments.merge_duplicate_teachers(spark, folder, scratch)
    assert sorted(map(tuple, got.collect())) == sorted((min(n), len(n), sum(taught[t] for t in n)) for n in numbers)
    nameless = len({find(i) for i in range(len(teachers))}) - len(numbers)
    written = spark.read.parquet(f"{scratch}/teachers")
    assert written.filter("teacher_no is not null").count() == len(numbers)
    assert written.filter("teacher_no is null").count() <= nameless
    assert spark.read.parquet(f"{scratch}/students").count() == len(students)


def test_specs_and_schemas_agree():
    assert TEACHERS_SPEC.key == () and KEYED_STUDENTS_SPEC.key == ("student_no", "birth_date")
    assert SCHEMAS["enrolment_forms"].names == ["form_no", "batch_no", *STUDENTS.names]
