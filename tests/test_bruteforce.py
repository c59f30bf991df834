"""Queries without a SQL statement of their answer, checked against brute force in
plain Python over small inputs, or against their error bounds."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from epochal.functions.text import email_key
from epochal.operators import approx, integrity
from epochal.operators.changes import assign_surrogate_keys
from epochal.operators.spells import continuous_spells
from epochal.operators.upsert import merge_latest
from epochal.plans import  school
from epochal.sources.schemas import SALARIES, TEACHERS
from epochal.sources.tables import read_table

D = dt.date


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[ra] = rb


def norm_name(s):
    if s is None:
        return None
    n = " ".join(s.split()).lower()
    return n or None


def norm_mail(s):
    if s is None:
        return None
    m = s.strip().lower()
    return m or None


def brute_components(rows, keys_of, number_of):
    uf = UnionFind()
    for i, r in enumerate(rows):
        uf.find(("row", i))
        for k in keys_of(r):
            if k is not None:
                uf.union(("row", i), k)
    best = {}
    for i, r in enumerate(rows):
        n = number_of(r)
        if n is None:
            continue
        root = uf.find(("row", i))
        best[root] = min(best.get(root, n), n)
    out = {}
    for i, r in enumerate(rows):
        n = number_of(r)
        if n is not None:
            out[n] = best[uf.find(("row", i))]
    return out


def test_teacher_groups_match_union_find(spark, data_root):
    teachers = read_table(spark, f"{data_root}/odd", "teachers")
    rows = [tuple(r) for r in teachers.collect()]
    expected = brute_components(
        rows,
        lambda r: [("n", r[0]) if r[0] is not None else None, ("p", r[2]) if r[2] is not None else None,
                   ("m", norm_name(r[1])) if norm_name(r[1]) else None],
        lambda r: r[0],
    )
    got = {r.teacher_no: r.group_no for r in school.teacher_groups(teachers).collect()}
    assert got == expected


def test_teacher_groups_follow_chains(spark):
    # Made-up teachers: 1 and 2 share a phone, 2 and 3 a name, an unnumbered row links 3 and 4.
    rows = [(1, "Ann Lee", 111), (2, " BOB  ray", 111), (3, "bob ray", 222), (None, "x", 222),
            (None, "x", 333), (4, "Cy", 333), (5, "", 444), (6, "", 555), (7, None, None)]
    got = {r.teacher_no: r.group_no for r in school.teacher_groups(spark.createDataFrame(rows, TEACHERS)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7}


def test_student_groups_match_union_find(spark, data_root):
    students = read_table(spark, f"{data_root}/odd", "students")
    rows = [tuple(r) for r in students.select("student_no", "email").collect()]
    expected = brute_components(
        rows, lambda r: [("s", r[0]), ("e", norm_mail(r[1])) if norm_mail(r[1]) else None], lambda r: r[0]
    )
    got = {r.student_no: r.group_no for r in school.student_groups(students).collect()}
    assert got == expected


def brute_spells(periods):
    by_emp = defaultdict(list)
    for e, _, f, t in periods:
        if t is not None and f <= t:
            by_emp[e].append((f, t))
    out = set()
    for e, ps in by_emp.items():
        ps.sort()
        start, end, n = ps[0][0], ps[0][1], 1
        for f, t in ps[1:]:
            if f <= end + dt.timedelta(days=1):
                end, n = max(end, t), n + 1
            else:
                out.add((e, start, end, n))
                start, end, n = f, t, 1
        out.add((e, start, end, n))
    return out


def test_continuous_spells_match_brute_force(spark, data_root):
    salaries = read_table(spark, f"{data_root}/odd", "salaries")
    expected = brute_spells([tuple(r) for r in salaries.collect()])
    got = {tuple(r) for r in continuous_spells(salaries).collect()}
    assert got == expected


def test_continuous_spells_edge_rows(spark):
    rows = [(1, 1, D(2000, 1, 1), D(2000, 1, 10)), (1, 1, D(2000, 1, 11), D(2000, 1, 20)),
            (1, 1, D(2000, 1, 22), D(2000, 1, 22)), (1, 1, D(2000, 1, 5), D(2000, 1, 6)),
            (1, 1, D(2000, 1, 5), D(2000, 1, 6)), (2, 1, D(2000, 1, 1), None), (2, 1, D(2001, 1, 1), D(2000, 1, 1)),
            (3, 1, D(2000, 1, 1), D(9999, 1, 1))]
    got = sorted(tuple(r) for r in continuous_spells(spark.createDataFrame(rows, SALARIES)).collect())
    assert got == [(1, D(2000, 1, 1), D(2000, 1, 20), 4), (1, D(2000, 1, 22), D(2000, 1, 22), 1),
                   (3, D(2000, 1, 1), D(9999, 1, 1), 1)]


def test_surrogate_keys_are_dense_above_the_maximum(spark, data_root):
    teachers = read_table(spark, f"{data_root}/odd", "teachers").repartition(5)
    before = teachers.collect()
    after = assign_surrogate_keys(teachers, "teacher_no").collect()
    top = max(r.teacher_no for r in before if r.teacher_no is not None)
    missing = sum(1 for r in before if r.teacher_no is None)
    new = sorted(r.teacher_no for r in after if r.teacher_no > top)
    assert missing > 0 and new == list(range(top + 1, top + missing + 1))
    assert Counter((r.teacher_name, r.phone_no) for r in before) == Counter((r.teacher_name, r.phone_no) for r in after)
    kept = Counter(r.teacher_no for r in before if r.teacher_no is not None)
    assert Counter(r.teacher_no for r in after if r.teacher_no <= top) == kept


def test_surrogate_keys_without_any_number(spark):
    df = spark.createDataFrame([(None, "a", 1), (None, "a", 1), (None, "b", 2)], TEACHERS)
    assert sorted(r.teacher_no for r in assign_surrogate_keys(df, "teacher_no").collect()) == [1, 2, 3]


def test_surplus_rows_split_large_groups(spark, monkeypatch):
    monkeypatch.setattr(integrity, "SURPLUS_CHUNK", 3)
    df = spark.createDataFrame([(7,)] * 11 + [(8,)] * 2 + [(9,)], "student_no long")
    got = sorted(tuple(r) for r in integrity.duplicate_surplus_rows(df, "student_no").collect())
    assert got == [(7, n) for n in range(2, 12)] + [(8, 2)]


def test_keep_one_per_key_returns_real_rows(spark, data_root):
    students = read_table(spark, f"{data_root}/odd", "students")
    originals = Counter(tuple(r) for r in students.collect())
    kept = integrity.keep_one_per_key(students, "student_no").collect()
    assert len(kept) == len({r.student_no for r in students.collect()})
    assert all(tuple(r) in originals for r in kept)


def test_heavy_hitters_bounds(spark):
    rows = [(1,)] * 50 + [(2,)] * 10 + [(3,)] * 4 + [(k,) for k in range(100, 136)]
    df = spark.createDataFrame(rows, "course_no long")
    got = {r.course_no: r.est_rows for r in approx.heavy_hitters(df, "course_no", 0.05).collect()}
    assert got == {1: 50, 2: 10}


def test_merge_latest_prefers_latest_delivery(spark):
    table = spark.createDataFrame([(1, 10, D(2000, 1, 1), D(2001, 1, 1))], SALARIES)
    deliveries = spark.createDataFrame(
        [(1, 11, D(2000, 1, 1), D(2001, 1, 1), 5), (1, 12, D(2000, 1, 1), D(2001, 1, 1), 9),
         (2, 20, D(2000, 1, 1), None, 1)],
        "emp_no long, salary int, from_date date, to_date date, seq long",
    )
    got = sorted(tuple(r) for r in merge_latest(table, deliveries, ["emp_no", "from_date"], "seq").collect())
    assert got == [(1, 12, D(2000, 1, 1), D(2001, 1, 1)), (2, 20, D(2000, 1, 1), None)]


def test_email_key_normalises(spark):
    df = spark.createDataFrame([(" A@B.org\t",), ("",), (None,)], "email string")
    assert [r[0] for r in df.select(email_key("email")).collect()] == ["a@b.org", None, None]


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_top_courses_bounds_on_data(spark, data_root, share):
    folder = f"{data_root}/sf0.01"
    got = {r.course_no: r.est_rows for r in school.approx_top_courses(spark, folder, share).collect()}
    counts = Counter(r.course_no for r in read_table(spark, folder, "students").select("course_no").collect())
    total = sum(counts.values())
    for c, n in counts.items():
        if n >= share * total:
            assert c in got
        if n < share / 2 * total:
            assert c not in got
    assert all(abs(got[c] - counts[c]) <= 0.001 * total for c in got)


@pytest.mark.parametrize("day", [D(1985, 1, 1), D(1993, 2, 28), D(2000, 6, 15), D(2002, 12, 31), D(2030, 1, 1)])
def test_headcount_history_equals_the_as_of_headcount(spark, data_root, day):
    from epochal.operators import aggregates as agg

    dept_emp = read_table(spark, f"{data_root}/odd", "dept_emp")
    history = agg.headcount_history(dept_emp)
    covering = history.filter((history.valid_from <= day) & (history.valid_to >= day)).select("dept_no", "emp_quantity")
    assert sorted(tuple(r) for r in covering.collect()) == sorted(
        tuple(r) for r in agg.current_headcount(dept_emp, day).collect()
    )
