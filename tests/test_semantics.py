"""Hand-built cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epochal.functions.exact import exact_mean, ratio_units
from epochal.functions.temporal import completed_years, years_of_days, years_of_days_twice
from epochal.operators import aggregates as agg
from epochal.operators import ranking
from epochal.operators.snapshot import current_pairs
from epochal.sources.schemas import DEPT_EMP, EMPLOYEES, SALARIES

D = dt.date
OPEN = D(9999, 1, 1)


def salaries_df(spark, rows):
    return spark.createDataFrame(rows, SALARIES)


def dept_emp_df(spark, rows):
    return spark.createDataFrame(rows, DEPT_EMP)


def employees_df(spark, rows):
    return spark.createDataFrame(rows, EMPLOYEES)


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(201, 200), (1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 2)], "s long, n long"
    )
    got = [r[0] for r in df.select(exact_mean(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [1.01, 1.01, -1.01, 0.33, 0.67, None, None]


def test_ratio_units_for_large_sums(spark):
    big = 10**17 + 5
    df = spark.createDataFrame([(big, 10)], "s long, n long")
    assert df.select(ratio_units(F.col("s"), F.col("n"), 0)).first()[0] == 10**16 + 1


def test_day_ratios_and_double_rounding(spark):
    df = spark.createDataFrame([(365,), (1,), (182,), (3652,)], "d int")
    assert [r[0] for r in df.select(years_of_days(F.col("d"))).collect()] == [1.0, 0.0027, 0.4986, 10.0055]
    # 0.4986 at 4 places goes to 0.50 at 2 places; 10.0055 to 10.01.
    assert [r[0] for r in df.select(years_of_days_twice(F.col("d"))).collect()] == [1.0, 0.0, 0.5, 10.01]


def test_completed_years_across_29_february(spark):
    df = spark.createDataFrame(
        [(D(2000, 2, 29), D(2001, 2, 28)), (D(2000, 2, 29), D(2001, 3, 1)), (D(1999, 12, 31), D(2000, 1, 1)),
         (D(1990, 1, 1), D(2000, 1, 1))],
        "a date, b date",
    )
    assert [r[0] for r in df.select(completed_years(F.col("a"), F.col("b"))).collect()] == [0, 1, 0, 10]


def test_boundary_day_pairs_both_and_null_end_never(spark):
    de = dept_emp_df(spark, [(1, " D001", D(1990, 1, 1), D(2000, 6, 15)), (1, "d002", D(2000, 6, 15), OPEN),
                             (2, "d001", D(1990, 1, 1), None), (3, "d001", D(2001, 1, 1), D(1999, 1, 1))])
    sal = salaries_df(spark, [(1, 100, D(2000, 1, 1), D(2000, 6, 15)), (1, 200, D(2000, 6, 15), OPEN),
                              (2, 300, D(1990, 1, 1), OPEN), (3, 400, D(1990, 1, 1), OPEN)])
    pairs = current_pairs(de, sal, D(2000, 6, 15))
    got = sorted((r.dept_no, r.salary) for r in pairs.collect())
    assert got == [("d001", 100), ("d001", 200), ("d002", 100), ("d002", 200)]


def test_cut_off_and_no_cut_off_differ(spark):
    sal = salaries_df(spark, [(1, 100, D(2004, 5, 1), OPEN), (1, 301, D(2005, 1, 1), OPEN), (2, 200, D(2004, 1, 1), None)])
    before = agg.mean_salary_by_start_year(sal, 2, before_year=2005).collect()
    every = agg.mean_salary_by_start_year(sal, 4).collect()
    assert [tuple(r) for r in before] == [(2004, 150.0)]
    assert [tuple(r) for r in every] == [(2004, 150.0), (2005, 301.0)]


def test_running_mean_is_cumulative_and_unpaid_row_is_null(spark):
    de = dept_emp_df(spark, [(1, "d1", D(1990, 1, 1), OPEN), (2, "d1", D(1990, 1, 1), OPEN), (9, "d1", D(1990, 1, 1), OPEN)])
    sal = salaries_df(spark, [(1, 100, D(1990, 1, 1), OPEN), (1, 100, D(1991, 1, 1), OPEN), (2, 400, D(1991, 1, 1), OPEN)])
    running = {(r.dept_no, r.salary_year): r.avg_salary for r in agg.running_dept_year_means(de, sal).collect()}
    plain = {(r.dept_no, r.salary_year): r.avg_salary for r in agg.dept_year_means(de, sal).collect()}
    assert running == {("d1", None): None, ("d1", 1990): 100.0, ("d1", 1991): 200.0}
    assert plain == {("d1", 1990): 100.0, ("d1", 1991): 250.0}


def test_mover_counts_in_both_departments_every_year(spark):
    de = dept_emp_df(spark, [(1, "d1", D(1990, 1, 1), D(1995, 1, 1)), (1, "d2", D(1995, 1, 1), OPEN)])
    sal = salaries_df(spark, [(1, 100, D(1990, 1, 1), D(1995, 1, 1)), (1, 300, D(1995, 1, 1), OPEN)])
    plain = sorted(tuple(r) for r in agg.dept_year_means(de, sal).collect())
    assert plain == [("d1", 1990, 100.0), ("d1", 1995, 300.0), ("d2", 1990, 100.0), ("d2", 1995, 300.0)]


def test_budget_ties_share_one_running_total(spark):
    de = dept_emp_df(spark, [(e, "d1", D(1990, 1, 1), OPEN) for e in (1, 2, 3, 4)])
    # Monthly pay 1, 2, 2 and 10: running totals 1, 5, 5, 15.
    sal = salaries_df(spark, [(1, 12, D(1990, 1, 1), OPEN), (2, 24, D(1990, 1, 1), OPEN),
                              (3, 24, D(1990, 1, 1), OPEN), (4, 120, D(1990, 1, 1), OPEN)])
    rows = lambda budget: sorted((r.emp_no, r.cum_sum) for r in ranking.payroll_cut(de, sal, D(2000, 1, 1), budget).collect())
    assert rows(4) == [(1, 1.0)]
    assert rows(5) == [(1, 1.0), (2, 5.0), (3, 5.0)]
    assert rows(15) == [(1, 1.0), (2, 5.0), (3, 5.0), (4, 15.0)]


def test_whole_year_senior_manager_can_be_empty(spark):
    dm = dept_emp_df(spark, [(1, "d1", D(1995, 1, 1), OPEN)])
    emp = employees_df(spark, [(1, "A", "B", D(1990, 1, 1)), (2, "C", "D", D(1988, 6, 1))])
    assert ranking.whole_year_candidates(dm, emp, D(2000, 1, 1)).count() == 0
    emp2 = employees_df(spark, [(1, "A", "B", D(1990, 1, 1)), (2, "C", "D", D(1990, 6, 1))])
    assert [r.emp_no for r in ranking.whole_year_candidates(dm, emp2, D(2000, 1, 1)).collect()] == [1]


def test_nth_manager_counts_repeated_rows(spark):
    dm = dept_emp_df(spark, [(1, "d1", D(1990, 1, 1), D(1991, 1, 1)), (1, "d1", D(1990, 1, 1), D(1991, 1, 1)),
                             (2, "d1", D(1991, 1, 1), OPEN), (3, "d2", D(1990, 1, 1), OPEN)])
    emp = employees_df(spark, [(1, None, "X", D(1980, 1, 1)), (2, "B", "Y", D(1981, 1, 1)), (3, "C", "Z", D(1982, 1, 1))])
    second = ranking.nth_manager(dm, emp, 2).collect()
    assert [(r.emp_no, r.dept_no, r.full_name) for r in second] == [(1, "d1", "X")]
    third = ranking.nth_manager(dm, emp, 3).collect()
    assert [(r.emp_no, r.full_name) for r in third] == [(2, "B Y")]


def test_senior_manager_ties_and_missing_salary(spark):
    dm = dept_emp_df(spark, [(1, "d1", D(1995, 1, 1), OPEN), (2, "d2", D(1995, 1, 1), OPEN), (3, "d3", D(1995, 1, 1), OPEN)])
    emp = employees_df(spark, [(1, "A", "B", D(1985, 1, 1)), (2, "C", "D", D(1985, 1, 1)), (3, "E", "F", D(1986, 1, 1))])
    sal = salaries_df(spark, [(1, 10, D(1995, 1, 1), OPEN), (3, 30, D(1995, 1, 1), OPEN)])
    winners = ranking.senior_managers_by_hire(dm, emp, D(2000, 1, 1))
    assert sorted(r.emp_no for r in winners.collect()) == [1, 2]
    profiles = ranking.senior_manager_profiles(dm, emp, sal, D(2000, 1, 1))
    assert [r.emp_no for r in profiles.collect()] == [1]


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_gap_history_allows_repeats(spark, k):
    de = dept_emp_df(spark, [(1, "d1", D(1990, 1, 1), OPEN), (2, "d1", D(1990, 1, 1), OPEN)])
    sal = salaries_df(spark, [(1, 100, D(1990, 1, 1), OPEN), (1, 1, D(1980, 1, 1), D(1981, 1, 1)),
                              (1, 1, D(1980, 1, 1), D(1981, 1, 1)), (2, 300, D(1990, 1, 1), OPEN)])
    rows = ranking.top_gaps_history(de, sal, D(2000, 1, 1), k).collect()
    assert [(r.emp_no, r.salary, r.avg_dept, r.difference) for r in rows][:3] == [
        (1, 1, 200.0, 199.0), (1, 1, 200.0, 199.0), (1, 100, 200.0, 100.0)
    ][:k]


def test_exact_mean_agrees_with_decimal_rounding(spark):
    # Means within the exact range of the helpers: below 2**53 units at every scale.
    import random
    from decimal import ROUND_HALF_UP, Decimal, getcontext

    getcontext().prec = 60

    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        n = rng.choice([1, 2, 3, 7, 12, 365, 1000, rng.randint(1, 10**9)])
        s = rng.choice([rng.randint(-(10**6), 10**6), rng.randint(0, 10**11), n * 1005 // 1000])
        rows.append((s, n))
    rows += [(2005, 2000), (-2005, 2000), (1, 200), (-1, 200), (0, 5)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = df.select("s", "n", *[exact_mean(F.col("s"), F.col("n"), k).alias(f"m{k}") for k in (0, 2, 4)]).collect()
    for r in got:
        for k in (0, 2, 4):
            scaled = Decimal(r.s) * Decimal(10) ** k / Decimal(r.n)
            expected = float(scaled.to_integral_value(rounding=ROUND_HALF_UP) / Decimal(10) ** k)
            assert r[f"m{k}"] == expected, (r.s, r.n, k)


def test_completed_years_agree_with_anniversaries(spark):
    import random

    rng = random.Random(11)
    start = D(1984, 1, 1)
    pairs = []
    for _ in range(2000):
        a = start + dt.timedelta(days=rng.randint(0, 9000))
        b = a + dt.timedelta(days=rng.randint(0, 12000))
        pairs.append((a, b))
    pairs += [(D(2000, 2, 29), D(2004, 2, 28)), (D(2000, 2, 29), D(2004, 2, 29)), (D(2000, 2, 29), D(2001, 3, 1))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", completed_years(F.col("a"), F.col("b")).alias("y")).collect()

    def anniversaries(a, b):
        years = b.year - a.year
        return years - (1 if (b.month, b.day) < (a.month, a.day) else 0)

    assert all(r.y == anniversaries(r.a, r.b) for r in got)


def test_longest_since_hire_and_longest_in_role_can_differ(spark):
    # Person 1 was hired first but became a manager last; person 2 has led longest.
    dm = dept_emp_df(spark, [(1, "d1", D(1999, 1, 1), OPEN), (2, "d2", D(1990, 1, 1), OPEN),
                             (2, "d2", D(1990, 1, 4), OPEN)])
    emp = employees_df(spark, [(1, "A", "B", D(1980, 1, 1)), (2, "C", "D", D(1988, 1, 1))])
    sal = salaries_df(spark, [(1, 10, D(1999, 1, 1), OPEN), (2, 20, D(1990, 1, 1), OPEN)])
    tenures = ranking.manager_tenures(dm, emp, sal, D(2000, 1, 1))
    by_hire = ranking.longest_since_hire(tenures).collect()
    in_role = ranking.longest_in_role(tenures).collect()
    assert {r.emp_no for r in by_hire} == {1}
    # Both of person 2's spells are triples; the latest start (1990-01-04) sets the role
    # time: 3649 days / 365 = 9.99726, 9.9973 at four places, then 10.00 at two.
    assert [(r.emp_no, r.as_manager) for r in in_role] == [(2, 10.0), (2, 10.0)]


def test_name_key_collapses_every_kind_of_white_space(spark):
    from epochal.functions.text import name_key

    rows = [(" Ana  Kor ",), ("ana\tkor",), ("ANA \n KOR",), ("Ana Kor",), ("   ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "n string")
    assert [r[0] for r in df.select(name_key("n")).collect()] == ["ana kor"] * 4 + [None, None, None]
