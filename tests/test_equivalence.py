"""The pre-aggregated plans against plain window forms over raw rows.

The library never windows over raw rows (a department would land in one task); these
tests write the naive form with Spark's own RANGE frames and check both agree.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from epochal.functions.exact import exact_mean, ratio_units, units_to_double
from epochal.functions.text import dept_key
from epochal.operators import aggregates as agg
from epochal.operators import ranking
from epochal.operators.snapshot import current_pairs
from epochal.sources.schemas import DEPT_EMP, SALARIES
from epochal.sources.tables import read_table
from tests.helpers import canonical

AS_OF = dt.date(2000, 6, 15)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_running_mean_equals_range_window_over_pairs(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    dept_emp, salaries = read_table(spark, folder, "dept_emp"), read_table(spark, folder, "salaries")
    pairs = dept_emp.select("emp_no", dept_key("dept_no").alias("dept_no")).join(
        salaries.select("emp_no", "salary", F.year("from_date").cast("long").alias("salary_year")), "emp_no", "left"
    )
    w = (
        Window.partitionBy("dept_no")
        .orderBy(F.col("salary_year").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    naive = (
        pairs.select("dept_no", "salary_year", F.sum("salary").over(w).alias("t"), F.count("salary").over(w).alias("n"))
        .distinct()
        .select("dept_no", "salary_year", F.when(F.col("n") > 0, exact_mean(F.col("t"), F.col("n"), 2)).alias("avg_salary"))
    )
    assert canonical(agg.running_dept_year_means(dept_emp, salaries).collect()) == canonical(naive.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_yearly_mean_equals_window_with_distinct(spark, data_root, scale):
    salaries = read_table(spark, f"{data_root}/{scale}", "salaries")
    year = F.year("from_date").cast("long")
    w = Window.partitionBy(year)
    naive = salaries.select(
        year.alias("salary_year"), exact_mean(F.sum("salary").over(w), F.count("salary").over(w), 4).alias("avg_salary")
    ).distinct()
    assert canonical(agg.mean_salary_by_start_year(salaries, 4).collect()) == canonical(naive.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_budget_cut_equals_range_window_over_pairs(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    dept_emp, salaries = read_table(spark, folder, "dept_emp"), read_table(spark, folder, "salaries")
    pay = current_pairs(dept_emp, salaries, AS_OF).select(
        "dept_no", "emp_no", ratio_units(F.col("salary"), F.lit(12), 2, wide=False).alias("u")
    )
    w = Window.partitionBy("dept_no").orderBy("u").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for budget in (50_000, 500_000):
        naive = (
            pay.select("dept_no", "emp_no", "u", F.sum("u").over(w).alias("cu"))
            .filter(F.col("cu") <= budget * 100)
            .select("dept_no", "emp_no", units_to_double(F.col("u"), 2).alias("m"), units_to_double(F.col("cu"), 2).alias("c"))
        )
        got = ranking.payroll_cut(dept_emp, salaries, AS_OF, budget)
        assert canonical(got.collect()) == canonical(naive.collect())


@pytest.mark.parametrize("seed", range(4))
def test_budget_cut_matches_brute_force_with_ties(spark, seed):
    rng = random.Random(seed)
    open_end = dt.date(9999, 1, 1)
    spells, pay = [], []
    for e in range(60):
        dept = f"d{rng.randint(1, 3)}"
        spells.append((e, dept, dt.date(1990, 1, 1), open_end))
        if rng.random() < 0.1:
            spells.append((e, dept, dt.date(1990, 1, 1), open_end))
        pay.append((e, rng.choice([12000, 24000, 24012, 36000, 1200000]), dt.date(1990, 1, 1), open_end))
    budget = rng.choice([3000, 10000, 40000])
    got = ranking.payroll_cut(spark.createDataFrame(spells, DEPT_EMP), spark.createDataFrame(pay, SALARIES), AS_OF, budget)

    salary = {e: s for e, s, _, _ in pay}
    rows = defaultdict(list)
    for e, dept, _, _ in spells:
        rows[dept].append((e, (salary[e] * 200 + 12) // 24))
    expected = []
    for dept, members in rows.items():
        for e, u in members:
            total = sum(v for _, v in members if v <= u)
            if total <= budget * 100:
                expected.append((dept, e, u / 100, total / 100))
    assert canonical(got.collect()) == canonical(expected)
