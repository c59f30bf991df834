"""Maxima with ties, n-th row per group, top-k gaps and the payroll budget cut.

Maxima are compared on exact scaled integers, never on doubles, and are taken with a
scalar subquery (``DataFrame.scalar``): Spark runs it as its own small job and folds the
value into the outer filter, so no row is collected to the driver and no cross join is
planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochal.functions.exact import ratio_units, rescale_units, units_to_double
from epochal.functions.temporal import (
    OPEN_END,
    DateLike,
    as_of_date,
    completed_years,
    days_between,
    years_of_days_units,
)
from epochal.functions.text import dept_key, full_name
from epochal.operators.aggregates import dept_salary_totals
from epochal.operators.snapshot import current_pairs, current_rows, current_salaries


def _current_managers(dept_manager: DataFrame, employees: DataFrame, as_of: DateLike) -> DataFrame:
    """Current manager spells with the person's employees row."""
    spells = current_rows(dept_manager, as_of).select(
        "emp_no", dept_key("dept_no").alias("dept_no"), F.col("from_date").alias("manager_from")
    )
    people = employees.select("emp_no", "first_name", "last_name", "hire_date")
    return spells.join(people, "emp_no", "inner")


def _keep_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals its maximum over ``df``; ties all kept."""
    return df.filter(F.col(col) == df.agg(F.max(col)).scalar())


def senior_managers_by_hire(
    dept_manager: DataFrame, employees: DataFrame, as_of: DateLike
) -> DataFrame:
    """Current manager pairs with the largest days-since-hire / 365 (4 places).

    Columns: emp_no, dept_no, hire_date, first_name, last_name, experience_units.
    """
    pairs = _current_managers(dept_manager, employees, as_of).withColumn(
        "experience_units",
        years_of_days_units(days_between(F.col("hire_date"), as_of_date(as_of)), 4),
    )
    return _keep_max(pairs, "experience_units")


def senior_manager_profiles(
    dept_manager: DataFrame, employees: DataFrame, salaries: DataFrame, as_of: DateLike
) -> DataFrame:
    """The winners of ``senior_managers_by_hire`` with each current salary.

    The maximum is found before salaries are consulted, so a winner without a current
    salary gives no row.
    """
    winners = senior_managers_by_hire(dept_manager, employees, as_of)
    return winners.join(current_salaries(salaries, as_of), "emp_no", "inner")


def whole_year_candidates(
    dept_manager: DataFrame,
    employees: DataFrame,
    as_of: DateLike,
    salaries: DataFrame | None = None,
) -> DataFrame:
    """Current managers whose completed years since hire equal the maximum over all
    employees, managers or not; with ``salaries``, each also paired with a current pay
    period. Adds ``experience`` (completed years)."""
    d = as_of_date(as_of)
    top = employees.agg(F.max(completed_years(F.col("hire_date"), d))).scalar()
    cands = _current_managers(dept_manager, employees, as_of).withColumn(
        "experience", completed_years(F.col("hire_date"), d)
    )
    cands = cands.filter(F.col("experience") == top)
    if salaries is not None:
        cands = cands.join(current_salaries(salaries, as_of), "emp_no", "inner")
    return cands


def first_by(df: DataFrame, *cols: str) -> DataFrame:
    """The single row that sorts first by ``cols``; empty when ``df`` is."""
    return df.orderBy(*[F.col(c).asc() for c in cols]).limit(1)


def manager_tenures(
    dept_manager: DataFrame, employees: DataFrame, salaries: DataFrame, as_of: DateLike
) -> DataFrame:
    """Triples of a current manager spell, the person and a current salary.

    Adds role_days (days since the person's latest current spell began, over their
    triples) and hire_days (days since hire).
    """
    d = as_of_date(as_of)
    triples = _current_managers(dept_manager, employees, as_of).join(
        current_salaries(salaries, as_of), "emp_no", "inner"
    )
    latest = triples.groupBy("emp_no").agg(F.max("manager_from").alias("latest_from"))
    return triples.join(latest, "emp_no", "inner").select(
        "emp_no",
        "last_name",
        "salary",
        "hire_date",
        days_between(F.col("latest_from"), d).alias("role_days"),
        days_between(F.col("hire_date"), d).alias("hire_days"),
    )


def longest_since_hire(tenures: DataFrame) -> DataFrame:
    """Tenure triples with the largest hire_days / 365 at 4 places."""
    scored = tenures.select(
        "*",
        years_of_days_units(F.col("role_days"), 4).alias("role_u"),
        years_of_days_units(F.col("hire_days"), 4).alias("hire_u"),
    )
    best = _keep_max(scored, "hire_u")
    return best.select(
        "emp_no",
        "last_name",
        "salary",
        "hire_date",
        units_to_double(F.col("role_u"), 4).alias("as_manager"),
        units_to_double(F.col("hire_u"), 4).alias("total_experience"),
    )


def longest_in_role(tenures: DataFrame) -> DataFrame:
    """Tenure triples with the largest time in role, taken to 4 and then 2 places."""
    scored = tenures.select(
        "*",
        rescale_units(years_of_days_units(F.col("role_days"), 4), 4, 2).alias("role_u"),
        rescale_units(years_of_days_units(F.col("hire_days"), 4), 4, 2).alias("hire_u"),
    )
    best = _keep_max(scored, "role_u")
    return best.select(
        "emp_no",
        "last_name",
        "salary",
        "hire_date",
        units_to_double(F.col("role_u"), 2).alias("as_manager"),
        units_to_double(F.col("hire_u"), 2).alias("total_experience"),
    )


def succession(dept_manager: DataFrame) -> DataFrame:
    """Manager spells numbered per department by from_date, then emp_no: adds ``seq``.

    Every row takes its own number, so a repeated row takes two places.
    """
    w = Window.partitionBy("dept_no").orderBy(
        F.col("from_date").asc(), F.col("emp_no").asc(), F.col("to_date").asc_nulls_first()
    )
    return dept_manager.withColumn("dept_no", dept_key("dept_no")).withColumn(
        "seq", F.row_number().over(w).cast("long")
    )


def nth_manager(dept_manager: DataFrame, employees: DataFrame, n: int) -> DataFrame:
    """The n-th manager spell of each department with the person's name and hire date.

    Filtering directly on the row number lets Spark cut each department to n rows before
    the shuffle.
    """
    nth = succession(dept_manager).filter(F.col("seq") == n)
    return nth.join(employees, "emp_no", "inner").select(
        "emp_no",
        full_name().alias("full_name"),
        "dept_no",
        F.col("from_date").alias("manager_promotion"),
        "hire_date",
    )


def _dept_mean_units(pairs: DataFrame, scale: int) -> DataFrame:
    """Exact dept mean as 10**-scale units: dept_no, mean_u."""
    return dept_salary_totals(pairs).select(
        "dept_no", ratio_units(F.col("total"), F.col("n"), scale).alias("mean_u")
    )


def _gap_units(salary: F.Column, mean_u4: F.Column) -> F.Column:
    """|salary - mean| at 2 places, half away from zero, from a 4-place mean."""
    return rescale_units(F.abs(salary.cast("long") * 10_000 - mean_u4), 4, 2)


def top_gaps_current(
    dept_emp: DataFrame, salaries: DataFrame, as_of: DateLike, k: int
) -> DataFrame:
    """The k distinct current (emp_no, dept_no, salary) rows furthest from their
    department's current mean; ties by emp_no, dept_no, salary.

    The distinct rows are counted once. Their shuffle serves both the means and the rows that
    are compared with them, so each table is read once; the final top-k is a bounded per-task heap.
    """
    rows = current_pairs(dept_emp, salaries, as_of).groupBy("emp_no", "dept_no", "salary").agg(F.count(F.lit(1)).alias("copies"))
    totals = rows.groupBy("dept_no").agg(F.sum(F.col("salary").cast("long") * F.col("copies")).alias("total"), F.sum("copies").alias("n"))
    means = totals.select("dept_no", ratio_units(F.col("total"), F.col("n"), 4).alias("mean_u"))
    # Rows keep their count: without it they would need a shuffle of their own.
    rows = rows.join(means, "dept_no").filter("copies > 0").withColumn("gap_u", _gap_units(F.col("salary"), F.col("mean_u")))
    return rows.orderBy(
        F.col("gap_u").desc(), F.col("emp_no"), F.col("dept_no"), F.col("salary")
    ).limit(k).select(
        "emp_no",
        "dept_no",
        "salary",
        units_to_double(F.col("mean_u"), 4).alias("avg_salary"),
        units_to_double(F.col("gap_u"), 2).alias("difference"),
    )


def top_gaps_history(
    dept_emp: DataFrame, salaries: DataFrame, as_of: DateLike, k: int
) -> DataFrame:
    """The k spell x salary pairs of all history furthest from the department's current
    mean; one person or repeated rows can fill several places."""
    means = _dept_mean_units(current_pairs(dept_emp, salaries, as_of), 4)
    spells = dept_emp.select("emp_no", dept_key("dept_no").alias("dept_no"))
    pay = salaries.select("emp_no", "salary")
    rows = (
        spells.join(means, "dept_no", "inner")
        .join(pay, "emp_no", "inner")
        .withColumn("gap_u", _gap_units(F.col("salary"), F.col("mean_u")))
    )
    return rows.orderBy(
        F.col("gap_u").desc(), F.col("emp_no"), F.col("dept_no"), F.col("salary")
    ).limit(k).select(
        "emp_no",
        "dept_no",
        "salary",
        units_to_double(F.col("mean_u"), 4).alias("avg_dept"),
        units_to_double(F.col("gap_u"), 2).alias("difference"),
    )


def payroll_cut(
    dept_emp: DataFrame, salaries: DataFrame, as_of: DateLike, budget: int
) -> DataFrame:
    """Current pairs paid lowest first whose cumulative monthly pay stays within budget.

    Monthly pay is salary / 12 at 2 places. Equal pay shares one running total, so the
    pairs are first reduced to one row per (department, monthly pay) with their count;
    the running sum runs over those levels (bounded by the distinct pay values of a
    department, not its head count), and the kept levels join back to the pairs. Equal pairs
    are counted first: that one shuffle serves levels and pairs, so each table is read once.
    Columns: dept_no, emp_no, month_salary, cum_sum.
    """
    pairs = current_pairs(dept_emp, salaries, as_of).select(
        "dept_no", "emp_no", ratio_units(F.col("salary"), F.lit(12), 2, wide=False).alias("pay_u")
    ).filter("dept_no is not null and pay_u is not null").groupBy("dept_no", "emp_no", "pay_u").agg(F.count(F.lit(1)).alias("copies"))
    levels = pairs.groupBy("dept_no", "pay_u").agg(F.sum("copies").alias("c"))
    w = (
        Window.partitionBy("dept_no")
        .orderBy("pay_u")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    kept = levels.select(
        "dept_no", "pay_u", F.sum(F.col("pay_u") * F.col("c")).over(w).alias("cum_u")
    ).filter(F.col("cum_u") <= F.lit(int(budget) * 100))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return pairs.join(kept, ["dept_no", "pay_u"], "inner").withColumn("copy", copies).select(
        "dept_no",
        "emp_no",
        units_to_double(F.col("pay_u"), 2).alias("month_salary"),
        units_to_double(F.col("cum_u"), 2).alias("cum_sum"),
    )


def overlapping_spells(spells: DataFrame) -> DataFrame:
    """Spells of a department that overlap another spell of the same department.

    Two spells overlap when they start on the same day or share more than a boundary
    day (a handover on the day one ends and the next begins is not an overlap). A null
    to_date counts as open. In start order, a spell overlaps an earlier one exactly when
    the latest end before it lies after its start, or the previous spell starts the same
    day, and a later one exactly when the next spell starts before its end or on its
    start day, so windows over each department's spells find them without pairing spells
    (for spells that do not run backwards). Columns: dept_no, emp_no, from_date, to_date (as stored).
    """
    rows = spells.select(
        dept_key("dept_no").alias("dept_no"),
        "emp_no",
        "from_date",
        "to_date",
        F.coalesce("to_date", F.lit(OPEN_END)).alias("_end"),
    )
    w = Window.partitionBy("dept_no").orderBy("from_date", "emp_no", "_end")
    earlier_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    prev_start = F.lag("from_date").over(w)
    next_start = F.lead("from_date").over(w)
    flagged = rows.select(
        "dept_no",
        "emp_no",
        "from_date",
        "to_date",
        (
            (earlier_end > F.col("from_date"))
            | (prev_start == F.col("from_date"))
            | (next_start < F.col("_end"))
            | (next_start == F.col("from_date"))
        ).alias("_overlaps"),
    )
    return flagged.filter(F.col("_overlaps")).drop("_overlaps")
