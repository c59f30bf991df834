"""Means, counts and cumulative means over salary and department history.

Scale notes. Every grouping here has few, very large groups (a department, a year), so
nothing is windowed over raw rows: rows are first reduced with partial (map-side)
aggregation to one row per group and task, and any window runs over those totals only.
Salary history is paired with spells on emp_no alone. Spells are reduced to one row per
(emp_no, dept_no) with their number; salaries are shuffled once, for the join, since few
people have two pay periods starting in one year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochal.functions.exact import exact_mean
from epochal.functions.temporal import DateLike
from epochal.functions.text import dept_key
from epochal.operators.snapshot import current_memberships, current_pairs


def salary_year() -> F.Column:
    return F.year("from_date").cast("long")


def mean_salary_by_start_year(
    salaries: DataFrame, scale: int, before_year: int | None = None
) -> DataFrame:
    """Mean salary per calendar year of from_date: salary_year, avg_salary.

    A cut-off keeps years strictly before ``before_year``; it is written as a date range
    so the scan can skip row groups.
    """
    rows = salaries
    if before_year is not None:
        rows = rows.filter(F.col("from_date") < F.lit(dt.date(before_year, 1, 1)))
    return (
        rows.groupBy(salary_year().alias("salary_year"))
        .agg(F.sum("salary").alias("total"), F.count(F.lit(1)).alias("n"))
        .select("salary_year", exact_mean(F.col("total"), F.col("n"), scale).alias("avg_salary"))
        .orderBy("salary_year")
    )


def mean_salary_by_dept(pairs: DataFrame, scale: int = 2) -> DataFrame:
    """Mean salary per dept_no over (dept_no, salary) pairs: dept_no, avg_salary."""
    return (
        pairs.groupBy("dept_no")
        .agg(F.sum("salary").alias("total"), F.count(F.lit(1)).alias("n"))
        .select("dept_no", exact_mean(F.col("total"), F.col("n"), scale).alias("avg_salary"))
    )


def dept_salary_totals(pairs: DataFrame) -> DataFrame:
    """Integer sum and count of salary per dept_no: dept_no, total, n."""
    return pairs.groupBy("dept_no").agg(
        F.sum("salary").alias("total"), F.count(F.lit(1)).alias("n")
    )


def current_dept_means(
    dept_emp: DataFrame, salaries: DataFrame, as_of: DateLike, scale: int = 2
) -> DataFrame:
    """Mean current salary of each department's current members, ordered by dept_no."""
    return mean_salary_by_dept(current_pairs(dept_emp, salaries, as_of), scale).orderBy("dept_no")


def _spell_counts(dept_emp: DataFrame) -> DataFrame:
    """Spells per (emp_no, normalised dept_no), copies counted: emp_no, dept_no, spells."""
    return dept_emp.groupBy("emp_no", dept_key("dept_no").alias("dept_no")).agg(
        F.count(F.lit(1)).alias("spells")
    )


def dept_year_totals(dept_emp: DataFrame, salaries: DataFrame, keep_unpaid: bool) -> DataFrame:
    """Sum and count of salary over spell x salary pairs per (dept_no, salary_year).

    Pairs join on emp_no alone, ignoring dates, so a person who moved counts in every
    department in every year. With ``keep_unpaid`` a spell of someone without salary rows
    forms one pair with a null year and null salary (total null, n 0).
    """
    spells = _spell_counts(dept_emp)
    pay = salaries.select("emp_no", salary_year().alias("salary_year"), "salary", F.lit(1).alias("n"))
    joined = spells.join(pay, "emp_no", "left" if keep_unpaid else "inner")
    return joined.groupBy("dept_no", "salary_year").agg(
        F.sum(F.col("salary") * F.col("spells")).alias("total"),
        F.coalesce(F.sum(F.col("n") * F.col("spells")), F.lit(0)).alias("n"),
    )


def dept_year_means(dept_emp: DataFrame, salaries: DataFrame, scale: int = 2) -> DataFrame:
    """Plain mean per department and salary start year: dept_no, salary_year, avg_salary."""
    totals = dept_year_totals(dept_emp, salaries, keep_unpaid=False)
    return totals.select(
        "dept_no",
        "salary_year",
        exact_mean(F.col("total"), F.col("n"), scale).alias("avg_salary"),
    ).orderBy("dept_no", "salary_year")


def running_dept_year_means(
    dept_emp: DataFrame, salaries: DataFrame, keep_unpaid: bool = True, scale: int = 2
) -> DataFrame:
    """Cumulative mean of each department's pairs up to and including each year.

    The window runs over one row per (dept_no, year), never over raw pairs, so a frame
    of rows equals the frame of values. The null year sorts first and carries no
    salary, so its mean is null.
    """
    totals = dept_year_totals(dept_emp, salaries, keep_unpaid)
    w = (
        Window.partitionBy("dept_no")
        .orderBy(F.col("salary_year").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = totals.select(
        "dept_no",
        "salary_year",
        F.sum("total").over(w).alias("cum_total"),
        F.sum("n").over(w).alias("cum_n"),
    )
    return running.select(
        "dept_no",
        "salary_year",
        F.when(
            F.col("cum_n") > 0, exact_mean(F.col("cum_total"), F.col("cum_n"), scale)
        ).alias("avg_salary"),
    )


def current_headcount(dept_emp: DataFrame, as_of: DateLike) -> DataFrame:
    """Current membership rows per department (rows, not people): dept_no, emp_quantity."""
    return current_memberships(dept_emp, as_of).groupBy("dept_no").agg(
        F.count(F.lit(1)).alias("emp_quantity")
    )


def large_departments(dept_emp: DataFrame, as_of: DateLike, more_than: int) -> DataFrame:
    """Departments with strictly more than ``more_than`` current rows."""
    return current_headcount(dept_emp, as_of).filter(F.col("emp_quantity") > more_than)


def arrivals_by_year(dept_emp: DataFrame) -> DataFrame:
    """Spells starting per year and department: year, dept_no, quantity."""
    return dept_emp.groupBy(
        F.year("from_date").cast("long").alias("year"), dept_key("dept_no").alias("dept_no")
    ).agg(F.count(F.lit(1)).alias("quantity"))


def headcount_at_year_ends(dept_emp: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Rows current on 31 December of each year in a range: year, dept_no, emp_quantity.

    A row is current on Y-12-31 for every Y from the year of from_date up to the year of
    to_date (one less unless to_date is itself 31 December). Each row therefore becomes
    two change events, +1 at its first year and -1 after its last; a running sum of the
    events per department, over one row per (department, year of change), gives the
    count, and each constant stretch is expanded over its years (at most the length of
    the range). No row is ever paired with a calendar.
    """
    last_cur = F.year("to_date") - F.when(
        (F.month("to_date") == 12) & (F.dayofmonth("to_date") == 31), 0
    ).otherwise(1)
    spans = (
        dept_emp.filter(F.col("to_date").isNotNull() & (F.col("from_date") <= F.col("to_date")))
        .select(
            dept_key("dept_no").alias("dept_no"),
            F.greatest(F.year("from_date"), F.lit(first_year)).alias("y0"),
            F.least(last_cur, F.lit(last_year)).alias("y1"),
        )
        .filter(F.col("y0") <= F.col("y1"))
    )
    events = spans.select(
        "dept_no",
        F.explode(
            F.array(
                F.struct(F.col("y0").alias("year"), F.lit(1).alias("delta")),
                F.struct((F.col("y1") + 1).alias("year"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).groupBy("dept_no", F.col("e.year").alias("year")).agg(F.sum("e.delta").alias("delta"))
    w = Window.partitionBy("dept_no").orderBy("year")
    stretches = events.select(
        "dept_no",
        "year",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
        F.lead("year").over(w).alias("next_year"),
    ).filter((F.col("n") > 0) & (F.col("year") <= last_year))
    years = stretches.select(
        F.explode(
            F.sequence(
                F.col("year"),
                F.least(F.coalesce(F.col("next_year") - 1, F.lit(last_year)), F.lit(last_year)),
            )
        ).alias("year"),
        "dept_no",
        "n",
    )
    return years.select(
        F.col("year").cast("long").alias("year"),
        "dept_no",
        F.col("n").cast("long").alias("emp_quantity"),
    )


def headcount_history(dept_emp: DataFrame) -> DataFrame:
    """Current membership rows per department as an effective-dated series.

    One row per department and stretch of days with an unchanged positive count:
    dept_no, valid_from, valid_to (both included; the last stretch of open spells ends
    on 9999-01-01) and emp_quantity. Each usable spell becomes +1 on from_date and -1 on
    the day after to_date; per (department, day) sums are combined map-side, and the
    running count is windowed per department over its change days only, a number
    bounded by the calendar, not by the head count.
    """
    usable = dept_emp.filter(F.col("to_date").isNotNull() & (F.col("from_date") <= F.col("to_date")))
    events = usable.select(
        dept_key("dept_no").alias("dept_no"),
        F.explode(
            F.array(
                F.struct(F.col("from_date").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add("to_date", 1).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).groupBy("dept_no", F.col("e.day").alias("day")).agg(F.sum("e.delta").alias("delta"))
    w = Window.partitionBy("dept_no").orderBy("day")
    stretches = events.select(
        "dept_no",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(w), 1).alias("valid_to"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
    )
    return stretches.filter(F.col("n") > 0).select(
        "dept_no", "valid_from", "valid_to", F.col("n").cast("long").alias("emp_quantity")
    )
