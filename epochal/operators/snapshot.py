"""Point-in-time views of effective-dated tables.

The as-of filter runs on each side before the join, so both scans read only current
rows (the comparisons are pushed into Parquet) and the join shuffles a snapshot, not the
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.functions.temporal import DateLike, is_current
from epochal.functions.text import dept_key


def current_rows(df: DataFrame, as_of: DateLike) -> DataFrame:
    """Rows of a period table that are current at ``as_of``."""
    return df.filter(is_current(as_of))


def current_memberships(dept_emp: DataFrame, as_of: DateLike) -> DataFrame:
    """Current department spells: emp_no, dept_no (normalised), dept_from."""
    return current_rows(dept_emp, as_of).select(
        "emp_no", dept_key("dept_no").alias("dept_no"), F.col("from_date").alias("dept_from")
    )


def current_salaries(salaries: DataFrame, as_of: DateLike) -> DataFrame:
    """Current pay periods: emp_no, salary, salary_from."""
    return current_rows(salaries, as_of).select(
        "emp_no", "salary", F.col("from_date").alias("salary_from")
    )


def current_pairs(dept_emp: DataFrame, salaries: DataFrame, as_of: DateLike) -> DataFrame:
    """Every current spell paired with every current pay period of the same person.

    Repeated rows give repeated pairs, and two rows sharing a boundary day are both
    current on it. Columns: emp_no, dept_no, salary, dept_from, salary_from.
    """
    spells = current_memberships(dept_emp, as_of)
    pay = current_salaries(salaries, as_of)
    return spells.join(pay, "emp_no", "inner").select(
        "emp_no", "dept_no", "salary", "dept_from", "salary_from"
    )
