"""Who is likely to leave: people at past dates, what was known of them then, and what they did next.

A snapshot describes everyone employed on a date by numbers known on that date. Whether they
were still employed a year later gives the answers that a logistic regression learns from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.functions.text import dept_key

FEATURES = ["years_employed", "years_in_dept", "n_moves", "pay_to_dept_mean", "years_since_raise", "last_raise"]


def _years(since: str) -> F.Column:
    return F.datediff("day", since) / 365.25


def snapshots(employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame, days: list[dt.date]) -> DataFrame:
    """Everyone employed on each of ``days``: emp_no, day, dept_no, the features and ``left``.

    ``left`` tells whether no spell covers the day one year later. A person in several departments
    counts in the one joined last. Periods that lack an end or run backwards are ignored. All dates
    are handled in one pass: each period is repeated for the dates it covers.
    """
    dates = F.array(*[F.lit(d) for d in days])
    usable = F.col("from_date") <= F.col("to_date")
    a_year_on = lambda d: F.add_months(d, 12)
    spells = dept_emp.filter(usable).select("emp_no", dept_key("dept_no").alias("dept_no"), "from_date", "to_date").distinct()
    # Spells begun by the date; those that end before it count as past moves.
    begun = spells.withColumn("day", F.explode(F.filter(dates, lambda d: F.col("from_date") <= a_year_on(d))))
    known, here = F.col("from_date") <= F.col("day"), F.col("day").between(F.col("from_date"), F.col("to_date"))
    people = begun.groupBy("emp_no", "day").agg(
        F.max(F.when(here, F.struct("from_date", "dept_no"))).alias("spell"),
        (F.count_if(known) - 1).cast("double").alias("n_moves"),
        (~F.bool_or(a_year_on(F.col("day")).between(F.col("from_date"), F.col("to_date")))).alias("left"),
    ).filter("spell is not null")
    paid = salaries.filter(usable & (F.col("salary") > 0)).withColumn("day", F.explode(F.filter(dates, lambda d: F.col("from_date") <= d)))
    order = F.struct("from_date", "salary")
    pay = paid.groupBy("emp_no", "day").agg(F.max(order).alias("now"), F.max(F.when(F.col("to_date") <= F.col("day"), order)).alias("before"))
    joined = people.join(pay, ["emp_no", "day"], "left").join(employees.select("emp_no", "hire_date"), "emp_no")
    joined = joined.select("emp_no", "day", "spell.dept_no", "left", "n_moves", "hire_date", F.col("spell.from_date").alias("joined"), "now", "before")
    means = joined.groupBy("day", "dept_no").agg(F.avg("now.salary").alias("mean"))
    raised = F.col("now.from_date") > F.col("before.from_date")
    return joined.join(means, ["day", "dept_no"]).select(
        "emp_no", "day", "dept_no", "left", "n_moves",
        _years("hire_date").alias("years_employed"), _years("joined").alias("years_in_dept"),
        F.coalesce(F.col("now.salary") / F.col("mean"), F.lit(1.0)).alias("pay_to_dept_mean"),
        F.coalesce(_years("now.from_date"), F.lit(0.0)).alias("years_since_raise"),
        F.coalesce(F.when(raised, F.col("now.salary") / F.col("before.salary") - 1), F.lit(0.0)).alias("last_raise"),
    )


def fit_attrition(past: DataFrame) -> PipelineModel:
    """A logistic regression from the features of past snapshots to whether people left."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", regParam=1e-3, probabilityCol="likely"),
    ]
    return Pipeline(stages=stages).fit(past.withColumn("label", F.col("left").cast("double")))
