"""How likely each current employee is to leave within a year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochal.operators.attrition import FEATURES, fit_attrition, snapshots
from epochal.sources.storage import fresh_dir, sized_tasks, write_parquet_once
from epochal.sources.tables import read_table

#: Past dates that the model learns from, each a year before the next.
YEARS = 4


def attrition_risk_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Everyone employed at ``as_of`` with the chance that they leave within a year.

    The model learns from who left after the same day of the four years before. ``as_of`` defaults
    to the last day on which a spell starts: later days say nothing about leaving. Returns emp_no,
    dept_no, risk and the numbers it rests on. Without past leavers, or past stayers, everyone gets the
    share of leavers; an empty table gives an empty result.
    """
    employees, dept_emp, salaries = (read_table(spark, tables_dir, t) for t in ("employees", "dept_emp", "salaries"))
    day = as_of or dept_emp.filter("from_date <= to_date").agg(F.max("from_date")).first()[0] or dt.date(2000, 1, 1)
    days = [day - dt.timedelta(days=365 * k + k // 4) for k in range(YEARS + 1)]
    path = f"{fresh_dir(spark, 'attrition')}/people"
    with sized_tasks(employees, dept_emp, salaries):
        write_parquet_once(snapshots(employees, *(t.repartition("emp_no") for t in (dept_emp, salaries)), days), path)
    people = spark.read.parquet(path)
    past, now = people.filter(F.col("day") < day), people.filter(F.col("day") == day)
    n, left = past.agg(F.count(F.lit(1)), F.count_if("left")).first()
    if 0 < left < n:
        scored = fit_attrition(past).transform(now).withColumn("risk", vector_to_array("likely")[1])
    else:
        scored = now.withColumn("risk", F.lit(left / n if n else 0.0))
    return scored.select("emp_no", "dept_no", "risk", *FEATURES)
