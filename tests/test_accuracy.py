"""Held-out accuracy of the scoring and matching jobs on planted faults.

The faults are made up for the test: copies of real rows with deliberately corrupted
pay, and re-registrations of real students under new numbers with altered spelling.
"""

from __future__ import annotations

import datetime as dt
import random
from epochal.plans import attrition
from epochal.sources.schemas import DEPT_EMP, EMPLOYEES, SALARIES

PLANTED = 60


def test_attrition_ranks_future_leavers_first(spark, scratch):
    """Made-up staff: the badly paid leave after two to four years, the others stay."""
    rng = random.Random(5)
    day, end = dt.date(2000, 1, 1), dt.date(9999, 1, 1)
    people, spells, pay = [], [], []
    for i in range(3000):
        start = day - dt.timedelta(days=rng.randrange(3000))
        poor = rng.random() < 0.4
        until = start + dt.timedelta(days=rng.randrange(700, 1500)) if poor else end
        people.append((i, "A", "B", start))
        spells.append((i, " D001", start, until))
        pay.append((i, rng.randrange(30, 45) if poor else rng.randrange(50, 90), start, until))
    for name, rows, schema in (("employees", people, EMPLOYEES), ("dept_emp", spells, DEPT_EMP), ("salaries", pay, SALARIES)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    scores = {r.emp_no: r.risk for r in attrition.attrition_risk_scores(spark, scratch, day).collect()}
    here = {s[0]: s[3] <= day + dt.timedelta(days=366) for s in spells if s[2] <= day <= s[3]}
    assert set(scores) == set(here)
    leavers, stayers = ([scores[i] for i, gone in here.items() if gone == kind] for kind in (True, False))
    better = sum(a > b for a in leavers for b in stayers) / (len(leavers) * len(stayers))
    assert better > 0.9
