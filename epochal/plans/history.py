"""How pay, departments and staff changed over time: versions, moves, payroll and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epochal.functions.exact import exact_ratio
from epochal.functions.text import dept_key
from epochal.sources.storage import checkpointed, sized_tasks
from epochal.sources.tables import read_table


def salary_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each salary period with the stretch of arrivals in which it was believed.

    Rows with known_from <= p and known_until null or > p are the history as known at arrival p,
    so a payroll report from before a correction can be reproduced. A null salary withdraws its
    period. Both windows share one shuffle and one sort.
    """
    log = read_table(spark, tables_dir, "salary_log")
    period = Window.partitionBy("emp_no", "from_date").orderBy("load_seq")
    same = F.col("salary").eqNullSafe(F.lag("salary").over(period)) & F.col("to_date").eqNullSafe(
        F.lag("to_date").over(period)
    )
    first = log.withColumn("starts", F.lag("load_seq").over(period).isNull() | ~same).filter("starts")
    return (
        first.withColumn("known_until", F.lead("load_seq").over(period))
        .filter(F.col("salary").isNotNull())
        .select("emp_no", "from_date", "salary", "to_date", F.col("load_seq").alias("known_from"), "known_until")
    )


SALARY_HISTORY_VERSIONS_SQL = """
WITH s AS (
  SELECT *, (SELECT MAX(p.load_seq) FROM salary_log p WHERE p.emp_no = l.emp_no AND p.from_date = l.from_date
             AND p.load_seq < l.load_seq) AS before
  FROM salary_log l
), v AS (
  SELECT s.* FROM s LEFT JOIN salary_log p ON p.load_seq = s.before
  WHERE s.salary IS NOT NULL
    AND (p.load_seq IS NULL OR p.salary IS DISTINCT FROM s.salary OR p.to_date IS DISTINCT FROM s.to_date)
)
SELECT emp_no, from_date, salary, to_date, load_seq AS known_from,
       (SELECT MIN(n.load_seq) FROM salary_log n WHERE n.emp_no = v.emp_no AND n.from_date = v.from_date
        AND n.load_seq > v.load_seq
        AND (n.salary IS DISTINCT FROM v.salary OR n.to_date IS DISTINCT FROM v.to_date)) AS known_until
FROM v
"""


def dept_transfer_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between departments per year: someone leaves one on the day they join the other.

    Spells are first gathered per person and day into sets of departments, so repeated rows
    count once and the join needs no further shuffle.
    """
    spells = read_table(spark, tables_dir, "dept_emp").filter(
        F.coalesce(F.col("from_date") <= F.col("to_date"), F.lit(True))
    )

    def departments(day: str, name: str) -> DataFrame:
        dated = spells.filter(F.col(day).isNotNull() & F.col("dept_no").isNotNull())
        return dated.groupBy("emp_no", F.col(day).alias("day")).agg(F.collect_set(dept_key("dept_no")).alias(name))

    moves = (
        departments("to_date", "left")
        .join(departments("from_date", "joined"), ["emp_no", "day"])
        .select("day", F.explode("left").alias("from_dept"), "joined")
        .select("day", "from_dept", F.explode("joined").alias("to_dept"))
        .filter(F.col("from_dept") != F.col("to_dept"))
    )
    return moves.groupBy(F.year("day").cast("long").alias("year"), "from_dept", "to_dept").agg(
        F.count(F.lit(1)).alias("n_moves")
    )


DEPT_TRANSFER_FLOWS_SQL = """
WITH d AS (
  SELECT emp_no, lower(trim(dept_no)) AS dept_no, from_date, to_date FROM dept_emp
  WHERE from_date IS NULL OR to_date IS NULL OR from_date <= to_date
)
SELECT CAST(year(a.to_date) AS BIGINT) AS year, a.dept_no AS from_dept, b.dept_no AS to_dept,
       COUNT(DISTINCT (a.emp_no, a.to_date)) AS n_moves
FROM d a JOIN d b ON b.emp_no = a.emp_no AND b.from_date = a.to_date AND b.dept_no <> a.dept_no
GROUP BY 1, 2, 3
"""


def dept_payroll_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's total current pay as an effective-dated series.

    Every pair of a spell and an overlapping pay period adds its salary on the first shared day
    and takes it away after the last. These changes are summed per department and day before the
    running totals, so the window sees at most one row per calendar day.
    """
    usable = F.col("from_date") <= F.col("to_date")
    spells = read_table(spark, tables_dir, "dept_emp").filter(usable).select(
        "emp_no", dept_key("dept_no").alias("dept_no"), F.col("from_date").alias("since"), F.col("to_date").alias("until")
    )
    pay = read_table(spark, tables_dir, "salaries").filter(usable)
    first, last = F.greatest("since", "from_date"), F.least("until", "to_date")
    changes = (
        spells.join(pay, "emp_no")
        .filter(first <= last)
        .select(
            "dept_no",
            F.inline(
                F.array(
                    F.struct(first.alias("day"), F.lit(1).alias("pairs"), F.col("salary").cast("long").alias("pay")),
                    F.struct(F.date_add(last, 1).alias("day"), F.lit(-1).alias("pairs"), (-F.col("salary").cast("long")).alias("pay")),
                )
            ),
        )
        .groupBy("dept_no", "day")
        .agg(F.sum("pairs").alias("pairs"), F.coalesce(F.sum("pay"), F.lit(0)).alias("pay"))
        .filter("pairs != 0 or pay != 0")
    )
    days = Window.partitionBy("dept_no").orderBy("day")
    return changes.select(
        "dept_no",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(days), 1).alias("valid_to"),
        F.sum("pairs").over(days).alias("n_pairs"),
        F.sum("pay").over(days).alias("total_salary"),
    ).filter("n_pairs > 0")


DEPT_PAYROLL_HISTORY_SQL = """
WITH p AS (
  SELECT lower(trim(d.dept_no)) AS dept_no, s.salary, greatest(d.from_date, s.from_date) AS f,
         least(d.to_date, s.to_date) AS t
  FROM dept_emp d JOIN salaries s ON s.emp_no = d.emp_no
  WHERE d.from_date <= d.to_date AND s.from_date <= s.to_date
    AND d.from_date <= s.to_date AND s.from_date <= d.to_date
), e AS (
  SELECT dept_no, f AS day, 1 AS n, salary FROM p UNION ALL SELECT dept_no, t + 1, -1, -salary FROM p
), r AS (
  SELECT DISTINCT dept_no, day, SUM(n) OVER w AS n_pairs, SUM(salary) OVER w AS total_salary
  FROM e WINDOW w AS (PARTITION BY dept_no ORDER BY day)
), c AS (
  SELECT * FROM r
  QUALIFY (n_pairs, total_salary) IS DISTINCT FROM LAG((n_pairs, total_salary)) OVER (PARTITION BY dept_no ORDER BY day)
), s AS (
  SELECT dept_no, day AS valid_from, LEAD(day) OVER (PARTITION BY dept_no ORDER BY day) - 1 AS valid_to,
         CAST(n_pairs AS BIGINT) AS n_pairs, CAST(total_salary AS BIGINT) AS total_salary
  FROM c
)
SELECT * FROM s WHERE n_pairs > 0
"""


def hire_cohort_retention(spark: SparkSession, tables_dir: str, last_year: int = 2006) -> DataFrame:
    """Share of the people hired in each year who are employed on each later anniversary.

    A person's spells are turned into the anniversaries they cover, so overlapping spells count
    once; someone hired on 29 February has their anniversary on the 28th in other years.
    """
    people = (
        read_table(spark, tables_dir, "employees")
        .filter(F.year("hire_date") <= last_year)
        .groupBy("emp_no", "hire_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hire_year = F.year("hire_date").cast("long").alias("hire_year")
    years = F.sequence(F.lit(0), F.lit(last_year) - F.year("hire_date"))
    spells = read_table(spark, tables_dir, "dept_emp").select("emp_no", "from_date", "to_date")
    covered = F.filter(
        years, lambda k: F.add_months("hire_date", k * 12).between(F.col("from_date"), F.col("to_date"))
    )
    employed = (
        people.join(spells, "emp_no")
        .select("emp_no", "hire_date", "n", F.explode(covered).alias("k"))
        .distinct()
        .groupBy(hire_year, F.col("k").cast("long").alias("years_since"))
        .agg(F.sum("n").alias("employed"))
    )
    cohorts = people.groupBy(hire_year).agg(F.sum("n").alias("hired")).select(
        "hire_year", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_year) - F.col("hire_year"))).alias("years_since"), "hired"
    )
    counted = cohorts.join(employed, ["hire_year", "years_since"], "left").fillna(0, ["employed"])
    return counted.withColumn("retention", exact_ratio(F.col("employed"), F.col("hired"), 4))


HIRE_COHORT_RETENTION_SQL = """
WITH e AS (
  SELECT ROW_NUMBER() OVER () AS id, emp_no, hire_date, year(hire_date) AS y FROM employees WHERE year(hire_date) <= 2006
), a AS (
  SELECT id, emp_no, y, k, CAST(hire_date + to_years(CAST(k AS INTEGER)) AS DATE) AS day
  FROM e, range(0, 100) r(k) WHERE k <= 2006 - y
), c AS (
  SELECT y, k, COUNT(*) AS hired,
         COUNT(*) FILTER (WHERE id IN (
           SELECT b.id FROM a b JOIN dept_emp d ON d.emp_no = b.emp_no AND b.day BETWEEN d.from_date AND d.to_date
           WHERE b.k = a.k)) AS employed
  FROM a GROUP BY y, k
)
SELECT CAST(y AS BIGINT) AS hire_year, CAST(k AS BIGINT) AS years_since, hired, employed,
       CAST((employed * 20000 + hired) // (2 * hired) AS DOUBLE) / 10000 AS retention
FROM c
"""


def _last_statements(log: DataFrame) -> DataFrame:
    """Each pay period as last stated: emp_no, from_date, salary, to_date."""
    last = log.groupBy("emp_no", "from_date").agg(F.max_by(F.struct("salary", "to_date"), "load_seq").alias("last"))
    return last.select("emp_no", "from_date", "last.*")


def employee_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history of department and pay per person, without conflicts.

    On each day the latest-starting spell and pay period that hold count. Every start, and every day
    after an end, opens a new stretch; equal neighbours are joined again. A person's periods are few,
    so each history is worked out in arrays on one row. Returns emp_no, valid_from, valid_to, dept_no,
    salary.
    """
    log, dept_emp = (read_table(spark, tables_dir, t) for t in ("salary_log", "dept_emp"))
    with sized_tasks(log, dept_emp):
        return checkpointed(_timeline(log.repartition("emp_no"), dept_emp.repartition("emp_no")))


def _timeline(log: DataFrame, dept_emp: DataFrame) -> DataFrame:
    holds = F.col("from_date") <= F.col("to_date")
    pay = _last_statements(log).filter(holds & F.col("salary").isNotNull())
    spells = dept_emp.filter(holds).select("emp_no", "from_date", "to_date", dept_key("dept_no").alias("dept_no")).distinct()
    period = lambda dept, salary: F.struct("from_date", "to_date", dept.alias("dept_no"), salary.alias("salary"))
    both = pay.select("emp_no", period(F.lit(None).cast("string"), F.col("salary")).alias("p")).union(
        spells.select("emp_no", period(F.col("dept_no"), F.lit(None).cast("int")).alias("p"))
    )
    people = both.groupBy("emp_no").agg(F.collect_list("p").alias("periods")).withColumns({
        # Latest start first, then the smallest department: the first that holds on a day counts.
        "spells": F.expr("array_sort(filter(periods, p -> p.dept_no is not null), (a, b) -> case when a.from_date != b.from_date then datediff(b.from_date, a.from_date) when a.dept_no < b.dept_no then -1 when a.dept_no > b.dept_no then 1 else 0 end)"),
        "pays": F.expr("array_sort(filter(periods, p -> p.salary is not null), (a, b) -> datediff(b.from_date, a.from_date))"),
        "days": F.expr("array_sort(array_distinct(flatten(transform(periods, p -> array(p.from_date, date_add(p.to_date, 1))))))"),
    })
    stretches = people.select("emp_no", "spells", "pays", "days", F.posexplode("days").alias("at", "valid_from")).select(
        "emp_no", "valid_from",
        F.expr("date_sub(try_element_at(days, at + 2), 1)").alias("valid_to"),
        F.expr("try_element_at(filter(spells, p -> valid_from between p.from_date and p.to_date), 1).dept_no").alias("dept_no"),
        F.expr("try_element_at(filter(pays, p -> valid_from between p.from_date and p.to_date), 1).salary").alias("salary"),
    )
    person = Window.partitionBy("emp_no").orderBy("valid_from")
    same = F.col("dept_no").eqNullSafe(F.lag("dept_no").over(person)) & F.col("salary").eqNullSafe(F.lag("salary").over(person))
    starts = stretches.withColumn("same", same & F.lag("valid_from").over(person).isNotNull()).withColumn("group", F.count_if(~F.col("same")).over(person))
    return starts.filter("dept_no is not null or salary is not null").groupBy("emp_no", "group").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.first("dept_no").alias("dept_no"), F.first("salary").alias("salary")
    ).drop("group")


EMPLOYEE_TIMELINE_SQL = """
WITH p AS (
  SELECT emp_no, from_date, to_date, salary FROM salary_log
  QUALIFY ROW_NUMBER() OVER (PARTITION BY emp_no, from_date ORDER BY load_seq DESC) = 1
), s AS (SELECT * FROM p WHERE salary IS NOT NULL AND from_date <= to_date),
d AS (SELECT DISTINCT emp_no, lower(trim(dept_no)) AS dept_no, from_date, to_date FROM dept_emp WHERE from_date <= to_date),
b AS (
  SELECT emp_no, from_date AS day FROM s UNION SELECT emp_no, to_date + 1 FROM s
  UNION SELECT emp_no, from_date FROM d UNION SELECT emp_no, to_date + 1 FROM d
), e AS (
  SELECT emp_no, day, LEAD(day) OVER (PARTITION BY emp_no ORDER BY day) - 1 AS until,
         (SELECT arg_max(salary, from_date) FROM s WHERE s.emp_no = b.emp_no AND b.day BETWEEN s.from_date AND s.to_date) AS salary,
         (SELECT first(dept_no ORDER BY from_date DESC, dept_no) FROM d
          WHERE d.emp_no = b.emp_no AND b.day BETWEEN d.from_date AND d.to_date) AS dept_no
  FROM b
), g AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY emp_no ORDER BY day)
            - ROW_NUMBER() OVER (PARTITION BY emp_no, dept_no, salary ORDER BY day) AS run
  FROM e
)
SELECT emp_no, MIN(day) AS valid_from, MAX(until) AS valid_to, dept_no, salary
FROM g WHERE dept_no IS NOT NULL OR salary IS NOT NULL GROUP BY emp_no, dept_no, salary, run
"""


def pay_raises_by_dept_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and median size of pay changes per year and department, on pay as last corrected.

    A change is the step from a person's previous period to the next, in per cent, and belongs to
    every department where the person is on that day. Returns year, dept_no, n_changes, n_raises,
    median_change.
    """
    pay = _last_statements(read_table(spark, tables_dir, "salary_log")).filter("salary > 0 and (to_date is null or to_date >= from_date)")
    before = F.lag("salary").over(Window.partitionBy("emp_no").orderBy("from_date"))
    changes = pay.withColumn("before", before).filter("before is not null").select(
        "emp_no", F.col("from_date").alias("day"), ((F.col("salary") - F.col("before")) * F.lit(100.0) / F.col("before")).alias("size")
    )
    spells = read_table(spark, tables_dir, "dept_emp").filter("from_date <= to_date").select("emp_no", dept_key("dept_no").alias("dept_no"), "from_date", "to_date")
    placed = changes.join(spells, "emp_no").filter("day between from_date and to_date").select("emp_no", "day", "dept_no", "size").distinct()
    return placed.groupBy(F.year("day").cast("long").alias("year"), "dept_no").agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_if(F.col("size") > 0).alias("n_raises"), F.median("size").alias("median_change")
    )


PAY_RAISES_BY_DEPT_YEAR_SQL = """
WITH p AS (
  SELECT emp_no, from_date, to_date, salary FROM salary_log
  QUALIFY ROW_NUMBER() OVER (PARTITION BY emp_no, from_date ORDER BY load_seq DESC) = 1
), c AS (
  SELECT emp_no, from_date AS day, salary, LAG(salary) OVER (PARTITION BY emp_no ORDER BY from_date) AS before
  FROM p WHERE salary > 0 AND (to_date IS NULL OR to_date >= from_date)
), d AS (
  SELECT DISTINCT c.emp_no, c.day, lower(trim(d.dept_no)) AS dept_no,
         (c.salary - c.before) * CAST(100 AS DOUBLE) / c.before AS size
  FROM c JOIN dept_emp d ON d.emp_no = c.emp_no AND c.day BETWEEN d.from_date AND d.to_date
  WHERE c.before IS NOT NULL
)
SELECT year(day) AS year, dept_no, COUNT(*) AS n_changes, COUNT(*) FILTER (WHERE size > 0) AS n_raises,
       median(size) AS median_change
FROM d GROUP BY 1, 2
"""


def payroll_restatements(spark: SparkSession, tables_dir: str, first_year: int = 1985, last_year: int = 2006) -> DataFrame:
    """Each year-end payroll as first stated and as last corrected.

    The first and last statement of every pay period come from one grouping. Returns year, n_first,
    total_first, n_last, total_last.
    """
    stated = F.struct("salary", "to_date")
    periods = read_table(spark, tables_dir, "salary_log").groupBy("emp_no", "from_date").agg(
        F.min_by(stated, "load_seq").alias("first"), F.max_by(stated, "load_seq").alias("last")
    )
    both = periods.select("from_date", F.explode(F.array(F.struct(F.lit(True).alias("early"), "first.*"), F.struct(F.lit(False).alias("early"), "last.*"))).alias("s"))
    # The last year end in a period is that of its last year, or of the year before.
    until = F.year("s.to_date") - F.when((F.month("s.to_date") == 12) & (F.day("s.to_date") == 31), 0).otherwise(1)
    start, end = F.greatest(F.year("from_date"), F.lit(first_year)), F.least(until, F.lit(last_year))
    counted = both.filter(F.col("s.salary").isNotNull() & F.col("s.to_date").isNotNull() & (start <= end)).select(F.explode(F.sequence(start, end)).alias("year"), "s.*")
    pay = F.col("salary").cast("long")
    sums = counted.groupBy("year").agg(
        F.count_if("early").alias("n_first"), F.sum(F.when(F.col("early"), pay)).alias("total_first"),
        F.count_if(~F.col("early")).alias("n_last"), F.sum(F.when(~F.col("early"), pay)).alias("total_last"),
    )
    years = spark.range(first_year, last_year + 1).toDF("year")
    return years.join(sums, "year", "left").fillna(0)


PAYROLL_RESTATEMENTS_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY emp_no, from_date ORDER BY load_seq) AS up,
         ROW_NUMBER() OVER (PARTITION BY emp_no, from_date ORDER BY load_seq DESC) AS down
  FROM salary_log
), y AS (SELECT range AS year FROM range(1985, 2007))
SELECT year, COUNT(*) FILTER (WHERE up = 1 AND emp_no IS NOT NULL) AS n_first,
       CAST(COALESCE(SUM(salary) FILTER (WHERE up = 1), 0) AS BIGINT) AS total_first,
       COUNT(*) FILTER (WHERE down = 1 AND emp_no IS NOT NULL) AS n_last,
       CAST(COALESCE(SUM(salary) FILTER (WHERE down = 1), 0) AS BIGINT) AS total_last
FROM y LEFT JOIN r ON r.salary IS NOT NULL AND make_date(year, 12, 31) BETWEEN r.from_date AND r.to_date
GROUP BY year
"""
