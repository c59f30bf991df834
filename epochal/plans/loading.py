"""Loading raw files into declared tables, with quarantine, restarts and audits.

A load reads raw Parquet with the declared schema (never inferred) and writes every row
once: rows that break a rule go to the table's quarantine directory with the rules they
break, the rest to its loaded directory, unchanged, exact copies included. Every table
write is committed once: a rerun after a stop skips tables whose write completed and
redoes the others from scratch, so no batch is ever loaded twice. The reported counts
are read back from the written tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochal.operators import integrity
from epochal.operators.inserts import cast_columns
from epochal.operators.layout import write_clustered, write_range_partitioned
from epochal.plans.school import foreign_key_report, students_per_teacher, teacher_key_report
from epochal.sources.schemas import (
    HR_TABLES,
    SCHEMAS,
    SCHOOL_SPECS,
    SCHOOL_TABLES,
    STUDENTS_SPEC,
    TableSpec,
)
from epochal.sources.storage import content_id, fresh_dir, write_parquet_once, write_split_once
from epochal.sources.tables import read_declared, read_table, table_path


RULES = T.ArrayType(
    T.StructType([T.StructField("column_name", T.StringType()), T.StructField("rule", T.StringType())])
)
BROKEN = T.ArrayType(T.StringType())


def _quarantine(out_dir: str, name: str) -> str:
    return table_path(f"{out_dir}/quarantine", name)


def _split_and_write(raw: DataFrame, failures: F.Column, out_dir: str, name: str, loads: list[str], load: F.Column | None = None) -> None:
    """Add the rows that break no rule to the table, the others with their rules to its quarantine.

    Both are stored under the name of the load: ``loads[0]``, or for each row what ``load`` says. A load
    that is already stored is skipped; any other is added. Rows are read and written once, without a
    shuffle; files of the table keep the (empty) list of rules, which its declared schema leaves out.
    """
    tagged = raw.withColumn("rules", failures).drop("_unreadable")
    tagged = tagged.withColumn("_part", F.concat(F.lit(loads[0]) if load is None else load, F.when(F.size("rules") == 0, F.lit("-kept")).otherwise(F.lit("-broken"))))
    targets = {f"{n}-kept": f"{table_path(out_dir, name)}/load={n}" for n in loads}
    write_split_once(tagged, "_part", targets | {f"{n}-broken": f"{_quarantine(out_dir, name)}/load={n}" for n in loads})


def read_quarantined(
    spark: SparkSession, out_dir: str, name: str, schema: T.StructType, rules: T.DataType = RULES
) -> DataFrame:
    """The quarantined rows of table ``name`` with the rules each breaks."""
    full = T.StructType([*schema.fields, T.StructField("rules", rules)])
    return read_declared(spark, _quarantine(out_dir, name), full)


def _report(spark: SparkSession, out_dir: str, names: tuple[str, ...], rules: T.DataType) -> DataFrame:
    """Rows of each table and of its quarantine, counted in the written files."""
    parts = [
        rows.select(F.lit(n).alias("table_name"), F.lit(k).alias("k"))
        for n in names
        for k, rows in enumerate((read_table(spark, out_dir, n), read_quarantined(spark, out_dir, n, SCHEMAS[n], rules)))
    ]
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.count_if(F.col("k") == 0).alias("rows_written"), F.count_if(F.col("k") == 1).alias("rows_quarantined")
    )
    every = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"))
    return every.join(counts, "table_name", "left").fillna(0)


def load_school_tables(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, raw_schemas: dict[str, T.StructType] | None = None
) -> DataFrame:
    """Create and load teachers, courses and students from raw files in ``raw_dir``.

    The tables form a dataset folder that every query can read. Rows breaking a column rule go to
    the folder ``quarantine`` inside it; keys and references are not enforced here. Files that hold other
    types than the tables (dates as text, say) are described by ``raw_schemas``; their values are cast,
    and a row with one that cannot be read is quarantined under the rule ``unreadable``, the value null.
    Returns table_name, rows_written, rows_quarantined, for empty tables too.
    """
    out = out_dir or fresh_dir(spark, "school")
    for name in SCHOOL_TABLES:
        spec, given = SCHOOL_SPECS[name], (raw_schemas or {}).get(name)
        raw = read_declared(spark, table_path(raw_dir, name), given or spec.schema)
        failures = integrity.broken_rules(spec)
        if given:
            raw, unreadable = cast_columns(raw, spec.schema)
            failures = F.array_union(unreadable, F.filter(failures, lambda f: ~F.exists(unreadable, lambda u: u.column_name == f.column_name)))
        # Nothing is stored in a new folder yet, so there the rows need no name of their own.
        _split_and_write(raw, failures, out, name, [content_id(raw) if out_dir else "first"])
    return _report(spark, out, SCHOOL_TABLES, RULES)


LOAD_SCHOOL_TABLES_SQL = """
WITH t AS (
  SELECT 'teachers' AS table_name, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE teacher_name IS NOT NULL AND length(teacher_name) <= 255
                          AND phone_no IS NOT NULL) AS ok
  FROM teachers
  UNION ALL
  SELECT 'courses', COUNT(*), COUNT(*) FILTER (WHERE course_name IS NOT NULL AND length(course_name) <= 255)
  FROM courses
  UNION ALL
  SELECT 'students', COUNT(*),
         COUNT(*) FILTER (WHERE student_no IS NOT NULL AND course_no IS NOT NULL AND student_name IS NOT NULL
                          AND length(student_name) <= 255 AND (email IS NULL OR length(email) <= 65))
  FROM students
)
SELECT table_name, ok AS rows_written, n - ok AS rows_quarantined FROM t
"""


def load_student_deliveries(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the school tables, add each later delivery of students, and count students per teacher.

    Each delivery is a load of its own and is stored once however often the job runs; all new ones are
    written in one pass. The counts come from the stored tables: teacher_no, teacher_name, count.
    """
    out = out_dir or fresh_dir(spark, "school")
    load_school_tables(spark, raw_dir, out)
    deliveries = read_table(spark, raw_dir, "student_deliveries")
    numbers = [f"delivery-{r.delivery_no}" for r in deliveries.select("delivery_no").distinct().collect()]
    if numbers:
        load = F.concat(F.lit("delivery-"), F.col("delivery_no").cast("string"))
        _split_and_write(deliveries, integrity.broken_rules(STUDENTS_SPEC), out, "students", numbers, load)
    return students_per_teacher(spark, out)


LOAD_STUDENT_DELIVERIES_SQL = """
WITH s AS (
  SELECT * FROM students UNION ALL SELECT * EXCLUDE (delivery_no) FROM student_deliveries
), c AS (
  SELECT teacher_no, COUNT(*) AS count FROM s
  WHERE student_no IS NOT NULL AND course_no IS NOT NULL AND student_name IS NOT NULL
    AND length(student_name) <= 255 AND (email IS NULL OR length(email) <= 65)
  GROUP BY teacher_no
)
SELECT t.teacher_no, t.teacher_name, c.count FROM teachers t JOIN c ON c.teacher_no = t.teacher_no
WHERE length(t.teacher_name) <= 255 AND t.phone_no IS NOT NULL
"""


def build_school_database(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end school job: load with quarantine, audit the written tables, and lay
    them out for pruned reads.

    Writes ``tables/<name>`` (loaded rows and quarantine), ``audit/<check>`` (each audit
    result as a table), ``layout/students_by_birth`` (range-partitioned) and
    ``layout/teachers_by_phone`` (clustered). Returns check_name, n_rows.
    """
    out = out_dir or fresh_dir(spark, "school_build")
    tables = f"{out}/tables"
    load_school_tables(spark, raw_dir, tables)
    teachers = read_table(spark, tables, "teachers")
    courses = read_table(spark, tables, "courses")
    students = read_table(spark, tables, "students")
    checks = {
        "student_column_rule_violations": integrity.column_rule_violations(students, STUDENTS_SPEC),
        "teacher_column_rule_violations": integrity.column_rule_violations(teachers, SCHOOL_SPECS["teachers"]),
        "course_column_rule_violations": integrity.column_rule_violations(courses, SCHOOL_SPECS["courses"]),
        "student_key_violations": integrity.primary_key_violations(students, ["student_no", "birth_date"]),
        "teacher_key_violations": teacher_key_report(teachers),
        "course_key_violations": integrity.primary_key_violations(courses, ["course_no"]),
        "student_foreign_key_orphans": foreign_key_report(students, teachers, courses),
        "duplicate_student_keys": integrity.duplicate_keys(students, ["student_no"], "dublicate"),
    }
    for name, df in checks.items():
        write_parquet_once(df, f"{out}/audit/{name}")
    write_range_partitioned(students, "birth_date", f"{out}/layout/students_by_birth")
    write_clustered(teachers, "phone_no", f"{out}/layout/teachers_by_phone")
    parts = [
        spark.read.parquet(f"{out}/audit/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("check_name"), "n_rows"
        )
        for name in checks
    ]
    return reduce(DataFrame.unionByName, parts)


BUILD_SCHOOL_DATABASE_SQL = """
WITH t AS (SELECT * FROM teachers WHERE teacher_name IS NOT NULL AND length(teacher_name) <= 255 AND phone_no IS NOT NULL),
c AS (SELECT * FROM courses WHERE course_name IS NOT NULL AND length(course_name) <= 255),
s AS (SELECT * FROM students WHERE student_no IS NOT NULL AND course_no IS NOT NULL AND student_name IS NOT NULL
      AND length(student_name) <= 255 AND (email IS NULL OR length(email) <= 65))
SELECT 'student_column_rule_violations' AS check_name, CAST(0 AS BIGINT) AS n_rows
UNION ALL SELECT 'teacher_column_rule_violations', 0
UNION ALL SELECT 'course_column_rule_violations', 0
UNION ALL SELECT 'student_key_violations', COUNT(*) FROM (
  SELECT 1 FROM s GROUP BY student_no, birth_date HAVING COUNT(*) > 1 OR birth_date IS NULL)
UNION ALL SELECT 'teacher_key_violations', (SELECT COUNT(*) FROM (
  SELECT 1 FROM t GROUP BY teacher_no HAVING COUNT(*) > 1 OR teacher_no IS NULL))
  + (SELECT COUNT(*) FROM (SELECT 1 FROM t GROUP BY phone_no HAVING COUNT(*) > 1))
UNION ALL SELECT 'course_key_violations', COUNT(*) FROM (
  SELECT 1 FROM c GROUP BY course_no HAVING COUNT(*) > 1 OR course_no IS NULL)
UNION ALL SELECT 'student_foreign_key_orphans',
  (SELECT COUNT(*) FROM s WHERE teacher_no IS NOT NULL AND teacher_no NOT IN (SELECT teacher_no FROM t WHERE teacher_no IS NOT NULL))
  + (SELECT COUNT(*) FROM s WHERE course_no NOT IN (SELECT course_no FROM c))
UNION ALL SELECT 'duplicate_student_keys', COUNT(*) FROM (
  SELECT 1 FROM s GROUP BY student_no HAVING COUNT(*) > 1)
"""


def _period_failures(name: str) -> F.Column:
    """Rules of the HR tables: identifying columns present, periods usable."""
    start = "hire_date" if name == "employees" else "from_date"
    checks = [
        F.when(F.col("emp_no").isNull(), F.lit("null_emp_no")),
        F.when(F.col(start).isNull(), F.lit(f"null_{start}")),
    ]
    if name != "employees":
        checks += [
            F.when(F.col("to_date").isNull(), F.lit("null_to_date")),
            F.when(F.col("from_date") > F.col("to_date"), F.lit("reversed")),
        ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def ingest_hr_history(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the four HR tables from raw files, quarantining rows with a missing person
    or start, or an unusable period. Returns table_name, rows_written, rows_quarantined."""
    out = out_dir or fresh_dir(spark, "hr")
    for name in HR_TABLES:
        raw = read_declared(spark, table_path(raw_dir, name), SCHEMAS[name])
        _split_and_write(raw, _period_failures(name), out, name, [content_id(raw) if out_dir else "first"])
    return _report(spark, out, HR_TABLES, BROKEN)


INGEST_HR_HISTORY_SQL = """
WITH t AS (
  SELECT 'employees' AS table_name, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE emp_no IS NOT NULL AND hire_date IS NOT NULL) AS ok FROM employees
  UNION ALL SELECT 'salaries', COUNT(*), COUNT(*) FILTER (WHERE emp_no IS NOT NULL AND from_date IS NOT NULL
         AND to_date IS NOT NULL AND from_date <= to_date) FROM salaries
  UNION ALL SELECT 'dept_emp', COUNT(*), COUNT(*) FILTER (WHERE emp_no IS NOT NULL AND from_date IS NOT NULL
         AND to_date IS NOT NULL AND from_date <= to_date) FROM dept_emp
  UNION ALL SELECT 'dept_manager', COUNT(*), COUNT(*) FILTER (WHERE emp_no IS NOT NULL AND from_date IS NOT NULL
         AND to_date IS NOT NULL AND from_date <= to_date) FROM dept_manager
)
SELECT table_name, ok AS rows_written, n - ok AS rows_quarantined FROM t
"""


def hr_quarantine_report(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows the HR ingest diverted, per table and broken rule: table_name, rule, n_rows.

    Runs ``ingest_hr_history`` into ``out_dir`` (a no-op for tables already committed
    there) and counts its quarantine; a row breaking two rules counts under both.
    """
    out = out_dir or fresh_dir(spark, "hr")
    ingest_hr_history(spark, raw_dir, out)
    parts = [
        read_quarantined(spark, out, name, SCHEMAS[name], BROKEN)
        .select(F.lit(name).alias("table_name"), F.explode("rules").alias("rule"))
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        for name in HR_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


HR_QUARANTINE_REPORT_SQL = """
WITH r AS (
  SELECT 'employees' AS table_name, 'null_emp_no' AS rule FROM employees WHERE emp_no IS NULL
  UNION ALL SELECT 'employees', 'null_hire_date' FROM employees WHERE hire_date IS NULL
  UNION ALL SELECT t, 'null_emp_no' FROM (
    SELECT 'salaries' AS t, emp_no FROM salaries UNION ALL SELECT 'dept_emp', emp_no FROM dept_emp
    UNION ALL SELECT 'dept_manager', emp_no FROM dept_manager) x WHERE emp_no IS NULL
  UNION ALL SELECT t, 'null_from_date' FROM (
    SELECT 'salaries' AS t, from_date FROM salaries UNION ALL SELECT 'dept_emp', from_date FROM dept_emp
    UNION ALL SELECT 'dept_manager', from_date FROM dept_manager) x WHERE from_date IS NULL
  UNION ALL SELECT t, 'null_to_date' FROM (
    SELECT 'salaries' AS t, to_date FROM salaries UNION ALL SELECT 'dept_emp', to_date FROM dept_emp
    UNION ALL SELECT 'dept_manager', to_date FROM dept_manager) x WHERE to_date IS NULL
  UNION ALL SELECT t, 'reversed' FROM (
    SELECT 'salaries' AS t, from_date, to_date FROM salaries
    UNION ALL SELECT 'dept_emp', from_date, to_date FROM dept_emp
    UNION ALL SELECT 'dept_manager', from_date, to_date FROM dept_manager) x WHERE from_date > to_date
)
SELECT table_name, rule, COUNT(*) AS n_rows FROM r GROUP BY 1, 2
"""
