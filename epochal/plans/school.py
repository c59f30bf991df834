"""Named jobs over the course database: teachers, courses and students.

Audits of the declared rules (column rules, primary and unique keys, references),
duplicate reports and clean-up, numbering of new teachers, grouping of records that
denote one person, and enrolment summaries. Reference SQL (DuckDB) sits next to each
query with a fixed answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochal.functions.text import email_key, name_key
from epochal.operators import approx, integrity
from epochal.operators.changes import assign_surrogate_keys
from epochal.operators.components import record_components
from epochal.operators.layout import BIRTH_YEAR_RANGES
from epochal.sources.schemas import COURSES_SPEC, STUDENTS_SPEC, TEACHERS_SPEC
from epochal.sources.storage import checkpointed, sized_tasks
from epochal.sources.tables import read_table


def students_per_teacher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student rows per teacher with the teacher's name, for teachers with students."""
    students = read_table(spark, tables_dir, "students")
    teachers = read_table(spark, tables_dir, "teachers")
    return teacher_counts(students, teachers)


def teacher_counts(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Counts per teacher_no (map-side combined, so a teacher with a third of all rows
    is one row per task) joined to every teachers row with that number."""
    counts = students.filter(F.col("teacher_no").isNotNull()).groupBy("teacher_no").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.join(teachers.filter(F.col("teacher_no").isNotNull()), "teacher_no", "inner").select(
        "teacher_no", "teacher_name", "count"
    )


STUDENTS_PER_TEACHER_SQL = """
WITH c AS (SELECT teacher_no, COUNT(*) AS count FROM students WHERE teacher_no IS NOT NULL GROUP BY teacher_no)
SELECT t.teacher_no, t.teacher_name, c.count
FROM c JOIN teachers t ON t.teacher_no = c.teacher_no
"""


def duplicate_student_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student numbers on more than one row, with the row count (column ``dublicate``)."""
    return integrity.duplicate_keys(read_table(spark, tables_dir, "students"), ["student_no"], "dublicate")


DUPLICATE_STUDENT_KEYS_SQL = """
SELECT student_no, COUNT(*) AS dublicate FROM students GROUP BY student_no HAVING COUNT(*) > 1
"""


def duplicate_student_surplus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a student number after its first, numbered from 2."""
    return integrity.duplicate_surplus_rows(read_table(spark, tables_dir, "students"), "student_no")


def student_column_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broken NOT NULL or length rule of students."""
    return integrity.column_rule_violations(read_table(spark, tables_dir, "students"), STUDENTS_SPEC)


STUDENT_COLUMN_RULE_VIOLATIONS_SQL = """
SELECT student_no, 'student_no' AS column_name, 'not_null' AS rule FROM students WHERE student_no IS NULL
UNION ALL SELECT student_no, 'course_no', 'not_null' FROM students WHERE course_no IS NULL
UNION ALL SELECT student_no, 'student_name', 'not_null' FROM students WHERE student_name IS NULL
UNION ALL SELECT student_no, 'student_name', 'max_length' FROM students WHERE length(student_name) > 255
UNION ALL SELECT student_no, 'email', 'max_length' FROM students WHERE length(email) > 65
"""


def teacher_column_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broken NOT NULL or length rule of teachers."""
    return integrity.column_rule_violations(read_table(spark, tables_dir, "teachers"), TEACHERS_SPEC)


TEACHER_COLUMN_RULE_VIOLATIONS_SQL = """
SELECT teacher_no, 'teacher_name' AS column_name, 'not_null' AS rule FROM teachers WHERE teacher_name IS NULL
UNION ALL SELECT teacher_no, 'teacher_name', 'max_length' FROM teachers WHERE length(teacher_name) > 255
UNION ALL SELECT teacher_no, 'phone_no', 'not_null' FROM teachers WHERE phone_no IS NULL
"""


def course_column_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broken NOT NULL or length rule of courses."""
    return integrity.column_rule_violations(read_table(spark, tables_dir, "courses"), COURSES_SPEC)


COURSE_COLUMN_RULE_VIOLATIONS_SQL = """
SELECT course_no, 'course_name' AS column_name, 'not_null' AS rule FROM courses WHERE course_name IS NULL
UNION ALL SELECT course_no, 'course_name', 'max_length' FROM courses WHERE length(course_name) > 255
"""


def student_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or incomplete values of the students key (student_no, birth_date)."""
    return integrity.primary_key_violations(
        read_table(spark, tables_dir, "students"), ["student_no", "birth_date"]
    )


STUDENT_KEY_VIOLATIONS_SQL = """
SELECT student_no, birth_date, COUNT(*) AS n_rows
FROM students GROUP BY student_no, birth_date
HAVING COUNT(*) > 1 OR student_no IS NULL OR birth_date IS NULL
"""


def teacher_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaches of the teachers primary key (teacher_no) and unique phone number."""
    return teacher_key_report(read_table(spark, tables_dir, "teachers"))


def teacher_key_report(teachers: DataFrame) -> DataFrame:
    """Primary-key breaches of teacher_no and unique-key breaches of phone_no:
    key_name, key_value, n_rows."""
    primary = integrity.primary_key_violations(teachers, ["teacher_no"]).select(
        F.lit("teacher_no").alias("key_name"), F.col("teacher_no").alias("key_value"), "n_rows"
    )
    unique = integrity.unique_key_violations(teachers, ["phone_no"]).select(
        F.lit("phone_no").alias("key_name"), F.col("phone_no").cast("long").alias("key_value"), "n_rows"
    )
    return primary.unionByName(unique)


TEACHER_KEY_VIOLATIONS_SQL = """
SELECT 'teacher_no' AS key_name, teacher_no AS key_value, COUNT(*) AS n_rows
FROM teachers GROUP BY teacher_no HAVING COUNT(*) > 1 OR teacher_no IS NULL
UNION ALL
SELECT 'phone_no', CAST(phone_no AS BIGINT), COUNT(*)
FROM teachers WHERE phone_no IS NOT NULL GROUP BY phone_no HAVING COUNT(*) > 1
"""


def course_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated course numbers."""
    return integrity.primary_key_violations(read_table(spark, tables_dir, "courses"), ["course_no"])


COURSE_KEY_VIOLATIONS_SQL = """
SELECT course_no, COUNT(*) AS n_rows FROM courses
GROUP BY course_no HAVING COUNT(*) > 1 OR course_no IS NULL
"""


def student_foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student rows whose teacher or course reference resolves to nothing."""
    students = read_table(spark, tables_dir, "students")
    teachers = read_table(spark, tables_dir, "teachers")
    courses = read_table(spark, tables_dir, "courses")
    return foreign_key_report(students, teachers, courses)


def foreign_key_report(students: DataFrame, teachers: DataFrame, courses: DataFrame) -> DataFrame:
    """Student rows whose teacher or course reference resolves to no parent row, one
    row per broken reference: student_no, teacher_no, course_no, fk.

    A null teacher_no is never an orphan. The parents are joined as stored: with a
    ``distinct`` before the join, adaptive execution could not split a hot teacher.
    """
    rows = students.select("student_no", "teacher_no", "course_no")
    no_teacher = rows.filter(F.col("teacher_no").isNotNull()).join(teachers.select("teacher_no"), "teacher_no", "left_anti")
    no_course = rows.join(courses.select("course_no"), "course_no", "left_anti")
    return no_teacher.withColumn("fk", F.lit("teacher_no")).unionByName(no_course.withColumn("fk", F.lit("course_no"))).select(
        "student_no", "teacher_no", "course_no", "fk"
    )


STUDENT_FOREIGN_KEY_ORPHANS_SQL = """
SELECT student_no, teacher_no, course_no, 'teacher_no' AS fk FROM students s
WHERE teacher_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM teachers t WHERE t.teacher_no = s.teacher_no)
UNION ALL
SELECT student_no, teacher_no, course_no, 'course_no' FROM students s
WHERE NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_no = s.course_no)
"""


def students_per_birth_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of each birth-year partition label, including empty labels."""
    students = read_table(spark, tables_dir, "students")
    ranges = BIRTH_YEAR_RANGES
    counts = students.groupBy(ranges.label("birth_date").alias("part")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    labels = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in ranges.names])).alias("part"))
    return labels.join(counts, "part", "left").select(
        "part", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


STUDENTS_PER_BIRTH_PARTITION_SQL = """
WITH l AS (SELECT * FROM (VALUES ('p0'), ('p1'), ('p2'), ('p3'), ('p4'), ('p5'), ('p6')) v(part)),
s AS (
  SELECT CASE WHEN birth_date IS NULL OR year(birth_date) < 1998 THEN 'p0'
              WHEN year(birth_date) < 1999 THEN 'p1'
              WHEN year(birth_date) < 2000 THEN 'p2'
              WHEN year(birth_date) < 2001 THEN 'p3'
              WHEN year(birth_date) < 2002 THEN 'p4'
              WHEN year(birth_date) < 2003 THEN 'p5'
              ELSE 'p6' END AS part
  FROM students
)
SELECT l.part, COUNT(s.part) AS n_rows FROM l LEFT JOIN s ON s.part = l.part GROUP BY l.part
"""


def read_students_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole students table as stored, ordered by student number."""
    return read_table(spark, tables_dir, "students").orderBy("student_no")


READ_STUDENTS_SORTED_SQL = """
SELECT student_no, teacher_no, course_no, student_name, email, birth_date FROM students ORDER BY student_no
"""


def assign_teacher_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every teachers row, those lacking a number numbered densely above the maximum."""
    return assign_surrogate_keys(read_table(spark, tables_dir, "teachers"), "teacher_no")


def approx_top_courses(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Courses holding at least ``share`` of all enrolment rows, with their row counts."""
    return approx.heavy_hitters(read_table(spark, tables_dir, "students"), "course_no", share)


APPROX_TOP_COURSES_SQL = """
WITH c AS (SELECT course_no, COUNT(*) AS est_rows FROM students GROUP BY course_no)
SELECT course_no, est_rows FROM c WHERE est_rows >= 0.01 * (SELECT SUM(est_rows) FROM c)
"""


def teacher_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teacher numbers grouped transitively by shared number, phone or normalised name;
    group_no is the smallest teacher number of the group."""
    return teacher_groups(read_table(spark, tables_dir, "teachers"))


def teacher_groups(teachers: DataFrame) -> DataFrame:
    """A teachers row is a record; its number, phone and normalised name are its values.

    A record is identified by its three values joined with ``|``: the number and phone
    hold only digits or the null marker ``~``, and the name comes last with an empty
    string for null (a normalised name is never empty), so distinct rows get distinct
    ids.
    """
    rows = teachers.select(
        F.concat_ws(
            "|",
            F.coalesce(F.col("teacher_no").cast("string"), F.lit("~")),
            F.coalesce(F.col("phone_no").cast("string"), F.lit("~")),
            F.coalesce(name_key("teacher_name"), F.lit("")),
        ).alias("item"),
        "teacher_no",
        F.array(
            F.concat(F.lit("n:"), F.col("teacher_no").cast("string")),
            F.concat(F.lit("p:"), F.col("phone_no").cast("string")),
            F.concat(F.lit("m:"), name_key("teacher_name")),
        ).alias("values"),
    )
    links = rows.select("item", F.explode("values").alias("value"))
    records = rows.select("item", F.col("teacher_no").alias("label")).distinct()
    groups = record_components(links, records)
    numbered = rows.filter(F.col("teacher_no").isNotNull()).select("item", "teacher_no").distinct()
    return numbered.join(groups, "item", "inner").groupBy("teacher_no").agg(F.min("label").alias("group_no"))


def student_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student numbers grouped transitively by shared number or normalised e-mail;
    group_no is the smallest student number of the group."""
    students = read_table(spark, tables_dir, "students")
    with sized_tasks(students):
        return checkpointed(student_groups(students.repartition("student_no")))


def student_groups(students: DataFrame) -> DataFrame:
    """A student number is a record; its normalised e-mail addresses are its values."""
    links = students.select(
        F.col("student_no").alias("item"), F.concat(F.lit("e:"), email_key("email")).alias("value")
    )
    records = students.select(F.col("student_no").alias("item"), F.col("student_no").alias("label")).distinct()
    groups = record_components(links, records)
    return groups.select(F.col("item").alias("student_no"), F.col("label").alias("group_no"))
