"""Enrolment work on the course database: inserts with all constraints in force, new teachers,
merged teachers, staffing and course recommendations.

Inserts never change a table in place: accepted rows become a new batch of the stored table,
refused ones go to a side table with their faults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochal.functions.text import name_key
from epochal.operators import integrity
from epochal.operators.changes import assign_surrogate_keys
from epochal.operators.components import record_components
from epochal.operators.inserts import day_from_text, refused_claims, stored_keys, unknown_values
from epochal.plans.changes import BATCH_COL, create_batch_table
from epochal.sources.schemas import ENROLMENT_FORMS, STUDENTS, STUDENTS_SPEC, TEACHER_APPLICATIONS, TEACHERS, TEACHERS_SPEC
from epochal.sources.storage import fresh_dir, write_parquet_once
from epochal.sources.tables import read_declared, read_table

_FAULTS = T.ArrayType(T.StructType([T.StructField("column_name", T.StringType()), T.StructField("rule", T.StringType())]))
_KEY = ["student_no", "day"]


def _fault(column: str, rule: str) -> F.Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))


def _judge_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every form with its birth date as ``day`` and the faults that no other batch can cure."""
    forms = read_table(spark, tables_dir, "enrolment_forms").withColumn("day", day_from_text(F.col("birth_date")))
    students = read_table(spark, tables_dir, "students").withColumnRenamed("birth_date", "day")
    judged = forms
    for column, parent in (("teacher_no", "teachers"), ("course_no", "courses")):
        missing = unknown_values(forms, read_table(spark, tables_dir, parent), column)
        judged = judged.join(missing.withColumn(f"{column}_missing", F.lit(True)), column, "left")
    taken = stored_keys(students, forms, _KEY).withColumn("taken", F.lit(True))
    same = F.count(F.lit(1)).over(Window.partitionBy("batch_no", *_KEY))
    judged = judged.withColumn("same", same).join(taken, _KEY, "left")
    faults = F.filter(
        F.array(
            F.when(F.col("day").isNull(), _fault("birth_date", "bad_date")),
            F.when(F.col("teacher_no_missing"), _fault("teacher_no", "unknown")),
            F.when(F.col("course_no_missing"), _fault("course_no", "unknown")),
            F.when(F.col("day").isNotNull() & F.col("student_no").isNotNull() & (F.col("taken") | (F.col("same") > 1)), _fault("student_no", "repeated_key")),
        ),
        lambda f: f.isNotNull(),
    )
    return judged.select(*ENROLMENT_FORMS.names, "day", F.concat(integrity.broken_rules(STUDENTS_SPEC), faults).alias("faults"))


def insert_enrolment_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert enrolment forms batch by batch into students, with rules, keys and references in force.

    A batch is refused whole if one of its forms has a fault; a refused batch inserts nothing, so its
    keys stay free for later ones. Writes the table ``students`` (an append log with all accepted
    forms as one batch) and ``refused`` (forms of refused batches, with their faults) under
    ``out_dir``. Returns the inserted forms with their birth dates as dates.
    """
    out = out_dir or fresh_dir(spark, "enrolments")
    write_parquet_once(_judge_forms(spark, tables_dir), f"{out}/judged")
    judged = read_declared(spark, f"{out}/judged", T.StructType([*ENROLMENT_FORMS, T.StructField("day", T.DateType()), T.StructField("faults", _FAULTS)]))
    faulty = judged.filter(F.size("faults") > 0).select("batch_no").distinct()
    sound = judged.join(faulty, "batch_no", "left_anti")
    late = refused_claims(sound.select("batch_no", *_KEY), "batch_no")
    inserted = sound.join(late, "batch_no", "left_anti")
    write_parquet_once(inserted.drop("birth_date", "faults").withColumnRenamed("day", "birth_date"), f"{out}/inserted")
    stored = read_declared(spark, f"{out}/inserted", T.StructType([*ENROLMENT_FORMS.fields[:-1], STUDENTS["birth_date"]]))

    refused = judged.join(faulty.union(late), "batch_no", "left_semi")
    before = stored.select("student_no", F.col("birth_date").alias("day"), F.col("batch_no").alias("holder"))
    repeated = F.when(F.col("holder") < F.col("batch_no"), F.array(_fault("student_no", "repeated_key"))).otherwise(F.array().cast(_FAULTS))
    refused = refused.join(before, _KEY, "left").withColumn("faults", F.array_union("faults", repeated))
    write_parquet_once(refused.select(*ENROLMENT_FORMS.names, "faults"), f"{out}/refused")

    create_batch_table(read_table(spark, tables_dir, "students"), f"{out}/students")
    write_parquet_once(stored.select(*STUDENTS.names), f"{out}/students/{BATCH_COL}=forms")
    return stored.drop("batch_no")


def enrolment_form_faults(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fault in the batches that ``insert_enrolment_batches`` refuses, for their senders:
    form_no, batch_no, column_name, rule. Forms without a fault of their own give no row."""
    out = out_dir or fresh_dir(spark, "enrolments")
    insert_enrolment_batches(spark, tables_dir, out)
    refused = read_declared(spark, f"{out}/refused", T.StructType([*ENROLMENT_FORMS, T.StructField("faults", _FAULTS)]))
    return refused.select("form_no", "batch_no", F.inline("faults"))


def register_new_teachers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept applications in order, phone numbers kept unique, and number them above all teachers.

    A refused application keeps neither a number nor its phone number, so of the sound ones with a
    new phone number the first is accepted. Writes ``teachers`` (an append log with the accepted ones as
    one batch) and ``refused`` (with the reasons) under ``out_dir``. Returns application_no, teacher_no,
    teacher_name, phone_no.
    """
    out = out_dir or fresh_dir(spark, "teachers")
    teachers = read_table(spark, tables_dir, "teachers")
    made = read_table(spark, tables_dir, "teacher_applications").withColumn("teacher_no", F.lit(None).cast("long"))
    made = made.withColumn("faults", integrity.broken_rules(TEACHERS_SPEC))
    fresh = unknown_values(made.filter(F.size("faults") == 0), teachers, "phone_no")
    first = made.filter(F.size("faults") == 0).join(fresh, "phone_no").groupBy("phone_no").agg(F.min("application_no").alias("application_no"))
    accepted = made.join(first, ["phone_no", "application_no"], "left_semi").drop("faults")
    numbered = assign_surrogate_keys(accepted, "teacher_no", ["application_no"], teachers)
    columns = ["application_no", *TEACHERS.names]
    write_parquet_once(numbered.select(*columns), f"{out}/accepted")
    stored = read_declared(spark, f"{out}/accepted", T.StructType([TEACHER_APPLICATIONS["application_no"], *TEACHERS]))
    taken = F.when(F.size("faults") == 0, F.array(_fault("phone_no", "taken"))).otherwise(F.col("faults"))
    refused = made.join(stored, "application_no", "left_anti").withColumn("faults", taken)
    write_parquet_once(refused.drop("teacher_no"), f"{out}/refused")
    create_batch_table(teachers, f"{out}/teachers")
    write_parquet_once(stored.select(*TEACHERS.names), f"{out}/teachers/{BATCH_COL}=applications")
    return stored


REGISTER_NEW_TEACHERS_SQL = """
WITH a AS (
  SELECT * FROM teacher_applications
  WHERE length(teacher_name) <= 255 AND phone_no IS NOT NULL
    AND phone_no NOT IN (SELECT phone_no FROM teachers WHERE phone_no IS NOT NULL)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY phone_no ORDER BY application_no) = 1
)
SELECT application_no,
       (SELECT COALESCE(MAX(teacher_no), 0) FROM teachers) + ROW_NUMBER() OVER (ORDER BY application_no) AS teacher_no,
       teacher_name, phone_no
FROM a
"""


def merge_duplicate_teachers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge teachers rows that denote one person and hand their students over.

    Rows are one person if they share a number, or both a phone number and a name, transitively. Writes
    new tables ``teachers`` (one row per person, that of the kept number which sorts first) and
    ``students`` (with kept numbers) under ``out_dir``. Returns teacher_no, n_numbers, n_students.
    """
    out = out_dir or fresh_dir(spark, "teachers_merged")
    teachers = read_table(spark, tables_dir, "teachers").distinct()
    students = read_table(spark, tables_dir, "students")
    rows = teachers.withColumn("item", F.sha2(F.to_json(F.struct(*TEACHERS.names), {"ignoreNullFields": "false"}), 256))
    who = F.concat(F.lit("p:"), F.col("phone_no").cast("string"), F.lit("|"), name_key("teacher_name"))
    values = F.array(F.concat(F.lit("n:"), F.col("teacher_no").cast("string")), who)
    groups = record_components(rows.select("item", F.explode(values).alias("value")), rows.select("item", F.col("teacher_no").alias("label")))
    # A group without any number is a person of its own; its rows carry a null label.
    merged = rows.join(groups.withColumnRenamed("label", "kept"), "item")
    numbers = merged.filter(F.col("teacher_no").isNotNull()).select("teacher_no", "kept").distinct()
    write_parquet_once(numbers, f"{out}/numbers")
    numbers = read_declared(spark, f"{out}/numbers", T.StructType([TEACHERS["teacher_no"], T.StructField("kept", T.LongType())]))

    person = F.coalesce(F.col("kept").cast("string"), who, F.col("item"))
    best = F.min(F.struct(F.coalesce(F.col("teacher_no") != F.col("kept"), F.lit(True)).alias("other"), "teacher_name", "phone_no"))
    people = merged.groupBy(person.alias("person")).agg(F.first("kept").alias("teacher_no"), best.alias("row"))
    write_parquet_once(people.select("teacher_no", "row.teacher_name", "row.phone_no"), f"{out}/teachers")
    moved = students.join(numbers, "teacher_no", "left").withColumn("teacher_no", F.coalesce("kept", "teacher_no"))
    write_parquet_once(moved.select(*STUDENTS.names), f"{out}/students")

    counts = read_declared(spark, f"{out}/students", STUDENTS).groupBy("teacher_no").agg(F.count(F.lit(1)).alias("n_students"))
    kept = numbers.groupBy(F.col("kept").alias("teacher_no")).agg(F.count(F.lit(1)).alias("n_numbers"))
    return kept.join(counts, "teacher_no", "left").fillna(0, ["n_students"])


def teacher_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each teacher's highest number of enrolments in courses that run at the same time.

    Enrolments are counted per teacher and course first; a course then adds its count on its first
    day and takes it away after its last. So the running total of a teacher sees at most two rows for
    each course, however many students there are. Returns teacher_no, peak_load, peak_from, peak_days.
    """
    taught = read_table(spark, tables_dir, "students").filter("teacher_no is not null")
    taught = taught.select("teacher_no", "course_no", "student_no").distinct().groupBy("teacher_no", "course_no").agg(F.count(F.lit(1)).alias("n"))
    running = read_table(spark, tables_dir, "courses").filter("start_date <= end_date").select("course_no", "start_date", "end_date")
    ends = F.array(F.struct(F.col("start_date").alias("day"), F.col("n").alias("change")), F.struct(F.date_add("end_date", 1).alias("day"), (-F.col("n")).alias("change")))
    changes = taught.join(running, "course_no").select("teacher_no", F.inline(ends)).groupBy("teacher_no", "day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy("teacher_no").orderBy("day")
    loads = changes.select(
        "teacher_no", "day", F.sum("change").over(days).alias("load"), F.datediff(F.lead("day").over(days), "day").cast("long").alias("days")
    ).filter("load > 0")
    levels = loads.groupBy("teacher_no", "load").agg(F.min("day").alias("peak_from"), F.sum("days").alias("peak_days"))
    best = levels.groupBy("teacher_no").agg(F.max(F.struct("load", "peak_from", "peak_days")).alias("best"))
    return best.select("teacher_no", F.col("best.load").alias("peak_load"), "best.peak_from", "best.peak_days")


TEACHER_PEAK_LOAD_SQL = """
WITH e AS (
  SELECT DISTINCT s.teacher_no, s.course_no, s.student_no, c.start_date, c.end_date
  FROM students s JOIN courses c ON c.course_no = s.course_no
  WHERE s.teacher_no IS NOT NULL AND c.start_date <= c.end_date
), n AS (SELECT teacher_no, start_date, end_date, COUNT(*) AS n FROM e GROUP BY teacher_no, course_no, start_date, end_date),
d AS (
  SELECT teacher_no, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day, n FROM n
), l AS (SELECT teacher_no, day, SUM(n) AS load FROM d GROUP BY teacher_no, day),
m AS (SELECT teacher_no, MAX(load) AS load FROM l GROUP BY teacher_no)
SELECT l.teacher_no, CAST(l.load AS BIGINT) AS peak_load, MIN(l.day) AS peak_from, COUNT(*) AS peak_days
FROM l JOIN m ON m.teacher_no = l.teacher_no AND m.load = l.load GROUP BY 1, 2
"""


def courses_taken_together(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each course, the ``k`` other courses that most of its students take.

    Only students with several courses make pairs; each pair is made once and added up before the
    shuffle, so what moves is bounded by pairs of courses, not by students. Returns course_no,
    place, other_course_no, n_students, share.
    """
    known = read_table(spark, tables_dir, "courses").select("course_no")
    rows = read_table(spark, tables_dir, "students").select("student_no", "course_no")
    rows = rows.union(read_table(spark, tables_dir, "student_deliveries").select("student_no", "course_no"))
    taken = rows.join(known, "course_no", "left_semi").distinct()
    sizes = taken.groupBy("course_no").agg(F.count(F.lit(1)).alias("size"))
    courses = taken.groupBy("student_no").agg(F.array_sort(F.collect_list("course_no")).alias("courses")).filter(F.size("courses") > 1)
    first = courses.select("courses", F.posexplode("courses").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(courses, at + 2, size(courses))")).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_students"))
    both = pairs.select("a", "b", "n_students").union(pairs.select("b", "a", "n_students")).toDF("course_no", "other_course_no", "n_students")
    order = Window.partitionBy("course_no").orderBy(F.desc("n_students"), "other_course_no")
    best = both.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
    return best.join(sizes, "course_no").select(
        "course_no", F.col("place").cast("long").alias("place"), "other_course_no", "n_students", (F.col("n_students") / F.col("size")).alias("share")
    )


COURSES_TAKEN_TOGETHER_SQL = """
WITH t AS (
  SELECT DISTINCT student_no, course_no
  FROM (SELECT student_no, course_no FROM students UNION ALL SELECT student_no, course_no FROM student_deliveries)
  WHERE course_no IN (SELECT course_no FROM courses)
), p AS (
  SELECT a.course_no, b.course_no AS other_course_no, COUNT(*) AS n_students
  FROM t a JOIN t b ON b.student_no = a.student_no AND b.course_no <> a.course_no GROUP BY 1, 2
), r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY course_no ORDER BY n_students DESC, other_course_no) AS place FROM p)
SELECT course_no, place, other_course_no, n_students,
       n_students / CAST((SELECT COUNT(*) FROM t WHERE t.course_no = r.course_no) AS DOUBLE) AS share
FROM r WHERE place <= 5
"""
