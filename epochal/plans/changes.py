"""Named jobs that change stored tables: appends, cascading deletes and renumbering.

Stored tables here are append logs: a folder per table holding one sub-folder per
committed batch (``batch=<id>``). The first load is batch ``base``; every append writes
its own batch folder once, so a rerun of the same batch after a stop changes nothing. A
cascade never rewrites a table it reads; it writes new snapshots beside the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochal.operators import integrity
from epochal.operators.changes import cascade_delete, cascade_update
from epochal.operators.inserts import stored_keys, unknown_values
from epochal.plans.school import teacher_key_report
from epochal.sources.schemas import SCHEMAS, STUDENTS, STUDENTS_SPEC, TableSpec
from epochal.sources.storage import content_id, fresh_dir, is_committed, write_parquet_once
from epochal.sources.tables import read_declared, read_table

BATCH_COL = "batch"


def create_batch_table(df: DataFrame, table_dir: str) -> None:
    """Start an append-log table with ``df`` as its base batch."""
    write_parquet_once(df, f"{table_dir}/{BATCH_COL}=base")


def read_batch_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All committed batches of an append-log table, with the declared columns."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.StringType())])
    return read_declared(spark, table_dir, full).select(*[f.name for f in schema.fields])


def append_batch(
    table_dir: str,
    batch: DataFrame,
    batch_id: str | None,
    spec: TableSpec | None,
    by_position: bool = False,
    parents: dict[str, DataFrame] | None = None,
) -> bool:
    """Append ``batch`` unless one of its rows breaks a rule of ``spec``.

    A batch with any broken rule is refused whole and nothing is written; ``spec=None``
    appends without checks (a table with no rules in force). Where ``spec`` has a key, no row
    may lack a part of it or repeat one of the batch or the table; without a key, duplicates are
    kept. ``parents`` maps a column to a table that must hold its values (in a column of the
    same name); nulls refer to nothing. One writer at a time is assumed.
    With ``by_position`` the batch's columns are taken in the order of ``spec``'s
    declared columns whatever their names, as an insert without a column list does.
    Without a ``batch_id`` the batch is named after its rows, so a rerun stores nothing
    twice and another batch is never skipped. Returns True when the batch is stored.
    """
    if by_position:
        if spec is None or len(batch.columns) != len(spec.columns):
            raise ValueError("appending by position needs a spec with as many columns as the batch")
        batch = batch.toDF(*spec.columns)
    if spec is not None:
        broken = integrity.column_rule_violations(batch, spec).limit(1).count()
        if broken:
            return False
        stored_id = batch_id and is_committed(batch.sparkSession, f"{table_dir}/{BATCH_COL}={batch_id}")
        if spec.key and not stored_id:
            stored = read_batch_table(batch.sparkSession, table_dir, spec.schema)
            if not (integrity.primary_key_violations(batch, list(spec.key)).isEmpty() and stored_keys(stored, batch, list(spec.key)).isEmpty()):
                return False
    for column, parent in (parents or {}).items():
        if not unknown_values(batch, parent, column).isEmpty():
            return False
    write_parquet_once(batch, f"{table_dir}/{BATCH_COL}={batch_id or content_id(batch)}")
    return True


def append_student_batch(
    spark: SparkSession,
    tables_dir: str,
    batch: DataFrame,
    batch_id: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Store students (if not yet stored), append ``batch`` under the column rules of
    students, and return the resulting table. A refused batch is offered again without the
    rows that break a rule."""
    table = table_dir or fresh_dir(spark, "students_table")
    create_batch_table(read_table(spark, tables_dir, "students"), table)
    batch = batch.select(*[f.name for f in STUDENTS.fields])
    if not append_batch(table, batch, batch_id, STUDENTS_SPEC):
        append_batch(table, batch.filter(integrity.rows_passing_rules(batch, STUDENTS_SPEC)), batch_id, STUDENTS_SPEC)
    return read_batch_table(spark, table, STUDENTS)


def append_and_audit_students(
    spark: SparkSession,
    tables_dir: str,
    batch: DataFrame,
    batch_id: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """With no key in force, append ``batch`` to the stored students and report the
    student numbers now on several rows (student_no, dublicate)."""
    table = table_dir or fresh_dir(spark, "students_table")
    create_batch_table(read_table(spark, tables_dir, "students"), table)
    append_batch(table, batch.select(*[f.name for f in STUDENTS.fields]), batch_id, None)
    stored = read_batch_table(spark, table, STUDENTS)
    return integrity.duplicate_keys(stored, ["student_no"], "dublicate")


def student_duplicate_cleanup(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep exactly one row per student number, written as a new snapshot."""
    path = out_dir or fresh_dir(spark, "students_clean")
    students = read_table(spark, tables_dir, "students")
    write_parquet_once(integrity.keep_one_per_key(students, "student_no"), path)
    return read_declared(spark, path, STUDENTS)


def cascade_delete_courses(
    spark: SparkSession, tables_dir: str, deleted: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Delete the courses listed in ``deleted`` (column course_no) and, by cascade, their
    students. Writes new snapshots ``courses`` and ``students`` under ``out_dir`` and
    returns the new students table."""
    out = out_dir or fresh_dir(spark, "cascade_delete")
    courses = read_table(spark, tables_dir, "courses")
    students = read_table(spark, tables_dir, "students")
    new_courses, new_students = cascade_delete(courses, students, "course_no", deleted)
    write_parquet_once(new_courses.select(*courses.columns), f"{out}/courses")
    write_parquet_once(new_students.select(*students.columns), f"{out}/students")
    return read_declared(spark, f"{out}/students", STUDENTS)


def cascade_update_teacher_numbers(
    spark: SparkSession, tables_dir: str, mapping: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Renumber teachers by ``mapping`` (old_key, new_key) and carry it into students.

    Writes new ``teachers`` and ``students`` snapshots and the teachers key check after
    the change (``teacher_key_violations``) under ``out_dir``; returns the new students.
    """
    out = out_dir or fresh_dir(spark, "cascade_update")
    teachers = read_table(spark, tables_dir, "teachers")
    students = read_table(spark, tables_dir, "students")
    new_teachers, new_students = cascade_update(teachers, students, "teacher_no", mapping)
    write_parquet_once(new_teachers, f"{out}/teachers")
    write_parquet_once(new_students, f"{out}/students")
    stored_teachers = read_declared(spark, f"{out}/teachers", SCHEMAS["teachers"])
    write_parquet_once(teacher_key_report(stored_teachers), f"{out}/teacher_key_violations")
    return read_declared(spark, f"{out}/students", STUDENTS)


def copies_of(df: DataFrame, copies: int) -> DataFrame:
    """Each row of ``df`` repeated ``copies`` times."""
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("_copy")).drop("_copy")
