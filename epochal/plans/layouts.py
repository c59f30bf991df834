"""Named jobs that lay tables out for pruned reads.

Students are written range-partitioned by birth year into seven named partitions, so a
read of one partition or one birth year opens one directory. Teachers are written
clustered on phone_no and students on their e-mail, so an equality lookup opens only the
files whose value range can hold the value. Each job takes the folder it writes to; without one, it uses a fresh
folder under the session's checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochal.operators.layout import (
    BIRTH_YEAR_RANGES,
    lookup_equal,
    lookup_filtered,
    read_partitions,
    read_range_partitioned,
    read_year,
    write_clustered,
    write_range_partitioned,
)
from epochal.sources.schemas import STUDENTS, TEACHERS
from epochal.sources.storage import fresh_dir
from epochal.sources.tables import read_table


def write_students_by_birth_range(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write students partitioned by birth-year range (p0 to p6) and return the stored
    rows: the six student columns and ``part``."""
    path = out_dir or fresh_dir(spark, "students_by_birth")
    write_range_partitioned(read_table(spark, tables_dir, "students"), "birth_date", path)
    return read_range_partitioned(spark, path, STUDENTS)


WRITE_STUDENTS_BY_BIRTH_RANGE_SQL = """
SELECT *, CASE WHEN birth_date IS NULL OR year(birth_date) < 1998 THEN 'p0'
               WHEN year(birth_date) = 1998 THEN 'p1'
               WHEN year(birth_date) = 1999 THEN 'p2'
               WHEN year(birth_date) = 2000 THEN 'p3'
               WHEN year(birth_date) = 2001 THEN 'p4'
               WHEN year(birth_date) = 2002 THEN 'p5'
               ELSE 'p6' END AS part
FROM students
"""


def _students_layout(spark: SparkSession, tables_dir: str, layout_dir: str | None) -> str:
    if layout_dir is not None:
        return layout_dir
    path = fresh_dir(spark, "students_by_birth")
    write_range_partitioned(read_table(spark, tables_dir, "students"), "birth_date", path)
    return path


def read_student_partitions(
    spark: SparkSession,
    tables_dir: str,
    names: Sequence[str] = ("p5",),
    layout_dir: str | None = None,
) -> DataFrame:
    """Rows of the named birth-year partitions only, with the six columns and ``part``.

    ``layout_dir`` is a table written by ``write_students_by_birth_range``; without
    one, the layout is first written from ``tables_dir``.
    """
    path = _students_layout(spark, tables_dir, layout_dir)
    return read_partitions(spark, path, list(names), STUDENTS, BIRTH_YEAR_RANGES)


READ_STUDENT_PARTITIONS_SQL = """
SELECT *, 'p5' AS part FROM students WHERE year(birth_date) = 2002
"""


def students_born_in_year(
    spark: SparkSession, tables_dir: str, year: int = 2002, layout_dir: str | None = None
) -> DataFrame:
    """Student rows born in ``year``, reading only the partition that holds it."""
    path = _students_layout(spark, tables_dir, layout_dir)
    return read_year(spark, path, "birth_date", year, STUDENTS, BIRTH_YEAR_RANGES)


STUDENTS_BORN_IN_YEAR_SQL = """
SELECT * FROM students WHERE birth_date BETWEEN DATE '2002-01-01' AND DATE '2002-12-31'
"""


def write_teachers_by_phone(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write teachers clustered on phone_no, with Bloom filters on teacher_no; returns the table folder."""
    path = out_dir or fresh_dir(spark, "teachers_by_phone")
    write_clustered(read_table(spark, tables_dir, "teachers"), "phone_no", path, also=("teacher_no",))
    return path


def teacher_by_phone(
    spark: SparkSession, tables_dir: str, phone: int, layout_dir: str | None = None
) -> DataFrame:
    """Teachers rows with phone number ``phone`` from the phone-clustered layout.

    ``layout_dir`` is a table written by ``write_teachers_by_phone``; without one, the
    layout is first written from ``tables_dir``.
    """
    path = layout_dir or write_teachers_by_phone(spark, tables_dir)
    return lookup_equal(spark, path, TEACHERS, "phone_no", int(phone))


def teacher_by_number(spark: SparkSession, tables_dir: str, number: int, layout_dir: str | None = None) -> DataFrame:
    """Teachers rows with this number, from the phone-clustered layout and its Bloom filters."""
    path = layout_dir or write_teachers_by_phone(spark, tables_dir)
    return lookup_filtered(spark, path, TEACHERS, "teacher_no", int(number))


ADDRESS = "address"


def write_students_by_email(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write students clustered on the trimmed, lower-cased e-mail; returns the table folder."""
    path = out_dir or fresh_dir(spark, "students_by_email")
    students = read_table(spark, tables_dir, "students")
    write_clustered(students.withColumn(ADDRESS, F.lower(F.trim("email"))), ADDRESS, path)
    return path


def student_by_email(spark: SparkSession, tables_dir: str, email: str, layout_dir: str | None = None) -> DataFrame:
    """Students rows with this e-mail, whatever its case and outer spaces; an empty one matches none.

    ``layout_dir`` is a table written by ``write_students_by_email``; without one, the
    layout is first written from ``tables_dir``.
    """
    path = layout_dir or write_students_by_email(spark, tables_dir)
    schema = T.StructType([*STUDENTS.fields, T.StructField(ADDRESS, T.StringType())])
    address = F.lower(F.trim(F.lit(email)))
    return lookup_equal(spark, path, schema, ADDRESS, F.nullif(address, F.lit(""))).drop(ADDRESS)
