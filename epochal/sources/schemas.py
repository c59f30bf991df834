"""Declared schemas and column rules of the seven tables.

The schemas are fixed and declared, never inferred. Column rules are the NOT NULL and
VARCHAR(n) constraints of the course database; Parquet cannot enforce them, so they are
checked as Spark jobs (see ``epochal.operators.integrity``).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

EMPLOYEES = T.StructType(
    [
        T.StructField("emp_no", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("hire_date", T.DateType()),
    ]
)

SALARIES = T.StructType(
    [
        T.StructField("emp_no", T.LongType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
    ]
)

DEPT_EMP = T.StructType(
    [
        T.StructField("emp_no", T.LongType()),
        T.StructField("dept_no", T.StringType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
    ]
)

DEPT_MANAGER = DEPT_EMP

TEACHERS = T.StructType(
    [
        T.StructField("teacher_no", T.LongType()),
        T.StructField("teacher_name", T.StringType()),
        T.StructField("phone_no", T.IntegerType()),
    ]
)

COURSES = T.StructType(
    [
        T.StructField("course_no", T.LongType()),
        T.StructField("course_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

STUDENTS = T.StructType(
    [
        T.StructField("student_no", T.LongType()),
        T.StructField("teacher_no", T.LongType()),
        T.StructField("course_no", T.LongType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]
)

SALARY_LOG = T.StructType([T.StructField("load_seq", T.LongType()), *SALARIES.fields])
STUDENT_DELIVERIES = T.StructType([T.StructField("delivery_no", T.LongType()), *STUDENTS.fields])

ENROLMENT_FORMS = T.StructType(
    [
        T.StructField("form_no", T.LongType()),
        T.StructField("batch_no", T.LongType()),
        *STUDENTS.fields[:-1],
        T.StructField("birth_date", T.StringType()),  # as written by the sender
    ]
)
TEACHER_APPLICATIONS = T.StructType([T.StructField("application_no", T.LongType()), *TEACHERS.fields[1:]])

SCHEMAS: dict[str, T.StructType] = {
    "employees": EMPLOYEES,
    "salaries": SALARIES,
    "dept_emp": DEPT_EMP,
    "dept_manager": DEPT_MANAGER,
    "teachers": TEACHERS,
    "courses": COURSES,
    "students": STUDENTS,
    "salary_log": SALARY_LOG,
    "student_deliveries": STUDENT_DELIVERIES,
    "enrolment_forms": ENROLMENT_FORMS,
    "teacher_applications": TEACHER_APPLICATIONS,
}

HR_TABLES = ("employees", "salaries", "dept_emp", "dept_manager")
SCHOOL_TABLES = ("teachers", "courses", "students")
PERIOD_TABLES = ("salaries", "dept_emp", "dept_manager")


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema, the column that identifies a row in reports, its column
    rules (columns that must not be null and maximum string lengths) and the primary key that
    inserts must respect; without one, rows may repeat."""

    name: str
    schema: T.StructType
    row_key: str
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Column rules of the course database as declared: NOT NULL columns and VARCHAR sizes.
TEACHERS_SPEC = TableSpec(
    "teachers",
    TEACHERS,
    row_key="teacher_no",
    not_null=("teacher_name", "phone_no"),
    max_length={"teacher_name": 255},
)
COURSES_SPEC = TableSpec(
    "courses",
    COURSES,
    row_key="course_no",
    not_null=("course_name",),
    max_length={"course_name": 255},
)
STUDENTS_SPEC = TableSpec(
    "students",
    STUDENTS,
    row_key="student_no",
    not_null=("student_no", "course_no", "student_name"),
    max_length={"student_name": 255, "email": 65},
)

#: Students with their primary key in force.
KEYED_STUDENTS_SPEC = replace(STUDENTS_SPEC, key=("student_no", "birth_date"))

SCHOOL_SPECS: dict[str, TableSpec] = {
    "teachers": TEACHERS_SPEC,
    "courses": COURSES_SPEC,
    "students": STUDENTS_SPEC,
}
