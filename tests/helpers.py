"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ["employees", "salaries", "dept_emp", "dept_manager", "teachers", "courses", "students", "salary_log", "student_deliveries", "enrolment_forms", "teacher_applications"]

SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "date": "DATE",
    "boolean": "BOOLEAN",
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def canonical(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def at_date(sql: str, day: dt.date) -> str:
    return sql.replace("current_date", f"DATE '{day.isoformat()}'")


def assert_same(df, con, sql: str) -> None:
    """Same column names, same types and the same multiset of rows."""
    cur = con.execute(sql)
    expected = cur.fetchall()
    duck_cols = [(c[0], str(c[1])) for c in cur.description]
    spark_cols = [(f.name, SPARK_TO_DUCK[f.dataType.simpleString()]) for f in df.schema.fields]
    assert spark_cols == duck_cols
    got = df.collect()
    assert len(got) == len(expected)
    assert canonical(got) == canonical(expected)


def scan_metrics(df) -> list[dict]:
    """Run ``df`` and return the metrics of each file scan in its executed plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    out = []

    def walk(node):
        if "Scan" in node.nodeName():
            metrics = {}
            it = node.metrics().iterator()
            while it.hasNext():
                kv = it.next()
                metrics[kv._1()] = kv._2().value()
            out.append(metrics)
        children = node.children().iterator()
        while children.hasNext():
            walk(children.next())

    walk(plan)
    return out


def pushed_filters(df) -> list[str]:
    """The PushedFilters entry of every file scan in the physical plan of ``df``."""
    found = []

    def walk(node):
        if "Scan" in node.nodeName():
            meta = node.metadata()
            if meta.contains("PushedFilters"):
                found.append(meta.apply("PushedFilters"))
        children = node.children().iterator()
        while children.hasNext():
            walk(children.next())

    walk(df._jdf.queryExecution().sparkPlan())
    return found
