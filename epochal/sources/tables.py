"""Reading the tables of a dataset folder with their declared schemas.

A dataset is one folder holding one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of part files). Reads always pass the declared schema, so no schema
inference pass runs and column types never drift with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epochal.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a dataset folder, read with its declared schema."""
    return read_declared(spark, table_path(folder, name), SCHEMAS[name])


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``; columns come back in declared order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
