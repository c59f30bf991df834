"""Intermediate tables of one run, on the storage that all executors share.

Long jobs cut their lineage by writing tables here: a lost executor then costs at most the
tasks since the last table. The folder is new for every run, and only tables written by the
same run are ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochal.sources.storage import fresh_dir


class Scratch:
    """A fresh folder under ``spark.checkpoint.dir`` for the tables of one run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = fresh_dir(spark, label)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the table that was written."""
        path = f"{self.path}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and that nothing reads any more."""
        for name in names:
            self._made.remove(name)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered(docs: DataFrame, scratch: Scratch, columns: list[str] | None = None) -> DataFrame:
    """``docs`` (or some of its columns, as ``struct doc``) with a row number that never changes.

    Rows may repeat a document number or have none, so later joins use ``row`` instead. The
    numbers are written with the rows: they survive retries and re-reads.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns])
    return scratch.save(docs.select(F.monotonically_increasing_id().alias("row"), doc.alias("doc")), "rows")
