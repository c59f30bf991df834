"""Where jobs write, and how they tell a finished table from an interrupted one.

Jobs write under a folder they are given. When none is given they use a fresh folder under
the session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster is
shared storage that every executor and a restarted driver can see. A machine-local
temporary folder is never used.

A table counts as written when its folder exists with Spark's commit marker
``_SUCCESS``. Writes go to a hidden attempt folder that is renamed into place only after
Spark commits it, so a stopped job leaves nothing at the table's path and a rerun writes
it afresh; nothing is ever deleted or overwritten. The rename is atomic on HDFS and
local file systems; on object stores, where a rename copies, a table format with
atomic commits is the better home for these tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir to a shared folder "
            "or pass an output path"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/epochal/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds a completed write."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet_once(
    df, path: str, partition_by: list[str] | None = None, options: dict[str, str] | None = None
) -> bool:
    """Write ``df`` as the table at ``path`` unless a completed write is already there.

    Returns True when it wrote. The rows go first to a new hidden sibling folder
    (``_attempt-<name>-<id>``, ignored by readers because of its leading underscore);
    only after Spark has committed that write is it renamed to ``path``. A run stopped
    midway therefore leaves nothing at ``path``, and a rerun writes a fresh attempt, so
    the table is written exactly once and no folder is ever deleted or overwritten.
    A folder at ``path`` without a commit marker was not made by a completed write here
    and is refused rather than replaced.
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        return False
    if exists(spark, path):
        raise RuntimeError(f"{path} holds an incomplete table; move it aside before writing there")
    parent, name = path.rstrip("/").rsplit("/", 1)
    # Spark reads hidden folders whose names hold "=", taking them for partitions.
    attempt = f"{parent}/_attempt-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    fs, source = _fs_path(spark, attempt)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not fs.rename(source, target):
        raise RuntimeError(f"could not move the committed write {attempt} to {path}")
    return True


def write_split_once(df: DataFrame, column: str, targets: dict[str, str]) -> None:
    """Write the rows of each value of ``column`` as the table ``targets`` names, in one pass.

    Tables already written are left out. All rows go to one hidden folder, partitioned by the column;
    once Spark has committed it, each part is marked complete and renamed into place. A run stopped in
    between leaves whole tables only, and a rerun writes the rest. Values without rows give empty tables.
    """
    spark = df.sparkSession
    missing = {value: path for value, path in targets.items() if not is_committed(spark, path)}
    if not missing:
        return
    attempt = f"{next(iter(missing.values())).rsplit('/', 1)[0]}/_attempt-{uuid.uuid4().hex[:12]}"
    df.filter(F.col(column).isin(list(missing))).write.partitionBy(column).parquet(attempt)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for value, path in missing.items():
        fs, part = _fs_path(spark, f"{attempt}/{column}={value}")
        if not fs.exists(part):
            write_parquet_once(df.drop(column).limit(0), path)
            continue
        fs.create(hadoop.Path(part, "_SUCCESS")).close()
        target = hadoop.Path(path)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(part, target):
            raise RuntimeError(f"could not move the committed write {part} to {path}")
    fs, made = _fs_path(spark, attempt)
    fs.delete(made, True)


def content_id(df: DataFrame) -> str:
    """A name for the rows of ``df``: equal for the same rows in any order, else different.

    Tables that grow by whole inputs store each under this name: the same input is then
    stored once however often a job is run, and another input is never taken for it.
    """
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    n, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
    return f"{n}-{int(total) % (1 << 64):016x}"


#: Rows of a table, and bytes of a shuffle, that one task handles at most where a job sizes its tasks.
TASK_ROWS = 200_000
TASK_BYTES = "2m"


@contextmanager
def sized_tasks(*tables: DataFrame) -> Iterator[None]:
    """Shuffles of jobs that run inside have more tasks the more rows ``tables`` have.

    With a fixed number, the memory of each task would grow with the tables. Spark reads the settings
    when a job starts, so results must be written or checkpointed inside. The session gets its own
    settings back afterwards.
    """
    conf = tables[0].sparkSession.conf
    tasks = max(int(conf.get("spark.sql.shuffle.partitions")), *(t.count() // TASK_ROWS for t in tables), 1)
    sizes = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES}
    before = {key: conf.get(key, None) for key in sizes}
    try:
        for key, value in sizes.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint directory, computing it once.

    Checkpointing cuts the lineage, so a lost executor never recomputes what came
    before. The folder is the session's ``spark.checkpoint.dir``, applied to the
    SparkContext when it was set after the context started. The rows are cached first, so the checkpoint write reads the cache instead
    of running the plan a second time; the cache is dropped once the files exist.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
