"""Exactly-once table sinks for micro-batch streams.

Every micro-batch (epoch) writes its output to its own folder ``<table>/epoch=<n>`` and
commits it once. When a stopped query restarts from its checkpoint, Spark replays the
epochs that were planned but not marked done; a replayed epoch finds its folder already
committed and skips the write, or, if the earlier attempt stopped before its commit,
writes it afresh (see ``write_parquet_once``). So each epoch's rows land exactly once,
without any coordination beyond the file commit.

The table is all of its epochs together (``read_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epochal.sources.storage import _fs_path, is_committed, write_parquet_once

EPOCH = "epoch"


def epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{EPOCH}={int(epoch)}"


def write_epoch_once(df: DataFrame, root: str, epoch: int) -> bool:
    """Commit ``df`` as the output of ``epoch``, once.

    When the output exists ``df`` is still computed: a replayed micro-batch has to bring
    its state up to date, or the stream cannot go on.
    """
    wrote = write_parquet_once(df, epoch_path(root, epoch))
    if not wrote:
        df.write.format("noop").mode("overwrite").save()
    return wrote


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epoch numbers with a committed folder under ``root``, ascending.

    Only the folder listing is read on the driver, never the data.
    """
    fs, path = _fs_path(spark, root)
    if not fs.exists(path):
        return []
    epochs = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(f"{EPOCH}=") and is_committed(spark, str(status.getPath())):
            epochs.append(int(name.split("=", 1)[1]))
    return sorted(epochs)


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed epochs of an append log, with the declared columns."""
    epochs = committed_epochs(spark, root)
    if not epochs:
        return spark.createDataFrame([], schema)
    paths = [epoch_path(root, e) for e in epochs]
    return spark.read.schema(schema).parquet(*paths).select(*[f.name for f in schema.fields])
