"""Mixing sources to target weights through a splitting tree.

Every source has a target number of words: its share of all words by weight, at most a few
times its own size. Its documents are dealt into blocks by a hash, at most ``MAX_BLOCKS`` to a
source. A source is drawn in passes over all its blocks, each in a new order; the last pass stops
at the target, inside a block and, if need be, inside a document.

Which output shard gets which block is decided by a tree. At its root stand the numbers of blocks
drawn from each source. Each node splits them between the two halves of its shards by a
multivariate hypergeometric draw, so every half is a fair sample of the whole and no block is
lost or given twice. Every draw is seeded by its place in the tree: any task can walk from the
root to one shard and find the same numbers, and reruns agree. Inside a shard, documents are put
in random order.

Only one row per source reaches the driver; blocks, shards and documents stay in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epochal.llm.scratch import Scratch, numbered

BLOCK_WORDS = 50_000
MAX_BLOCKS = 4096
SHARD_WORDS = 4_000_000
#: Up to so many sources their table is broadcast.
BROADCAST_SOURCES = 100_000

Weigher = Callable[[list], Sequence[float]]


def repeating(*weights: float) -> Weigher:
    """Weights given to the sources in order, again and again."""
    return lambda sources: list(islice(cycle(weights), len(sources)))


def word_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Each source's share of all words by weight, at most ``most_repeats`` times its size.

    What a limit cuts off is shared again among the others by weight.
    """
    if min(weights, default=1) <= 0 or most_repeats < 1:
        raise ValueError("weights must be positive and most_repeats at least 1")
    targets = [0.0] * len(sizes)
    left, weight = float(sum(sizes)), float(sum(weights))
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(float(most_repeats * sizes[i]), left * weights[i] / weight)
        left, weight = left - targets[i], weight - weights[i]
    return targets


def shard_quotas(blocks: Sequence[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks that ``shard`` gets of each source's drawn blocks."""
    have, first = np.array(blocks, np.int64), np.zeros(len(blocks), np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        share = int(have.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(have, share, method="marginals")
        if shard < middle:
            have, high = left, middle
        else:
            have, first, low = have - left, first + left, middle
    return first, have


def _deal(blocks: list[int], shards: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = np.arange(len(blocks))
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                first, n = shard_quotas(blocks, shards, shard, seed)
                yield pa.RecordBatch.from_pydict({"s": source, "first": first, "n": n, "shard": np.full(len(source), shard)})

    return run


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def plan_mix(sizes: DataFrame, weigh: Weigher, scratch: Scratch, most_repeats: float = 3, seed: int = 0) -> DataFrame:
    """What the mix takes of every document.

    ``sizes`` holds row (unique), key (equal only for rows that may stand for each other), doc
    (anything to carry along), source and size. Chance depends on ``key`` alone, so reruns agree
    however the rows are spread over files and tasks. The result has
    row, key, doc, size, source_size, target (words wanted of the source) and draws: an array of shard
    and words, one for each time that the document is drawn; a document where a source's last pass
    ends is taken in part.
    """
    spark = sizes.sparkSession
    totals = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source or ""))
    targets = word_targets([r.size for r in totals], weigh([r.source for r in totals]), most_repeats)
    table = []
    for s, (r, target) in enumerate(zip(totals, targets, strict=True)):
        passes, rest = divmod(round(target), r.size) if r.size else (0, 0)
        table.append((s, r.source, r.size, target, passes, rest, min(MAX_BLOCKS, -(-max(r.size, 1) // BLOCK_WORDS))))
    names = "s long, place string, source_size long, target double, passes long, rest long, blocks long"
    sources = spark.createDataFrame(table, names)
    if len(table) <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    docs = sizes.join(sources, F.col("source").eqNullSafe(F.col("place"))).withColumn(
        "block", F.expr(f"pmod(xxhash64(key, {seed}), blocks)")
    ).withColumn("luck", F.xxhash64("key", F.lit(seed + 1)))

    # The blocks of every source in the order of each pass; the last pass ends at the rest.
    turn = Window.partitionBy("s", "pass").orderBy("order", "block")
    blocks = docs.groupBy("s", "block", "passes", "rest").agg(F.sum("size").alias("words"))
    drawn = (
        blocks.withColumn("pass", F.explode(F.expr("sequence(0L, passes)")))
        .withColumn("order", F.xxhash64("s", "block", "pass", F.lit(seed)))
        .withColumn("place", F.row_number().over(turn) - 1)
        .withColumn("before", F.sum("words").over(turn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
        .filter("pass < passes or before < rest")
        .withColumn("cut", F.when((F.col("pass") == F.col("passes")) & (F.col("before") + F.col("words") > F.col("rest")), F.col("rest") - F.col("before")))
    )
    drawn = scratch.save(
        drawn.withColumn("place", F.row_number().over(Window.partitionBy("s").orderBy("pass", "place")) - 1).select("s", "block", "place", "cut"), "drawn"
    )
    counts = {r.s: r.n for r in drawn.groupBy("s").agg(F.count(F.lit(1)).alias("n")).collect()}
    numbers = [counts.get(s, 0) for s in range(len(table))]
    shards = max(1, min(sum(numbers), round(sum(r.size for r in totals) / SHARD_WORDS)))
    dealt = spark.range(shards).mapInArrow(_deal(numbers, shards, seed), "s long, first long, n long, shard long")
    dealt = dealt.filter("n > 0").select("s", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("place"))

    # Where a cut block ends: the luck of its last document, and the words taken of that one.
    inside = docs.join(drawn.filter("cut is not null").select("s", "block", "cut"), ["s", "block"])
    order = Window.partitionBy("s").orderBy("luck", "row")
    ends = (
        inside.withColumn("upto", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .filter("upto >= cut and upto - size < cut")
        .select("s", "block", F.col("row").alias("last"), F.col("luck").alias("last_luck"), (F.col("cut") - F.col("upto") + F.col("size")).alias("part"))
    )
    shares = drawn.join(dealt, ["s", "place"]).groupBy("s", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "shard", F.col("cut").isNotNull().alias("cut")))).alias("shares")
    )
    plan = docs.join(scratch.save(shares.join(ends, ["s", "block"], "left"), "shares"), ["s", "block"], "left")
    draws = F.expr(
        """filter(transform(shares, d -> struct(d.shard as shard, case
             when not d.cut or luck < last_luck or (luck = last_luck and row < last) then size
             when row = last then part end as words)), d -> d.words is not null)"""
    )
    draws = F.coalesce(draws, F.array().cast("array<struct<shard:bigint,words:bigint>>"))
    return plan.select("row", "key", "doc", "size", "source_size", "target", draws.alias("draws"))


def plan_documents(docs: DataFrame, weigh: Weigher, most_repeats: float = 3, seed: int = 0) -> DataFrame:
    """``plan_mix`` for documents with doc_id, source and text; ``doc`` holds the doc_id.

    A null source is a source of its own, the last in order. A null or empty text has size 0.
    Repeated rows count each for itself; other columns are ignored. An empty table gives an empty
    result.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sizes = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct("doc_id").alias("doc"), "source", count_words(F.col("text")).alias("size")
    ).withColumn("key", F.xxhash64("doc.doc_id", "source", "size"))
    return plan_mix(scratch.save(sizes, "sizes"), weigh, scratch, most_repeats, seed)


@F.pandas_udf(StringType())
def _first_words(text: pd.Series, words: pd.Series) -> pd.Series:
    """The beginning of each text up to the end of so many words; null where there is no text."""

    def cut(t: str, n: int) -> str:
        found = next(islice(re.finditer(r"[^\x20\x09-\x0D]+", t), int(n) - 1, None))
        return t[: found.end()]

    return pd.Series([None if t is None else cut(t, n) for t, n in zip(text, words, strict=True)], dtype=object)


def mix_sources(docs: DataFrame, weigh: Weigher, most_repeats: float = 3, seed: int = 0) -> DataFrame:
    """The mixed documents, shard by shard and in random order inside a shard.

    Has the columns of ``docs``, which needs source and text, and one row for each time that a
    document is drawn; where a source reaches its target inside a document, that row's text ends
    there. See ``plan_documents`` for nulls, repeats and empty tables.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    rows = numbered(docs, scratch)
    hashed = [F.col(f"doc.`{c}`") for c, kind in docs.dtypes if "map<" not in kind]  # maps have no hash
    sizes = rows.select("row", F.xxhash64(*hashed).alias("key"), "doc", F.col("doc.source").alias("source"), count_words(F.col("doc.text")).alias("size"))
    drawn = plan_mix(sizes, weigh, scratch, most_repeats, seed).select("key", "row", "doc", "size", F.posexplode("draws").alias("turn", "draw"))
    part = F.when(F.col("draw.words") < F.col("size"), F.col("doc.text"))
    drawn = drawn.withColumn("start", _first_words(part, F.col("draw.words")))
    mixed = drawn.select("draw.shard", F.xxhash64("key", "turn", F.lit(seed)).alias("luck"), F.col("doc").withField("text", F.coalesce("start", "doc.text")).alias("doc"))
    return mixed.repartition("shard").sortWithinPartitions("shard", "luck").select("doc.*")
