"""Near-duplicate documents by MinHash, sequential Bayesian tests and exact confirmation.

A document is the set of its word shingles. Two documents are linked when the Jaccard
similarity of their sets reaches a threshold; linked documents form groups, transitively.

1. One pass computes each set's MinHash signature and a digest of the set. Documents with equal
   sets are represented by one of them from here on, so copies cost nothing.
2. Signatures are cut into bands. Representatives that share a band are linked to the first of
   that band (a star, not pairs); the components of these stars are neighbourhoods: any two
   similar documents lie in the same one, up to the small chance that no band agrees.
3. Inside a neighbourhood, signatures are compared in batches. After each batch a pair is
   dropped if, given its matches so far, the chance that it is similar enough is below ``miss``.
   Survivors are confirmed on their full sets. Pairs that are already connected are skipped, so
   a large group of similar documents needs few comparisons, yet no link between two groups
   can be overlooked.

A neighbourhood too large for one task is cut into blocks: all blocks are first compared with
one of them, and then only the documents outside the main group with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.memory import releasing
from epochal.llm.scratch import Scratch, numbered
from epochal.llm.words import mix64, shingles, text_chunks
from epochal.operators.components import connected_components

BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
#: Hashes compared between two tests of a pair.
BATCH = 24
#: Chance at which a test may drop a pair that is similar enough.
MISS = 1e-6
#: Shingles in one block of a neighbourhood: 16 MB of a task's memory.
BLOCK_SHINGLES = 1 << 21

_random = np.random.default_rng(20240229)
_MASK = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_FACTOR = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)


def signature(found: np.ndarray) -> np.ndarray:
    """The minimum of each of ``HASHES`` hash functions over a set of shingles."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 256):
        h = short[i : i + 256, None] ^ _MASK
        h *= _FACTOR
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x85EBCA6B)
        np.minimum(low, h.min(axis=0), out=low)
    return low


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    for words in text_chunks(column):
        value, at = shingles(words, words.hashes(), size)
        row = words.row[at]
        bounds = np.searchsorted(row, np.arange(words.n_rows + 1))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(value[a:b])


@cache
def least_matches(percent: int, miss: float) -> list[tuple[int, int]]:
    """(hashes compared, matches needed to go on) after each batch.

    With a uniform prior, m matches in n give a Beta(m + 1, n - m + 1) posterior; its mass above
    the threshold is a binomial sum.
    """
    t = percent / 100
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        mass, m = 0.0, -1
        while mass < miss:
            m += 1
            mass += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


def similar_links(signatures: np.ndarray, sets: list[np.ndarray], group: np.ndarray, percent: int, miss: float) -> list[tuple[int, int]]:
    """Links that connect all similar members, as pairs of positions.

    ``group`` numbers what is connected already and is updated. Every pair that ends up in two
    groups has been tested.
    """
    sizes = np.array([len(s) for s in sets])
    steps = least_matches(percent, miss)
    links = []
    for i in range(len(sets) - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * low >= percent * high]
        matches, done = np.zeros(len(others), np.int32), 0
        for upto, least in steps:
            matches += (signatures[others, done:upto] == signatures[i, done:upto]).sum(axis=1, dtype=np.int32)
            going = matches >= least
            others, matches, done = others[going], matches[going], upto
        if not len(others):
            continue
        own = sets[i]
        for part in np.array_split(others, max(1, int(sizes[others].sum()) >> 20)):
            if not len(part):
                continue
            theirs = np.concatenate([sets[j] for j in part])
            at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            starts = np.concatenate(([0], np.cumsum(sizes[part])[:-1]))
            common = np.add.reduceat((own[at] == theirs).astype(np.int64), starts)
            for j in part[100 * common >= percent * (sizes[part] + sizes[i] - common)]:
                if group[j] != group[i]:
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return links


def _describe(size: int):
    """Set size, digest and signature of every text."""

    def run(batches):
        for batch in batches:
            n, first, second, signatures = [], [], [], []
            for found in shingle_sets(batch.column("text"), size):
                n.append(len(found))
                first.append(int(mix64(found ^ np.uint64(0x5555)).sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix64(found + np.uint64(0x3333)).sum(dtype=np.uint64).view(np.int64)))
                signatures.append(signature(found).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(signatures, pa.binary())],
                ["row", "doc_id", "n_shingles", "d1", "d2", "signature"],
            )

    return run


def _members(size: int):
    """The set and signature of every text of a neighbourhood."""

    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("near"), batch.column("blocks"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([signature(s).tobytes() for s in sets], pa.binary())],
                ["row", "near", "blocks", "size", "shingles", "signature"],
            )

    return run


def _link(percent: int, miss: float):
    """Links within one block of a neighbourhood."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.column("row").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        group = np.unique(table.column("part").to_numpy(), return_inverse=True)[1]
        links = np.array(similar_links(signatures, sets, group, percent, miss), np.int64).reshape(-1, 2)
        return pa.table({"a": rows[links[:, 0]], "b": rows[links[:, 1]]})

    return run


def _neighbourhoods(firsts: DataFrame) -> DataFrame:
    """near, the neighbourhood of each representative (row, signature) that shares a band."""
    bands = F.array(
        *[F.xxhash64(F.lit(b), F.expr(f"substring(signature, {4 * BAND_ROWS * b + 1}, {4 * BAND_ROWS})")) for b in range(BANDS)]
    )
    banded = firsts.select("row", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups = connected_components(banded.join(shared, "band").filter("row != first").select("row", "first"))
    return groups.union(groups.select("component", "component").distinct()).toDF("row", "near")


def _confirmed_links(members: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) that connect all similar members of each neighbourhood."""
    link = _link(percent, miss)
    members = members.withColumn("block", F.expr("pmod(xxhash64(row), blocks)"))
    # The first block meets every other one; most neighbourhoods have no other.
    meets = F.when(F.col("block") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = members.withColumn("part", F.col("row")).withColumn("task", F.explode(meets))
    links = first.groupBy("near", "task").applyInArrow(link, "a long, b long")
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links
    from epochal.sources.storage import checkpointed

    links = checkpointed(links)
    parts = connected_components(links).toDF("row", "part")
    large = large.join(parts, "row", "left").withColumn("part", F.coalesce("part", "row"))
    sizes = large.groupBy("near", "part").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("near").agg(F.max(F.struct("n", "part")).getField("part").alias("main"))
    large = large.join(main, "near")
    rest = large.filter("part != main")
    rest_blocks = rest.groupBy("near").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("rest_blocks"))
    large = large.join(rest_blocks, "near").withColumn("rest_block", F.expr("pmod(xxhash64(row, 1), rest_blocks)"))
    columns = ["near", "row", "part", "shingles", "signature"]
    all_blocks = large.select(*columns, F.col("block").alias("x"), F.explode(F.expr("sequence(0L, rest_blocks - 1)")).alias("y"))
    outside = large.filter("part != main").select(
        *columns, F.explode(F.expr("sequence(0L, blocks - 1)")).alias("x"), F.col("rest_block").alias("y"), "block"
    )
    both = all_blocks.union(outside.filter("block != x").drop("block"))
    return links.union(both.groupBy("near", "x", "y").applyInArrow(link, "a long, b long"))


def group_numbered(rows: DataFrame, scratch: Scratch, shingle_words: int, percent: int, miss: float = MISS) -> DataFrame:
    """``group_near_duplicates`` for a table with ``row`` and ``doc`` (see ``numbered``)."""
    texts = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").alias("text"))
    described = scratch.save(
        texts.mapInArrow(releasing(_describe(shingle_words)), "row long, doc_id long, n_shingles long, d1 long, d2 long, signature binary"), "described"
    )
    same = ["d1", "d2", "n_shingles"]
    copies = (
        described.filter("n_shingles > 0").groupBy(*same).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )
    firsts = scratch.save(
        described.drop("signature").join(copies, same, "left").select("row", "doc_id", "n_shingles", F.coalesce("first", "row").alias("first")), "firsts"
    )
    alone = firsts.filter("row = first and n_shingles > 0").select("row", "n_shingles")
    near = scratch.save(_neighbourhoods(described.select("row", "signature").join(alone, "row")), "near")
    sizes = near.join(alone, "row").groupBy("near").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = texts.join(near.join(sizes, "near"), "row").select("row", "near", "blocks", "text")
    members = scratch.save(
        members.mapInArrow(releasing(_members(shingle_words)), "row long, near long, blocks long, size long, shingles binary, signature binary"), "members"
    )
    parts = connected_components(_confirmed_links(members, percent, miss)).toDF("first", "part")
    placed = scratch.save(firsts.join(parts, "first", "left").withColumn("part", F.coalesce("part", "first")), "placed")
    scratch.drop("members", "described")
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    best = placed.groupBy("part").agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return placed.join(best, "part", "left").select(
        "row",
        "doc_id",
        "n_shingles",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("component_id"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """The near-duplicate group of every document.

    Words are runs without ASCII white space, A-Z in lower case; a set holds the distinct runs of
    ``shingle_words`` words, and a shorter text its whole sequence. Documents are linked when 100
    times the common shingles reach ``percent`` times all shingles of both. Texts without words
    (null ones too) are linked with nothing.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input row: row,
    doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept (true for one row
    of each group: the one with that doc_id, of repeated rows the first). A null doc_id counts as
    the largest. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near")
    return group_numbered(numbered(docs, scratch, ["doc_id", "text"]), scratch, shingle_words, percent, miss)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each near-duplicate group, all its columns unchanged."""
    scratch = Scratch(docs.sparkSession, "near")
    rows = numbered(docs, scratch)
    kept = group_numbered(rows, scratch, shingle_words, percent).filter("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
