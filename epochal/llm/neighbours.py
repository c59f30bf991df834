"""Approximate nearest neighbours by inner product, through learned partitions.

From a bounded sample of the vectors a graph of nearest neighbours is built and cut into balanced
parts that keep neighbours together. A softmax classifier learns to tell a vector's part from
its components. It places every vector into its likeliest part and sends every query to the
several likeliest ones, where all vectors are compared exactly. How many parts a query visits is
chosen on the sample, so that the wanted share of its true neighbours is found.

Equal vectors are handled once: of each, only the few rows with the smallest numbers can be among
anyone's nearest, and equal queries share one search. Parts and queries are cut into blocks, so
no task holds a whole part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochal.llm.scratch import Scratch

#: Vectors from which parts and classifier are learned.
SAMPLE = 8192
#: Vectors for each part, up to ``MAX_PARTS`` parts.
PART_ROWS = 1024
MAX_PARTS = 256
#: Share of the sample's true neighbours that visited parts must hold.
RECALL = 0.95
#: Vectors, and queries, in one block.
BLOCK_ROWS = 16_384


def nearest_in_sample(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of every row, by inner product."""
    out = np.empty((len(x), k), np.int64)
    for a in range(0, len(x), 1024):
        near = x[a : a + 1024] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out[a : a + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def cut_graph(x: np.ndarray, near: np.ndarray, parts: int, seed: int = 5) -> np.ndarray:
    """A balanced partition of the neighbour graph.

    Starts from balanced clusters around random rows. Then every row, the surest first, moves to
    the part that holds most of its neighbours and still has room.
    """
    rng = np.random.default_rng(seed)
    room = -(-len(x) * 11 // (parts * 10))
    centres = x[rng.choice(len(x), parts, replace=False)].astype(np.float64)

    def place(wish: np.ndarray) -> np.ndarray:
        left = np.full(parts, room)
        part = np.empty(len(x), np.int64)
        ranked = np.argsort(-wish, axis=1)
        for i in np.argsort(-(wish.max(axis=1) - wish.mean(axis=1))):
            part[i] = next(p for p in ranked[i] if left[p] > 0)
            left[part[i]] -= 1
        return part

    for _ in range(5):
        part = place(x @ centres.T)
        sums = np.zeros_like(centres)
        np.add.at(sums, part, x)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    for _ in range(5):
        votes = np.zeros((len(x), parts))
        for j in range(near.shape[1]):
            votes[np.arange(len(x)), part[near[:, j]]] += 1
            np.add.at(votes, (near[:, j], part), 1)
        votes[np.arange(len(x)), part] += 0.5
        part = place(votes)
    return part


def fit_router(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Softmax regression from vectors (and a constant) to parts, by gradient descent with momentum."""
    x = np.column_stack((x / np.linalg.norm(x, axis=1, keepdims=True), np.ones(len(x))))
    weights, speed = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
    truth = np.zeros((len(x), parts))
    truth[np.arange(len(x)), part] = 1
    for _ in range(steps):
        z = x @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (truth - p) * (parts / len(x)) - 1e-4 * weights
        weights += 2.0 * speed
    return weights


def route(x: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The n likeliest parts of each vector, likeliest first."""
    scores = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ weights[:-1] + weights[-1]
    return np.argsort(-scores, axis=1, kind="stable")[:, :n]


def learn_parts(x: np.ndarray, total: int, k: int) -> tuple[np.ndarray, int]:
    """Router weights for ``total`` vectors like the sample ``x``, and the parts to visit."""
    parts = int(np.clip(total // PART_ROWS, 2, min(MAX_PARTS, max(2, len(x) // 16))))
    if len(x) <= k + 1:
        return np.zeros((x.shape[1] + 1, 1)), 1
    near = nearest_in_sample(x, k)
    weights = fit_router(x, cut_graph(x, near, parts), parts)
    ranked = route(x, weights, parts)
    place = np.empty(parts * len(x), np.int64).reshape(len(x), parts)
    np.put_along_axis(place, ranked, np.arange(parts)[None, :].repeat(len(x), 0), axis=1)
    # How many parts a row must visit to meet each of its neighbours where that one is stored.
    visits = np.take_along_axis(place, ranked[near, 0], axis=1)
    return weights, int(np.quantile(visits, RECALL, method="higher")) + 1


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _routed(weights: np.ndarray, n: int, sizes: np.ndarray | None = None, least: int = 0):
    """Adds the n likeliest parts of every vector, and further ones until they hold ``least`` vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ranked = route(_matrix(batch.column("vector")), weights, n if sizes is None else weights.shape[1])
                parts = ranked.tolist()
                if sizes is not None:
                    enough = np.maximum((np.cumsum(sizes[ranked], axis=1) < least).sum(axis=1) + 1, n)
                    parts = [p[:e] for p, e in zip(parts, enough.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.list_(pa.int64()))], [*batch.schema.names, "parts"])

    return run


def nearest_of(q: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row in ``q``, id and product of the k rows of ``x`` nearest to each row of ``q``, ties by smaller id."""
    rough = q @ x.T
    k = min(k, len(x))
    # A product's last digits depend on its place in the matrix: take all that come close to the
    # k-th, then order them by products summed in one fixed way.
    edge = np.partition(rough, len(x) - k, axis=1)[:, len(x) - k]
    near = 1e-12 * (1 + np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max())
    row, at = np.nonzero(rough >= (edge - near)[:, None])
    score = np.concatenate([(x[at[a : a + 65_536]] * q[row[a : a + 65_536]]).sum(axis=1) for a in range(0, len(at), 65_536)])
    order = np.lexsort((ids[at], -score, row))
    row = row[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], ids[at[order][first]], score[order][first]


_FOUND = "first long, near array<struct<away:double,vec_id:bigint>>"


def _best(k: int):
    """The k nearest of a block for every query of a block, one row for each query."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        q, x = _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
        ids, keys, out = vectors.column("id").to_numpy(), queries.column("id").to_numpy(), []
        kind = pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())]))
        for a in range(0, len(q) if len(x) else 0, 512):
            part = q[a : a + 512]
            row, found, score = nearest_of(part, x, ids, k)
            near = pa.StructArray.from_arrays([pa.array(-score), pa.array(found)], ["away", "vec_id"])
            bounds = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
            out.append(pa.table([pa.array(keys[a : a + 512]), pa.ListArray.from_arrays(bounds, near)], ["first", "near"]))
        return pa.concat_tables(out) if out else pa.table([pa.array([], pa.int64()), pa.array([], kind)], ["first", "near"])

    return run


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The k rows with the largest inner product for each row that meets ``is_query``.

    ``vectors`` needs vec_id and embedding; ``is_query`` is an SQL condition on vec_id. Rows whose
    embedding is null, all zero, holds a null or non-finite component or has another length than
    most take no part. A row is never its own neighbour. Returns query_id, rank (from 1), vec_id
    and score, nearest first, ties by smaller vec_id; fewer than k where there are fewer rows. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "neighbours")
    sound = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).filter(
        """id is not null and size(vector) > 0 and exists(vector, x -> x != 0)
           and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    )
    lengths = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 0
    sound = sound.filter(F.size("vector") == length).withColumn("asked", F.expr(is_query.replace("vec_id", "id")))
    # Of equal vectors only the first k + 1 can be anyone's neighbours.
    same = Window.partitionBy("vector").orderBy("id")
    kept = scratch.save(sound.withColumn("n", F.row_number().over(same)).filter(f"n <= {k + 1}").select("id", "vector", "n"), "vectors")
    total = kept.count()
    sample = kept.filter("n = 1").orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    weights, visits = learn_parts(_matrix(sample.column("vector")), total, k) if total else (np.zeros((length + 1, 1)), 1)

    placed = scratch.save(kept.mapInArrow(_routed(weights, 1), "id long, vector array<double>, n int, parts array<long>").selectExpr("id", "vector", "parts[0] part"), "placed")
    sizes = np.zeros(weights.shape[1], np.int64)
    for part, n in placed.groupBy("part").count().collect():  # at most MAX_PARTS rows
        sizes[part] = n
    asked = sound.filter("asked")
    firsts = asked.groupBy("vector").agg(F.min("id").alias("id"))
    firsts = scratch.save(firsts.select("id", "vector").mapInArrow(_routed(weights, visits, sizes, k + 1), "id long, vector array<double>, parts array<long>"), "queries")
    visiting = firsts.select("id", "vector", F.explode("parts").alias("part"))
    blocks = (
        placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
        .join(visiting.groupBy("part").agg(F.count(F.lit(1)).alias("m")), "part")
        .select("part", F.expr(f"ceil(n / {BLOCK_ROWS})").alias("v_blocks"), F.expr(f"ceil(m / {BLOCK_ROWS})").alias("q_blocks"))
    )
    v = placed.join(blocks, "part").select(
        "id", "vector", "part", F.expr("pmod(xxhash64(id), v_blocks)").alias("v"), F.explode(F.expr("sequence(0L, q_blocks - 1)")).alias("q")
    )
    q = visiting.join(blocks, "part").select(
        "id", "vector", "part", F.explode(F.expr("sequence(0L, v_blocks - 1)")).alias("v"), F.expr("pmod(xxhash64(id), q_blocks)").alias("q")
    )
    keys = ["part", "v", "q"]
    found = q.groupBy(*keys).cogroup(v.groupBy(*keys)).applyInArrow(_best(k + 1), _FOUND)
    near = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1)
    found = scratch.save(found.groupBy("first").agg(near.alias("near")), "found")
    askers = asked.join(firsts.select("vector", F.col("id").alias("first")), "vector").select("first", F.col("id").alias("query_id"))
    others = F.expr(f"slice(filter(near, n -> n.vec_id != query_id), 1, {k})")
    ranked = askers.join(found, "first").select("query_id", F.posexplode(others).alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score"))
