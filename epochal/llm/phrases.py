"""Phrases whose words keep together, counted on a weighted de Bruijn graph.

A piece is a run of words without punctuation. The graph's nodes are runs of up to three words, its
edges runs of four that join two overlapping nodes. An edge weighs as much as it is frequent.

1. Each task cuts its texts into edges and adds up equal ones. The last words of a piece start no
   whole edge; they are kept as shorter ones, which correct the counts at the ends of pieces.
2. Edges meet by the node of two words that they leave. What flows through a node is the count of its
   words: the sum of all edges that begin with them, and of the piece ends. So phrases of two and three
   words need no count of their own.
3. Unary paths are made compact: where all that enters a node leaves by one edge, only the edge is
   written, with the length from which its beginnings are as frequent as itself.
4. Frequent phrases are scored by their weakest cut, and those that mostly occur inside a longer one
   are left out.

A few nodes may carry much of a corpus. Those with a thousandth of all words or more (so at most a
thousand of each length) are found first; their edges are spread by the next word, and what flows
through them is added up from several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epochal.llm.scratch import Scratch
from epochal.llm.words import Words, mix64, text_chunks

LONGEST = 4
#: Words that a task adds up before it passes their edges on.
LOAD_WORDS = 1 << 19
#: Words for each hash bucket.
BUCKET_WORDS = 1 << 19
#: A node is heavy with one of so many words of the corpus.
HEAVY = 1024

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[9] = 32
_PLAIN[list(b".,;:!?\x0b\x0c\x0d")] = 10


def _plain(column: pa.Array) -> pa.Array:
    """Texts in lower case (A-Z), with a line feed for every mark that ends a piece."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(column), [None, offsets, pa.py_buffer(_PLAIN[data])], offset=column.offset)


def edges(words: Words, lang: np.ndarray) -> np.ndarray:
    """For every word: its text's language, itself and the next three of its piece, as hashes.

    0 stands for a word that the piece does not have.
    """
    hashes = np.maximum(words.hashes(lower=False), np.uint64(1))
    piece = np.cumsum(words.data == 10)[words.start] + words.row if len(hashes) else words.row
    out = np.zeros((len(hashes), 1 + LONGEST), np.uint64)
    out[:, 0], out[:, 1] = lang[words.row], hashes
    for k in range(1, LONGEST):
        inside = piece[k:] == piece[:-k]
        out[:-k, 1 + k] = np.where(inside, hashes[k:], 0)
    return out


def _nodes(found: np.ndarray) -> list[np.ndarray]:
    """Hashes of each edge's first two, three and four words, with the language."""
    value, out = mix64(found[:, 0]), []
    for k in range(1, 1 + LONGEST):
        value = mix64(value * np.uint64(31) + found[:, k])
        out.append(value)
    return out[1:]


def _words_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and (without a word) of nodes that carry much of a chunk."""
    for batch in batches:
        keys = batch.column("lang_key").to_numpy().view(np.uint64)
        for words in text_chunks(_plain(batch.column("text"))):
            found = edges(words, keys[words.first_row : words.first_row + words.n_rows])
            if not len(found):
                continue
            value = mix64(mix64(found[:, 0]) + found[:, 1])
            _, first, n = np.unique(value, return_index=True, return_counts=True)
            data = words.data.tobytes()
            spelled = [data[s:e].decode("utf-8", "replace") for s, e in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
            lang, word, count = found[first, 0], found[first, 1], n
            for node, full in zip(_nodes(found)[:-1], (found[:, 2], found[:, 3]), strict=True):
                heavy, n = np.unique(node[full > 0], return_counts=True)
                heavy, n = heavy[2 * HEAVY * n >= len(found)], n[2 * HEAVY * n >= len(found)]
                lang, word, count = np.append(lang, np.zeros_like(heavy)), np.append(word, heavy), np.append(count, n)
            spelled += [None] * (len(word) - len(spelled))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang.view(np.int64)), pa.array(word.view(np.int64)), pa.array(spelled, pa.string()), pa.array(count.astype(np.int64))],
                ["lang_key", "hash", "word", "n"],
            )


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts edges, and for each column whether it or an earlier one starts anew."""
    order = np.lexsort(found.T[::-1])
    found = found[order]
    new = np.ones(found.shape, bool)
    np.logical_or.accumulate(found[1:] != found[:-1], axis=1, out=new[1:])
    return order, new


def _places(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def _packed(found: np.ndarray, heavy: np.ndarray, bucket_bits: int) -> pa.RecordBatch:
    """Distinct edges and their counts, one row for each bucket; words are numbered within the row."""
    order, new = _runs(found)
    start = np.flatnonzero(new[:, -1])
    n = np.diff(np.append(start, len(order)))
    found = found[order[start]]
    *nodes, whole = _nodes(found)
    key = whole
    for node in nodes[::-1]:
        key = np.where(heavy[np.minimum(np.searchsorted(heavy, node), len(heavy) - 1)] == node, key, node) if len(heavy) else node
    bucket = key >> np.uint64(64 - bucket_bits)
    order = np.argsort(bucket, kind="stable")
    filled, start = np.unique(bucket[order], return_index=True)
    rows = []
    for at in np.split(order, start[1:]) if len(filled) else []:
        words, place = np.unique(found[at], return_inverse=True)
        place = place.reshape(-1, 1 + LONGEST).T.astype(_places(len(words)))
        rows.append((words.astype("<u8").tobytes(), place.tobytes(), n[at].astype("<u4").tobytes()))
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int64)), *(pa.array(c, pa.binary()) for c in columns)], ["bucket", "words", "places", "counts"])


def _edges_of_texts(heavy: np.ndarray, bucket_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load, size = [], 0
        for batch in batches:
            keys = batch.column("lang_key").to_numpy().view(np.uint64)
            for words in text_chunks(_plain(batch.column("text"))):
                found = edges(words, keys[words.first_row : words.first_row + words.n_rows])
                load.append(found[found[:, 2] > 0])  # a single word is counted already
                size += len(load[-1])
                if size >= LOAD_WORDS:
                    yield _packed(np.concatenate(load), heavy, bucket_bits)
                    load, size = [], 0
        if size:
            yield _packed(np.concatenate(load), heavy, bucket_bits)

    return run


def _flows(heavy: np.ndarray, least: int):
    """Frequent edges and nodes of one bucket; unary paths are one row."""

    def run(table: pa.Table) -> pa.Table:
        parts, counts = [], []
        for row in table.to_pylist():
            words = np.frombuffer(row["words"], "<u8")
            parts.append(words[np.frombuffer(row["places"], _places(len(words))).reshape(1 + LONGEST, -1).T])
            counts.append(np.frombuffer(row["counts"], "<u4"))
        found = np.concatenate(parts)
        order, new = _runs(found)
        found, upto = found[order], np.concatenate(([0], np.cumsum(np.concatenate(counts)[order], dtype=np.int64)))
        levels = []
        for size, node in zip(range(2, 1 + LONGEST), _nodes(found), strict=True):
            start = np.flatnonzero(new[:, size])
            flow = upto[np.append(start[1:], len(found))] - upto[start]
            shared = np.isin(node[start], heavy) if size < LONGEST else np.zeros(len(start), bool)
            shortest = np.full(len(start), size)
            there = found[start, size] > 0
            if levels:
                before = levels[-1]
                above = np.searchsorted(before["start"], start, "right") - 1
                only = there & (flow == before["flow"][above]) & ~before["shared"][above]
                before["written"][above[only]] = False
                shortest[only] = before["shortest"][above[only]]
            levels.append({"start": start, "flow": flow, "shared": shared, "shortest": shortest, "written": there & (shared | (flow >= least))})
        out = []
        for size, level in enumerate(levels, 2):
            at = level["written"]
            words = found[level["start"][at], : 1 + size].view(np.int64)
            out += zip(words[:, 0].tolist(), words[:, 1:].tolist(), level["flow"][at].tolist(), level["shortest"][at].tolist(), strict=True)
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64())
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["lang_key", "words", "n", "shortest"])

    return run


def find_phrases(docs: DataFrame, least: int = 30, scale: int = 2_000_000, inside: int = 80, most: int = 2000) -> DataFrame:
    """Each language's ``most`` phrases of two to four words that keep together best.

    ``docs`` needs text and lang; other columns are ignored. A-Z count as lower case; ``.,;:!?`` and line
    ends separate pieces, blanks and tabs words. Null texts count as empty, a null lang as ``und``;
    repeated rows count each for itself. An empty table, or one without a phrase found ``least`` times,
    gives an empty result.

    A phrase found a times scores ``scale * a / (l + r)``, rounded down, where l and r count its two parts
    when cut; the cut with the lowest score counts, the first of equal ones. Phrases are dropped where a
    longer one that holds them is found ``inside`` of 100 times as often, or more. Returns lang, rank (from
    1; ties by frequency, then phrase), phrase, a, l, r, n (words of the language) and score.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").withColumn("lang_key", F.xxhash64("lang"))
    keyed = texts.select("lang_key", "text")
    known = keyed.mapInArrow(_words_of_texts, "lang_key long, hash long, word string, n long")
    known = scratch.save(known.groupBy("lang_key", "hash", "word").agg(F.sum("n").alias("n")), "words")
    words = known.filter("word is not null")
    total = words.agg(F.sum("n")).first()[0] or 0
    heavy = known.filter(F.col("word").isNull() & (F.col("n") * HEAVY >= total)).select("hash").toArrow().column("hash")
    heavy = np.sort(heavy.to_numpy().view(np.uint64))
    bits = max(4, ceil(log2(max(total / BUCKET_WORDS, 1))))

    found = keyed.mapInArrow(_edges_of_texts(heavy, bits), "bucket long, words binary, places binary, counts binary")
    found = found.groupBy("bucket").applyInArrow(_flows(heavy, least), "lang_key long, words array<long>, n long, shortest long")
    begins = F.expr("explode(transform(sequence(shortest, cast(size(words) as long)), k -> slice(words, 1, cast(k as int))))")
    found = found.select("lang_key", begins.alias("words"), "n").groupBy("lang_key", "words").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    found = scratch.save(found, "phrases")

    counts = found.union(words.filter(F.col("n") >= least).select("lang_key", F.array("hash"), "n"))
    cuts = (
        found.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
        .withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size(words) - k)"))
        .join(counts.toDF("lang_key", "left", "l"), ["lang_key", "left"]).join(counts.toDF("lang_key", "right", "r"), ["lang_key", "right"])
        .withColumn("score", F.expr(f"cast(cast({scale} as decimal(18,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r) as long)"))
        .groupBy("lang_key", "words").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    parts = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), s -> slice(words, s, n))))")
    longer = found.filter(F.size("words") > 2).select("lang_key", F.explode(parts).alias("words"), "a").groupBy("lang_key", "words").agg(F.max("a").alias("longer"))
    kept = cuts.join(longer, ["lang_key", "words"], "left").filter(f"longer is null or 100 * longer < {inside} * a")

    spelled = (
        kept.select("lang_key", "words", "a", "cut", F.posexplode("words").alias("place", "hash"))
        .join(words.select("lang_key", "hash", "word"), ["lang_key", "hash"])
        .groupBy("lang_key", "words").agg(F.first("a").alias("a"), F.first("cut").alias("cut"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("text"))
        .select("lang_key", F.array_join("text.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    langs = texts.select("lang", "lang_key").distinct().join(words.groupBy("lang_key").agg(F.sum("n").alias("n")), "lang_key")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        spelled.join(langs, "lang_key").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
