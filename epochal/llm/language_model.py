"""A word bigram language model whose counts live in a log-frequency Bloom filter.

Counting packs each task's distinct words and word pairs into arrays by hash bucket, so the shuffle
carries a few bytes per distinct n-gram and task. A bucket's counts are then summed in one task.

The filter holds no n-grams and no numbers. An n-gram seen c times is put in with the marks 1 to
log2(c) + 1; asking for the marks one after another until one is missing gives the count within a
factor of two. It grows with the corpus and holds every word and word pair. It is broadcast in ranges
of buckets, each of limited size, of which a task holds one at a time. The probability of a word after another mixes
their pair's count with the word's own, the more so the rarer the first word is.

Exact word counts, needed beside the model, are broadcast for at most ``FREQUENT`` words. The other
words of each document are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochal.llm.memory import releasing
from epochal.llm.scratch import Scratch
from epochal.llm.words import Words, mix64, text_chunks

#: Most bits of the filter that are broadcast, and held by a task, at once: 32 MB.
FILTER_BITS = 1 << 28
BITS_PER_MARK = 10
PROBES = 4
#: Texts are scored in groups of so many chunks, for each of which all ranges are read.
GROUP_CHUNKS = 32
#: So many n-grams are looked up together: what that takes stays small, however many a group has.
KEYS_AT_ONCE = 1 << 17
FREQUENT = 1 << 20
#: The weight, in observations, of a word's own frequency beside its pair's.
TRUST = 2000.0

#: The count that each number of marks stands for.
ESTIMATES = np.array([0.0, 1.0, *(1.4 * 2.0 ** np.arange(1, 64))])

#: Stands for the end of a text; no word has this hash (but for chance).
END = np.uint64(0x0123456789ABCDEF)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and each text's bounds in them."""
    n = words.n_rows
    bounds = words.bounds + np.arange(n + 1)
    out = np.full(bounds[-1], END)
    out[np.arange(len(words.row)) + words.row] = words.hashes()
    return out, bounds


def pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it."""
    return mix64(mix64(tokens[:-1] + np.uint64(1)) ^ tokens[1:])


class Filter:
    """A log-frequency Bloom filter in ``1 << bucket_bits`` segments, one for each hash bucket."""

    def __init__(self, segment_bits: int, bucket_bits: int, data: np.ndarray | None = None):
        self.segment_bits, self.bucket_bits = segment_bits, bucket_bits
        self.data = np.zeros((segment_bits << bucket_bits) // 8, np.uint8) if data is None else data

    def _places(self, keys: np.ndarray, mark: int) -> Iterator[np.ndarray]:
        """``keys``: the bucket in the upper half, 32 hash bits in the lower."""
        base = (keys >> np.uint64(32)) * np.uint64(self.segment_bits)
        value = mix64((keys & np.uint64(0xFFFFFFFF)) + np.uint64(mark << 32))
        for probe in range(PROBES):
            yield base + ((value >> np.uint64(16 * probe)) * np.uint64(0x9E3779B1) >> np.uint64(7)) % np.uint64(self.segment_bits)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        marks = np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
        for mark in range(1, int(marks.max(initial=0)) + 1):
            for place in self._places(keys[marks >= mark], mark):
                np.bitwise_or.at(self.data, place >> np.uint64(3), np.left_shift(1, place & np.uint64(7)).astype(np.uint8))

    def marks(self, keys: np.ndarray) -> np.ndarray:
        """How many marks every key has; 0 where it is not in the filter."""
        found, live = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for mark in range(1, len(ESTIMATES)):
            held = np.ones(len(live), bool)
            for place in self._places(keys[live], mark):
                held &= (self.data[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            live = live[held]
            if not len(live):
                break
            found[live] = mark
        return found


def filter_keys(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    """What the filter knows of an n-gram: its bucket and 32 more bits of its hash."""
    return (hashes >> np.uint64(64 - bucket_bits) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _cut(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> pa.Array:
    return pa.array([values[bounds[r] : bounds[r + 1]].tobytes() for r in rows], pa.binary())


def _distinct(bucket_bits: int):
    """A task's distinct words with their counts, and its word pairs, by bucket."""
    edges = np.arange((1 << bucket_bits) + 1)
    shift = np.uint64(64 - bucket_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            singles, doubles = [], []
            for words in text_chunks(batch.column("text")):
                found, bounds = tokens(words)
                inside = np.ones(len(found), bool)
                inside[bounds[1:] - 1] = False
                singles.append(found)
                doubles.append(pairs(found)[inside[:-1]])
            if not singles:
                continue
            word, count = np.unique(np.concatenate(singles), return_counts=True)
            pair = np.sort(np.concatenate(doubles))
            word_at, pair_at = np.searchsorted(word >> shift, edges), np.searchsorted(pair >> shift, edges)
            filled = np.flatnonzero((np.diff(word_at) > 0) | (np.diff(pair_at) > 0))
            columns = ((word, word_at), (count.astype("<u4"), word_at), (pair.astype("<u4"), pair_at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled), *(_cut(values, at, filled) for values, at in columns)], ["bucket", "words", "counts", "pairs"]
            )

    return run


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _levels(counts: np.ndarray) -> np.ndarray:
    """How many counts there are of each number of marks."""
    return np.bincount(np.floor(np.log2(counts)).astype(np.int64) + 1, minlength=64)[:64]


def _total(table: pa.Table) -> pa.Table:
    """The counts of one bucket: all words and all pairs."""
    word, at = np.unique(_joined(table.column("words"), "<u8"), return_inverse=True)
    count = np.bincount(at, _joined(table.column("counts"), "<u4"), len(word)).astype("<i8")
    pair, times = np.unique(_joined(table.column("pairs"), "<u4"), return_counts=True)
    sizes = np.floor(4 * np.log2(count)).astype(np.int64)
    row = {
        "bucket": table.column("bucket")[0].as_py(),
        "words": word.tobytes(),
        "counts": count.tobytes(),
        "pairs": pair.tobytes(),
        "times": times.astype("<i8").tobytes(),
        "n_tokens": int(count.sum()),
        "n_words": len(word),
        "levels": (_levels(count) + (_levels(times) if len(times) else 0)).tolist(),
        "sizes": np.bincount(sizes, minlength=256)[:256].tolist(),
    }
    return pa.Table.from_pylist([row], _COUNTED_ARROW)


_COUNTED = (
    "bucket long, words binary, counts binary, pairs binary, times binary, n_tokens long, n_words long, levels array<long>, sizes array<long>"
)
_COUNTED_ARROW = pa.schema(
    [("bucket", pa.int64()), *((c, pa.binary()) for c in ("words", "counts", "pairs", "times")), ("n_tokens", pa.int64()), ("n_words", pa.int64()),
     ("levels", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
)


def _segments(segment_bits: int):
    """Each bucket's segment of the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                part = Filter(segment_bits, 0)
                for keys, kind, counts in ((row["words"], "<u8", row["counts"]), (row["pairs"], "<u4", row["times"])):
                    part.add(np.frombuffer(keys, kind).astype(np.uint64) & np.uint64(0xFFFFFFFF), np.frombuffer(counts, "<i8"))
                out.append(part.data.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("bucket"), pa.array(out, pa.binary())], ["bucket", "segment"])

    return run


def _words_with(frequent: bool, least: int, packed: bool):
    """The words that occur at least (or less than) ``least`` times, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, count = _joined(batch.column("words"), "<u8"), _joined(batch.column("counts"), "<i8")
            chosen = (count >= least) == frequent
            word, count = word[chosen].view("<i8"), count[chosen]
            if packed:
                yield pa.RecordBatch.from_arrays([pa.array([word.tobytes()], pa.binary()), pa.array([count.tobytes()], pa.binary())], ["word", "count"])
            else:
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(count)], ["word", "count"])

    return run


def _marks(ranges: list, width: int, segment_bits: int, asked: list[np.ndarray]) -> list[np.ndarray]:
    """The marks of the keys in each array of ``asked``; each broadcast range covers ``width`` buckets."""
    out = [np.zeros(len(keys), np.uint8) for keys in asked]
    for k, shared in enumerate(ranges):
        part = Filter(segment_bits, 0, shared.value)
        for keys, marks in zip(asked, out, strict=True):
            for begin in range(0, len(keys), KEYS_AT_ONCE):
                inside = keys[begin : begin + KEYS_AT_ONCE] - np.uint64(k * width << 32)  # wraps around below the range
                own = np.flatnonzero(inside < np.uint64(width << 32))
                marks[begin + own] = part.marks(inside[own])
        if len(ranges) > 1:
            del part
            shared.__dict__.pop("_value", None)  # the next use reads it from disk again
    return out


def _score(ranges: list, width: int, frequent, n_tokens: int, n_words: int, bucket_bits: int, segment_bits: int):
    """Model score of every text, and what the frequent words give to its base score."""

    def described(words: Words) -> tuple[np.ndarray, ...]:
        """A chunk's text bounds, distinct tokens, each token's place in them, and what to ask the filter for."""
        found, bounds = tokens(words)
        distinct, at = np.unique(found, return_inverse=True)
        return bounds, distinct, at.astype(np.min_scalar_type(len(distinct))), filter_keys(np.concatenate((distinct, pairs(found))), bucket_bits)

    def scored(bounds, distinct, at, marks, known, known_counts) -> tuple[np.ndarray, ...]:
        place = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
        exact = np.where(known[place] == distinct, known_counts[place], 0) if len(known) else np.zeros(len(distinct), np.int64)
        own, both = ESTIMATES[marks[: len(distinct)]], ESTIMATES[marks[len(distinct) :]]
        alone = (own + 1) / (n_tokens + n_words + 1)
        chance, before = alone[at], own[at[:-1]]
        both = np.minimum(both, before)
        follows = np.ones(len(at), bool)
        follows[bounds[:-1]] = False
        mixed = (both + TRUST * chance[1:]) / (before + TRUST)
        chance[1:] = np.where(follows[1:], mixed, chance[1:])
        exact = exact[at]
        sums = [np.add.reduceat(v, bounds[:-1]) for v in (np.log10(chance), np.log10(exact + 1.0), (exact > 0).astype(np.int64))]
        rare = np.flatnonzero(exact == 0)
        return (np.diff(bounds), *sums, distinct[at[rare]].view(np.int64), np.diff(np.searchsorted(rare, bounds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts = frequent.value
        for batch in batches:
            parts, chunks = [], text_chunks(batch.column("text"))
            while group := [described(words) for words in islice(chunks, GROUP_CHUNKS)]:
                marks = _marks(ranges, width, segment_bits, [keys for *_, keys in group])
                parts += [scored(*texts, own, known, known_counts) for (*texts, _), own in zip(group, marks, strict=True)]
            if parts:
                n, score, logs, n_known, rare, n_rare = (np.concatenate(c) for c in zip(*parts, strict=True))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n_rare))).astype(np.int32)), pa.array(rare))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id"), pa.array(n), pa.array(n_known), pa.array(logs), pa.array(score), lists],
                    ["row", "doc_id", "n_tokens", "n_known", "logs", "score", "rare"],
                )

    return run


def score_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """Log probabilities of all texts under a model of those that meet ``is_training``.

    Tokens are words (runs without ASCII white space, A-Z in lower case) and one end per text; null
    counts as empty. ``docs`` needs doc_id and text; repeated rows count each for itself, other
    columns are ignored. Returns one row per input row: doc_id, n_tokens, n_known (tokens that
    occur in training texts), train_tokens, base_score (log10 probability when every token has its
    own add-one frequency) and score (that of the bigram model). An empty table gives an empty
    result; without training texts nothing is known.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    bucket_bits = int(np.clip(ceil(log2(max(docs.count(), 1) / 64 + 1)), 4, 24))
    distinct = docs.filter(is_training).select("text").mapInArrow(releasing(_distinct(bucket_bits)), "bucket long, words binary, counts binary, pairs binary")
    counted = scratch.save(distinct.groupBy("bucket").applyInArrow(_total, _COUNTED), "counts")
    facts = counted.agg(
        F.sum("n_tokens"), F.sum("n_words"), *[F.sum(F.col("levels")[k]) for k in range(64)], *[F.sum(F.col("sizes")[k]) for k in range(256)]
    ).first()
    n_tokens, n_words, *rest = (x or 0 for x in facts)
    levels, sizes = np.array(rest[:64]), np.array(rest[64:])

    n_marks = int((levels * np.arange(64)).sum())
    segment_bits = max(64, ceil(n_marks * BITS_PER_MARK / (1 << bucket_bits) / 8) * 8)
    width = min(max(1, FILTER_BITS // segment_bits), 1 << bucket_bits)
    more = np.cumsum(sizes[::-1])[::-1]
    frequent = ceil(2 ** (next((k for k in range(256) if more[k] <= FREQUENT), 255) / 4))

    segments = counted.mapInArrow(releasing(_segments(segment_bits)), "bucket long, segment binary")
    segments = scratch.save(segments.orderBy("bucket"), "segments")  # in order, so that a range is in few files
    ranges = []
    for low in range(0, 1 << bucket_bits, width):
        part = segments.filter((F.col("bucket") >= low) & (F.col("bucket") < low + width)).toArrow()
        data = np.zeros((min(width, (1 << bucket_bits) - low), segment_bits // 8), np.uint8)
        for bucket, segment in zip(part.column(0).to_pylist(), part.column(1), strict=True):
            data[bucket - low] = np.frombuffer(segment.as_py(), np.uint8)
        ranges.append(spark.sparkContext.broadcast(data.ravel()))
    known = counted.select("words", "counts").mapInArrow(releasing(_words_with(True, frequent, True)), "word binary, count binary").toArrow()
    word, count = _joined(known.column(0), "<u8"), _joined(known.column(1), "<i8")
    order = np.argsort(word)
    shared = spark.sparkContext.broadcast((word[order], count[order]))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = rows.mapInArrow(
        releasing(_score(ranges, width, shared, n_tokens, n_words, bucket_bits, segment_bits)),
        "row long, doc_id long, n_tokens long, n_known long, logs double, score double, rare array<long>",
    )
    scored = scratch.save(scored, "scored")
    others = counted.select("words", "counts").mapInArrow(releasing(_words_with(False, frequent, False)), "word long, count long")
    found = scored.select("row", F.explode("rare").alias("word")).join(others, "word")
    found = found.groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("count") + 1.0)).alias("more_logs"))
    none = F.lit(0).cast("long")
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(n_tokens + n_words + 1)))).alias("base_score"),
        "score",
    )
