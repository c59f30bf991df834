"""Passages that repeat across documents, exactly or nearly, by collinear chaining.

1. Seeds are hashes of three words in a row with one of the words that follow (the one with the
   smallest hash), so that few unrelated texts share one. A quarter of all places give a seed,
   chosen by hash: a passage and its changed copy choose the same ones.
2. Sparser, longer seeds join two neighbouring places. They lead to documents that share much
   text, also where earlier documents hold the short seeds.
3. Each place of a seed is matched with the seed's first place in the corpus: a passage that a
   thousand documents share gives a thousand matches, not a million. Most matches are chance, so every
   seed carries a sketch of the word pairs before and after it; one side at least must look alike.
   The first place may lie in a fragment that is no passage itself. So a place is also matched with
   the first one that has the same sketch on a side, and with neighbours in the order of the sketches.
4. For two documents, matches that come in the same order in both are chained. A Fenwick tree over
   places in the second document gives each match its best predecessor in logarithmic time.
   Chains are split at wide gaps; one match is enough for a chain.
5. The words around each chain are aligned, outwards from its matches. Every stretch that is long
   and alike enough is reported, once for each document.

Seeds and matches move between tasks packed by hash bucket, at about ten bytes each.

Texts are compared by word (runs without ASCII white space, A-Z in lower case).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.scratch import Scratch
from epochal.llm.words import Words, mix64, shingles, text_chunks

SEED_WORDS = 3
#: A seed has one of so many words that follow.
CONTEXT = 8
#: One of so many places gives a short seed.
SPARSITY = 4
#: Of so many neighbouring places, one at least is an end of a long seed.
SPREAD = 16
#: Word pairs in a sketch of 64 bits, on either side of a seed, and bits that alike ones share. Of 16
#: pairs 80 % alike nine or more are equal, at evenly spread changes; unrelated ones share about three bits.
SKETCH_PAIRS = 16
SKETCH_BITS = 7
#: Of matches at the same distance in both texts, one in so many words is chained.
BLOCK = 32
#: Cost of a gap, in matched words per word of the gap on both sides together.
GAP_COST = 0.01
#: Words beside a chain that the alignment may add, at least.
MARGIN = 96
#: Texts are cut at multiples of this many words, so that many chains ask for the same piece.
PIECE = 64
#: The alignment looks so far ahead for the next ``AGREE`` equal words.
REACH = 24
AGREE = 3
#: Documents for each hash bucket.
BUCKET_DOCS = 4096
#: A document's passage is not reported again for a later partner if so much of it is known.
KNOWN = 0.9


def choose_seeds(value: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Places of the seeds that are the smallest of ``SPREAD`` neighbours in one text.

    A text with fewer seeds gives its smallest one.
    """
    n = len(value)
    if not n:
        return np.zeros(0, np.int64)
    first = np.searchsorted(row, row)
    last = np.searchsorted(row, row, "right") - 1
    low, width = np.arange(n), 1
    while width < SPREAD:  # smallest of 2, 4, 8 and 16 neighbours
        other = low[np.minimum(np.arange(n) + width, last)]
        low = np.where(value[other] < value[low], other, low)
        width *= 2
    full = np.arange(n) + SPREAD - 1 <= last
    return np.unique(low[full | (np.arange(n) == first)])


def chain(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Chains of matches (place x in one text, y in the other) that rise in both.

    Returns the positions of each chain's matches, best chains first; no match is in two chains.
    """
    order = np.lexsort((-y, x))
    xs, ys = x[order].tolist(), y[order].tolist()
    rank = {v: i + 1 for i, v in enumerate(sorted(set(ys)))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(xs), [-1] * len(xs)
    for i, (a, b) in enumerate(zip(xs, ys, strict=True)):
        best, at = -np.inf, rank[b] - 1
        while at > 0:
            if tree[at][0] > best:
                best, before[i] = tree[at]
            at -= at & -at
        # Words gained by a match: those the predecessor's seed does not cover yet.
        gain = best - GAP_COST * (a + b)
        if before[i] >= 0:
            p = before[i]
            gain += min(SEED_WORDS, a - xs[p], b - ys[p])
        if gain <= SEED_WORDS:
            gain, before[i] = float(SEED_WORDS), -1
        score[i] = gain
        entry, at = (gain + GAP_COST * (a + b), i), rank[b]
        while at < len(tree):
            if entry[0] > tree[at][0]:
                tree[at] = entry
            at += at & -at
    used, out = [False] * len(xs), []
    for i in sorted(range(len(xs)), key=lambda i: -score[i]):
        found = []
        while i >= 0 and not used[i]:
            used[i] = True
            found.append(i)
            i = before[i]
        if found:
            out.append(order[found[::-1]])
    return out


def _meeting(a: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
    """The nearest places from which ``AGREE`` words in a row are equal."""
    same = a[:, None] == b
    n, m = same.shape[0] - AGREE + 1, same.shape[1] - AGREE + 1
    if n <= 0 or m <= 0:
        return None
    run = same[:n, :m]
    for k in range(1, AGREE):
        run = run & same[k : k + n, k : k + m]
    at = np.flatnonzero(run)
    if not len(at):
        return None
    u, v = np.divmod(at, m)
    best = int((u + v).argmin())
    return int(u[best]), int(v[best])


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many words are equal from the start on."""
    size, whole = 32, min(len(a), len(b))
    while True:
        n = min(size, whole)
        apart = a[:n] != b[:n]
        if apart.any():
            return int(apart.argmax())
        if n == whole:
            return n
        size *= 8


def _follow(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal words (place in ``a``, place in ``b``, length) from the start on.

    Ends where the texts do not agree again within ``REACH`` words.
    """
    i, j, runs = 0, 0, []
    while True:
        if n := _equal(a[i:], b[j:]):
            runs.append((i, j, n))
            i, j = i + n, j + n
        met = _meeting(a[i : i + 8], b[j : j + 8]) or _meeting(a[i : i + REACH], b[j : j + REACH])
        if not met:
            return runs
        i, j = i + met[0], j + met[1]


def align(a: np.ndarray, b: np.ndarray, matches: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Runs of equal words around ``matches``, which rise in both texts."""
    i, j, runs = 0, 0, []
    for x, y in matches:
        if x < i or y < j:
            continue
        runs += [(x - s - n, y - t - n, n) for s, t, n in reversed(_follow(a[i:x][::-1], b[j:y][::-1]))]
        runs += [(x + s, y + t, n) for s, t, n in _follow(a[x:], b[y:])]
        if runs:
            i, j = runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]
    return runs


def _common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, computed on the bits of one number."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    left = full
    for word in b:
        hit = left & places.get(word, 0)
        left = ((left + hit) | (left - hit)) & full
    return len(a) - left.bit_count()


def stretches(a: np.ndarray, b: np.ndarray, runs: list[tuple[int, int, int]], least_words: int, percent: int) -> list[tuple[int, int, int, int, int]]:
    """The longest stretches of an alignment with ``least_words`` in both texts, ``percent`` alike.

    Returns start and end in ``a``, start and end in ``b``, and the equal words of each.
    """
    if not runs:
        return []
    x, y, n = np.array(runs).T
    between = [0] * len(runs)
    for k in range(1, len(runs)):
        s, t = x[k - 1] + n[k - 1], y[k - 1] + n[k - 1]
        if 1 < max(x[k] - s, y[k] - t) <= REACH and min(x[k] - s, y[k] - t) > 0:
            between[k] = _common(a[s : x[k]].tolist(), b[t : y[k]].tolist())
    done = np.cumsum(n + between)  # equal words up to the end of each run
    out, parts = [], [(0, len(runs))]
    while parts:
        low, high = parts.pop()
        best, first, last = 0, -1, -1
        for p in range(low, high):
            if x[high - 1] + n[high - 1] - x[p] < max(best + 1, least_words):
                break
            wide, other = x[p:high] + n[p:high] - x[p], y[p:high] + n[p:high] - y[p]
            same = done[p:high] - done[p] + n[p]
            good = np.flatnonzero((np.minimum(wide, other) >= least_words) & (100 * same >= percent * np.maximum(wide, other)))
            if len(good) and wide[good[-1]] > best:
                best, first, last = wide[good[-1]], p, p + int(good[-1])
        if first < 0:
            continue
        parts += [(low, first), (last + 1, high)]
        # Words that agree by chance beyond a passage's ends do not belong to it.
        size = lambda p, q: min(x[q] + n[q] - x[p], y[q] + n[q] - y[p])
        while first < last and n[first] < x[first + 1] - x[first] - n[first] and size(first + 1, last) >= least_words:
            first += 1
        while first < last and n[last] < x[last] - x[last - 1] - n[last - 1] and size(first, last - 1) >= least_words:
            last -= 1
        same = done[last] - done[first] + n[first]
        out.append(tuple(int(v) for v in (x[first], x[last] + n[last], y[first], y[last] + n[last], same)))
    return sorted(out)


def sketches(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sketches of the word pairs before and after the seeds that begin at ``at``.

    At a text's ends they hold pairs of its neighbour too, which can only add matches.
    """
    pairs = np.uint64(1) << (mix64(hashes[:-1] * np.uint64(31) + hashes[1:]) >> np.uint64(58))
    width = 1
    while width < SKETCH_PAIRS:  # pairs of 2, 4, 8 and 16 places
        pairs = pairs | np.append(pairs[width:], np.zeros(min(width, len(pairs)), np.uint64))
        width *= 2
    pairs = np.concatenate((np.zeros(SKETCH_PAIRS, np.uint64), pairs, np.zeros(SEED_WORDS + 1, np.uint64)))
    return pairs[at], pairs[at + SKETCH_PAIRS + SEED_WORDS]


def seeds(words: Words, hashes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Short and long seeds of all texts of ``least_words`` or more, with their first words."""
    value, at = shingles(words, hashes, SEED_WORDS)
    long_enough = np.diff(words.bounds)[words.row[at]] >= least_words
    value, at = value[long_enough], at[long_enough]
    row = words.row[at]
    ends = choose_seeds(value, row)
    left, right = ends[:-1], ends[1:]
    inside = row[left] == row[right]
    left, right = left[inside], right[inside]
    chosen = np.flatnonzero(value < np.uint64((1 << 64) // SPARSITY))
    start, stop = at[chosen] + SEED_WORDS, words.bounds[row[chosen] + 1]
    order, least = mix64(hashes + np.uint64(1)), np.full(len(chosen), ~np.uint64(0))
    for k in range(CONTEXT):
        there = start + k < stop
        least[there] = np.minimum(least[there], order[start[there] + k])
    return np.concatenate((mix64(value[chosen] ^ least), mix64(mix64(value[left]) + value[right]))), np.concatenate((at[chosen], at[left]))


def _packed(bucket: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that has values, with the values of all columns.

    Bytes of the same weight stand together: the upper ones are mostly equal and compress well.
    """
    order = np.argsort(bucket, kind="stable")
    filled, start = np.unique(bucket[order], return_index=True)
    values = np.concatenate([np.ascontiguousarray(c[order], "<i8").view(np.uint8).reshape(-1, 8) for c in columns], 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(filled.astype(np.int64)), pa.array([v.T.tobytes() for v in np.split(values, start[1:])] if len(filled) else [], pa.binary())], ["bucket", "packed"]
    )


def _unpacked(table: pa.Table, columns: int) -> list[np.ndarray]:
    parts = [np.frombuffer(v, np.uint8).reshape(8 * columns, -1) for v in table.column("packed").to_pylist()]
    values = np.concatenate(parts, 1)
    return [np.ascontiguousarray(values[8 * k : 8 * k + 8].T).view("<i8").ravel() for k in range(columns)]


def _seeds(least_words: int, bucket_bits: int):
    """Seeds with their rows and places, by bucket. Of a seed's bits, the bucket's and 48 more count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch.column("row").to_numpy(), []
            for words in text_chunks(batch.column("text")):
                hashes = words.hashes()
                value, at = seeds(words, hashes, least_words)
                row = words.row[at]
                found.append((value, rows[words.first_row + row], at - words.bounds[row], *sketches(hashes, at)))
            if found:
                value, *columns = (np.concatenate(c) for c in zip(*found, strict=True))
                yield _packed(value >> np.uint64(64 - bucket_bits), value & np.uint64((1 << 48) - 1), *columns)

    return run


def _heads(new: np.ndarray) -> np.ndarray:
    """For each position the last one so far where ``new`` is true."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _alike(sketch: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sketches at ``a`` and ``b`` share enough bits."""
    one, two = sketch[a], sketch[b]
    # Where a text repeats itself a sketch has few bits; half of them are enough then.
    few = np.minimum(np.bitwise_count(one), np.bitwise_count(two)).astype(np.int64)
    return np.bitwise_count(one & two) >= np.minimum(SKETCH_BITS, (few + 1) // 2)


def partners(seed: np.ndarray, row: np.ndarray, around: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places (later document, earlier document) with the same seed in like surroundings.

    Places come ordered by seed and document; ``around`` holds the sketches of both sides. The number of
    pairs grows with the places, however many share a seed.
    """
    new = np.concatenate(([True], seed[1:] != seed[:-1]))
    first = _heads(new)
    later = np.flatnonzero(row != row[first])
    later = later[_alike(around[0], later, first[later]) | _alike(around[1], later, first[later])]
    pairs = [(later, first[later])]
    # Other partners than the first exist where three documents or more have a seed.
    documents = np.cumsum(new | np.concatenate(([True], row[1:] != row[:-1])))
    last = np.append(np.flatnonzero(new)[1:], len(seed)) - 1
    many = np.flatnonzero((documents[last] - documents[first[last]] > 1)[np.cumsum(new) - 1])
    for sketch in around if len(many) else []:
        for turn in (0, 32):  # the bits in two orders
            key = sketch[many] << np.uint64(turn) | sketch[many] >> np.uint64(64 - turn)
            at = many[np.lexsort((many, key, seed[many]))]
            other = np.concatenate(([True], (seed[at[1:]] != seed[at[:-1]]) | (sketch[at[1:]] != sketch[at[:-1]])))
            head, heads = _heads(other), np.flatnonzero(other)
            a, b = np.concatenate((at, at[heads[1:]])), np.concatenate((at[head], at[heads[:-1]]))
            a, b = np.maximum(a, b), np.minimum(a, b)
            apart = (seed[a] == seed[b]) & (row[a] != row[b]) & (b != first[a])
            a, b = a[apart], b[apart]
            both = _alike(around[0], a, b) & _alike(around[1], a, b)
            pairs.append((a[both], b[both]))
    a, b = (np.concatenate(c) for c in zip(*pairs, strict=True))
    return np.divmod(np.unique(a * len(seed) + b), max(len(seed), 1))


def _matches(bucket_bits: int):
    """Places of a seed in two documents, by the later one."""

    def run(table: pa.Table) -> pa.Table:
        seed, row, place, *around = _unpacked(table, 5)
        order = np.lexsort((place, row, seed))
        seed, row, place = seed[order], row[order], place[order]
        later, first = partners(seed, row, [sketch[order].view(np.uint64) for sketch in around])
        row_later = row[later]
        bucket = mix64(row_later.view(np.uint64) + np.uint64(1)) >> np.uint64(64 - bucket_bits)
        return pa.Table.from_batches([_packed(bucket, row_later, row[first], place[later], place[first])])

    return run


def spans(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chains of the matches of two documents, split where no passage can be followed across.

    Where a text repeats one word, each of its places matches the same place of the other; of such
    neighbours only the first and the last are needed.
    """
    same = (y << 32) + x // BLOCK
    ends = np.union1d(np.unique(same, return_index=True)[1], len(x) - 1 - np.unique(same[::-1], return_index=True)[1])
    x, y = x[ends], y[ends]
    _, kept = np.unique((x - y << 32) + x // BLOCK, return_index=True)
    x, y = x[kept], y[kept]
    for found in chain(x, y) if len(x) > 1 else [np.zeros(1, np.int64)]:
        a, b = x[found], y[found]
        cuts = np.flatnonzero(np.maximum(np.diff(a), np.diff(b)) > 2 * MARGIN) + 1
        yield from zip(np.split(a, cuts), np.split(b, cuts), strict=True)


_SPANS = ["row", "first_row", "begin", "end", "first_begin", "first_end", "matches"]


def _chains(table: pa.Table) -> pa.Table:
    """Spans of chained matches; all matches of a document come together."""
    row, other, x, y = _unpacked(table, 4)
    order = np.lexsort((x, other, row))
    row, other, x, y = row[order], other[order], x[order], y[order]
    cuts = np.flatnonzero((row[1:] != row[:-1]) | (other[1:] != other[:-1])) + 1
    out = []
    for s, e in zip([0, *cuts], [*cuts, len(row)], strict=True):
        for a, b in spans(x[s:e], y[s:e]):
            edges = (max(int(v) // PIECE * PIECE, 0) for c in (a, b) for v in (c[0] - MARGIN, c[-1] + MARGIN + PIECE))
            out.append((int(row[s]), int(other[s]), *edges, np.stack((a, b), 1).astype("<i4").tobytes()))
    *numbers, matches = zip(*out, strict=True)
    return pa.table([*(pa.array(c, pa.int64()) for c in numbers), pa.array(matches, pa.binary())], _SPANS)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the asked spans of each text."""
    for batch in batches:
        asked = batch.column("asked").to_pylist()
        rows = batch.column("row").to_pylist()
        for words in text_chunks(batch.column("text")):
            short, out = (words.hashes() >> np.uint64(32)).astype("<u4"), []
            for r in range(words.n_rows):
                own = short[words.bounds[r] : words.bounds[r + 1]]
                out += [(rows[words.first_row + r], s["begin"], s["end"], own[s["begin"] : s["end"]].tobytes()) for s in asked[words.first_row + r]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["row", "begin", "end", "words"],
            )


def _align(least_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                a, b = (np.frombuffer(r[c], "<u4") for c in ("words", "first_words"))
                i, j = r["begin"], r["first_begin"]
                matches = (np.frombuffer(r["matches"], "<i4").reshape(-1, 2) - [i, j]).tolist()
                for s, e, t, f, same in stretches(a, b, align(a, b, matches), least_words, percent):
                    out.append((r["row"], r["first_row"], i + s, i + e, j + t, j + f, same))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], _FOUND)

    return run


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves out what a document shares with an earlier partner too; rows come ordered."""
    row, known = None, []
    for batch in batches:
        kept = []
        for k, (r, s, e) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("row", "start", "end")), strict=True)):
            if r != row:
                row, known = r, []
            if all(min(e, f) - max(s, t) < KNOWN * (e - s) for t, f in known):
                known.append((s, e))
                kept.append(k)
        yield batch.take(pa.array(kept, pa.int64()))


_FOUND = ["row", "first_row", "start", "end", "first_start", "first_end", "same_words"]


def repeated_passages(docs: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of ``least_words`` or more that an earlier document has too, ``percent`` alike.

    ``docs`` needs doc_id and text; earlier means nearer to the table's beginning. A passage is
    reported for every document but the first that has it; a repeated row is a document of its own.
    Null, empty and shorter texts have no passages; other columns are ignored. Returns doc_id,
    start_word and end_word (from 0, end excluded), first_doc_id, first_start_word, first_end_word
    and same_words (equal words in the alignment). An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    texts = scratch.save(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"), "texts")
    bits = ceil(log2(max(texts.count() / BUCKET_DOCS, 16)))
    packed = "bucket long, packed binary"
    found = texts.select("row", "text").mapInArrow(_seeds(least_words, bits), packed)
    matches = found.groupBy("bucket").applyInArrow(_matches(bits), packed)
    chained = matches.groupBy("bucket").applyInArrow(_chains, ", ".join(f"`{c}` {'binary' if c == 'matches' else 'long'}" for c in _SPANS))
    chained = scratch.save(chained, "spans")
    asked = chained.select("row", "begin", "end").union(chained.select("first_row", "first_begin", "first_end"))
    asked = asked.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("asked"))
    slices = texts.select("row", "text").join(asked.hint("merge"), "row").mapInArrow(_slices, "row long, begin long, end long, words binary")
    slices = scratch.save(slices, "slices")
    other = slices.toDF("first_row", "first_begin", "first_end", "first_words")
    pairs = chained.join(slices, ["row", "begin", "end"]).join(other, ["first_row", "first_begin", "first_end"])
    passages = pairs.select("row", "begin", "words", "first_row", "first_begin", "first_words", "matches").mapInArrow(
        _align(least_words, percent), kinds := ", ".join(f"`{c}` long" for c in _FOUND)
    )
    ordered = passages.repartition("row").sortWithinPartitions("row", "first_row", F.col("start") - F.col("end"), "start", "first_start")
    passages = ordered.mapInArrow(_once, kinds)
    names = texts.select("row", "doc_id")
    return (
        passages.join(names, "row")
        .join(names.toDF("first_row", "first_doc_id"), "first_row")
        .selectExpr("doc_id", "start start_word", "end end_word", "first_doc_id", "first_start first_start_word", "first_end first_end_word", "same_words")
    )
