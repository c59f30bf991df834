"""Packing documents into training windows by non-negative least squares.

Every task packs the documents that it reads, some millions of tokens at a time, so nothing is
shuffled and memory is bounded. In such a load:

1. Full windows are cut from long documents; what is left of each is shorter than a window.
2. Remainders are counted by length, in ``UNITS`` steps. All combinations of at most ``DEPTH`` steps
   that fill a window are listed, and non-negative least squares finds how often to repeat each
   so that together they use up the histogram.
3. The repeat counts are rounded down. Documents that no combination took are laid end to end and
   cut greedily: first into the gaps that rounding lengths left, then into new windows. The last
   tokens of a load go into sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from epochal.llm.memory import releasing
from epochal.llm.tokens import text_encoder

WINDOW = 4096
UNITS = 64
DEPTH = 4
#: Tokens packed at a time in a task (8 MB); a longer document is packed alone.
LOAD_TOKENS = 1 << 21


@cache
def combinations(units: int = UNITS, depth: int = DEPTH) -> np.ndarray:
    """How often each length (1 to ``units``) occurs in each combination that sums to ``units``."""

    def parts(total: int, most: int, left: int) -> Iterator[list[int]]:
        if total == 0:
            yield []
        elif left:
            for first in range(min(total, most), -(-total // left) - 1, -1):
                for rest in parts(total - first, first, left - 1):
                    yield [first, *rest]

    found = list(parts(units, units, depth))
    out = np.zeros((units + 1, len(found)))
    for k, lengths in enumerate(found):
        np.add.at(out[:, k], lengths, 1)
    return out


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings a @ x closest to b, by growing and trimming a set of free columns."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        pull = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(pull.argmax())
        if pull[best] <= small:
            break
        free[best] = True
        while True:
            at = np.flatnonzero(free)
            goal = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (goal > 0).all():
                x[:] = 0
                x[at] = goal
                break
            down = goal <= 0
            step = (x[at][down] / np.maximum(x[at][down] - goal[down], 1e-300)).min()
            x[at] += step * (goal - x[at])
            stuck = at[(x[at] <= 1e-12)]
            x[stuck] = 0
            free[stuck] = False
            if not free.any():
                break
    return x


def _combine(lengths: np.ndarray, window: int) -> list[np.ndarray]:
    """Groups of positions in ``lengths`` whose rounded lengths fill a window."""
    steps = -(-lengths * UNITS // window)
    order = np.argsort(steps, kind="stable")
    bounds = np.searchsorted(steps[order], np.arange(UNITS + 2))
    have = np.diff(bounds)
    table = combinations()
    times = nonnegative_least_squares(table[1:], have[1:].astype(float))
    taken, groups = np.zeros(UNITS + 1, np.int64), []
    for k in np.argsort(-times, kind="stable"):
        if times[k] < 1:
            break
        need = table[:, k].astype(np.int64)
        used = np.flatnonzero(need)
        n = min(int(times[k] + 1e-6), int(((have - taken)[used] // need[used]).min()))
        if n > 0:
            columns = []
            for u in used:
                first = bounds[u] + taken[u]
                columns.append(order[first : first + n * need[u]].reshape(n, need[u]))
            groups += list(np.hstack(columns))
            taken += n * need
    return groups


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Pieces that pack documents of these lengths: document, start, length, sequence, offset."""
    lengths = np.asarray(lengths, np.int64)
    full, rest = np.divmod(lengths, window)
    doc = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * window
    pieces = [np.column_stack((doc, start, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64)))]
    sequence = len(doc)

    short = np.flatnonzero(rest)
    groups = _combine(rest[short], window) if len(short) else []
    free = np.ones(len(short), bool)
    used = np.array([rest[short[g]].sum() for g in groups], np.int64)
    for g in groups:
        free[g] = False
    # Gaps are filled from documents without a combination; give some up if those are too few.
    spare = int(rest[short[free]].sum())
    while groups and spare < int((window - used).sum()):
        g, n = groups.pop(), int(used[-1])
        used, spare = used[:-1], spare + n
        free[g] = True
    if groups:
        members = np.concatenate(groups)
        sizes = np.array([len(g) for g in groups])
        length = rest[short[members]]
        upto = np.cumsum(length)
        of = np.repeat(np.arange(len(groups)), sizes)
        offset = upto - length - np.repeat(np.cumsum(used) - used, sizes)
        pieces.append(np.column_stack((short[members], full[short[members]] * window, length, sequence + of, offset)))

    # Lay the other documents end to end over the gaps, new windows and, at the end, powers of two.
    gaps = window - used
    open_gaps = np.flatnonzero(gaps)
    left = spare - int(gaps.sum())
    tail = [1 << k for k in range(window.bit_length(), -1, -1) if (left % window) >> k & 1]
    room = np.concatenate((gaps[open_gaps], np.full(left // window, window), np.array(tail, np.int64))).astype(np.int64)
    at = np.concatenate((sequence + open_gaps, sequence + len(groups) + np.arange(left // window + len(tail))))
    begin = np.concatenate((used[open_gaps], np.zeros(left // window + len(tail), np.int64)))
    docs = short[free]
    doc_end, room_end = np.cumsum(rest[docs]), np.cumsum(room)
    ends = np.union1d(doc_end, room_end)
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    d, r = np.searchsorted(doc_end, starts, "right"), np.searchsorted(room_end, starts, "right")
    if len(ends):
        doc_start, room_start = doc_end - rest[docs], room_end - room
        pieces.append(np.column_stack((docs[d], full[docs[d]] * window + starts - doc_start[d], ends - starts, at[r], begin[r] + starts - room_start[r])))
    return np.concatenate(pieces)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``window`` tokens.

    A document's tokens are the ids of its text followed by ``end_id``; a null text counts as empty.
    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder ``TOKENIZER_DIR`` names, and
    every worker must see it. ``docs`` needs doc_id and text; repeated rows are packed each for
    itself and other columns are ignored. ``window`` must be a power of two.

    Returns one row per piece: doc_id, start (tokens of the document before it), length, ids (as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset (in the sequence,
    which has no holes). Sequences shorter than ``window`` have a power of two as length. An empty
    table gives an empty result.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        sequences = TaskContext.get().partitionId() << 40
        numbers: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0

        def load() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            lengths = np.array([len(i) for i in ids], np.int64)
            found = pack_lengths(lengths, window)
            for k in range(0, len(found), 1024):
                part = found[k : k + 1024]
                cut = [ids[d][s : s + n].tobytes() for d, s, n in part[:, :3]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([numbers[d] for d in part[:, 0]], pa.int64()), pa.array(part[:, 1]), pa.array(part[:, 2]), pa.array(cut, pa.binary()),
                     pa.array(lengths[part[:, 0]]), pa.array(part[:, 3] + sequences), pa.array(part[:, 4])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            sequences += int(found[:, 3].max()) + 1

        for batch in batches:
            for number, found in zip(batch.column("doc_id"), encoder.encode(batch.column("text")), strict=True):
                if size >= LOAD_TOKENS:
                    yield from load()
                    numbers, ids, size = [], [], 0
                numbers.append(number.as_py())
                ids.append(np.concatenate((found, end)))
                size += len(found) + 1
        if ids:
            yield from load()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(releasing(pack), schema)
