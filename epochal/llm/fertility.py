"""Quality rules from the fertility of public tokenizers.

A vocabulary learned from ordinary text cuts ordinary text into few, varied tokens. Markup, symbols,
shouting, encoded data and endless repeats need more tokens, the same ones again and again, or single
bytes. For every text and vocabulary three measures are taken: characters per token, the share of
tokens that stand for single bytes, and the entropy of the tokens.

What is ordinary depends on language and length. All documents that pass the plain rules (enough
words, few repeats) are grouped by language, or by script where no language is given, and by length.
In each group, the middle half of every measure sets a band; texts outside one are rejected.

Texts are read once, in tasks; bands are a handful of numbers for each language.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.scratch import Scratch
from epochal.llm.words import Words, mix64, shingles, text_chunks

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_50k.json")
#: A document needs so many words, and at most so many of 100 in windows that repeat.
LEAST_WORDS = 10
MOST_REPEATED = 20
REPEAT_WINDOW = 5
#: A band reaches so many standard deviations to both sides of the middle.
WIDTH = 4
#: The least standard deviation of any measure: narrower bands would reject chance.
LEAST_SPREAD = 0.0125
#: Groups of fewer documents have no bands: their middle half says too little.
LEAST_GROUP = 20
#: Distinct words whose tokens a worker remembers.
REMEMBERED = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.arange(256)
_CHARACTER = ~_SPACE & ~((_BYTES >= 0x80) & (_BYTES < 0xC0))
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
#: Scripts by the first byte of their characters in UTF-8, from that byte on.
SCRIPTS = {0x41: "Latin", 0xCD: "Greek", 0xD0: "Cyrillic", 0xD4: "Armenian", 0xD6: "Hebrew", 0xD8: "Arabic", 0xE0: "Indic", 0xE1: "other", 0xE3: "Han and Kana", 0xEA: "Hangul", 0xEE: "other"}
_SCRIPT_NAMES = ["none", *SCRIPTS.values()]
_SCRIPT = np.searchsorted(list(SCRIPTS), _BYTES, "right")
_SCRIPT[(_BYTES >= 0x80) & (_BYTES < 0xC0) | (_BYTES > 0x5A) & (_BYTES < 0x61) | (_BYTES > 0x7A) & (_BYTES < 0x80)] = 0


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several words one after another, and how many each has."""
    size = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(size.sum())), size


class Vocabulary:
    """Token ids of single words, from a ``tokenizers`` or ``sentencepiece`` file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        if path.endswith(".json"):
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.encode_special_tokens = True
            names = [model.id_to_token(i) for i in range(model.get_vocab_size())]
            # Byte-level vocabularies write a byte that is no ASCII character as one other character.
            self.single_byte = np.array([len(name or "") == 1 and ord(name) > 0x7E for name in names])
            begins = np.array([(name or "").startswith("\u0120") for name in names])  # how a blank is written
            ids_of = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]

            def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
                # Many words in one text are faster; it is cut again at the tokens that hold its blanks.
                groups, flat, sizes = [words[k : k + 64] for k in range(0, len(words), 64)], [], []
                for group, ids in zip(groups, ids_of([" " + " ".join(g) for g in groups]), strict=True):
                    at = np.flatnonzero(begins[ids])
                    if len(at) == len(group) and "".join(group).isprintable():
                        flat.append(np.array(ids, np.int32))
                        sizes.append(np.diff(at, append=len(ids)))
                    else:
                        for part, into in zip(_joined(ids_of([" " + w for w in group])), (flat, sizes), strict=True):
                            into.append(part)
                return np.concatenate(flat), np.concatenate(sizes)

            self._encode = encode
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self.single_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
            self._encode = lambda words: _joined(model.encode(words, num_threads=1))
        self._forget()

    def _forget(self) -> None:
        # The words met so far by rising hash, up to an end mark, and where the ids of each lie.
        self._hash = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._begin, self._size, self._ids = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def encode(self, hashes: np.ndarray, data: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids, and where those of each distinct word begin and how many they are.

        ``hashes`` rise; ``start`` and ``end`` say where ``data`` holds the words.
        """
        if len(self._hash) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(self._hash[np.searchsorted(self._hash, hashes)] != hashes)
        if len(new):
            spelled = b"\n".join([data[s:e] for s, e in zip(start[new].tolist(), end[new].tolist(), strict=True)])
            ids, size = self._encode(spelled.decode("utf-8", "replace").split("\n"))
            known = np.concatenate((hashes[new], self._hash))
            order = np.argsort(known, kind="stable")  # merges two sorted runs
            self._hash = known[order]
            self._begin = np.concatenate((len(self._ids) + np.cumsum(size) - size, self._begin))[order]
            self._size = np.concatenate((size, self._size))[order]
            self._ids = np.concatenate((self._ids, ids))
        at = np.searchsorted(self._hash, hashes)
        return self._ids, self._begin[at], self._size[at]


@cache
def _vocabulary(path: str) -> Vocabulary:
    """This worker's vocabulary, with the words it has met."""
    return Vocabulary(path)


def _by_text(words: Words, counted: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked in ``counted``."""
    upto = np.concatenate(([0], np.cumsum(counted)))
    return np.diff(upto[words.text_start])


def repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, for each text."""
    inner = np.flatnonzero(words.data == 10)
    start = np.union1d(inner + 1, words.text_start[:-1])
    start = start[start < len(words.data)]
    row = np.searchsorted(words.text_start, start, "right") - 1
    inner = np.append(inner, len(words.data))
    end = np.minimum(inner[np.searchsorted(inner, start)], words.text_start[row + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, row = start[filled], end[filled], row[filled]
    value = replace(words, start=start, end=end).hashes(lower=False)
    _, first = np.unique(mix64(value + mix64(row.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(row, minlength=words.n_rows) - np.bincount(row[first], minlength=words.n_rows)


def repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Words inside windows that their text holds twice or more, for each text."""
    value, at = shingles(words, hashes, REPEAT_WINDOW)
    whole = np.diff(words.bounds)[words.row[at]] >= REPEAT_WINDOW
    value, at = value[whole], at[whole]
    _, same, n = np.unique(mix64(value + mix64(words.row[at].astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    edge = np.zeros(len(hashes) + 1, np.int64)
    repeated = at[n[same] > 1]
    edge[repeated] += 1
    np.subtract.at(edge, repeated + REPEAT_WINDOW, 1)
    return np.bincount(words.row[np.cumsum(edge[:-1]) > 0], minlength=words.n_rows)


def fertility(words: Words, hashes: np.ndarray, characters: np.ndarray, vocabularies: list[Vocabulary]) -> list[np.ndarray]:
    """Characters per token, share of single bytes and entropy in bits, for each text and vocabulary; 0 without words."""
    distinct, first, of = np.unique(hashes, return_index=True, return_inverse=True)
    data, start, end = words.data.tobytes(), words.start[first], words.end[first]
    out = []
    for vocabulary in vocabularies:
        flat, begin, size = vocabulary.encode(distinct, data, start, end)
        begin, n = begin[of], size[of]
        ids = flat[np.arange(int(n.sum())) + np.repeat(begin - (np.cumsum(n) - n), n)]
        row = np.repeat(words.row, n)
        tokens = np.maximum(np.bincount(row, minlength=words.n_rows), 1)
        kind, times = np.unique(row.astype(np.int64) << 32 | ids, return_counts=True)
        share = times / tokens[kind >> 32]
        out += [
            characters / tokens,
            np.bincount(row, vocabulary.single_byte[ids], words.n_rows) / tokens,
            np.bincount(kind >> 32, -share * np.log2(share), words.n_rows),
        ]
    return out


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measure(paths: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_chunks(batch.column("text")):
                hashes = words.hashes(lower=False)
                characters = _by_text(words, _CHARACTER[words.data])
                counts = [np.diff(words.bounds), characters, _by_text(words, _SYMBOL[words.data]), repeated_lines(words), repeated_words(words, hashes)]
                measures = np.column_stack(fertility(words, hashes, characters, [_vocabulary(p) for p in paths]))
                row = np.repeat(np.arange(words.n_rows), np.diff(words.text_start))
                script = np.bincount(row * len(_SCRIPT_NAMES) + _SCRIPT[words.data], minlength=words.n_rows * len(_SCRIPT_NAMES)).reshape(words.n_rows, -1)
                most = np.where(script[:, 1:].any(1), script[:, 1:].argmax(1) + 1, 0)
                own = batch.slice(words.first_row, words.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("lang"), pa.array([_SCRIPT_NAMES[s] for s in most], pa.string()),
                     *(pa.array(c.astype(np.int64)) for c in counts), pa.array(list(measures), pa.list_(pa.float64()))],
                    ["doc_id", "lang", "script", *_COUNTS, "measures"],
                )

    return run


def judge_fertility(docs: DataFrame, vocabularies: Sequence[str] | None = None) -> DataFrame:
    """Counts, tokenizer measures and verdict for every document.

    ``docs`` needs doc_id, text and lang; other columns are ignored. ``vocabularies`` are tokenizer
    files that every worker sees, by default two from the folder ``TOKENIZER_DIR`` names.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word, equal to an earlier line), n_repeat_words (words in windows of five that occur again),
    measures (characters per token, share of single bytes and entropy, for each vocabulary),
    base_failed (fewer than ``LEAST_WORDS`` words or more than ``MOST_REPEATED`` of 100 repeated) and
    kept. A null or empty text has no words, so it fails. Repeated rows are judged each for itself and
    alike. Groups of fewer than ``LEAST_GROUP`` documents reject nothing beyond the plain rules. An
    empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = list(vocabularies or (os.path.join(folder, v) for v in VOCABULARIES))
    scratch = Scratch(docs.sparkSession, "fertility")
    schema = f"doc_id long, lang string, script string, {', '.join(f'{c} long' for c in _COUNTS)}, measures array<double>"
    measured = docs.selectExpr("cast(doc_id as long) doc_id", "cast(lang as string) lang", "text").mapInArrow(_measure(paths), schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    length = F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int")
    measured = scratch.save(
        measured.withColumn("base_failed", failed).withColumn("place", F.coalesce("lang", "script")).withColumn("length", F.greatest(F.least(length, F.lit(10)), F.lit(3))),
        "measured",
    )
    quarters = [F.percentile_approx(F.col("measures")[k], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000) for k in range(3 * len(paths))]
    bands = measured.filter("not base_failed").groupBy("place", "length").agg(F.count(F.lit(1)).alias("n"), F.array(*quarters).alias("quarters"))
    bands = bands.filter(F.col("n") >= LEAST_GROUP).drop("n")
    # Half of a normal distribution lies within 0.6745 standard deviations of its middle.
    outside = [
        F.abs(F.col("measures")[k] - F.col("quarters")[k][1]) > WIDTH * F.greatest((F.col("quarters")[k][2] - F.col("quarters")[k][0]) / 1.349, F.lit(LEAST_SPREAD))
        for k in range(3 * len(paths))
    ]
    rejected = F.coalesce(reduce(lambda a, b: a | b, outside), F.lit(False))
    return measured.join(bands, ["place", "length"], "left").select(
        "doc_id", *_COUNTS, "measures", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept")
    )
