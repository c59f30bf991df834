"""Token counts of whole texts by a unigram segmentation, worked out on a trie of words.

A word's segmentation is the sequence of vocabulary pieces with the highest total score. The best
score of a beginning does not depend on what follows, so the distinct words of a batch are put into
a trie, and every shared beginning is scored once. The trie is walked level by level: all its
nodes of one depth are handled together. Each word's last node holds its number of tokens; texts
add up those of their words.

Tasks remember the words they have counted, so later batches only score new ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.words import text_chunks

#: Distinct words a task remembers.
REMEMBERED = 2_000_000
#: A character that no piece covers costs this much more than the worst piece, per byte.
UNKNOWN_PENALTY = 10.0
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A vocabulary of pieces with scores, found by hash."""

    def __init__(self, pieces: list[str], scores: list[float]):
        codes = [np.array([ord(c) for c in p], np.uint64) for p in pieces]
        value = np.zeros(len(codes), np.uint64)
        for k in range(max(map(len, codes))):
            longer = [i for i, code in enumerate(codes) if len(code) > k]
            value[longer] = value[longer] * _BASE + np.array([codes[i][k] for i in longer]) + np.uint64(1)
        order = np.argsort(value)
        self.value, self.score = value[order], np.array(scores)[order]
        self.longest = max(map(len, codes))
        self.unknown = float(min(scores)) - UNKNOWN_PENALTY

    def scores(self, value: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.value, value), len(self.value) - 1)
        return np.where(self.value[at] == value, self.score[at], -np.inf)


def load_pieces(path: str) -> Pieces:
    """The ordinary pieces of a SentencePiece model file, with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return Pieces([model.id_to_piece(i) for i in plain], [model.get_score(i) for i in plain])


def count_tokens(words: list[str], pieces: Pieces) -> np.ndarray:
    """Tokens in the best segmentation of each word; ties go to fewer tokens.

    A character without a piece of its own counts as one token for each of its UTF-8 bytes.
    """
    length = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    first = np.cumsum(length) - length
    out = np.zeros(len(words), np.int64)
    power = np.full(pieces.longest + 1, _BASE)
    power[0] = 1
    power = np.cumprod(power)
    live = np.flatnonzero(length)
    node = np.zeros(len(live), np.int64)
    # The levels above, nearest first: hash, best score and tokens of each node, and for every
    # node of the current level the place of its ancestor there.
    levels = [(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))]
    above: list[np.ndarray] = []
    depth = 0
    while len(live):
        code = codes[first[live] + depth]
        keys, node = np.unique(node.astype(np.uint64) << np.uint64(21) | code, return_inverse=True)
        parent, code = (keys >> np.uint64(21)).astype(np.int64), keys & np.uint64((1 << 21) - 1)
        above = [parent, *(a[parent] for a in above)][: pieces.longest]
        value = levels[0][0][parent] * _BASE + code + np.uint64(1)
        size = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
        best = levels[0][1][parent] + size * pieces.unknown
        tokens = levels[0][2][parent] + size
        for back, (at, (hashes, scores, counts)) in enumerate(zip(above, levels, strict=True), 1):
            score = scores[at] + pieces.scores(value - hashes[at] * power[back])
            count = counts[at] + 1
            better = (score > best) | ((score == best) & (count < tokens))
            best, tokens = np.where(better, score, best), np.where(better, count, tokens)
        levels = [(value, best, tokens), *levels][: pieces.longest]
        depth += 1
        ends = length[live] == depth
        out[live[ends]] = tokens[node[ends]]
        live, node = live[~ends], node[~ends]
    return out


def count_document_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens of every row.

    Words are runs without ASCII white space, each with the mark of a word's beginning in front. A
    null or empty text has none. ``model_file`` defaults to piece_bpe_32k.model in the folder that
    ``TOKENIZER_DIR`` names, and every worker must see it. ``docs`` needs doc_id and text; repeated
    rows count each for itself and other columns are ignored. An empty table gives an empty result.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(path)
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            n_words, n_tokens = [], []
            for words in text_chunks(batch.column("text"), 1 << 22):
                distinct, place, at = np.unique(words.hashes(lower=False), return_index=True, return_inverse=True)
                new = ~np.isin(distinct, known, assume_unique=True)
                if new.any():
                    text = words.data.tobytes()
                    found = [f"▁{text[words.start[i] : words.end[i]].decode()}" for i in place[new]]
                    if len(known) > REMEMBERED:
                        known, counts, new = known[:0], counts[:0], np.ones(len(distinct), bool)
                        found = [f"▁{text[words.start[i] : words.end[i]].decode()}" for i in place]
                    known = np.concatenate((known, distinct[new]))
                    counts = np.concatenate((counts, count_tokens(found, pieces)))
                    order = np.argsort(known)
                    known, counts = known[order], counts[order]
                each = counts[np.searchsorted(known, distinct)][at]
                total = np.concatenate(([0], np.cumsum(each)))
                n_words.append(np.diff(words.bounds))
                n_tokens.append(np.diff(total[words.bounds]))
            if n_words:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_tokens))], ["doc_id", "n_words", "n_tokens"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
