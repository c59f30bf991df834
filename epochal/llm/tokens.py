"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words that a worker gathers before it forgets those not met since the last time.
REMEMBERED = 200_000
#: Bytes of text whose words are looked up together; a longer text is encoded alone.
CHUNK_BYTES = 1 << 22
#: Marks that may follow a word; no apostrophe, since many tokenizers treat endings like 's as one.
MARKS = b".,;:!?#$%&*()"


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without adding special tokens.

    Most tokenizers that drop white space encode every word by itself. Then a text's ids are those
    of its words, and a word met before costs one look-up. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        probe = ["So it's", "2nd, (é) !?", "A"]
        whole = self._ids([" ".join(probe), "\n".join(probe)])
        self._by_word = whole == [sum(self._ids(" ".join(probe).split()), [])] * 2
        marked = ["it,", "Be.&&&", "(é)!?"]
        apart = ["it", ",", "Be", ".&&&", "(é", ")!?"]
        self._marks_apart = sum(self._ids(marked), []) == sum(self._ids(apart), [])
        suffix = json.loads(self._tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        #: Whether a token ends a word, where the vocabulary says so.
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words.

        Marks after a word's letters are encoded apart where the tokenizer does so too. Words of
        letters alone are encoded as one text, which is faster and can be cut at the tokens that end
        a word.
        """
        marked = {}
        if self._marks_apart:
            for word in words:
                letters = word.rstrip(MARKS)
                if len(letters) < len(word) and letters.decode("utf-8", "replace").isalpha():
                    marked[word] = letters, word[len(letters) :]
        parts = {part for word in words for part in marked.get(word, (word,))}.difference(self._known)
        texts = {part: part.decode("utf-8", "replace") for part in parts}
        plain = [part for part, text in texts.items() if text.isalpha()] if self._ends.any() else []
        # Tokenizers take more than twice the time for a text of twice the length.
        for k in range(0, len(plain), 256):
            group = plain[k : k + 256]
            ids = np.array(self._ids([" ".join(texts[part] for part in group)])[0], "<u4")
            ends = 4 * (np.flatnonzero(self._ends[ids]) + 1)
            if len(ends) == len(group) and ends[-1] == ids.nbytes:
                data, at = ids.tobytes(), ends.tolist()
                for part, first, end in zip(group, [0, *at], at, strict=False):
                    self._known[part] = data[first:end]
                    del texts[part]
        for part, ids in zip(texts, self._ids(list(texts.values())), strict=True):
            self._known[part] = np.array(ids, "<u4").tobytes()
        for word, (letters, marks) in marked.items():
            self._known[word] = self._known[letters] + self._known[marks]

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known, self._older = {}, self._known
        new = [w for w in words if w not in self._known]
        self._known.update((w, self._older[w]) for w in new if w in self._older)
        self._learn([w for w in new if w not in self._known])
        return [self._known[w] for w in words]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (null: none), as little-endian unsigned 32-bit numbers."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self._by_word:
            for text in texts.cast(pa.large_binary()):
                yield np.array(self._ids([text.as_py().decode("utf-8", "replace")])[0], "<u4")
            return
        upto = np.cumsum(pc.binary_length(texts).to_numpy())
        first = 0
        while first < len(texts):
            before = upto[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(upto, before + CHUNK_BYTES, "right")))
            split = pc.ascii_split_whitespace(texts.slice(first, end - first))
            words = split.flatten().dictionary_encode()
            known = pa.array(self._ids_of_words(words.dictionary.cast(pa.large_binary()).to_pylist()), pa.large_binary())
            found = known.take(words.indices)
            # Where each word's ids begin, and from there where each text's do.
            starts = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1] // 4
            bounds = starts[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))]
            ids = np.frombuffer(found.buffers()[2] or b"", "<u4")
            yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
            first = end


@cache
def text_encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file; it keeps what it has learned from task to task."""
    return TextEncoder(path)
