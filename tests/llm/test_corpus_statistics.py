"""Tokenizer fertility, whitened vectors and phrases, each against a brute-force version."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epochal.llm import fertility, phrases, queries, whitening
from epochal.llm.words import text_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_texts(spark, odd_docs, odd_rows):
    lines = "a b c d e f\na b c d e f\n\n \nx | y & z\r\na b c d e f \na b c d e f"
    made = odd_docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), "size").union(
        spark.createDataFrame([(900, lines, None, 0), (901, "\n\n", "en", 0), (902, "é\n日本\né", "fr", 0)], "doc_id long, text string, lang string, size int")
    )
    texts = [(r[0], r[1]) for r in odd_rows] + [(900, lines), (901, "\n\n"), (902, "é\n日本\né")]
    found = fertility.judge_fertility(made).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found)
    want = Counter()
    for i, text in texts:
        counts = plain_counts(text or "")
        want[(i, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])] += 1
    assert got == want
    assert not any(r.kept and r.base_failed for r in found)


def test_counts_of_neighbouring_and_alternating_texts():
    """Texts handled together: repeats of first lines, and long words of two letters in turn."""
    # Made-up words for which sums of powers agree: each bit says whether a number has an odd count of ones.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    texts = ["z", "a b\nc\na b", "", "a\n\na\n", None, f"{one}\n{other}", " ".join([one, *"cdef", other, *"cdef"]), f"{one} {other}\n{one} {other}"]
    (words,) = text_chunks(pa.array(texts))
    found = zip(fertility.repeated_lines(words), fertility.repeated_words(words, words.hashes(lower=False)), strict=True)
    assert [(int(lines), int(repeated)) for lines, repeated in found] == [plain_counts(t or "")[3:] for t in texts]


def test_fertility_rejects_junk_and_keeps_prose(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.fertility_verdicts(spark, folder).collect() if r.doc_id in labels and not r.base_failed]
    assert np.mean([r.kept for r in rows if labels[r.doc_id] == 1]) > 0.98
    assert np.mean([r.kept for r in rows if labels[r.doc_id] == 0]) < 0.25


def test_single_bytes_and_entropy(spark):
    made = spark.createDataFrame([(1, "aa aa aa aa", "en"), (2, "\U00013000\U00013001", "en")], "doc_id long, text string, lang string")
    one, two = (r.measures for r in fertility.judge_fertility(made).orderBy("doc_id").collect())
    assert one[1] == 0 and two[1] > 0.5
    assert one[0] >= 1 and one[2] < two[2]


def test_verdicts_on_no_documents(no_docs):
    assert fertility.judge_fertility(no_docs.withColumn("lang", F.lit("en"))).collect() == []


@pytest.mark.parametrize("values", [[9.0, 5, 5, 5, 1, 0.5, 0, 0], [3, 1], [2, 2, 2], [1e6, 1, 1e-3], [-1, -2, 4]])
def test_components_of_known_matrices(values):
    rng = np.random.default_rng(len(values))
    basis, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    a = basis @ np.diag(values) @ basis.T
    for k in (1, len(values)):
        e, v = whitening.leading_components(a, k)
        assert e == pytest.approx(sorted(values, reverse=True)[:k], abs=1e-12 * max(map(abs, values)))
        assert np.abs(v.T @ v - np.eye(k)).max() < 1e-13
        assert np.abs(a @ v - v * e).max() < 1e-13 * max(map(abs, values)) * len(values)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int, component string")


def test_whitening_against_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) + 3
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(x)] + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(0, x[0].tolist(), 1, "x")]
    found = whitening.whiten(vectors(spark, rows), 4).collect()
    steps = np.floor(1024 * np.vstack((x, x[:1]))).astype(np.int64) + 100_000
    n = len(steps)
    values, directions = np.linalg.eigh(np.cov(steps.T.astype(float), bias=True))
    white = (steps - steps.mean(0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    for c in range(1, 5):
        own = {r.vec_id: r for r in found if r.component == c}
        got, want = np.array([own[i].whitened for i in range(400)]), white[:400, c - 1]
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
        assert own[7].explained == pytest.approx(values[-c] / values.sum())
        assert own[7].deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(steps[7], steps.sum(0), strict=True))
    assert max(r.identity_error for r in found) < 1e-9


def test_whitening_without_variance(spark):
    assert whitening.whiten(vectors(spark, [])).collect() == []
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0], 1, "x")] * 3)).collect() == []
    line = whitening.whiten(vectors(spark, [(i, [float(i), 2.0 * i], 1, "x") for i in range(9)])).collect()
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)


def brute_phrases(rows, least, most):
    counts, words_of = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in good.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    held[p[i : i + n]] = max(held[p[i : i + n]], a)
        scored = []
        for p, a in good.items():
            if 100 * held[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, words_of[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)}
    return out


@pytest.mark.parametrize("heavy", [16, 1024])
def test_phrases_against_brute_force(spark, monkeypatch, heavy):
    rng = np.random.default_rng(8)
    vocabulary = np.array([*"abcdefgh", "É", "Ab", "x y", "#"])
    rows = []
    for i in range(400):
        words = rng.choice(vocabulary, rng.integers(0, 60), p=np.arange(12, 0, -1) / 78)
        marks = rng.choice([" ", "  ", "\t", ", ", ".", "\n", "\r\n", "; "], len(words), p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.04, 0.03, 0.03])
        rows.append(("".join(w + m for w, m in zip(words, marks, strict=True)) + " the same long way home", ["en", "de", None, "und"][i % 4]))
    rows += [(None, "en"), ("", "xx"), (" . ", "en"), ("alone", "fr")] + rows[:5]
    monkeypatch.setattr(phrases, "HEAVY", heavy)
    monkeypatch.setattr(phrases, "LOAD_WORDS", 1000)
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "text string, lang string, n int, words string").repartition(5)
    for least, most in ((30, 2000), (3, 50)):
        assert {tuple(r) for r in phrases.find_phrases(docs, least, most=most).collect()} == brute_phrases(rows, least, most)


def test_phrases_of_whole_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert {tuple(r) for r in queries.common_phrases(spark, folder).collect()} == brute_phrases(rows, 30, 2000)


def test_no_phrases(no_docs):
    assert phrases.find_phrases(no_docs.withColumn("lang", F.lit("en"))).collect() == []


def test_remembered_tokens_are_those_of_single_words(monkeypatch):
    # Made-up words: control characters, other scripts and symbols, some of them met again.
    words = [*(f"w{i}x" for i in range(150)), "a\x00b", "é", "日本", "x\x1cy", "<s>", "▁", "Ġ", "\U00013000"]
    monkeypatch.setattr(fertility, "REMEMBERED", 200)
    for name in fertility.VOCABULARIES:
        vocabulary = fertility.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
        single = [vocabulary._encode([w])[0].tolist() for w in words]
        for part in (slice(0, 100), slice(50, None), slice(None), slice(None)):
            chunk = next(text_chunks(pa.array([" ".join(words[part])])))
            hashes = chunk.hashes(lower=False)
            order = np.argsort(hashes)
            ids, begin, size = vocabulary.encode(hashes[order], chunk.data.tobytes(), chunk.start[order], chunk.end[order])
            found = [ids[b : b + n].tolist() for b, n in zip(begin, size, strict=True)]
            assert found == [single[part][i] for i in order]


def test_words_in_long_texts_hash_alike():
    # Made-up text: words that lie across one or several pieces.
    text = " ".join(["ab", "c" * 100_000, "Ab", "d" * 32_000, "é" * 1000] * 3)
    found = next(text_chunks(pa.array([text]))).hashes()
    alone = next(text_chunks(pa.array(text.split()))).hashes()
    assert found.tolist() == alone.tolist() and len(set(found.tolist())) == 4
