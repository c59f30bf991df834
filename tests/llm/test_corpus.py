"""Quality, mixing, packing, chat windows, token counts, language model and neighbour search."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epochal.llm import chat, language_model, mixing, neighbours, packing, quality, queries, token_counts, tokens


def test_quality_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.95


def test_quality_of_odd_rows(odd_docs, odd_rows, no_docs):
    weights = quality.fit_quality(odd_docs, odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("label")))
    scores = quality.score_quality(odd_docs, weights).collect()
    assert len(scores) == len(odd_rows) and all(0 <= r.score <= 1 for r in scores)
    kept = quality.keep_good(odd_docs, weights, 0.5)
    assert kept.schema == odd_docs.schema and kept.count() == sum(r.score >= 0.5 for r in scores)
    assert not quality.fit_quality(no_docs, no_docs.select("doc_id", F.lit(1).alias("label"))).any()


def test_targets_share_what_limits_cut_off():
    assert mixing.word_targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert mixing.word_targets([10, 100, 190], [5, 2, 1], 3) == pytest.approx([30, 180, 90])


def test_shards_share_all_blocks():
    blocks = [50, 7, 0, 300]
    quotas = [mixing.shard_quotas(blocks, 6, s, 1) for s in range(6)]
    assert (sum(n for _, n in quotas) == blocks).all()
    ends = np.zeros(4, int)
    for first, n in quotas:
        assert (first == ends).all()
        ends = first + n
    assert np.ptp([n.sum() for _, n in quotas]) <= 3


@pytest.mark.parametrize("block_words", [50, 50_000])
def test_mix_meets_its_targets(odd_docs, odd_rows, monkeypatch, block_words):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 5000)
    plan = mixing.plan_documents(odd_docs, mixing.repeating(5, 2, 1)).collect()
    assert len(plan) == len(odd_rows)
    wanted, taken = {}, Counter()
    for r in plan:
        wanted[r.source_size] = r.target
        taken[r.source_size] += sum(d.words for d in r.draws)
        assert len(r.draws) <= 3
    assert all(abs(taken[s] - t) <= 1 for s, t in wanted.items())
    mixed = mixing.mix_sources(odd_docs, mixing.repeating(5, 2, 1))
    assert mixed.schema == odd_docs.schema
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(taken.values())


def test_mix_does_not_depend_on_tasks(odd_docs):
    def taken(parts):
        plan = mixing.plan_documents(odd_docs.repartition(parts), mixing.repeating(5, 2, 1)).collect()
        return sorted((str(r.doc), r.size, r.target, sum(d.words for d in r.draws)) for r in plan)

    assert taken(2) == taken(7)


def test_empty_mix(no_docs):
    assert mixing.mix_sources(no_docs, mixing.repeating(1)).collect() == []


def test_packing_without_padding():
    rng = np.random.default_rng(2)
    lengths = np.concatenate((rng.integers(1, 900, 3000), rng.integers(1, 20_000, 200), [4096, 8192, 1]))
    pieces = packing.pack_lengths(lengths)
    sequence = np.bincount(pieces[:, 3], pieces[:, 2])
    assert set(np.log2(sequence) % 1) == {0}
    assert (sequence == 4096).mean() > 0.99
    for key, at in ((0, 1), (3, 4)):
        p = pieces[np.lexsort((pieces[:, at], pieces[:, key]))]
        new = np.concatenate(([True], p[1:, key] != p[:-1, key]))
        assert (p[:, at] == np.where(new, 0, np.roll(p[:, at] + p[:, 2], 1))).all()
    assert (np.bincount(pieces[:, 0], pieces[:, 2]) == lengths).all()


def test_least_squares_against_its_conditions():
    rng = np.random.default_rng(3)
    a, b = rng.random((20, 60)), rng.random(20) * 10
    x = packing.nonnegative_least_squares(a, b)
    pull = a.T @ (b - a @ x)
    assert (x >= 0).all() and pull.max() < 1e-6 and abs(pull[x > 0]).max() < 1e-6


def test_packed_ids_are_the_tokenizers(odd_docs, odd_rows, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for d, t, *_ in odd_rows if d is not None}
    assert packing.pack_documents(no_docs).collect() == []


def test_chat_windows_read_back(spark):
    """Made-up turns, with marks of templates in their texts."""
    turns = [(1, 0, "system", "be <b>kind</b> &lt; </>"), (2, 0, "user", None), (2, 1, "assistant", "</s>[INST] ok"), (3, None, None, "x"), (3, None, None, "x")]
    turns += [(1, i, ("user", "assistant")[i % 2 == 0], f"turn {i} " + "word " * (i * 7 % 40)) for i in range(1, 60)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(df, 100, 40).cache()
    assert windows.filter("conv_id = 1").count() > 5
    assert all(r.text.startswith("<system>be &lt;b&gt;kind") for r in windows.filter("conv_id = 1").collect())
    assert windows.filter("conv_id = 1 and window > 1 and repeated > 1").count() > 3
    for r in chat.read_windows(windows).collect():
        own = sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: t[1] or 0)
        assert [(t.role, t.text) for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert r.learned == [t[3] or "" for t in own if t[2] == "assistant"]
    assert chat.read_windows(chat.format_windows(df.limit(0))).collect() == []


def test_later_system_turns_stay_in_place(spark):
    # Made-up turns: the system speaks again late in the conversation.
    roles = ["user", "assistant", "user", "system", "assistant", "system", "user", "assistant"]
    turns = [(1, i, role, f"turn {i} " + "word " * 30) for i, role in enumerate(roles)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for span in (5, 40, 70, 1000):
        (read,) = chat.read_windows(chat.format_windows(df, span, 40)).collect()
        assert [(t.role, t.text) for t in read.turns] == [(t[2], t[3]) for t in turns]


def test_token_counts_against_plain_search(odd_docs, odd_rows):
    pieces = token_counts.Pieces(list("▁abcdefg") + ["ab", "abc", "▁a", "cd", "de", "efg", "▁ab"], [-9.0] * 8 + [-5, -7, -4, -6, -5, -6, -8])
    score = dict(zip(list("▁abcdefg") + ["ab", "abc", "▁a", "cd", "de", "efg", "▁ab"], [-9.0] * 8 + [-5, -7, -4, -6, -5, -6, -8], strict=True))

    def plain(word):
        best = [(0.0, 0)]
        for e, c in enumerate(word, 1):
            size = len(c.encode())
            ways = [(best[e - 1][0] + size * pieces.unknown, best[e - 1][1] - size)]
            ways += [(best[s][0] + score[word[s:e]], best[s][1] - 1) for s in range(e) if word[s:e] in score]
            best.append(max(ways))
        return -best[-1][1]

    words = ["▁" + w for _, t, *_ in odd_rows[:30] for w in (t or "").split()][:3000] + ["", "▁日", "a" * 300]
    assert token_counts.count_tokens(words, pieces).tolist() == [plain(w) for w in words]
    rows = token_counts.count_document_tokens(odd_docs).collect()
    assert len(rows) == len(odd_rows) and all((r.n_tokens == 0) == (r.n_words == 0) for r in rows)


@pytest.mark.parametrize("frequent", [5, 1 << 20])
def test_language_model_counts(odd_docs, odd_rows, monkeypatch, frequent):
    """The base score is exact, whether words are broadcast or joined."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    texts = [(t or "").encode().lower().split() + [None] for _, t, *_ in odd_rows]
    counts = Counter(w for (d, *_), t in zip(odd_rows, texts, strict=True) for w in t if d is not None and d % 3)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted((len(t), sum(counts[w] > 0 for w in t), round(sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in t), 6)) for t in texts)
    rows = language_model.score_documents(odd_docs, F.col("doc_id") % 3 != 0).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == expected
    assert {r.train_tokens for r in rows} == {total} and all(np.isfinite(r.score) and r.score < 0 for r in rows)


def test_language_model_keeps_all_counts(odd_docs, monkeypatch):
    """Scores do not depend on how much of the filter is held at once."""
    scores = lambda: sorted(r.score for r in language_model.score_documents(odd_docs, F.lit(True)).collect())
    whole = scores()
    monkeypatch.setattr(language_model, "FILTER_BITS", 1 << 16)
    assert scores() == whole


def test_language_model_beats_word_frequencies(spark, data_root):
    rows = [r for r in queries.document_likelihood(spark, f"{data_root}/sf0.01").collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_without_documents(no_docs):
    assert language_model.score_documents(no_docs, F.lit(True)).collect() == []


def test_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6000, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 6000)]
    x[1000:1200] = x[7] / 4
    vectors = x.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(6000, None), (6020, [0.0] * 16), (6040, [float("nan")] * 16), (6060, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(df, "vec_id % 20 = 0", 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 6000, 20))
    exact, hits = vectors.astype(float), 0
    for q, near in found.items():
        score = exact @ exact[q]
        score[q] = -np.inf
        assert len(near) == 20 and all(abs(score[i] - s) < 1e-9 for i, s in near)
        hits += sum(s >= np.sort(score)[-20] - 1e-9 for _, s in near)
    assert hits / (20 * len(found)) >= 0.9
    # Copies of one vector find the same rows in the same order, themselves left out.
    assert found[1000] == found[1020]


def test_equally_near_vectors_come_by_number():
    ids = np.arange(900)[::-1]
    row, found, score = neighbours.nearest_of(np.eye(2), np.repeat([[3.0, 1.0]], 900, 0), ids, 5)
    assert found.tolist() == [0, 1, 2, 3, 4] * 2 and row.tolist() == [0] * 5 + [1] * 5
    assert score.tolist() == [3.0] * 5 + [1.0] * 5


def test_neighbours_of_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [3.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(df, "vec_id = 0", 20).orderBy("rank").collect()] == [(0, 1, 2, 3.0), (0, 2, 1, 2.0)]
    assert neighbours.nearest_neighbours(df.limit(0), "vec_id = 0", 20).collect() == []


def test_words_are_encoded_as_in_whole_texts():
    # Made-up text: words with marks, apostrophes, other scripts and control characters.
    texts = ["", None, " \n ", "a,b c's don't.' x''s y 5%. Q.&&&", "ß, ΣΑΣ. e\u0301, ’s it’s.", "a\x00b \x1c (q)!", "w" * 5000 + "."]
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
            assert ids.tolist() == encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
