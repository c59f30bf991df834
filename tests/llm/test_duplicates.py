"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from epochal.llm import exact, near, passages

SPACE = re.compile("[\x20\x09-\x0d]+")


def by_order(doc_id):
    return (doc_id is None, doc_id or 0)


def test_exact_duplicates(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), by_order(doc_id), doc_id))
    expected = []
    for text, rows in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(doc_id, min(rows)[2], len(rows), digest) for *_, doc_id in rows]
    found = exact.mark_exact_duplicates(odd_docs).collect()
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_texts_that_part_late_are_not_equal(spark):
    text = "a" * 5000
    rows = [(1, text + "x"), (2, text + "y"), (3, text), (4, text + "x"), (5, text[:64]), (6, text[:64])]
    found = exact.mark_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 1, 2: 2, 3: 3, 4: 1, 5: 5, 6: 5}


def test_dropping_keeps_all_columns(odd_docs, odd_rows):
    kept = exact.drop_exact_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema
    texts = [SPACE.sub("", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({SPACE.sub("", r[1] or "") for r in odd_rows})


def shingle_set(text, size):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute_groups(rows, size, percent):
    sets = [shingle_set(text, size) for _, text in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and part[i] != part[j]:
                part = [part[j] if p == part[i] else p for p in part]
    low = {p: min((by_order(rows[i][0]), rows[i][0]) for i in range(len(rows)) if part[i] == p)[1] for p in set(part)}
    return sorted(str((rows[i][0], len(sets[i]), low[part[i]])) for i in range(len(rows)))


def near_result(docs, **options):
    found = near.group_near_duplicates(docs, **options).collect()
    return sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found), found


def test_near_duplicates_of_odd_rows(odd_docs, odd_rows):
    got, rows = near_result(odd_docs, shingle_words=3, percent=85)
    assert got == brute_groups([r[:2] for r in odd_rows], 3, 85)
    components = [r.component_id for r in rows if r.n_shingles]
    assert sum(r.kept for r in rows if r.n_shingles) == len(set(components))


def test_large_group_of_near_copies_in_blocks(spark, monkeypatch):
    """Many variants of one text, about half of all pairs similar enough, cut into several blocks."""
    rng = random.Random(5)
    base = [str(rng.randrange(10**6)) for _ in range(90)]
    rows = []
    for i in range(70):
        words = list(base)
        for at in rng.sample(range(90), rng.randint(0, 5)):
            words[at] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 1000)
    got, _ = near_result(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85)
    assert got == brute_groups(rows, 3, 85)


def test_sequential_test_misses_rarely():
    steps = near.least_matches(80, 1e-6)
    rng = np.random.default_rng(1)
    matches = np.cumsum(rng.random((20_000, near.HASHES)) < 0.8, axis=1)
    assert all((matches[:, n - 1] >= least).all() for n, least in steps)
    assert steps[-1][1] > near.HASHES / 2


def test_repeated_passages_are_found(spark):
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(10**7)}"
    shared = [word() for _ in range(60)]
    fuzzy = [word() for _ in range(120)]
    changed = [w for i, w in enumerate(fuzzy) if i != 70]
    changed[40] = "other"
    fill = lambda n: [word() for _ in range(n)]
    texts = [fill(100) + shared + fill(30), fill(7) + shared, fuzzy + fill(50), fill(80) + changed + fill(5), fill(200), shared[:30] + fill(40), shared]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(7, None), (8, "")]
    found = {(r.doc_id, r.first_doc_id): r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert set(found) == {(1, 0), (6, 0), (3, 2)}
    assert found[1, 0][1:3] == (7, 67) and found[1, 0][4:] == (100, 160, 60)
    assert found[3, 2][1:3] == (80, 199) and found[3, 2][4:] == (0, 120, 118)


def test_nothing_repeats_in_odd_tables(no_docs, odd_docs):
    assert passages.repeated_passages(no_docs).collect() == []
    assert exact.mark_exact_duplicates(no_docs).collect() == []
    assert near.group_near_duplicates(no_docs).collect() == []
    assert near.drop_near_duplicates(no_docs).collect() == []
    assert {r.doc_id for r in passages.repeated_passages(odd_docs.coalesce(1)).collect()} == {7, 8, 9, 10, 12, 500, None}


def found_passages(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    return passages.repeated_passages(docs).collect()


def test_every_passage_of_two_documents_is_found(spark):
    """Two shared passages with unrelated words between them, at several distances."""
    rng = random.Random(5)
    fill = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    gaps, texts = [5, 30, 60, 80, 150, 400, 3000], []
    for gap in gaps:
        head, foot = fill(100), fill(100)
        texts += [head + fill(gap) + foot, fill(20) + head + fill(gap) + foot + fill(9)]
    found = defaultdict(set)
    for r in found_passages(spark, texts):
        assert r.first_doc_id == r.doc_id - 1
        found[r.doc_id] |= set(range(r.start_word, r.end_word))
    for k, gap in enumerate(gaps):
        shared = {*range(20, 120), *range(120 + gap, 220 + gap)}
        assert found[2 * k + 1] >= shared and (gap < 60 or found[2 * k + 1] == shared)


def test_passages_are_found_behind_earlier_fragments(spark):
    """Earlier documents hold parts of a passage, each too short, in other surroundings."""
    rng = random.Random(6)
    fill = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    texts, pairs = [], set()
    for _ in range(40):
        whole = fill(60)
        texts += [fill(30) + whole[8:52] + fill(30), fill(30) + whole + fill(30), fill(40) + whole + fill(5)]
        pairs.add((len(texts) - 1, len(texts) - 2))
    for _ in range(20):
        whole = fill(100)
        texts += [fill(10) + whole[k : k + 12] + fill(40) for k in range(0, 100, 8)]
        texts += [fill(30) + whole + fill(30), fill(40) + whole + fill(5)]
        pairs.add((len(texts) - 1, len(texts) - 2))
    assert {(r.doc_id, r.first_doc_id) for r in found_passages(spark, texts)} == pairs


def test_passages_are_found_behind_fragments_that_hold_every_seed(spark):
    """Earlier documents hold each 34 words of a passage, so no seed has its first place in it."""
    rng = random.Random(8)
    fill = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    texts, pairs = [], set()
    for _ in range(30):
        whole = fill(100)
        texts += [fill(30) + whole[max(k, 0) : k + 34] + fill(30) for k in range(-24, 100, 6)]
        texts += [fill(30) + whole + fill(30), fill(40) + whole + fill(5)]
        pairs.add((len(texts) - 1, len(texts) - 2))
    assert {(r.doc_id, r.first_doc_id) for r in found_passages(spark, texts)} == pairs


def test_recall_of_changed_passages(spark):
    """Passages with evenly spread changes: every 5th, 7th, 10th and 20th word."""
    rng = random.Random(7)
    fill = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    kinds, texts = [(size, every) for size in (60, 120) for every in (5, 7, 10, 20)], []
    for size, every in kinds * 100:
        whole = fill(size)
        changed = [w if (k + 1) % every else fill(1)[0] for k, w in enumerate(whole)]
        texts += [fill(30) + whole + fill(30), fill(40) + changed + fill(20)]
    recall = Counter(kinds[d // 2 % len(kinds)] for d in {r.doc_id for r in found_passages(spark, texts)})
    assert all(recall[size, every] >= (85 if every == 5 else 97) for size, every in kinds), recall


def test_passages_of_one_repeated_word(spark):
    # Made-up texts: each holds a long run of one word, with different words around it.
    rng = random.Random(3)
    other = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
    texts = [" ".join((other(), "echo " * 90, other())) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {1, 2} and all(r.end_word - r.start_word >= 88 for r in found.values())
