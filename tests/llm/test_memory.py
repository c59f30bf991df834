"""Workers live on after a task; what it has freed must be there for the next job."""

import os
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from epochal.llm import language_model, quality
from epochal.llm.memory import release_memory
from epochal.llm.words import text_chunks
from tests.llm.conftest import invented_text


def resident_mb():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_task_gives_freed_memory_back():
    rng = random.Random(5)
    words = invented_text(rng, 20_000).split()
    texts = pa.array([" ".join(rng.choices(words, k=500)) for _ in range(5000)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    docs = SimpleNamespace(schema=None, mapInArrow=lambda run, schema: run)  # gives the function that a worker runs
    keep = quality.keep_good(docs, np.zeros((1 << quality.TABLE_BITS) + 1, np.float32), 0.3)
    assert sum(kept.num_rows for kept in keep(iter([batch.slice(0, 10)]))) == 10
    release_memory()
    before = resident_mb()
    assert sum(kept.num_rows for kept in keep(iter([batch] * 3))) == 15_000
    assert resident_mb() - before < 20


def test_scoring_a_large_batch_takes_little_memory():
    """A few bytes a word and filter range after range, not whole arrays of look-ups at once."""
    rng = random.Random(6)
    words = invented_text(rng, 20_000).split()
    texts = pa.array([" ".join(rng.choices(words, k=500)) for _ in range(5000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000)), pa.array(range(5000)), texts], ["row", "doc_id", "text"])
    known = np.unique(np.concatenate([language_model.tokens(chunk)[0] for chunk in text_chunks(texts)]))
    frequent = SimpleNamespace(value=(known, np.ones(len(known), np.int64)))
    for n_ranges in (1, 4):
        ranges = [SimpleNamespace(value=np.zeros((1 << 20) // n_ranges, np.uint8)) for _ in range(n_ranges)]
        score = language_model._score(ranges, 16 // n_ranges, frequent, 2_505_000, len(known), 4, 1 << 19)
        tracemalloc.start()
        assert sum(scored.num_rows for scored in score(iter([batch]))) == 5000
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 4 * texts.nbytes
