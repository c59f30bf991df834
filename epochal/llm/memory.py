"""Returning memory to the system from Python workers that live on.

Spark keeps its Python workers for later tasks. What a task has freed stays reserved by the
allocators of its worker, and so is missing for whatever the executor does next.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Give freed memory back to the system, as far as the allocators can."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
        if trim:
            trim(0)


def releasing(run: BatchFunction) -> BatchFunction:
    """``run``, a function for ``mapInArrow``, that ends each task by giving freed memory back."""

    @wraps(run)
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return released
