"""Returning memory from Python workers, which outlive their tasks, to the executor."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give back what freed texts and batches still hold; without effect where the C library can't."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
