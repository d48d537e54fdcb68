"""Giving memory back between steps."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the system.

    Spark's driver and its Python workers live on from step to step, and allocators keep what a step
    has freed. Without this, each step would add its own peak to those before it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim is not None:
        trim(0)
