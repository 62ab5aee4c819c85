"""Keeps the Python workers of long jobs small.

Spark reuses its Python workers from stage to stage, and a worker holds on to
memory that an earlier stage has freed, as well as to encoders and their words.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa

from tsfleet.llm.encoding import forget_encoders


def return_freed_memory() -> None:
    """Give the system what this worker has freed."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):  # glibc only
        libc.malloc_trim(0)


def lean(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step`` over the batches of a partition, without what earlier stages left and leaving nothing itself.

    For steps that don't encode texts: it also drops the worker's encoders.
    """

    @functools.wraps(step)
    def run(batches: Iterator) -> Iterator:
        forget_encoders()
        return_freed_memory()
        yield from step(batches)
        return_freed_memory()

    return run


def lean_encoding(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Like ``lean``, for steps whose tasks share the worker's encoder."""

    @functools.wraps(step)
    def run(batches: Iterator) -> Iterator:
        return_freed_memory()
        yield from step(batches)

    return run


def lean_group(step: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """``step`` over one group of rows; the worker then gives back what it took."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        forget_encoders()
        result = step(frame)
        return_freed_memory()
        return result

    return run
