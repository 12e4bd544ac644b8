"""What the Python workers of all corpus operators share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa

GROUP_CHARS = 1 << 20
GROUP_ROWS = 500


def by_size(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in groups of few characters and rows; one very long text is a group of its own."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        if at > start and (size + len(text) > GROUP_CHARS or at - start == GROUP_ROWS):
            yield texts.iloc[start:at]
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield texts.iloc[start:]


def release_memory() -> None:
    """Give memory that a task no longer uses back to the system.

    A worker lives on after its task.  Its allocators would keep what texts and
    their parts took, beside the executor's heap and the other workers.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)
