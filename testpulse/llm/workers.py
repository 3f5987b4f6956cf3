"""Memory of Python workers, which go on from one step's tasks to the next step's."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


def tidy(step: Callable) -> Callable:
    """``step`` for ``mapInArrow``, after which Arrow gives back the memory that it keeps for reuse.

    After a task with long texts that can be 100 MB a worker, on top of what its later tasks need.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    return run
