"""Helpers that bound the memory of a Python worker in bytes, whatever the texts are like."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4 << 20
ENTRY_BYTES = 150


class Remembered(dict):
    """Results of ``solve`` by word, computed on first use.

    Words of up to ``longest`` bytes are kept until all of them take ``limit``
    bytes; then the table starts anew.  Longer ones are solved each time.
    """

    def __init__(self, solve: Callable[[bytes], bytes], limit: int = 32 << 20, longest: int = 64):
        super().__init__()
        self.solve, self.limit, self.longest, self.used = solve, limit, longest, 0

    def __missing__(self, word: bytes) -> bytes:
        found = self.solve(word)
        if len(word) <= self.longest:
            self.used += len(word) + len(found) + ENTRY_BYTES
            if self.used > self.limit:
                self.clear()
                self.used = len(word) + len(found) + ENTRY_BYTES
            self[word] = found
        return found


def parts(batches: Iterator[pa.RecordBatch], column: int = 0, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices whose texts or lists in ``column`` take about ``size`` bytes, or one that is longer.

    After the last one, memory that Arrow keeps for reuse goes back to the system.
    """
    for batch in batches:
        values = batch.column(column)
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(np.asarray(pc.fill_null(lengths, 0), np.int64) + 16)
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop
    pa.default_memory_pool().release_unused()
