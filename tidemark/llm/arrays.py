"""Sums of large arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame

#: Elements summed by one task.
BLOCK = 1 << 18


def array_sum(rows: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], shape: tuple[int, ...],
              kind: type = np.int64) -> np.ndarray:
    """The sum over all tasks of an array of a fixed ``shape`` that ``add(batch, array)`` fills.

    Each task sends its array once, in compressed blocks. Blocks are summed in
    parallel, and only the total reaches the Spark driver. Whole numbers are summed in
    64 bits, whatever ``kind`` a task counts in.
    """
    size = int(np.prod(shape))
    blocks = -(-size // BLOCK)
    wide = np.int64 if np.issubdtype(kind, np.integer) else kind

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.zeros(blocks * BLOCK, kind)
        for batch in batches:
            add(batch, flat[:size].reshape(shape))
        for i, part in enumerate(flat.reshape(blocks, BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([i], pa.int32()), "data": [zstd.compress(part.tobytes(), 1)]})

    def combine(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(BLOCK, wide), None
        for part in parts:
            for block, data in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                total += np.frombuffer(zstd.decompress(data), kind)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "data": [zstd.compress(total.tobytes(), 1)]})

    form, out = "block int, data binary", np.zeros((blocks, BLOCK), wide)
    for row in rows.mapInArrow(fill, form).groupBy("block").applyInArrow(combine, form).toArrow().to_pylist():
        out[row["block"]] = np.frombuffer(zstd.decompress(row["data"]), wide)
    return out.ravel()[:size].reshape(shape)
