"""Sums of fixed-size arrays that every task fills for its own rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .scratch import Scratch

FAN_IN = 32  # arrays that one task, or the last step, adds up


def add_arrays(arrays: DataFrame, scratch: Scratch, name: str, kind=np.float64) -> np.ndarray | None:
    """Element-wise sum of the binary column of ``arrays``, in levels of bounded fan-in; None without rows."""
    column = arrays.columns[0]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch[0]:
                part = np.frombuffer(value.as_buffer(), kind)
                total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], [column])

    level, n = 0, arrays.count()
    while n > FAN_IN:
        n = -(-n // FAN_IN)
        arrays = scratch.save(arrays.repartition(n).mapInArrow(add, f"{column} binary"), f"{name}-{level}")
        level += 1
    total = None
    for row in arrays.toLocalIterator():
        part = np.frombuffer(row[0], kind)
        total = part.copy() if total is None else total + part
    return total
