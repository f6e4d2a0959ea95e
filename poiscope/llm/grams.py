"""Hashed byte n-grams of many texts, and counts of them by class, in tables of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiscope.llm import words as W

_LETTERS = np.array([int(W.LOWER[b]) if W.ALPHANUMERIC[b] and not 0x30 <= b < 0x3A else 32 for b in range(256)], np.uint8)


def grams(data: np.ndarray, n: int, bits: int, salt: int) -> np.ndarray:
    """The cell, of ``2 ** bits``, of the n lower-case bytes from each position on; all but letters count as space."""
    plain = np.append(_LETTERS[data], np.full(8, 32, np.uint8))
    block = np.ndarray((len(data),), "<u8", plain.tobytes(), strides=(1,)) & np.uint64((1 << 8 * n) - 1)
    return ((block * np.uint64(salt)) >> np.uint64(64 - bits)).astype(np.int64)


def class_counts(rows: DataFrame, cells_of: Callable[[np.ndarray], np.ndarray], size: int, once: bool) -> DataFrame:
    """``label, cell, n`` over the columns ``text, label`` (string): how often a cell
    occurs in the texts of a label or, with ``once``, in how many of them.  Each task
    sums what it has read, so at most ``size`` rows per label and task are shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for first, data, offsets in W.pieces(batch.column(0)):
                cells = cells_of(data)
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    own = cells[..., a:b].reshape(-1)
                    total = sums.setdefault(labels[first + i], np.zeros(size, np.int64))
                    if once:
                        total[np.unique(own)] += 1
                    else:
                        np.add.at(total, own, 1)
        for label, total in sums.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(cells), pa.string()), pa.array(cells), pa.array(total[cells])], names=["label", "cell", "n"])
    return rows.select("text", "label").mapInArrow(run, "label string, cell long, n long").groupBy("label", "cell").agg(F.sum("n").alias("n"))
