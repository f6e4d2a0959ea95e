"""Language identification with bit-sliced Bloom filters of letter n-grams.

Two tables of language bit masks: the masks of an n-gram's cells, combined by
AND, give all languages that contain it.  A text goes to the language that most
of its n-grams belong to, after what each filter would accept by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poiscope.llm import words as W
from poiscope.llm.grams import class_counts, grams

N, BITS = 4, 17
SALTS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: An n-gram belongs to a language whose texts hold it at this share, at least, of the highest rate in any language.
SHARE = 0.2


def _cells(data: np.ndarray) -> np.ndarray:
    return np.stack([grams(data, N, BITS, s) + (i << BITS) for i, s in enumerate(SALTS)])


def language_filters(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in order, and a table (cells, masks of 64 languages) of their filters,
    learned from all rows of ``examples`` (``text, lang``; rows with a null are left out).
    The table's size depends on the number of languages alone."""
    size = len(SALTS) << BITS
    rows = examples.where("text is not null and lang is not null").select("text", F.col("lang").alias("label"))
    found = class_counts(rows, _cells, size, once=False).groupBy("label").agg(F.collect_list("cell").alias("cell"), F.collect_list("n").alias("n"))
    counts = {r["label"]: (r["cell"], r["n"]) for r in found.toLocalIterator()}
    names = sorted(counts)
    rates = np.zeros((len(names), size), np.float32)
    for i, name in enumerate(names):
        cells, n = map(np.array, counts[name])
        rates[i, cells] = n / n.sum()
    within = (rates > 0) & (rates >= SHARE * rates.max(axis=0, initial=0))
    masks = np.zeros((size, max(1, -(-len(names) // 64))), np.uint64)
    for i in range(len(names)):
        masks[within[i], i // 64] |= np.uint64(1 << i % 64)
    return names, masks


def _identify(shared, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, masks = shared.value
        bit = [(masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1) for i in range(len(names))]
        chance = np.array([np.prod([b[k << BITS:(k + 1) << BITS].mean() for k in range(len(SALTS))]) for b in bit])
        for batch in batches:
            langs, scores = [], []
            for _, data, offsets in W.pieces(batch.column(text_at)):
                cells = _cells(data)
                both = masks[cells[0]]
                for other in cells[1:]:
                    both &= masks[other]
                letters = np.concatenate(([0], np.cumsum(W.ALPHANUMERIC[data] & (data >= 0x41) & (data < 0x80))))
                total = np.maximum(np.diff(offsets), 1)
                share = np.zeros((len(total), len(names)))
                for i in range(len(names)):
                    upto = np.concatenate(([0], np.cumsum((both[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)))
                    share[:, i] = np.clip(((upto[offsets[1:]] - upto[offsets[:-1]]) / total - chance[i]) / (1 - min(chance[i], 0.999)), 0, 1)
                found = letters[offsets[1:]] > letters[offsets[:-1]]
                for i in np.flatnonzero(~found):  # no ASCII letter: there may be others
                    found[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
                for row, has in zip(share, found):
                    best = int(row.argmax()) if has and len(names) else -1
                    langs.append(names[best] if best >= 0 else "und")
                    scores.append(float(row[best]) if best >= 0 else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])
    return run


def identified(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the share of n-grams that belong to it, beyond chance).

    Whole texts count.  Null texts, and those without a letter, are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(language_filters(examples))
    return docs.mapInArrow(_identify(shared, docs.columns.index("text")),
                           StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identified(docs.select("doc_id", "text"), docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
