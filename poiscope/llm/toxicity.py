"""Toxicity of texts, after a noisy-channel decoder has undone disguised spelling.

A word written with digits and symbols for letters, with letters drawn out or
spaced apart has several readings.  They form a lattice, and the Viterbi path
under a character language model is the restored word.  Words of plain letters,
none of them doubled, have one reading and need no search.  A classifier scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poiscope.llm import words as W
from poiscope.llm.grams import class_counts, grams
from poiscope.llm.storage import saved

#: Letters that a character can stand for, besides itself.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}
_INSIDE = "".join(map(re.escape, STANDS_FOR))
_CHARACTER = f"[a-z{_INSIDE}]"
#: Letters set apart, and words with a stand-in or a letter twice in a row, whatever punctuation is around them.
DISGUISED = re.compile(rf"(?<![\w{_INSIDE}])(?:(?:{_CHARACTER}[ ._-]){{2,}}{_CHARACTER}(?![\w{_INSIDE}])"
                       rf"|(?=[a-z]*(?:[{_INSIDE}]|([a-z])\1)){_CHARACTER}{{2,}}+(?!\w))")
#: Stand-ins that are punctuation at a word's edges.
_MARKS = "(!*|+"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
#: Log-probability of writing a letter as it is, as a stand-in, twice where it is meant once, and once more in a longer run; and of a mark at an edge.
_PLAIN, _SWAPPED, _DOUBLED, _DRAWN_OUT, _MARK = np.log(0.75), np.log(0.2), np.log(0.004), np.log(0.5), np.log(0.5)
N, BITS = 6, 20
_SALT = 0xD6E8FEB86659FD93
FEATURES = 4


def character_model(texts: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after another, 0 being a word's edge, from all letter pairs of all texts."""
    codes = np.zeros(256, np.int64)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    counts = class_counts(texts.select("text", F.lit("all").alias("label")).where("text is not null"),
                          lambda data: codes[data] * 27 + np.append(codes[data[1:]], 0), 27 * 27, once=False)
    table = np.ones((27, 27))
    for r in counts.toLocalIterator():
        table[r["cell"] // 27, r["cell"] % 27] += r["n"]
    table[0, 0] = 1
    return np.log(table / table.sum(axis=1, keepdims=True))


def decoder(model: np.ndarray) -> Callable[[str], str]:
    """A function from a disguised word to its most likely reading."""
    steps_to = model.tolist()

    @lru_cache(1 << 16)
    def decode(word: str) -> str:
        word = re.sub(r"[\s._-]", "", word)
        if not re.search("[a-z]", word) and re.search("[0-9]", word):
            return word  # a number
        paths = {0: (0.0, None)}  # last letter: log-probability, reading as (reading before, letter)
        ended = None  # the best reading that ended before the marks read last
        for i, c in enumerate(word):
            after: dict[int, tuple] = {}
            own = [(_ALPHABET.index(x) + 1, q) for x, q in ([(c, _PLAIN)] if c in _ALPHABET else [(x, _SWAPPED) for x in STANDS_FOR[c]])]
            again = _DRAWN_OUT if 3 * c in word[max(0, i - 2):i + 3] else _DOUBLED
            for last, (p, text) in paths.items():
                steps = [(k, p + q + steps_to[last][k], (text, k)) for k, q in own]
                steps += [(last, p + q + again, text) for k, q in own if k == last]
                for k, q, t in steps:
                    if k not in after or q > after[k][0]:
                        after[k] = (q, t)
            if c in _MARKS:
                ends = [(p + steps_to[last][0], text) for last, (p, text) in paths.items() if last] + ([ended] if ended else [])
                ended = max(ends, key=lambda x: x[0], default=None)
                ended = ended and (ended[0] + _MARK, ended[1])
                if 0 in paths:
                    after[0] = (paths[0][0] + _MARK, None)
            else:
                ended = None
            paths = after
        ends = [(p + (steps_to[last][0] if last else 0), text) for last, (p, text) in paths.items()] + ([ended] if ended else [])
        text, letters = max(ends, key=lambda x: x[0])[1], []
        while text:
            text, k = text
            letters.append(_ALPHABET[k - 1])
        return "".join(reversed(letters))
    return decode


def restored(text: str, decode: Callable[[str], str]) -> str:
    """The text in lower case with its disguised words decoded, each followed by how it was written."""
    def both(m: re.Match) -> str:
        word = decode(m[0])
        return m[0] if word in ("", m[0], m[0].strip(_MARKS)) else f"{word} {m[0]}"
    return DISGUISED.sub(both, text.lower())


def _restore(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(shared.value)
        for batch in batches:
            text = [restored(t, decode) if t else "" for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(text, pa.string()), *batch.columns[1:]], names=batch.schema.names)
    return run


def _cells(data: np.ndarray) -> np.ndarray:
    return grams(data, N, BITS, _SALT)


def _features(cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Of a text: its highest weight, the next ones' mean, how many are clearly toxic, and their share."""
    w = weights[cells]
    strong = np.sort(weights[np.unique(cells[w > 1.5])])[::-1]
    top = strong[0] if len(strong) else 0.0
    return np.array([top, strong[1:9].sum() / 8, np.log1p(len(strong)), 100 * len(strong) / (len(cells) + 100)])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last coefficient is the constant."""
    x = np.column_stack((x, np.ones(len(x))))
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(b)), x.T @ (y - p) - penalty * b)
        b = b + step
        if np.abs(step).max() < 1e-8:
            break
    return b


def toxicity(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``docs`` (without its text) with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on.

    The character model counts the letters of all ``docs``.  ``examples`` has ``text`` and
    ``toxic`` (0 or 1; others are left out); all of them train the weights of letter n-grams
    and the regression on top, and the regression's few numbers for each example reach the driver.  A null
    text is scored as an empty one."""
    spark = docs.sparkSession
    examples = examples.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").cast("string").alias("label"))
    examples = saved(examples, "toxicity-examples")
    model = spark.sparkContext.broadcast(character_model(docs))
    clean = examples.mapInArrow(_restore(model), "text string, label string")
    totals = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    # Two halves, each weighted by the other's counts, so that the regression sees weights as unseen texts have them.
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("string")
    counts = class_counts(clean.select("text", F.concat("label", half).alias("label")), _cells, 1 << BITS, once=True)
    table = np.zeros((2, 2, 1 << BITS), np.float32)
    for r in (counts.groupBy("label").agg(F.collect_list("cell").alias("c"), F.collect_list("n").alias("n"))).toLocalIterator():
        table[int(r["label"][0]), int(r["label"][1]), r["c"]] = r["n"]

    def weights(seen: np.ndarray, part: float) -> np.ndarray:
        bad, good = max(1.0, totals.get("1", 0) * part), max(1.0, totals.get("0", 0) * part)
        rate = (seen[0] + seen[1] + 1) / (bad + good)  # shrink rare n-grams towards no evidence
        return (np.log((seen[1] + 4 * rate * 1.0 + 0.2) / (bad + 4)) - np.log((seen[0] + 4 * rate + 0.2 * good / bad) / (good + 4 * good / bad))).astype(np.float32)

    halves = spark.sparkContext.broadcast([weights(table[:, 1], 0.5), weights(table[:, 0], 0.5)])
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_features(_cells(np.frombuffer(t.encode(), np.uint8)), halves.value[int(h)]) if t else np.zeros(FEATURES) for t, h in zip(batch["text"], batch["half"])]
            yield pd.DataFrame({"x": [r.tolist() for r in rows], "y": batch["label"].astype(float)})

    sample = clean.withColumn("half", half).mapInPandas(measured, "x array<double>, y double").toPandas()
    x, y = np.array(sample["x"].tolist()).reshape(-1, FEATURES), sample["y"].to_numpy(float)
    fitted = spark.sparkContext.broadcast((weights(table.sum(axis=1), 1.0), _fit(x, y)))

    names = [c for c in docs.columns if c != "text"]
    text_at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, (w, b) = decoder(model.value), fitted.value
        for batch in batches:
            x = [_features(_cells(np.frombuffer(restored(t, decode).encode(), np.uint8)), w) if t else np.zeros(FEATURES) for t in batch.column(text_at).to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(x).reshape(-1, FEATURES) @ b[:-1] + b[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(docs_at) for docs_at in keep), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                                             names=[*names, "score", "predicted"])

    keep = [i for i in range(len(docs.columns)) if i != text_at]
    return docs.mapInArrow(score, StructType([f for f in docs.schema.fields if f.name != "text"]).add("score", "double").add("predicted", "integer"))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 20000) -> DataFrame:
    """``text, toxic`` of about ``most`` labelled documents at most, picked by a hash of doc_id.

    The bound lets every task hold the picked labels, so no text is shuffled to meet them."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.join(F.broadcast(picked), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return toxicity(docs, labelled_sample(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
