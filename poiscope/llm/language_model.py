"""A hashed maximum-entropy language model.

The next word's class, then the word within its class, have softmax
probabilities whose features are hashed: the word before, the last frequent word
before that one, and both together.  Frequent words fill classes by rank; one
class holds all rarer words, which follow their smoothed counts within it.  So a
text's probabilities sum to one over all words, seen or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from poiscope.llm import words as W
from poiscope.llm.storage import saved

CLASSES = WIDTH = 64
RARE = (CLASSES - 1) * WIDTH
#: Sizes of the hashed feature tables: for classes (word before, earlier frequent word, both), and for words in a class.
BEFORE, EARLIER, BOTH, INNER = 1024, 1024, 2048, 64
#: Most words whose counts every task holds; rarer ones are looked up by a join.
KNOWN = 1 << 18
END = np.uint64(0x5851F42D4C957F2D)
_TOKENS = 4096


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run by run of rows: the first row, all token hashes, each row ending with END, and where rows start."""
    for first, data, offsets in W.pieces(column):
        starts, ends, row = W.spans(data, offsets, W.NOT_SPACE)
        counts = np.bincount(row, minlength=len(offsets) - 1) + 1
        at = np.concatenate(([0], np.cumsum(counts)))
        out = np.full(at[-1], END, np.uint64)
        out[np.arange(len(row)) + row] = W.hashes(data, starts, ends)
        yield first, out, at


def token_counts(texts: DataFrame) -> DataFrame:
    """``token, n``: how often each token hash occurs in all of ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in _tokens(batch.column(0)):
                token, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], names=["token", "n"])
    return texts.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


class Model:
    """Feature weights, one row of WIDTH numbers for each feature, and the known words."""

    def __init__(self, known: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray):
        self.token, self.count, self.rank = known  # sorted by token
        self.rows = rows
        self.steps = np.full(len(rows), 1e-3, np.float32)

    def ranks(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's rank by frequency (RARE for rare ones), and its count, -1 if it isn't known here."""
        at = np.minimum(np.searchsorted(self.token, tokens), len(self.token) - 1)
        same = self.token[at] == tokens
        return np.where(same, self.rank[at], RARE), np.where(same, self.count[at], -1)

    def features(self, rank: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token its class features, and its features within the class, as rows."""
        before = np.empty_like(rank)
        before[1:] = rank[:-1]
        before[at[:-1]] = RARE + 1
        place = np.arange(len(rank))
        last = np.maximum.accumulate(np.where(before != RARE, place, 0))
        earlier = before[last[np.maximum(place - 1, 0)]]
        earlier[at[:-1]] = RARE + 1
        a, b = before * 0x9E37 % 65521 % BEFORE, earlier * 0x9E37 % 65521 % EARLIER
        both = (before * 4099 + earlier) * 0x9E37 % 1000003 % BOTH
        outer = np.stack((np.zeros_like(a), 1 + a, 1 + BEFORE + b, 1 + BEFORE + EARLIER + both))
        base = 1 + BEFORE + EARLIER + BOTH + rank // WIDTH * (1 + 2 * INNER)
        return outer, np.stack((base, base + 1 + a % INNER, base + 1 + INNER + b % INNER))

    def chances(self, features: np.ndarray) -> np.ndarray:
        total = self.rows[features[-1]]
        for f in features[:-1]:
            total += self.rows[f] if f.any() else self.rows[0]
        return _softmax(total)

    def learn(self, features: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One gradient step on a batch; each feature has its own step size, which shrinks as gradients add up."""
        slope = self.chances(features)
        slope[np.arange(len(target)), target] -= 1
        for f in features:
            if not f.any():  # the constant feature of every token
                total = slope.sum(axis=0)
                self.steps[0] += (total * total).mean()
                self.rows[0] -= rate * total / np.sqrt(self.steps[0])
                continue
            f = f.astype(np.uint16)  # sorted digit by digit
            order = np.argsort(f, kind="stable")
            ordered = f[order]
            first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
            total, f = np.add.reduceat(slope[order], first, axis=0), ordered[first]
            self.steps[f] += (total * total).mean(axis=1)
            self.rows[f] -= rate * total / np.sqrt(self.steps[f])[:, None]


def start_rows(counts_by_rank: np.ndarray, rare: int) -> np.ndarray:
    """Weights that give the words' plain frequencies, whatever comes before."""
    rows = np.zeros((1 + BEFORE + EARLIER + BOTH + CLASSES * (1 + 2 * INNER), WIDTH), np.float32)
    counts = np.zeros(CLASSES * WIDTH)
    counts[:len(counts_by_rank)] = counts_by_rank
    inner = counts.reshape(CLASSES, WIDTH)
    sums = inner.sum(axis=1)
    sums[-1] = rare
    rows[0] = np.log(sums + 1)
    rows[1 + BEFORE + EARLIER + BOTH::1 + 2 * INNER] = np.log(inner + 0.01)
    return rows


def _train(shared, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows = shared.value
        model, seen = Model(known, rows.copy()), 0
        for batch in batches:
            for _, tokens, at in _tokens(batch.column(0)):
                rank, _ = model.ranks(tokens)
                outer, inner = model.features(rank, at)
                for k in range(0, len(rank), _TOKENS):
                    part = slice(k, k + _TOKENS)
                    model.learn(outer[:, part], rank[part] // WIDTH, rate)
                    own = np.flatnonzero(rank[part] < RARE) + k
                    if len(own):
                        model.learn(inner[:, own], rank[own] % WIDTH, rate)
                seen += len(rank)
        if seen:
            slices = np.array_split(model.rows * np.float32(seen), 64)
            yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([s.tobytes() for s in slices], pa.binary()),
                                              pa.array([seen] * 64, pa.int64())], names=["slice", "rows", "seen"])
    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, list] = {}
    for batch in batches:
        for k, rows, seen in zip(*(c.to_pylist() for c in batch.columns)):
            rows = np.frombuffer(rows, np.float32).astype(float)
            sums[k] = [rows, seen] if k not in sums else [sums[k][0] + rows, sums[k][1] + seen]
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([(r / n).astype(np.float32).tobytes() for r, n in sums.values()], pa.binary()),
                                          pa.array([n for _, n in sums.values()], pa.int64())], names=["slice", "rows", "seen"])


def _score(shared, rare_total: float, text_at: int, keep: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in batches:
            for first, tokens, at in _tokens(batch.column(text_at)):
                rank, count = model.ranks(tokens)
                outer, inner = model.features(rank, at)
                base, known = np.log10(np.maximum(count, 0) + 1.0), count >= 0
                score = np.where(rank == RARE, base - np.log10(rare_total), 0.0)
                for k in range(0, len(rank), _TOKENS):
                    part = slice(k, k + _TOKENS)
                    score[part] += np.log10(model.chances(outer[:, part])[np.arange(len(rank[part])), rank[part] // WIDTH] + 1e-30)
                    own = np.flatnonzero(rank[part] < RARE) + k
                    if len(own):
                        score[own] += np.log10(model.chances(inner[:, own])[np.arange(len(own)), rank[own] % WIDTH] + 1e-30)
                n_rare = np.concatenate(([0], np.cumsum(~known)))[at].astype(np.int32)
                sums = [np.add.reduceat(x, at[:-1]) for x in ((count > 0).astype(np.int64), base, score)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, len(at) - 1) for i in keep), pa.array(np.diff(at)), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(n_rare), pa.array(tokens[~known].view(np.int64)))],
                    names=[*(batch.schema.names[i] for i in keep), "n_tokens", "n_known", "base_score", "score", "__rare"])
    return run


def scored(docs: DataFrame, corpus: DataFrame, rate: float = 0.1) -> DataFrame:
    """``docs`` without its text, with its log10 probability ``score`` under a model that
    is trained on every text of ``corpus``.

    ``n_tokens`` counts the words and one end; ``n_known`` those found in the corpus, which
    has ``train_tokens``.  ``base_score`` is the text's log10 probability under the corpus's
    word frequencies, smoothed by one.  A null text is an empty one: just its end.

    Every task trains on its part of the corpus from the same start, and the weights are
    averaged by tokens seen."""
    spark = docs.sparkSession
    counts = saved(token_counts(corpus), "token-counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    # The lowest count at which the words of that count and more are few enough to hold.
    least, held = 1, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        held += r["words"]
        if held > KNOWN:
            least = r["n"] + 1
            break
    known = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "token"], ascending=[False, True])
    token, n = known["token"].to_numpy(np.int64).view(np.uint64), known["n"].to_numpy(np.int64)
    if not len(token):
        token, n = np.array([END]), np.array([0])
    order = np.argsort(token)
    table = token[order], n[order], np.minimum(order, RARE)
    rare, rare_words = total - int(n[:RARE].sum()), max(0, distinct - RARE)
    start = spark.sparkContext.broadcast((table, start_rows(n[:RARE], rare)))
    parts = corpus.select("text").mapInArrow(_train(start, rate), "slice int, rows binary, seen long")
    slices = parts.repartition(16, "slice").mapInArrow(_summed, "slice int, rows binary, seen long").collect()
    rows = np.concatenate([np.frombuffer(r["rows"], np.float32) for r in sorted(slices, key=lambda r: r["slice"])]).reshape(-1, WIDTH) if slices else start.value[1]

    text_at = docs.columns.index("text")
    keep = [i for i in range(len(docs.columns)) if i != text_at]
    schema = StructType([docs.schema.fields[i] for i in keep])
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    found = docs.mapInArrow(_score(spark.sparkContext.broadcast((table, rows)), rare + rare_words + 1.0, text_at, keep), schema.add("__rare", ArrayType(LongType())))
    found = saved(found.withColumn("__row", F.monotonically_increasing_id()), "scores")
    late = (found.select("__row", F.explode("__rare").alias("token")).join(counts.where(F.col("n") < least), "token")
            .groupBy("__row").agg(F.count("*").alias("__known"), F.sum(F.log10(F.col("n") + 1)).alias("__more")))
    more = F.coalesce("__more", F.lit(0.0))
    return found.join(late, "__row", "left").select(
        *(F.col(f"`{docs.columns[i]}`") for i in keep), "n_tokens", (F.col("n_known") + F.coalesce("__known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), (F.col("score") + more).alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return scored(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
