"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian
pruning of their signatures, a bound from parities, and an exact check of the
survivors.

A document's set holds its distinct word shingles.  Two documents are linked
when their sets have a Jaccard similarity of at least ``percent`` / 100; linked
documents form components.  No pair list of a group of copies is ever made:
equal sets are one node from the start, and the nodes of a band's bucket are
compared with one centre first.  Nodes that are still in different components
then meet only if they share one of their rarest shingles, as all sets of the
given similarity do: near copies that each changed too much have rare shingles
of their own and are not compared with one another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope.llm import words as W
from poiscope.llm.components import components
from poiscope.llm.storage import saved

HASHES = 128
#: Hashes compared at a time; two bits of each fill one long.
BATCH = 32
#: Turns in which the nodes of each bucket are compared with one of them.
CENTRES = 1
#: Counters that rank shingles by how rare they are, and bits that tell which documents are candidates.
RARITY_BITS, CANDIDATE_BITS = 20, 27
#: Longs whose bits tell for each part of the shingles whether a set holds an odd number of them.
PARITIES = [f"p{i}" for i in range(8)]
_SETS = ("doc_id long, n_shingles long, digest binary, bands array<long>, s0 long, s1 long, s2 long, s3 long, "
         + ", ".join(f"{p} long" for p in PARITIES))


def band_rows(similarity: float, miss: float = 1e-5) -> int:
    """The most hashes a band can have while a pair of the given similarity
    shares no band with a probability of at most ``miss``."""
    return max(r for r in range(1, 17) if r == 1 or (1 - similarity ** r) ** (HASHES // r) <= miss)


def most_mismatches(similarity: float, miss: float) -> list[int]:
    """For each further batch of hashes, the most mismatches at which the
    posterior probability of reaching ``similarity`` is still at least ``miss``.

    Two bits of a hash agree with probability q = (1 + 3 J) / 4.  With a uniform
    prior on J, the posterior of q is a Beta distribution cut to [1/4, 1]."""
    def at_most(m: int, n: int, q: float) -> float:
        return sum(math.comb(n + 1, i) * q ** i * (1 - q) ** (n + 1 - i) for i in range(m + 1))

    q, out = (1 + 3 * similarity) / 4, []
    for n in range(BATCH, HASHES + 1, BATCH):
        out.append(max(d for d in range(n + 1) if d == 0 or at_most(n - d, n, q) / at_most(n - d, n, 0.25) >= miss))
    return out


def _signatures(n_words: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        factors = rng.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
        bands = HASHES // rows
        for batch in batches:
            for first, data, offsets in W.pieces(batch.column(1)):
                n = len(offsets) - 1
                starts, ends, row = W.spans(data, offsets, W.NOT_SPACE)
                found, at = W.shingles(W.hashes(data, starts, ends), row, n, n_words)
                full = np.flatnonzero(np.diff(at))
                sizes, digests, odd = np.zeros(n, np.int64), [None] * n, np.zeros((n, 64 * len(PARITIES)), np.uint8)
                for r in full:
                    own = np.unique(found[at[r]:at[r + 1]])
                    sizes[r] = len(own)
                    odd[r] = np.bincount((own & np.uint64(odd.shape[1] - 1)).astype(np.int64), minlength=odd.shape[1]) & 1
                    digests[r] = own.sum().tobytes() + np.bitwise_xor.reduce(W.mixed(own)).tobytes()
                least = np.zeros((HASHES, len(full)), np.uint64)
                for k in range(HASHES if len(full) else 0):
                    least[k] = np.minimum.reduceat((found * factors[k]) >> np.uint64(16), at[full])
                keys = np.zeros((len(full), bands), np.uint64)
                for b in range(bands):
                    h = np.full(len(full), b + 1, np.uint64)
                    for k in range(b * rows, (b + 1) * rows):
                        h = W.mixed(h ^ least[k])
                    keys[:, b] = h
                two = W.mixed(least) & np.uint64(3)
                sketches = np.zeros((4, n), np.uint64)
                for k in range(HASHES):
                    sketches[k // BATCH, full] |= two[k] << np.uint64(2 * (k % BATCH))
                parities = np.packbits(odd, axis=1).view(np.int64)
                ends_of = np.concatenate(([0], np.cumsum(np.where(np.diff(at) > 0, bands, 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(sizes), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends_of), pa.array(keys.reshape(-1).view(np.int64))),
                     *(pa.array(s.view(np.int64)) for s in sketches), *(pa.array(p) for p in np.ascontiguousarray(parities.T))],
                    names=["doc_id", "n_shingles", "digest", "bands", "s0", "s1", "s2", "s3", *PARITIES])
    return run


def _exact(n_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: list[dict[int, np.ndarray]] = [{}, {}]
            linked = np.zeros(batch.num_rows, bool)
            sides = [W.pieces(batch.column(c)) for c in (2, 3)]
            done, have = 0, [0, 0]
            while done < batch.num_rows:
                for side in (0, 1):
                    if have[side] == done:
                        first, data, offsets = next(sides[side])
                        n = len(offsets) - 1
                        starts, ends, row = W.spans(data, offsets, W.NOT_SPACE)
                        found, at = W.shingles(W.hashes(data, starts, ends), row, n, n_words)
                        for r in range(n):
                            sets[side][first + r] = np.unique(found[at[r]:at[r + 1]])
                        have[side] = first + n
                while done < min(have):
                    a, b = sets[0].pop(done), sets[1].pop(done)
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    linked[done] = both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
                    done += 1
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(linked)) for c in (0, 1)], names=["a", "b"])
    return run


def _sets(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    """The id and the shingle set of each text."""
    for batch in batches:
        for first, data, offsets in W.pieces(batch.column(1)):
            n = len(offsets) - 1
            starts, ends, row = W.spans(data, offsets, W.NOT_SPACE)
            found, at = W.shingles(W.hashes(data, starts, ends), row, n, n_words)
            for r in range(n):
                yield batch.column(0)[first + r].as_py(), np.unique(found[at[r]:at[r + 1]])


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _rarity(n_words: int):
    """How many sets of a task hold the shingles of each counter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for _, own in _sets(batches, n_words):
            np.add.at(total, _slots(own), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])
    return run


def _rarest(n_words: int, percent: int, table: np.ndarray):
    """The shingles of each set of which a set as similar as asked for must share one:
    all but those that the two may have in common at least, in one order for all sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, own in _sets(batches, n_words):
            order = np.lexsort((own, table[_slots(own)]))[:len(own) + (-percent * len(own)) // 100 + 1]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(order), node, np.int64)), pa.array(own[order].view(np.int64))],
                                             names=["node", "shingle"])
    return run


def _candidates_only(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``nodes``.  A bitmap of a fixed
    size, 16 MB at most, leaves most other texts out before the join."""
    bit = lambda c: f"pmod({c}, {1 << CANDIDATE_BITS})"
    bitmaps = nodes.groupBy(F.expr(f"{bit('node')} div 32768").alias("part")).agg(
        F.bitmap_construct_agg(F.expr(f"{bit('node')} % 32768")).alias("bits"))
    held = F.expr(f"getbit(cast(conv(hex(substring(bits, cast({bit('doc_id')} % 32768 div 8 as int) + 1, 1)), 16, 10) as bigint), "
                  f"cast({bit('doc_id')} % 8 as int)) = 1")
    maybe = docs.withColumn("part", F.expr(f"{bit('doc_id')} div 32768")).join(F.broadcast(bitmaps), "part").where(held)
    return maybe.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi").select(docs.columns)


def _alike(similarity: float, miss: float) -> Column:
    """Join condition on two nodes x and y: set sizes that allow the similarity,
    and signatures that no batch rules out."""
    ok = F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * F.lit(similarity - 1e-9)
    total = F.lit(0)
    for i, most in enumerate(most_mismatches(similarity, miss)):
        total = total + _mismatches(i)
        ok = ok & (total <= most)
    return ok


def _few_differences(percent: int) -> Column:
    """Join condition on two nodes x and y: each odd difference of their parities is a shingle
    that only one of them holds, and similar sets have few of those.  It leaves out no similar pair."""
    odd = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITIES), F.lit(0))
    return odd * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)


def _mismatches(i: int) -> Column:
    differ = F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))
    return F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555)))


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``
    (``doc_id`` long, ``text`` string; other columns are left alone).

    A text of fewer than ``n_words`` words, but not none, is one shingle.  A text
    without words, or null, has an empty set and no links.  The component's id is
    its smallest doc_id, whose document is kept.  Rows that share a doc_id are one
    document.  A row without doc_id belongs to no component and is kept.

    ``miss`` bounds, for a pair just at the threshold, the chance of sharing no
    band, and the posterior chance at which a pair is dropped before its sets are
    compared.
    """
    similarity = percent / 100
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = saved(docs.mapInArrow(_signatures(n_words, band_rows(similarity, miss)), _SETS), "sets")

    some = sets.where("n_shingles > 0 and doc_id is not null")
    repeated = some.groupBy("digest").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last")).where("node < last")
    copies = saved(some.select("doc_id", "digest").join(repeated, "digest").where("doc_id <> node")
                   .select(F.col("doc_id").alias("a"), F.col("node").alias("b")).distinct(), "copies")
    nodes = some.join(copies.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_anti")

    bands = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key"))
    shared = bands.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    crowded = bands.join(shared.select("key"), "key", "left_semi")
    near = saved(crowded.join(nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"),
                                           "s0", "s1", "s2", "s3"), "node"), "buckets")
    texts = saved(_candidates_only(docs, near.select("node").distinct())
                  .select(F.col("doc_id").alias("node"), "text"), "texts")

    few = _few_differences(percent)
    parities = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), *PARITIES)

    def checked(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        return saved(both.select("a", "b", "text_a", "text_b").mapInArrow(_exact(n_words, percent), "a long, b long"), "links")

    alike = _alike(similarity, miss)
    links, placed, turn = copies, near.withColumn("component", F.col("node")), 0
    while True:
        # Buckets whose nodes are not all connected yet.
        open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        left = saved(placed.join(open_keys.select("key"), "key", "left_semi"), "open")
        if turn == CENTRES or left.isEmpty():
            break
        # One centre for each bucket, another one each turn; its nodes are checked against that.
        centre = left.groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key", F.lit(turn))).alias("node"))
        x, y = left.alias("x"), left.join(centre, ["key", "node"], "left_semi").alias("y")
        found = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & alike)
        pairs = found.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
        # Parities are joined to the pairs alone; in the buckets every node would bring them many times.
        pairs = (pairs.join(parities.alias("x"), F.col("a") == F.col("x.node"))
                 .join(parities.alias("y"), (F.col("b") == F.col("y.node")) & few).select("a", "b").distinct())
        new = checked(pairs)
        links, turn = links.unionByName(new), turn + 1
        placed = near.join(components(links.select("a", "b")), "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
    if not left.isEmpty():
        rest = left.drop("key").distinct()
        whole = saved(texts.join(rest.select("node"), "node", "left_semi"), "open-texts")
        table = np.zeros(1 << RARITY_BITS, np.int64)
        for slot, n in whole.mapInArrow(_rarity(n_words), "slot long, n long").groupBy("slot").agg(F.sum("n")).toLocalIterator():
            table[slot] = n
        every = saved(whole.mapInArrow(_rarest(n_words, percent, table), "node long, shingle long")
                      .join(rest.select("node", "component"), "node"), "rare")
        # Most of the rarest shingles are in one set only and meet no other.
        met = every.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        rare = saved(every.drop("component").join(met, "shingle", "left_semi")
                     .join(rest.join(parities, ["node", "size"]).distinct(), "node"), "shared-rare")
        pairs = rare.alias("x").join(rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
                                     & (F.col("x.component") != F.col("y.component")) & few & alike)
        links = links.unionByName(checked(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()))
    found = components(links)
    return (sets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), n_words=3, percent=85)
