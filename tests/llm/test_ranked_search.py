"""Ranked search against scores of all documents.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from poiscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, top):
    docs = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i] |= set(terms(t))
    out = set()
    for item, own in wanted.items():
        scores = []
        for i, c in docs:
            m = 10 + 90 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in own if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out |= {(item, k + 1, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scores)[:top])}
    return out


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(11)
    words = ["".join(rnd.choice("abcdé") for _ in range(rnd.randint(1, 3))) for _ in range(300)]
    text = lambda n: " ".join(rnd.choice(words[:rnd.choice([10, 60, 300])]) for _ in range(n))
    docs = [(i, text(rnd.randint(1, 60))) for i in range(600)]
    docs += [(1000 + i, docs[3][1].upper()) for i in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (None, docs[3][1]), (2003, "a b " * 60000)]
    items = [(i, text(rnd.randint(1, 25))) for i in range(40)] + [(50, docs[3][1]), (51, None), (52, "zzz"), (53, ""), (0, "é a"), (None, "b c")]
    return docs, items


@pytest.mark.parametrize("top, block, leaf", [(10, 1 << 15, 64), (3, 40, 4)])
def test_ranks_equal_scores_of_all_documents(spark, texts, monkeypatch, top, block, leaf):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    docs, items = texts
    got = ranked_search.ranked(spark.createDataFrame([(*d, 1, "own") for d in docs], "doc_id long, text string, score int, item_id string").repartition(5),
                               spark.createDataFrame([(*i, "own") for i in items], "item_id long, text string, doc_id string"), top)
    assert {tuple(r) for r in got.collect()} == brute(docs, items, top)


def test_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs, items.selectExpr("item_id", "cast(null as string) as text"))):
        got = ranked_search.ranked(d, i)
        assert got.columns == ["item_id", "rank", "doc_id", "score"] and not got.collect()
