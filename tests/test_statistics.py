"""Student t tail, t-test, shared-bin histograms and sample truncation against
independent computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from poiscope.operators.histogram import shared_histogram
from poiscope.operators.truncate import first_n_per_group


def series_p(t: float, dof: int) -> float:
    """Abramowitz and Stegun 26.7.3-4: the two-sided tail for integer dof."""
    th = math.atan(abs(t) / math.sqrt(dof))
    c2 = math.cos(th) ** 2
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for k in range(1, dof // 2):
            term *= c2 * (2 * k - 1) / (2 * k)
            total += term
        a = math.sin(th) * total
    else:
        total = 0.0
        if dof > 1:
            term, total = 1.0, 1.0
            for k in range(1, (dof - 1) // 2):
                term *= c2 * (2 * k) / (2 * k + 1)
                total += term
            total *= math.sin(th) * math.cos(th)
        a = 2 / math.pi * (th + total)
    return 1 - a


def pooled(a, b):
    na, nb = len(a), len(b)
    ma, mb = sum(a) / na, sum(b) / nb
    va = sum((x - ma) ** 2 for x in a) / (na - 1) if na > 1 else 0.0
    vb = sum((x - mb) ** 2 for x in b) / (nb - 1) if nb > 1 else 0.0
    dof = na + nb - 2
    s2 = ((na - 1) * va + (nb - 1) * vb) / dof
    return (ma - mb) / math.sqrt(s2 * (1 / na + 1 / nb)), dof


@pytest.mark.parametrize("values", [
    [1.0, 1.4, 1.8, 2.2, 5.0, 3.3, 2.2, 4.9, 1.0],
    [2.0, 2.0, 2.0],
    [round(1 + 0.1 * i, 1) for i in range(41)] * 2,
])
def test_histogram_matches_numpy(spark, values):
    rows = [("a" if i % 3 else "b", v) for i, v in enumerate(values)] + [("a", None), ("a", float("nan"))]
    got = shared_histogram(spark.createDataFrame(rows, "g string, v double"), "v", "g", ["a", "b"]).collect()
    clean = [(g, v) for g, v in rows if v is not None and not math.isnan(v)]
    lo, hi = min(v for _, v in clean), max(v for _, v in clean)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    for grp in ("a", "b"):
        counts, edges = np.histogram([v for g, v in clean if g == grp], bins=10, range=(lo, hi))
        mine = sorted((r.bin, r["count"], r.bin_lo, r.bin_hi) for r in got if r.grp == grp)
        assert [m[1] for m in mine] == list(counts)
        assert [m[2] for m in mine] == pytest.approx(list(edges[:-1]), abs=1e-12)


def test_histogram_of_nothing_is_empty(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert shared_histogram(df, "v", "g", ["a", "b"]).count() == 0


@pytest.mark.parametrize("hot", [False, True])
def test_first_n_per_group_equals_sort_and_cut(spark, hot):
    rnd = random.Random(9)
    rows = [(rnd.choice("ab"), rnd.randint(1, 40), rnd.choice([None, 1, 2, 3]), float(rnd.randint(10, 50)) / 10)
            for _ in range(600)]
    rows += rows[:50]
    if hot:
        # one key holding a third of all rows, with many distinct later columns
        rows += [("a", 20, rnd.randint(1, 200), float(rnd.randint(10, 50)) / 10) for _ in range(330)]
    df = spark.createDataFrame(rows, "g string, id long, ts long, r double")
    for n in (0, 1, 17, 250, 400, 10000):
        got = first_n_per_group(df, "g", ["id", "ts", "r"], n, ranges=8).collect()
        for grp in "ab":
            key = lambda x: (x[1], x[2] is None, x[2] or 0, x[3])
            exp = sorted((x for x in rows if x[0] == grp), key=key)[:n]
            exp_counts = {}
            for x in exp:
                exp_counts[(x[1], x[2], x[3])] = exp_counts.get((x[1], x[2], x[3]), 0) + 1
            mine = {(r.id, r.ts, r.r): r._w for r in got if r.g == grp}
            assert mine == exp_counts
