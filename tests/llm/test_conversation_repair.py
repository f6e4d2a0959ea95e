"""Conversation repair against all possible edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

from poiscope.llm import conversation_repair, edit_paths
from poiscope.llm.conversation_repair import audits, edit_log

TURNS = "conv_id long, turn long, role string, text string, edit string, step int"
SPACE = " \t\n\v\f\r"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        key = (" " if role is None else role, " " if text is None else text)
        out.append("blank" if not key[1].strip(SPACE) else "duplicate" if key in seen
                   else "truncated" if key[1].rstrip(SPACE)[-1] not in ".!?" else None)
        seen.add(key)
    return out


def cheapest(rows):
    """Cost, initials and repaired turns of the best of all edits, two inserts in a row at most."""
    best = None
    found = faults(rows)
    for edits in itertools.product(*[["D"] if f in ("blank", "duplicate") else "KRD" for f in found]):
        for inserts in itertools.product(range(3), repeat=len(rows) + 1):
            cost, state, turns, audit = 0, "", [], ""
            for i in range(len(rows) + 1):
                for _ in range(inserts[i]):
                    state = "a" if state == "u" else "u"
                    audit, cost = audit + "I", cost + 2
                    turns.append({"u": "user:", "a": "assistant:"}[state])
                if i == len(rows):
                    break
                role = rows[i][1] or " "
                audit, more = audit + edits[i], found[i] == "truncated"
                if edits[i] == "D":
                    cost += 3
                elif edits[i] == "R":
                    state = "a" if state == "u" else "u"
                    cost += 2 + more
                    turns.append({"u": "user:", "a": "assistant:"}[state] + rows[i][2])
                elif role[0] == ("a" if state == "u" else "u") or state == "" and role[0] == "s":
                    state, cost = role[0], cost + more
                    turns.append(f"{role}:{rows[i][2]}")
                else:
                    break
            else:
                continue
            if state in ("", "a") and i == len(rows) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, turns
    return best


def test_edits_are_the_cheapest_of_all(spark):
    rnd = random.Random(3)
    texts = ["Yes.", "No!", "cut", "", " \n", "So?", None]
    conversations = {c: [(t, rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rnd.choice(texts))
                         for t in range(rnd.randint(1, 4))] for c in range(60)}
    rows = [(c, t, r, x, "own", 1) for c, turns in conversations.items() for t, r, x in turns]
    rnd.shuffle(rows)
    got = {r.conv_id: r for r in audits(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(got) == len(conversations)
    for c, turns in conversations.items():
        cost, audit, repaired = cheapest(turns)
        assert (got[c].cost, got[c].audit) == (cost, audit), turns
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert got[c][fault] == faults(turns).count(fault)


def test_log_gives_the_repaired_turns_and_gaps_are_counted(spark):
    rows = [(7, None, "user", "First?", "", 0), (7, 3, "user", "Why?", "", 0), (7, 3, "user", "Why?", "", 0), (7, 6, "assistant", "So", "", 0)]
    turns = spark.createDataFrame(rows, TURNS)
    log = sorted((r.step, r.edit, r.fault, r.new_role, r.text) for r in edit_log(turns).collect())
    assert log == [(0, "K", None, "user", "First?"), (1, "I", None, "assistant", ""), (2, "K", None, "user", "Why?"),
                   (3, "D", "duplicate", None, "Why?"), (4, "K", "truncated", "assistant", "So")]
    row = audits(turns, spark.createDataFrame([(7,), (8,), (8,), (None,)], "conv_id long")).orderBy("conv_id").collect()
    assert [(r.conv_id, r.gaps, r.illegal, r.cost, r.audit) for r in row] == [(None, 0, 0, 0, ""), (7, 2, 2, 6, "KIKDK"), (8, 0, 0, 0, "")]
    assert row[2].repaired_sha256 == hashlib.sha256().hexdigest()
    assert audits(turns.limit(0)).count() == 0


def test_long_conversations_keep_their_edits_when_sequences_are_settled(spark):
    turns = [(1, i, "user", f"Turn {i}.", "", 0) for i in range(5001)] + [(2, i, ["user", "assistant"][i % 2], f"Turn {i}.", "", 0) for i in range(9000)]
    got = {r.conv_id: r for r in audits(spark.createDataFrame(turns, TURNS)).collect()}
    assert (got[1].audit, got[1].cost) == ("KI" + "KR" * 2500, 5002)
    assert (got[2].audit, got[2].cost) == ("K" * 9000, 0)


def test_sequences_compare_as_their_texts_even_if_hashes_collide(monkeypatch):
    rnd = random.Random(1)
    for prime in (edit_paths._PRIME, 7):  # a tiny modulus makes most hashes collide
        monkeypatch.setattr(edit_paths, "_PRIME", prime)
        paths, spelled = edit_paths.EditPaths(), [b""]
        for _ in range(400):
            base = rnd.randrange(max(0, len(spelled) - 8), len(spelled))
            edit = rnd.choice(b"KD")
            assert paths.add(base, edit) == len(spelled)
            spelled.append(spelled[base] + bytes([edit]))
        for _ in range(3000):
            a, b = rnd.randrange(len(spelled)), rnd.randrange(len(spelled))
            assert paths.before(a, b) == (spelled[a] < spelled[b]), prime
        kept = [200, 300, 399]
        numbers = paths.settle(kept)
        assert [bytes(paths.settled) + paths.spelled(n) for n in numbers] == [spelled[k] for k in kept]
