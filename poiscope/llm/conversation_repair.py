"""Repair of conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation has at most one system turn, at its start, and then pairs
of a user's and an assistant's turn.  Each conversation gets the cheapest edits
that make it so, and of equally cheap ones those whose initials come first in
byte order:

| Edit | Cost | |
|---|---|---|
| Keep | 0 | the turn stays |
| Rerole | 2 | it stays under the role, user or assistant, that its place asks for |
| Delete | 3 | it goes; blank and duplicate turns must |
| Insert | 2 | an empty turn of the role that its place asks for |

A truncated turn that stays adds 1.

A dynamic program over the turns keeps one best edit sequence for each state of
the grammar.  Turns are dealt by conversation and sorted on disk.  Each
conversation passes through its task twice, first as marks of a few bytes a
turn to choose the edits, then with its texts to apply them, so that no
conversation's texts are in memory at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiscope.llm.edit_paths import EditPaths

KEEP, REROLE, DELETE, INSERT = b"KRDI"
START, SYSTEM, USER, ASSISTANT = range(4)
#: For each state: the state after the turn that its place asks for.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: States and role initials of turns that can stay as they are.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
GONE = ("blank", "duplicate")
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

_SPACE = r"\x20\x09-\x0D"
_EDITS = "conv_id {id}, step long, edit string, fault string, turn long, role string, new_role string, text string"
_AUDITS = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


class _Program:
    """The cheapest edits for the turns seen so far, for each state."""

    def __init__(self) -> None:
        self.paths = EditPaths()
        self.best = self._with_inserts({START: (0, 0)})
        self.limit = 4096

    def _offer(self, best: dict, state: int, cost: int, node: int, edit: int) -> None:
        old = best.get(state)
        if old is None or cost <= old[0]:
            new = self.paths.add(node, edit)
            if old is None or cost < old[0] or self.paths.before(new, old[1]):
                best[state] = (cost, new)

    def _with_inserts(self, best: dict) -> dict:
        left = set(best)
        while left:
            state = min(left, key=lambda s: best[s][0])
            left.remove(state)
            cost, node = best[state]
            before = best.get(NEXT[state])
            self._offer(best, NEXT[state], cost + COST[INSERT], node, INSERT)
            if best[NEXT[state]] != before:
                left.add(NEXT[state])
        return best

    def turn(self, initial: str, fault: str | None) -> None:
        best: dict[int, tuple[int, int]] = {}
        more = fault == "truncated"
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + COST[DELETE], node, DELETE)
            if fault in GONE:
                continue
            self._offer(best, NEXT[state], cost + COST[REROLE] + more, node, REROLE)
            if (state, initial) in KEPT:
                self._offer(best, KEPT[state, initial], cost + more, node, KEEP)
        self.best = self._with_inserts(best)
        if len(self.paths) > self.limit:
            nodes = self.paths.settle([n for _, n in self.best.values()])
            self.best = {s: (c, n) for (s, (c, _)), n in zip(self.best.items(), nodes)}
            self.limit = max(4096, 4 * len(self.paths))

    def edits(self) -> bytes:
        (cost, node), other = self.best[START], self.best[ASSISTANT]
        if other[0] < cost or other[0] == cost and self.paths.before(other[1], node):
            node = other[1]
        return bytes(self.paths.settled) + self.paths.spelled(node)


def _batches(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)],
                                      schema=schema)


def _edited(id_type: pa.DataType):
    schema = pa.schema([("conv_id", id_type), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()),
                        ("turn", pa.int64()), ("role", pa.string()), ("new_role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        program, edits, step, state, turns_end = None, b"", 0, START, 0
        for batch in batches:
            out = []

            def inserted() -> None:
                nonlocal step, state
                while step < len(edits) and edits[step] == INSERT:
                    state = NEXT[state]
                    out.append((conv_id, step, "I", None, None, None, ROLES[state], ""))
                    step += 1

            for conv_id, again, place, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not again:
                    if place == 1:
                        program = _Program()
                    program.turn(role[:1], fault)
                    continue
                if place == 1:
                    edits, step, state, program = program.edits(), 0, START, None
                    turns_end = len(edits.rstrip(bytes([INSERT])))
                inserted()
                edit, new_role = edits[step], None
                if edit == KEEP:
                    new_role, state = role, KEPT[state, role[:1]]
                elif edit == REROLE:
                    state = NEXT[state]
                    new_role = ROLES[state]
                out.append((conv_id, step, chr(edit), fault, turn, role, new_role, text))
                step += 1
                if step == turns_end:
                    inserted()
            yield _batches(out, schema)
    return run


def _audited(id_type: pa.DataType):
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", id_type), *((n, pa.int64()) for n in names), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None

        def result() -> tuple:
            gaps = own["high"] - own["low"] + 1 - own["turns"] if own["turns"] else 0
            return (own["id"], gaps, *(own[n] for n in names[1:]), own["audit"].decode(), own["digest"].hexdigest())

        for batch in batches:
            out = []
            for conv_id, step, edit, fault, turn, role, new_role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 0:
                    if own:
                        out.append(result())
                    own = dict.fromkeys([*names, "turns"], 0) | {
                        "id": conv_id, "audit": bytearray(), "digest": hashlib.sha256(), "high": None, "initial": None, "any": False}
                own["audit"] += edit.encode()
                own["cost"] += COST[ord(edit)] + (fault == "truncated" and edit != "D")
                if fault:
                    own[fault] += 1
                if edit != "I":
                    if own["initial"] is not None and own["initial"] + role[:1] not in ("su", "ua", "au"):
                        own["illegal"] += 1
                    own["initial"] = role[:1]
                if turn is not None and turn != own["high"]:
                    own["low"] = turn if own["high"] is None else own["low"]
                    own["high"], own["turns"] = turn, own["turns"] + 1
                if edit != "D":
                    own["digest"].update(f"{chr(10) if own['any'] else ''}{new_role}:{text}".encode())
                    own["any"] = True
            yield _batches(out, schema)
        if own:
            yield _batches([result()], schema)
    return run


def _arrow_id(turns: DataFrame) -> tuple[str, pa.DataType]:
    whole = turns.schema["conv_id"].dataType.typeName() in ("byte", "short", "integer", "long")
    return ("long", pa.int64()) if whole else ("string", pa.string())


def edit_log(turns: DataFrame) -> DataFrame:
    """The edits that repair the conversations of ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``; other columns are left alone), one row each:
    ``conv_id, step, edit, fault, turn, role, new_role, text``.

    The rows whose ``edit`` is not ``D``, ordered by ``step`` and read as
    ``new_role`` and ``text``, are the repaired conversation.  ``fault`` is
    ``blank`` (only white space), ``duplicate`` (role and text as in an earlier
    turn), ``truncated`` (the text does not end in one of ``.!?``) or null.

    Turns are taken in the order of ``turn``, nulls first, those that share one
    in the order of role and text.  A null role or text is taken as one space.
    Turns without conv_id are one conversation.  Within a partition the edits of
    a conversation follow each other in order.
    """
    kind, _ = _arrow_id(turns)
    rows = turns.select(F.col("conv_id").cast(kind).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role"), F.lit(" ")).alias("role"), F.coalesce(F.col("text"), F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    rows = (rows.repartition("conv_id").withColumn("place", F.row_number().over(in_order))
            .withColumn("nth", F.row_number().over(alike)))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("nth") > 1, "duplicate")
             .when(F.col("text").rlike(rf"[^.!?{_SPACE}][{_SPACE}]*\z"), "truncated"))
    twice = rows.withColumn("fault", fault).withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
    return (twice.select("conv_id", "again", "place", "turn", "role", F.when(F.col("again"), F.col("text")).alias("text"), "fault")
            .sortWithinPartitions("conv_id", "again", "place")
            .mapInArrow(_edited(_arrow_id(turns)[1]), _EDITS.format(id=kind)))


def audits(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conversation of ``turns`` the turn numbers that are missing
    between its first and last, its turns by fault, neighbouring turns whose
    roles cannot follow each other, the cost and initials of its edits, and the
    SHA-256 of the repaired conversation (``role:text``, joined by line feeds).

    ``conversations`` (``conv_id``) may name conversations that must be
    reported even if no turn of theirs is left."""
    kind, arrow = _arrow_id(turns)
    found = edit_log(turns).mapInArrow(_audited(arrow), _AUDITS.format(id=kind))
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast(kind).alias("id")).distinct()
    none = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(F.col(c), F.lit(none.get(c, 0)).cast(t)).alias(c) for c, t in found.dtypes if c != "conv_id"))
