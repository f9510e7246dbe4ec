"""Repair of the turn structure of conversations.

A well-formed conversation is empty or has an optional system turn and then user and
assistant turns in alternation, the assistant last. Edits are priced: keep a turn (K, free),
give it the role user or assistant (R, 3), delete it (D, 4), insert an empty user or
assistant turn (I, 3). A turn without text, or one that repeats an earlier turn, must go; a
kept turn that breaks off without ``.``, ``!`` or ``?`` costs 3 more. The cheapest edits
win, and of equal ones those whose letters come first in ASCII order.

What the rest of a conversation costs depends only on what stands before it: nothing, a
system, a user or an assistant turn. Less its minimum, this vector of four costs takes few
different values, so tables hold how every block of ``BLOCK`` turns changes every one of
them. A conversation is read backward block by block, by lookup. The edits are then traced
forward, each block expanded from the vector behind it, which is what makes the choice among
equal edits safe.

Rows are sorted over all tasks and cut into parts of at most ``PART_TURNS`` turns, so no
conversation has to fit into one task. Nearly all have a single part. For the others, each
part states what it makes of every possible vector behind it and turn before it; putting
these together takes one small row per part.

Turns come by number, those without one first, and by role and text where numbers tie. A
null role or text counts as one space. An empty table has an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import written

BLOCK = 4
PART_TURNS = 2048
BATCH_BYTES = 4 << 20
SPACES = " \t\n\v\f\r"
KEEP, ROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: What stands before a turn: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Kinds of turns: one that must go, then by initial, first whole and then truncated ones.
INITIALS = "sua"
SYMBOLS = 1 + 2 * (len(INITIALS) + 1)


def _moves(state: int, symbol: int) -> list[tuple[str, int, int]]:
    """Edits of a turn after ``state``: letter, cost and the turn that then stands last."""
    moves = [("D", DELETE, state)]
    if symbol:
        truncated, kind = divmod(symbol - 1, len(INITIALS) + 1)
        role = kind + 1  # system, user, assistant, or another one
        if role == FOLLOWS[state] or role == SYSTEM and state == NOTHING:
            moves.append(("K", KEEP + TRUNCATED * truncated, role))
        moves.append(("R", ROLE + TRUNCATED * truncated, FOLLOWS[state]))
    return moves


def _inserted(costs: list[int]) -> list[int]:
    """The costs when turns may be inserted first."""
    for _ in range(3):
        costs = [min(costs[s], INSERT + costs[FOLLOWS[s]]) for s in range(4)]
    return costs


class Tables:
    """Transitions of all cost vectors over single turns and over blocks of turns."""

    def __init__(self) -> None:
        end = tuple(_inserted([0, 99, 99, 0]))
        self.vectors, numbers = [end], {end: 0}
        steps, self.edits = [], []
        for after in self.vectors:  # grows as new vectors are found
            row, edits = [], []
            for symbol in range(SYMBOLS):
                costs = _inserted([min(c + after[to] for _, c, to in _moves(s, symbol)) for s in range(4)])
                vector = tuple(c - min(costs) for c in costs)
                if vector not in numbers:
                    numbers[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append(numbers[vector])
                edits.append([self._first_edits(s, symbol, costs, after) for s in range(4)])
            steps.append(row)
            self.edits.append(edits)
        self.steps = steps
        self.blocks = self._blocks(np.array(steps)).tolist()
        self.ends = [self._closing(s) for s in range(4)]

    @staticmethod
    def _first_edits(state: int, symbol: int, costs: list[int], after: tuple) -> list[tuple[str, int]]:
        """The cheapest edits up to and with that of a turn, least letters first, each with the turn then last."""
        edits = []
        while True:
            options = [("I", INSERT + costs[FOLLOWS[state]], FOLLOWS[state])]
            options += [(letter, c + after[to], to) for letter, c, to in _moves(state, symbol)]
            letter, _, to = min(o for o in options if o[1] == costs[state])
            edits.append((letter, to))
            if letter != "I":
                return edits
            state = to

    @staticmethod
    def _closing(state: int) -> list[tuple[str, int]]:
        edits = []
        while state not in (NOTHING, ASSISTANT):
            state = FOLLOWS[state]
            edits.append(("I", state))
        return edits

    @staticmethod
    def _blocks(steps: np.ndarray) -> np.ndarray:
        """For each vector behind and each block, numbered in base ``SYMBOLS``, the vector before."""
        symbols = np.array(list(product(range(SYMBOLS), repeat=BLOCK)))
        vector = np.repeat(np.arange(len(steps))[:, None], len(symbols), axis=1)
        for place in reversed(range(BLOCK)):
            vector = steps[vector, symbols[:, place]]
        return vector

    def behind(self, turns: str, after: int) -> list[int]:
        """The vector behind each block of ``turns`` (digits of symbols), given the one behind all; first, the one before all."""
        starts = range(0, len(turns), BLOCK)
        found = []
        for at in reversed(starts):
            found.append(after)
            block = turns[at:at + BLOCK]
            if len(block) == BLOCK:
                after = self.blocks[after][int(block, SYMBOLS)]
            else:
                for symbol in reversed(block):
                    after = self.steps[after][int(symbol)]
        return [after, *reversed(found)]

    def trace(self, turns: str, after: int, state: int) -> list[list[tuple[str, int]]]:
        """The edits of each turn, given the vector behind all and the turn that stands before."""
        edits = []
        for number, vector in enumerate(self.behind(turns, after)[1:]):
            block = turns[number * BLOCK:(number + 1) * BLOCK]
            chosen = []
            for symbol in reversed(block):
                chosen.append(self.edits[vector][int(symbol)])
                vector = self.steps[vector][int(symbol)]
            for options in reversed(chosen):
                edits.append(options[state])
                state = edits[-1][-1][1]
        return edits


TABLES = Tables()


def faults(roles: list[str], texts: list[str], seen: set) -> tuple[str, dict[str, int]]:
    """The symbol of each turn, and how many have which fault first. ``seen`` has digests of earlier turns."""
    symbols, counts, here = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), set()
    for role, text in zip(roles, texts):
        end = text.rstrip(SPACES)[-1:]
        if not end:
            symbols.append("0")
            counts["blank"] += 1
        elif (role, text) in here or seen and _digest(role, text) in seen:
            symbols.append("0")
            counts["duplicate"] += 1
        else:
            here.add((role, text))
            kind = INITIALS.find(role[:1]) if role else -1
            symbols.append(str(1 + kind % (len(INITIALS) + 1) + (end not in ".!?") * (len(INITIALS) + 1)))
            counts["truncated"] += end not in ".!?"
    return "".join(symbols), counts


def _digest(role: str, text: str) -> str:
    return hashlib.md5(f"{role}\0{text}".encode()).hexdigest()


PART = ("conv_id {id}, place long, alone boolean, first_turn long, last_turn long, turns long, "
        "roles array<string>, texts array<string>")


def _parts(turns: DataFrame, kind: str) -> DataFrame:
    """Sort the turns and cut them into parts, in order of ``place``; ``alone`` marks whole conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, done, size = TaskContext.get().partitionId() << 33, [], 0
        part, continues = None, True  # the first conversation may have begun in another task

        def close(alone: bool) -> None:
            numbers = [t for t in part["numbers"] if t is not None]
            done.append({
                "conv_id": part["conv_id"], "place": place, "alone": alone, "first_turn": numbers[0] if numbers else None,
                "last_turn": numbers[-1] if numbers else None, "turns": len(set(numbers)), "roles": part["roles"], "texts": part["texts"]})

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("alone", pa.bool_()), ("first_turn", pa.int64()),
                ("last_turn", pa.int64()), ("turns", pa.int64()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
            for conv_id, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if part and (part["conv_id"] != conv_id or len(part["roles"]) == PART_TURNS):
                    same = part["conv_id"] == conv_id
                    close(alone=not continues and not same)
                    part, continues = None, same
                    place += 1
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, size = [], 0
                part = part or {"conv_id": conv_id, "numbers": [], "roles": [], "texts": []}
                part["numbers"].append(number)
                part["roles"].append(role)
                part["texts"].append(text)
                size += len(text)
        if part:
            close(alone=False)  # it may go on in the next task
            yield pa.RecordBatch.from_pylist(done, schema)

    order = ["conv_id", "turn", "role", "text"]
    # Rows alike in all columns are spread by their place in the input.
    spread = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row")
    return spread.sortWithinPartitions(*order).drop("row").mapInArrow(run, PART.format(id=kind))


def _seen_before(parts: DataFrame) -> DataFrame:
    """Digests of the turns of each part that an earlier part of its conversation has: (place, seen)."""
    turn = F.explode(F.arrays_zip("roles", "texts")).alias("turn")
    digest = F.md5(F.concat("turn.roles", F.lit("\0"), "turn.texts"))
    turns = parts.select("conv_id", "place", turn).select("conv_id", "place", digest.alias("digest")).distinct()
    first = turns.groupBy("conv_id", "digest").agg(F.min("place").alias("first")).withColumnsRenamed({"conv_id": "c", "digest": "d"})
    again = turns.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d"))).where("place > first")
    return again.groupBy("place").agg(F.collect_list("digest").alias("seen"))  # at most the part's turns


def _effects(parts: DataFrame, kind: str) -> DataFrame:
    """For every vector behind a part, the one before it, and the last turn after each turn before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, last = [], []
            for roles, texts, seen in zip(*(batch.column(c).to_pylist() for c in ("roles", "texts", "seen"))):
                symbols, _ = faults(roles, texts, set(seen or ()))
                before.append([TABLES.behind(symbols, v)[0] for v in range(len(TABLES.vectors))])
                last.append([TABLES.trace(symbols, v, s)[-1][-1][1] for v in range(len(TABLES.vectors)) for s in range(4)])
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), batch.column("place"), pa.array(before, pa.list_(pa.int32())), pa.array(last, pa.list_(pa.int32()))],
                ["conv_id", "place", "before", "last"])

    return parts.mapInArrow(run, f"conv_id {kind}, place long, before array<int>, last array<int>")


def _settle(parts: pd.DataFrame) -> pd.DataFrame:
    """The vector behind each part of a conversation and the turn before it."""
    parts = parts.sort_values("place")
    behind, state, states = [0], NOTHING, []
    for before in list(parts["before"])[:0:-1]:
        behind.append(before[behind[-1]])
    behind.reverse()
    for vector, last in zip(behind, parts["last"]):
        states.append(state)
        state = last[4 * vector + state]
    final = [False] * (len(parts) - 1) + [True]
    return pd.DataFrame({"place": parts["place"], "behind": behind, "state": states, "final": final})


REPAIRED = ("blank long, duplicate long, truncated long, illegal long, first_initial string, last_initial string, "
            "cost long, audit string, repaired array<struct<role: string, text: string>>")


def _repaired(roles: list[str], texts: list[str], seen: list | None, behind: int, state: int, final: bool) -> dict:
    symbols, counts = faults(roles, texts, set(seen or ()))
    letters, cost, repaired = [], 0, []
    edits = TABLES.trace(symbols, behind, state)
    for role, text, symbol, own in zip(roles, texts, symbols, edits):
        for letter, last in own:
            letters.append(letter)
            if letter == "D":
                cost += DELETE
            elif letter == "I":
                cost += INSERT
                repaired.append({"role": NAMES[last], "text": ""})
            else:
                cost += (ROLE if letter == "R" else KEEP) + TRUNCATED * (int(symbol) > len(INITIALS) + 1)
                repaired.append({"role": NAMES[last] if letter == "R" else role, "text": text})
    for letter, last in TABLES.ends[edits[-1][-1][1]] if final else ():
        letters.append(letter)
        cost += INSERT
        repaired.append({"role": NAMES[last], "text": ""})
    initials = [role[:1] for role in roles]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return counts | {"illegal": illegal, "first_initial": initials[0], "last_initial": initials[-1],
                     "cost": cost, "audit": "".join(letters), "repaired": repaired}


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations, one row per part, in order of ``place``.

    Columns: ``conv_id``, ``place``, ``alone`` (whether the part is a whole conversation),
    the repaired turns, the letters of the edits (``audit``) and their cost, the faults
    found, and what ``summarise`` needs to put parts together.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    parts = written(_parts(rows, kind), "conversation-parts")
    several = parts.where("NOT alone")
    several = written(several.join(_seen_before(several), "place", "left"), "open-conversations")
    settled = _effects(several, kind).groupBy("conv_id").applyInPandas(_settle, "place long, behind int, state int, final boolean")
    whole = parts.where("alone").withColumns({
        "seen": F.lit(None).cast("array<string>"), "behind": F.lit(0), "state": F.lit(NOTHING), "final": F.lit(True)})
    kept = ["conv_id", "place", "alone", "first_turn", "last_turn", "turns"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        kinds = {"repaired": pa.list_(turn), "audit": pa.string(), "first_initial": pa.string(), "last_initial": pa.string()}
        names = [c.split()[0] for c in REPAIRED.split(", ") if not c.startswith("text")]
        for batch in batches:
            found = [_repaired(*row) for row in zip(*(
                batch.column(c).to_pylist() for c in ("roles", "texts", "seen", "behind", "state", "final")))]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), *(pa.array([f[c] for f in found], kinds.get(c, pa.int64())) for c in names)], [*kept, *names])

    schema = PART.format(id=kind).replace(", roles array<string>, texts array<string>", "")
    return whole.unionByName(several.join(settled, "place")).mapInArrow(run, f"{schema}, {REPAIRED}")


SUMMARY = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the parts of each conversation together as they come, one after the other."""
    now = None

    def row() -> dict:
        span = now["last_turn"] - now["first_turn"] + 1 if now["last_turn"] is not None else 0
        return {"conv_id": now["conv_id"], "gaps": span - now["turns"], **{c: now[c] for c in SUMMARY[1:]},
                "audit": "".join(now["audits"]), "repaired_sha256": now["digest"].hexdigest()}

    schema = None
    for batch in batches:
        schema = schema or pa.schema([
            ("conv_id", batch.schema.field("conv_id").type), *((c, pa.int64()) for c in SUMMARY), ("audit", pa.string()),
            ("repaired_sha256", pa.string())])
        done = []
        for part in batch.to_pylist():
            if now and (part["alone"] or now["conv_id"] != part["conv_id"]):
                done.append(row())
                now = None
            if now is None:
                now = part | {"audits": [], "digest": hashlib.sha256(), "begun": False}
            else:
                for c in SUMMARY[1:]:
                    now[c] += part[c]
                now["illegal"] += now["last_initial"] + part["first_initial"] not in ("su", "ua", "au")
                now["turns"] += part["turns"] - (part["turns"] > 0 and part["first_turn"] == now["last_turn"])
                now["last_initial"] = part["last_initial"]
                if part["turns"]:
                    now["first_turn"] = part["first_turn"] if now["first_turn"] is None else now["first_turn"]
                    now["last_turn"] = part["last_turn"]
            now["audits"].append(part["audit"])
            if part["repaired"]:
                lines = "\n".join(f"{t['role']}:{t['text']}" for t in part["repaired"])
                now["digest"].update(("\n" * now["begun"] + lines).encode())
                now["begun"] = True
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([row()], schema)


def summarise(parts: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a digest.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow
    each other, both before the repair. The digest is that of the repaired turns as lines
    ``role:text``; for conversations of several parts, these are streamed through one task
    in order, as a digest of their whole text has to be.
    """
    kind = parts.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in SUMMARY)}, audit string, repaired_sha256 string"
    several = parts.where("NOT alone").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return parts.where("alone").mapInArrow(_summaries, schema).unionByName(several.mapInArrow(_summaries, schema))
