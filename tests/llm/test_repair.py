"""Repair of conversations against an exhaustive search; all turns are made up."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from ledgerline.llm import repair

FINE = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string"


def made_up_turns() -> list[tuple]:
    rng = random.Random(11)
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 13])):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "What?", "and then", "", " \n", None, f"Text {turn}.", f"Cut {turn}", "Done. \t"])
            rows.append((conv, rng.choice([turn, turn, turn, None, turn + 3]), role, text))
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hello!"), (5, 0, "user", "Twice."), (5, 0, "user", "Twice.")]
    return rows


def expected(turns: list[tuple]) -> tuple:
    """Faults, cheapest edits with the least letters, and the digest, by trying every edit."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    kinds, earlier = [], set()
    for _, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        kinds.append("blank" if not end else "duplicate" if (role, text) in earlier else "truncated" if end not in ".!?" else "")
        earlier.add((role, text))

    @functools.lru_cache(maxsize=None)
    def best(at: int, last: str, inserted: int = 0) -> tuple:
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        following = "a" if last == "u" else "u"
        if inserted < 3:
            cost, letters, rest = best(at + 1 - 1, following, inserted + 1)
            options.append((cost + 3, "I" + letters, ((following, ""), *rest)))
        if at < len(turns):
            _, role, text = turns[at]
            cost, letters, rest = best(at + 1, last)
            options.append((cost + 4, "D" + letters, rest))
            if kinds[at] not in ("blank", "duplicate"):
                more = 3 * (kinds[at] == "truncated")
                cost, letters, rest = best(at + 1, following)
                options.append((cost + 3 + more, "R" + letters, ((following, text), *rest)))
                if role[:1] == following or role[:1] == "s" and not last:
                    cost, letters, rest = best(at + 1, role[:1])
                    options.append((cost + more, "K" + letters, ((role, text), *rest)))
        return min(options, default=(10**6, "", ()), key=lambda o: o[:2])

    cost, letters, repaired = best(0, "")
    repaired = [({"u": "user", "a": "assistant"}.get(role, role), text) for role, text in repaired]
    assert FINE.fullmatch("".join(role[0] for role, _ in repaired))
    numbers = [t for t, _, _ in turns if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
    return (gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)


@pytest.mark.parametrize("part_turns", [2, 5, 2048])  # with the small ones, most conversations have several parts
def test_repairs_are_the_cheapest(spark, monkeypatch, part_turns):
    monkeypatch.setattr(repair, "PART_TURNS", part_turns)
    conversations = {}
    for conv, turn, role, text in made_up_turns():
        conversations.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    turns = spark.createDataFrame([(*row, 7) for row in made_up_turns()], f"{TURNS}, place int").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in repair.summarise(repair.repair(turns)).collect()}
    assert found == {conv: expected(rows) for conv, rows in conversations.items()}


def test_an_empty_table_has_no_conversations(spark):
    assert repair.summarise(repair.repair(spark.createDataFrame([], TURNS))).count() == 0
