"""Repair of turn structure against a search over whole conversations. All turns are made up for these tests."""

import hashlib
import heapq
import random

from bytemeter.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, position int, cost string"


def cheapest(turns, faults):
    """The cheapest edits of one conversation, alphabetically first, and its repaired turns."""
    ways, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, kept = heapq.heappop(ways)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, kept
        new = "assistant" if last == "u" else "user"
        heapq.heappush(ways, (cost + 5, audit + "I", i, new[0], (*kept, (new, ""))))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(ways, (cost + 2, audit + "D", i + 1, last, kept))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] == "truncated" else 0
                if role[:1] == new[0] or (role[:1] == "s" and not last):
                    heapq.heappush(ways, (cost + extra, audit + "K", i + 1, role[:1], (*kept, (role, text))))
                heapq.heappush(ways, (cost + extra + 1, audit + "R", i + 1, new[0], (*kept, (new, text))))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns = [(role or "", text or "") for _, role, text in rows]
    faults = []
    for i, (role, text) in enumerate(turns):
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if turns[i] in turns[:i] else "truncated" if words[-1] not in ".!?" else "")
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit, kept = cheapest(turns, faults)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, digest


def test_repairs_equal_those_of_a_whole_search(spark):
    rng = random.Random(3)
    found = {}
    for conv in range(150):
        size = rng.choice([1, 2, 3, 6, 12, 40, 90]) if conv else 300    # some longer than a piece
        texts = ["Fine.", "Why?\n", "broken off", "", " \n", None, *[f"Number {i}." for i in range(60)], "nbsp "]
        found[conv] = [(None if rng.random() < 0.03 else i + i // 7, rng.choice(["user", "assistant"]) if rng.random() < 0.3 else
                        rng.choice(["system", "tool", "", None]) if rng.random() < 0.1 else ("user", "assistant")[i % 2], rng.choice(texts))
                       for i in range(size)]
    found[150] = [(0, "user", "Same."), (0, "user", "Same."), (0, "assistant", "Other.")]
    rows = [(conv, *turn, 0, "x") for conv, turns in found.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Nobody's.", 0, "x")], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(turns).collect()}
    assert got.keys() == found.keys()
    for conv, turns in found.items():
        assert got[conv] == expected(turns), turns


def test_no_turns(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
