"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from streamtally.llm.conversation_repair import repair_conversations, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"


def best_repair(rows):
    """``(cost, edits, repaired turns, faults)`` of sorted ``(turn, role, text)`` rows: the cheapest, then least, way."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    ways, done = [(0, "", 0, "", ())], set()
    while ways:
        cost, edits, i, state, out = heapq.heappop(ways)
        if i == len(rows) and state in ("", "a"):
            return cost, edits, out, faults
        if (i, state) in done:
            continue
        done.add((i, state))
        options = [("I", 3, 0, role, f"{role}:") for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            options.append(("D", 4, 1, None, None))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                options += [("K", extra, 1, role or "", f"{role}:{text}")]
                options += [("R", 3 + extra, 1, new, f"{new}:{text}") for new in ("user", "assistant")]
        for edit, price, taken, role, line in options:
            to = state if role is None else follows.get((state, role[:1]))
            if to is not None:
                heapq.heappush(ways, (cost + price, edits + edit, i + taken, to, out + ((line,) if line else ())))


def expected(rows):
    rows = sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))
    cost, edits, out, faults = best_repair(rows)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def conversations():
    pick = random.Random(3)
    roles = ["user", "assistant"] * 5 + ["system", None, "", "tool", "User"]
    texts = [None, "", " \t\n", "Yes.", "No", "ok?", "Long " * 3000 + "!", "é."]
    made = {i: [(pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts + [f"text {pick.random()}."] * 12))
                for _ in range(pick.randint(1, 12))] for i in range(60)}
    made[None] = [(0, "assistant", "Hi."), (1, "user", "Hello.")]
    made[100] = [(t, ("user", "assistant")[t % 2], f"turn {t}" + "." * (t % 7 > 0)) for t in range(3000) if t % 11]
    made[101] = [(5, "user", "Same.")] * 300
    return made


@pytest.mark.parametrize("tasks", [3, 40])
def test_repairs_are_the_cheapest(spark, tasks):
    made = conversations()
    turns = spark.createDataFrame([(i, *row, "x", "y") for i, rows in made.items() for row in rows], SCHEMA)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r[0]: tuple(r[1:]) for r in repair_summary(repair_conversations(turns)).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {i: expected(rows) for i, rows in made.items()}


def test_no_turns(spark):
    edits = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert edits.count() == 0 and repair_summary(edits).count() == 0
