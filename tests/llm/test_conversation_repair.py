"""Repairs against trying out all edits, over conversations that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from pulseboard.llm import conversation_repair as repair

ROLES = ["user", "assistant", "system", "tool", ""]
TEXTS = ["One.", "Two!", "Three? \n", "cut off", " \t", "", "Four."]
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def faults_of(rows: list[tuple]) -> list[str]:
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest(rows: list[tuple], faults: list[str]) -> tuple[int, str, str]:
    """Cost, letters and repaired lines of the best of all edits, with up to two insertions at each place."""
    best = (10**9, "", "")
    choices = ["D" if fault in ("blank", "duplicate") else "DKR" for fault in faults]
    for own in product(*choices):
        kept = [(letter, row) for letter, row in zip(own, rows)]
        for gaps in product(range(3), repeat=len(rows) + 1):
            cost = sum(COSTS[x] for x in own) + 5 * sum(gaps) + 5 * sum(f == "truncated" and x != "D" for f, x in zip(faults, own))
            if cost > best[0]:
                continue
            audit, roles, lines, following = "", "", [], "user"
            for (letter, row), gap in zip([*kept, ("", None)], gaps):
                for x in "I" * gap + letter:
                    audit += x
                    if x != "D":
                        role = row[1] if x == "K" else following
                        lines.append(f"{role}:{'' if x == 'I' else row[2]}")
                        roles += role[:1] or "-"
                        following = "assistant" if role[:1] == "u" else "user"
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, audit, "\n".join(lines)))
    return best


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(repair, "_HELD_BYTES", 150)  # has no effect in Spark's workers, so the class is tested by itself too
    rng = random.Random(7)
    conversations = {}
    for conv_id in range(150):
        turns = sorted([rng.choice([None, 0, 1, 2, 3, 5, 9]) for _ in range(rng.randint(1, 4))], key=lambda t: -1 if t is None else t)
        rows = [(t, rng.choice(ROLES[: 2 if conv_id % 3 else 5]), rng.choice(TEXTS)) for t in turns]
        conversations[conv_id] = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1], r[2]))
    frame = spark.createDataFrame([(c, *r, "clash") for c, rows in conversations.items() for r in rows], "conv_id long, turn long, role string, text string, fault string")
    report = {r.conv_id: r for r in repair.report_repairs(frame.repartition(4)).collect()}
    messages: dict[int, list] = {}
    for r in repair.repair_conversations(frame).orderBy("conv_id", "position").collect():
        messages.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    edits = repair.Edits()
    for conv_id, rows in conversations.items():
        faults = faults_of(rows)
        cost, audit, text = cheapest(rows, faults)
        r = report[conv_id]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), (rows, text)
        assert "\n".join(messages.get(conv_id, [])) == text
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        turns = {t for t, *_ in rows if t is not None}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        initials = [role[:1] for _, role, _ in rows]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        spooled = repair.Conversation(conv_id, edits)
        for row, fault in zip(rows, faults):
            spooled.add(*row, fault)
        found, letters, end = spooled.letters()
        assert found == cost and "\n".join(f"{role}:{t}" for letter, role, t in spooled.repaired(letters, end) if letter != "D") == text


def test_long_and_missing_conversations(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Message {i} " + "x" * 300 + ".") for i in range(40000) if i % 1000 != 999]
    turns += [(None, None, None, None), (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", "Fine.")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    expected = spark.createDataFrame([(1,), (3,), (3,), (4,), (None,)], "conv_id long")
    report = {r.conv_id: r for r in repair.report_repairs(frame, expected).collect()}
    empty = hashlib.sha256().hexdigest()
    assert set(report) == {1, 3, 4, None}
    assert (report[1].gaps, report[1].illegal, report[1].cost) == (39, 39, 40 * 2)
    assert (report[3].audit, report[3].duplicate, report[3].illegal, report[3].cost) == ("KDK", 1, 1, 2)
    assert tuple(report[4])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert (report[None].audit, report[None].repaired_sha256, report[None].gaps) == ("D", empty, 0)
    assert repair.report_repairs(frame.limit(0)).count() == repair.repair_conversations(frame.limit(0)).count() == 0
