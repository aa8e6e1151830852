"""Conversation repair against a plain search over all edits."""

import hashlib
import random
import re

import pytest

from storepulse.llm import conversations
from storepulse.llm.conversations import cheapest

SCHEMA = "conv_id long, turn long, role string, text string, cost long, span int"


def plain(rows):
    """Cheapest edits by trying, row by row from the end, all of them:
    (cost, edits, roles) per role string that still has to follow."""
    step = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    best = {"": (0, "", ()), "a": (0, "", ())}

    def inserted(found):
        for _ in range(3):
            for (q, role), r in step.items():
                if role != "s" and r in found:
                    cost, edits, result = found[r]
                    way = (cost + 2, "I" + edits, (role + ":", *result))
                    found[q] = min(found.get(q, way), way)
        return found

    inserted(best)
    for role, text, fault in reversed(rows):
        ways = {}
        for q in ("", "s", "u", "a"):
            options = []
            if q in best:
                cost, edits, result = best[q]
                options.append((cost + 3, "D" + edits, result))
            for new in "sua":
                r = step.get((q, new))
                kept = role[:1] == new
                if r in best and fault not in ("blank", "duplicate") and (kept or new != "s"):
                    cost, edits, result = best[r]
                    extra = fault == "truncated"
                    if kept:
                        options.append((cost + extra, "K" + edits, (f"{role}:{text}", *result)))
                    if new != "s":
                        options.append((cost + 2 + extra, "R" + edits, (f"{new}:{text}", *result)))
            if options:
                ways[q] = min(options)
        best = inserted(ways)
    cost, edits, result = best[""]
    names = {"u:": "user:", "a:": "assistant:"}
    return cost, edits, "\n".join(names[m[:2]] + m[2:] if m[:2] in names else m for m in result)


def report(conv, messages):
    """What ``repair`` returns for one conversation of (turn, role, text)."""
    faults, seen, rows = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in messages:
        fault = "blank" if not (text or "").strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else None
        fault = fault or (None if re.search(r"[.!?][ \t-\r]*\Z", text) else "truncated")
        seen.add((role, text))
        faults[fault] = faults.get(fault, 0) + 1
        rows.append((role or "", text or "", fault))
    initials = [(r[0][:1] or " ") for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = [t for t, _, _ in messages if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    cost, edits, text = plain(rows)
    return (conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())


def invented(rng, length):
    """Made-up messages, many of them out of order or broken."""
    texts = ["Yes.", "No!", "Really?  ", "it breaks off", "", " \t\n", "More\nthan one line.", "Ünïcode…", "x" * 300 + "."]
    messages = [(i * rng.choice([1, 1, 1, 2]), rng.choice(["user", "assistant", "system", "tool", None, "user", "assistant"]), rng.choice(texts) + rng.choice(["", str(i) + "."])) for i in range(length)]
    return sorted({m[0]: m for m in messages}.values())


def test_both_searches_find_the_least_edits():
    rng = random.Random(7)
    for _ in range(3000):
        rows = "".join(rng.choice("suaUAxX-ua") for _ in range(rng.randrange(9)))
        faults = {"-": "blank"}
        found = plain([(r.lower(), "", faults.get(r, "truncated" if r.isupper() else None)) for r in rows])
        assert cheapest(rows) == found[:2], rows


@pytest.mark.parametrize("span, joined", [(256, 16), (3, 2)])
def test_whole_conversations(spark, span, joined):
    rng = random.Random(11)
    talks = {c: invented(rng, rng.randrange(1, 12)) for c in range(60)} | {99: invented(rng, 40)}
    talks[100] = [(None, "user", "Made up for the test.")]
    rows = [(c, *m, 7, 8) for c, messages in talks.items() for m in messages]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    listed = spark.createDataFrame([(c,) for c in [*talks, 500]], "conv_id long")
    got = sorted(tuple(r) for r in conversations.repair(table, listed, span, joined).collect())
    empty = (500, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == sorted([*(report(c, m) for c, m in talks.items()), empty])


def test_repeated_rows_and_messages_without_a_conversation(spark):
    rows = [(1, 0, "user", "Hello.", 0, 0)] * 3 + [(1, 1, "assistant", "Hello.", 0, 0), (None, 1, "user", "Hi.", 0, 0)]
    [row] = conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row.duplicate, row.audit, row.cost) == (2, "KDDK", 6)
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).collect() == []
