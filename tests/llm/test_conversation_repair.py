"""Repairs against an exhaustive search over small conversations made up for the test."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

from moodstream.llm.conversation_repair import cheapest_edits, repair_report

SOUND = re.compile("(s?(ua)+)?")
SPACE = " \t\n\v\f\r"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        end = text.strip(SPACE)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return out


def search(rows):
    """(cost, audit, mended rows) by cost and then audit, over all edits that can lead to a sound conversation."""
    marks, queue = faults(rows), [(0, "", 0, "", ())]
    while queue:
        cost, audit, at, roles, done = heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, done
        if audit.count("I") < 3 + len(rows):
            for role in ("user", "assistant"):
                if any(SOUND.fullmatch(roles + role[0] + more) for more in ("", "a")):
                    heappush(queue, (cost + 5, audit + "I", at, roles + role[0], (*done, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heappush(queue, (cost + 2, audit + "D", at + 1, roles, done))
            if marks[at] not in ("blank", "duplicate"):
                more = 5 * (marks[at] == "truncated")
                for new, edit, price in ((role, "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
                    if any(SOUND.fullmatch(roles + new[:1] + rest) for rest in ("", "a", "ua")):
                        heappush(queue, (cost + price + more, audit + edit, at + 1, roles + new[:1], (*done, (new, text))))
    raise AssertionError("no repair")


def test_report_equals_exhaustive_search(spark):
    pick = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "One. \n", "two. three"]
    talks = {i: [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool"]), pick.choice(texts)) for _ in range(pick.randint(1, 6))] for i in range(120)}
    talks |= {200: [("user", "Hi."), ("assistant", "Hello.")] * 1, 201: [(None, "Hi."), ("user", None)]}
    rows = [(i, 2 * k if k else None, role, text, "x", "y") for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string, cost string")).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        talk = [(a or " ", b or " ") if None in (a, b) else (a, b) for a, b in talk]
        marks, r = faults(talk), found[i]
        cost, audit, mended = search(talk)
        assert (r.blank, r.duplicate, r.truncated) == tuple(marks.count(k) for k in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert r.gaps == max(0, len(talk) - 2)
        assert (r.cost, r.audit) == (cost, audit), talk
        assert r.repaired_sha256 == sha256("\n".join(f"{a}:{b}" for a, b in mended).encode()).hexdigest()


def test_long_conversations_and_shared_endings():
    talk = "ua" * 5000
    plans = {e: (cost, len(edits)) for e, cost, edits in cheapest_edits(iter(sorted([talk[::-1], (talk + "u")[::-1], ("s" + talk)[::-1], ""])))}
    assert plans == {talk[::-1]: (0, 10000), (talk + "u")[::-1]: (2, 10001), ("s" + talk)[::-1]: (0, 10001), "": (0, 0)}


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
