"""Repair of conversations against a plain walk over every state. All turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from routestats.llm.conversation_repair import conversation_digests, repair_conversations
from routestats.llm.edit_lattice import STATES, cheapest_repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}
#: State of the pattern (s?(ua)+)? after a role: 0 nothing yet, 1 system, 2 user, 3 assistant.
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(roles, faults, entry=0, ends=(0, 3)):
    """(cost, audit, repaired turns as (role letter, index of the turn or None)) by going through all turns in order."""
    def with_inserts(ways):
        for _ in range(4):
            for state, (cost, audit, kept) in list(ways.items()):
                after = 3 if state == 2 else 2
                found = (cost + 3, audit + "I", kept + (("a" if after == 3 else "u", None),))
                if after not in ways or found[:2] < ways[after][:2]:
                    ways[after] = found
        return ways

    ways = with_inserts({entry: (0, "", ())})
    for i, (role, fault) in enumerate(zip(roles, faults)):
        nexts = {}
        for state, (cost, audit, kept) in ways.items():
            options = [(state, (cost + 4, audit + "D", kept))]
            if fault not in "bd":
                extra, after = 3 * (fault == "t"), 3 if state == 2 else 2
                options.append((after, (cost + 3 + extra, audit + "R", kept + (("a" if after == 3 else "u", i),))))
                if (state, role) in AFTER:
                    options.append((AFTER[state, role], (cost + extra, audit + "K", kept + ((role, i),))))
            for after, found in options:
                if after not in nexts or found[:2] < nexts[after][:2]:
                    nexts[after] = found
        ways = with_inserts(nexts)
    return min((ways[end] for end in ends if end in ways), key=lambda way: way[:2], default=None)


def test_search_finds_the_cheapest_and_least_audit():
    rng = random.Random(5)
    for _ in range(3000):
        n = rng.randint(1, 9)
        roles, faults = "".join(rng.choices("suaua?", k=n)), "".join(rng.choices("bdt    ", k=n))
        entry, end = rng.choice(STATES), rng.choice(STATES)
        expected = cheapest(roles, faults, entry, (end,))
        assert cheapest_repair(roles, faults, entry, end) == (expected and expected[:2])


def _expected(turns):
    """What a conversation's row and digest should be; turns are (turn, role, text)."""
    turns = sorted([(t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns])
    seen, faults = set(), ""
    for _, _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults += "b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else " "
        seen.add((role, text))
    roles = "".join(role[:1] if role[:1] in ("s", "u", "a") else "?" for _, _, role, _ in turns)
    numbers = {t for known, t, _, _ in turns if known}
    cost, audit, kept = cheapest(roles, faults)
    lines = []
    for letter, i in kept:
        own_role = turns[i][2] if i is not None and turns[i][2][:1] == letter else ROLES[letter]
        lines.append(f"{own_role}:{turns[i][3] if i is not None else ''}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1)), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


@pytest.fixture
def conversations():
    rng = random.Random(11)
    texts = ["Fine.", "Well?", "cut off", "", "  \n", None, "Again!", "A."]
    made = {c: [(rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(texts))
                for _ in range(rng.randint(1, 8))] for c in range(120)}
    # A conversation of several runs, one of copies of a single turn, and one without an id.
    made[500] = [(i, ["user", "assistant", "assistant"][i * i % 3], f"{i}{'.?x'[i * i % 7 % 3]}") for i in range(1700)]
    made[501] = [(1, "user", "Same.")] * 1200
    made[None] = [(0, "user", "Hello."), (5, "assistant", "Hello.")]
    return made


def test_conversations_are_repaired_like_a_plain_walk(spark, conversations):
    rows = [(c, t, r, x, "other", 1) for c, turns in conversations.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, cost int")
    summary, repaired = repair_conversations(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in summary.collect()}
    assert got == {c: _expected(turns) for c, turns in conversations.items()}
    roles = collections.defaultdict(str)
    for r in repaired.orderBy("conv_id", "place", "step").collect():
        roles[r.conv_id] += r.role[0]
    assert all(r.lstrip("s") == "ua" * (len(r.lstrip("s")) // 2) and r.count("s") < 2 for r in roles.values())


def test_no_conversations(spark):
    summary, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == repaired.count() == conversation_digests(repaired).count() == 0
