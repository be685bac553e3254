"""The cheapest repair of a run of conversation turns, found by a bidirectional Dijkstra search.

A sound conversation has the roles ``(s?(ua)+)?``: perhaps a system turn, then
pairs of a user and an assistant turn. A node of the lattice is a number of
turns read and a state of that pattern; an edge is one edit. Both searches
finish all nodes that an equally cheap repair could cross, so that the choice
among the cheapest repairs is exact.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush
from math import inf

#: What the repaired turns so far end in.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
#: Where a repaired conversation may end.
SOUND_ENDS = (START, AFTER_ASSISTANT)
KEPT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
#: The state after a turn whose role the repair chooses: user, or assistant after a user.
WRITTEN = {state: AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER for state in STATES}

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt "
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3

Node = tuple[int, int]
INSERTS = [(state, after, INSERT_COST, "I") for state, after in WRITTEN.items()]


@lru_cache(maxsize=64)
def _edits(role: str, fault: str) -> list[tuple[int, int, int, str]]:
    """The edits of a turn: state before, state after, cost and initial."""
    edits = [(state, state, DELETE_COST, "D") for state in STATES]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        edits += [(state, after, REROLE_COST + extra, "R") for state, after in WRITTEN.items()]
        edits += [(state, KEPT[state, role], extra, "K") for state in STATES if (state, role) in KEPT]
    return edits


def _onward(roles: str, faults: str, node: Node) -> list[tuple[Node, int, str]]:
    at, state = node
    steps = [((at, after), cost, edit) for before, after, cost, edit in INSERTS if before == state]
    if at < len(roles):
        steps += [((at + 1, after), cost, edit) for before, after, cost, edit in _edits(roles[at], faults[at]) if before == state]
    return steps


def _backward(roles: str, faults: str, node: Node) -> list[tuple[Node, int, str]]:
    at, state = node
    steps = [((at, before), cost, edit) for before, after, cost, edit in INSERTS if after == state]
    if at:
        steps += [((at - 1, before), cost, edit) for before, after, cost, edit in _edits(roles[at - 1], faults[at - 1]) if after == state]
    return steps


def cheapest_repair(roles: str, faults: str, entry: int = START, end: int = AFTER_ASSISTANT) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that lead from one state to another over all turns, None if none do.

    ``roles`` and ``faults`` hold one letter for each turn. The audit is the
    initials of the edits in order: Delete, Insert, Keep, Rerole. Of equally
    cheap repairs it is the least audit.
    """
    source, target = (0, entry), (len(roles), end)
    steps = (_onward, _backward)
    labels: tuple[dict[Node, tuple[int, str]], ...] = ({source: (0, "")}, {target: (0, "")})
    done: tuple[set[Node], set[Node]] = (set(), set())
    # Of nodes at the same cost, those nearer to a search's origin go first: only kept turns cost nothing, and they lead away from it.
    heaps = ([(0, 0, source)], [(0, 0, target)])
    least = 0 if source == target else inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        _, _, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        cost, audit = labels[side][node]
        for near, step, edit in steps[side](roles, faults, node):
            found = (cost + step, edit + audit if side else audit + edit)
            known = labels[side].get(near)
            if known is None or found < known:
                labels[side][near] = found
                if known is None or found[0] < known[0]:
                    heappush(heaps[side], (found[0], abs(near[0] - (source, target)[side][0]), near))
            if near in labels[1 - side]:
                least = min(least, found[0] + labels[1 - side][near][0])
    if least == inf:
        return None
    crossings = [labels[0][target][1]] if target in done[0] and labels[0][target][0] == least else []
    for node in done[0]:
        cost, audit = labels[0][node]
        crossings += [audit + edit + labels[1][near][1] for near, step, edit in _onward(roles, faults, node)
                      if near in done[1] and cost + step + labels[1][near][0] == least]
    return least, min(crossings)


def apply_audit(audit: str, state: int = START, roles: str = "") -> list[tuple[str, str, str]]:
    """Per turn: roles of turns inserted before it, its own edit with the new role's initial if it has one, and roles inserted after the last turn."""
    out, before = [], ""
    turn = 0
    for edit in audit:
        if edit in "IR":
            state = WRITTEN[state]
            written = "a" if state == AFTER_ASSISTANT else "u"
        if edit == "I":
            before += written
            continue
        if edit == "K":
            state = KEPT[state, roles[turn]]
        out.append((before, edit + written if edit == "R" else edit, ""))
        before, turn = "", turn + 1
    if before:
        out[-1] = (*out[-1][:2], before)
    return out
