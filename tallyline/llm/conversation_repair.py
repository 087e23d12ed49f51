"""Repair the order of roles in conversations at the least cost.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn. Rows may be kept, given another role or deleted, and empty
turns inserted. All ways to do so make up a lattice with a node for each number
of rows used and each role that came last. Two searches run over it, one from
the start and one from the end, always taking on the cheapest node first. They
end when no cheaper way can be left, nor another one as cheap, and the edits of
the way taken are the least in the order of their letters.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# What may follow each last role, by the roles' initials; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
# A conversation may end here.
ENDS = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")
FULL_ROLE = {"u": "user", "a": "assistant"}

_SPACE = " \t\n\v\f\r"
_FOUND = (
    "struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long,"
    " audit: string, turns: array<struct<role: string, text: string>>>"
)
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_FOUND_TYPE = pa.struct([
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()),
    ("turns", _TURNS),
])

Node = tuple[int, str]


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every turn: blank, duplicate, truncated or none (empty)."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACE)
        if not text:
            out.append("blank")
        elif turn in seen:
            out.append("duplicate")
        else:
            out.append("" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


class Lattice:
    """All ways to repair a conversation, given its roles' initials and its faults."""

    def __init__(self, initials: list[str], faults: list[str]):
        self.rows = len(initials)
        self.ahead: dict[Node, list[tuple[Node, int, str]]] = {}
        self.behind: dict[Node, list[tuple[Node, int, str]]] = {}
        for i in range(self.rows + 1):
            for last, allowed in FOLLOWS.items():
                self._add((i, last), [(i, r, INSERT, 0) for r in allowed if r in FULL_ROLE])
                if i == self.rows:
                    continue
                self._add((i, last), [(i + 1, last, DELETE, 0)])
                if faults[i] in ("blank", "duplicate"):
                    continue
                extra = TRUNCATED_COST if faults[i] else 0
                if initials[i] and initials[i] in allowed:
                    self._add((i, last), [(i + 1, initials[i], KEEP, extra)])
                self._add((i, last), [(i + 1, r, REROLE, extra) for r in allowed if r in FULL_ROLE])

    def _add(self, node: Node, edits: list[tuple[int, str, str, int]]) -> None:
        for i, last, edit, extra in edits:
            cost = EDIT_COST[edit] + extra
            self.ahead.setdefault(node, []).append(((i, last), cost, edit))
            self.behind.setdefault((i, last), []).append((node, cost, edit))

    def cheapest(self) -> tuple[int, str]:
        """The least cost and, of all edits at that cost, those first in order."""
        goals = [(self.rows, last) for last in ENDS]
        begin, end = Search(self.ahead, [(0, "")], 1), Search(self.behind, goals, -1)
        best = float("inf")
        while begin.next_cost() + end.next_cost() <= best:
            one, other = (begin, end) if begin.next_cost() <= end.next_cost() else (end, begin)
            for node in one.settle():
                best = min(best, one.cost[node] + other.cost.get(node, float("inf")))
        # Every cheapest way leaves the nodes settled from the start once, or ends among them.
        audits = [begin.edits(g) for g in goals if g in begin.settled and begin.cost[g] == best]
        for node in begin.settled:
            for after, cost, edit in self.ahead.get(node, []):
                if after in end.settled and after not in begin.settled:
                    if begin.cost[node] + cost + end.cost[after] == best:
                        audits.append(begin.edits(node) + edit + end.edits(after))
        return best, min(audits)


class Search:
    """Cheapest ways from some nodes, with the least edits among ways of one cost.

    Edits that cost nothing always use a row, so nodes of one cost are settled in
    the order of rows in which the search goes (``way``: 1 or -1).
    """

    def __init__(self, edges: dict, sources: list[Node], way: int):
        self.edges, self.way = edges, way
        self.cost = dict.fromkeys(sources, 0)
        self.came: dict[Node, tuple[Node, str]] = {}
        self.settled: set[Node] = set()
        self.heap = [(0, way * i, last) for i, last in sources]
        self.heap.sort()

    def next_cost(self) -> float:
        while self.heap and (self.way * self.heap[0][1], self.heap[0][2]) in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> list[Node]:
        """Settle the cheapest node; returns it and the nodes it offers a cheaper way to."""
        cost, place, last = heappop(self.heap)
        node = (self.way * place, last)
        self.settled.add(node)
        changed = [node]
        for after, more, edit in self.edges.get(node, []):
            before = self.cost.get(after, float("inf"))
            if cost + more < before:
                self.cost[after] = cost + more
                self.came[after] = (node, edit)
                heappush(self.heap, (cost + more, self.way * after[0], after[1]))
                changed.append(after)
            elif cost + more == before and after in self.came and self._is_less(node, edit, after):
                self.came[after] = (node, edit)
        return changed

    def _is_less(self, node: Node, edit: str, after: Node) -> bool:
        """Whether coming to ``after`` from ``node`` has lesser edits than the known way."""
        known, known_edit = self.came[after]
        if self.way < 0:  # Edits of one letter lead to one node, so the first letters differ.
            return edit < known_edit
        new, old = [edit], [known_edit]
        while node != known:  # back to where both ways part
            if (self.cost[node], node[0]) >= (self.cost[known], known[0]):
                node, letter = self.came[node]
                new.append(letter)
            else:
                known, letter = self.came[known]
                old.append(letter)
        return new[::-1] < old[::-1]

    def edits(self, node: Node) -> str:
        """The edits between the search's source and a node, in the order of rows."""
        out = []
        while node in self.came:
            node, edit = self.came[node]
            out.append(edit)
        return "".join(out[:: -self.way])


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns; an edit's letter tells its role, given the role before."""
    out, rows, last = [], iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = FULL_ROLE[FOLLOWS[last][-1]]
        out.append((role, text))
        last = role[0]
    return out


def repaired(rows: list[dict]) -> dict:
    """Count the faults of a conversation's rows, given in order, and repair them."""
    turns = [(r["role"] or "", r["text"] or "") for r in rows]
    numbers = {r["turn"] for r in rows} - {None}
    faults = faults_of(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = Lattice(initials, faults).cheapest()
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the edits that repair it and its new turns.

    ``conversations`` has a row per turn with ``conv_id``, ``turn``, ``role``
    and ``text``; other columns may have any names. Rows stand in order of
    ``turn``, then role and text, nulls first. Null roles and texts count as
    empty, and rows without a ``conv_id`` as one conversation. Repeated rows are
    duplicates. An empty table gives an empty result.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the rows by their first fault, ``illegal`` neighbouring rows
    whose roles may not follow each other. ``audit`` has a letter per edit. A
    conversation is one training example, so its rows are gathered in one row.
    """
    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (
        conversations.groupBy("conv_id").agg(rows.alias("rows"))
        .select("conv_id", _repaired()("rows").alias("r")).select("conv_id", "r.*")
    )


def turns_sha256(turns: Column | str) -> Column:
    """Checksum of turns written as ``role:text``, one after the other on new lines."""
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return F.sha2(F.array_join(lines, "\n"), 256)


def _repaired():
    @F.arrow_udf(_FOUND)
    def repair(conversations: pa.Array) -> pa.Array:
        return pa.array([repaired(rows.as_py()) for rows in conversations], _FOUND_TYPE)

    return repair.asNondeterministic()
