"""One deterministic automaton for many byte patterns.

The patterns are joined into a nondeterministic automaton, made deterministic
by subset construction and minimised. The result scans a text once, one table
look-up for each byte, however many patterns there are.
"""

from __future__ import annotations

from operator import length_hint
from re import IGNORECASE, _parser
from re import _constants as op

import numpy as np

ALL_BYTES = frozenset(range(256))


class _Nfa:
    """States with byte edges and free edges, built from a parsed pattern."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def step(self, start: int, accepted: frozenset[int]) -> int:
        end = self.state()
        self.edges[start].append((accepted, end))
        return end

    def add(self, items: list, start: int, ignore_case: bool = False) -> int:
        """Append a parsed sequence after ``start``; the state in which it ends."""
        for kind, value in items:
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN, op.ANY):
                start = self.step(start, byte_set(kind, value, ignore_case))
            elif kind is op.SUBPATTERN:
                _, flags, _, inner = value
                start = self.add(inner, start, ignore_case or bool(flags & IGNORECASE))
            elif kind is op.BRANCH:
                ends = [self.add(branch, start, ignore_case) for branch in value[1]]
                start = self.state()
                for end in ends:
                    self.free[end].append(start)
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, ignore_case)
                if most is op.MAXREPEAT:
                    head = self.state()
                    self.free[start].append(head)
                    self.free[self.add(inner, head, ignore_case)].append(head)
                    start = head
                else:
                    skips = [start]
                    for _ in range(most - least):
                        start = self.add(inner, start, ignore_case)
                        skips.append(start)
                    end = self.state()
                    for skip in skips:
                        self.free[skip].append(end)
                    start = end
            else:
                raise ValueError(f"patterns may not use {kind}")
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def byte_set(kind: object, value: object, ignore_case: bool) -> frozenset[int]:
    """The bytes that one parsed character or class accepts."""
    if kind is op.ANY:
        return ALL_BYTES - {10}
    parts = value if kind is op.IN else [(op.LITERAL, value)]
    found: set[int] = set()
    for k, v in parts:
        if k not in (op.LITERAL, op.RANGE, op.NEGATE):
            raise ValueError(f"classes may not use {k}")
        found |= {v} if k is op.LITERAL else set(range(v[0], v[1] + 1)) if k is op.RANGE else set()
    if ignore_case:
        found |= {b ^ 0x20 for b in found if chr(b & 0x5F).isalpha() and b < 0x80}
    negated = kind is op.NOT_LITERAL or (op.NEGATE, None) in parts
    return ALL_BYTES - found if negated else frozenset(found)


def compile_patterns(patterns: list[bytes], anywhere: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A minimal automaton that looks for all of the patterns at once.

    Returns the transition array (states by bytes; the start is state 0) and
    for each state which patterns end with the byte that led there: the sum of
    ``1 << number`` over them. With ``anywhere`` a match may begin at any byte
    and the first end of any pattern is final: it has no way on and doesn't tell
    patterns apart. Without, a match begins at the first byte.
    """
    nfa = _Nfa()
    start = nfa.state()
    ends = [nfa.add(list(_parser.parse(p)), start) for p in patterns]
    ended = lambda states: sum(1 << i for i, end in enumerate(ends) if end in states)
    first, stop = nfa.closure({start}), frozenset(ends)
    # Bytes that no pattern tells apart share a column while states are built.
    kinds: dict[tuple, int] = {}
    sets = list({accepted for edges in nfa.edges for accepted, _ in edges})
    column = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
    sample = [column.index(k) for k in range(len(kinds))]

    numbers, rows = {first: 0}, []
    todo = [first]
    for states in todo:
        row = []
        for byte in sample:
            to = nfa.closure({end for s in states for accepted, end in nfa.edges[s] if byte in accepted})
            if anywhere:
                to = stop if states == stop or ended(to) else to | first
            if to not in numbers:
                numbers[to] = len(numbers)
                todo.append(to)
            row.append(numbers[to])
        rows.append(row)
    table, final = np.array(rows), np.array([ended(states) for states in todo])

    # Minimise: states stay together as long as every byte leads them to the same groups.
    group = np.unique(final, return_inverse=True)[1]
    while True:
        _, refined = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
        refined = refined.reshape(-1)
        if refined.max() == group.max():
            break
        group = refined
    order = [refined[0], *(g for g in range(refined.max() + 1) if g != refined[0])]
    member = np.array([np.flatnonzero(refined == g)[0] for g in order])
    number = np.argsort(order)
    return number[refined[table[member]]][:, column], final[member]


def still_possible(table: np.ndarray, final: np.ndarray) -> np.ndarray:
    """For each state the patterns that end there or can end later, as a sum like ``final``."""
    possible = final
    while not np.array_equal(possible, more := possible | np.bitwise_or.reduce(possible[table], axis=1)):
        possible = more
    return possible


def linked_rows(table: np.ndarray, final: np.ndarray) -> list:
    """The start row of the automaton as linked lists: ``row = row[byte]`` is one step, and a final state is None."""
    rows = [None if f else [] for f in final]
    for row, to in zip(rows, table.tolist(), strict=True):
        if row is not None:
            row.extend(rows[t] for t in to)
    return rows[0]


def find_hit(start: list, data: bytes, begin: int = 0) -> int:
    """The offset just after the first hit at or after ``begin``, or -1."""
    row, rest = start, iter(data)
    rest.__setstate__(begin)  # starts there without a copy of the rest
    try:
        for byte in rest:
            row = row[byte]
    except TypeError:  # the byte after the hit: a final state has no row
        return len(data) - length_hint(rest) - 1
    return len(data) if row is None else -1
