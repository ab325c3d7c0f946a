"""Regular expressions of several rules as one deterministic automaton over bytes."""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from collections.abc import Sequence

_NOT_BYTES = "rules are for bytes and may use literals, classes, groups, alternatives and repeats"


def _class(items: list) -> frozenset[int]:
    """Byte values of a character class."""
    found: set[int] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        elif kind is not op.NEGATE:
            raise ValueError(_NOT_BYTES)
    return frozenset(range(256)) - found if items[0][0] is op.NEGATE else frozenset(found)


class _Threads:
    """Nondeterministic automaton: byte moves and empty moves between numbered places."""

    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def place(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.moves) - 1

    def add(self, parts: Sequence, start: int) -> int:
        """Append parsed parts after ``start``; return where they end."""
        for kind, value in parts:
            if kind is op.SUBPATTERN:
                start = self.add(value[3], start)
            elif kind is op.BRANCH:
                end = self.place()
                for branch in value[1]:
                    first = self.place()
                    self.free[start].append(first)
                    self.free[self.add(branch, first)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start)
                end = self.place()
                if most is op.MAXREPEAT:
                    loop = self.place()
                    self.free[start].append(loop)
                    self.free[loop].append(end)
                    first = self.place()
                    self.free[loop].append(first)
                    self.free[self.add(inner, first)].append(loop)
                else:
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(inner, start)
                    self.free[start].append(end)
                start = end
            elif kind in (op.LITERAL, op.IN):
                end = self.place()
                self.moves[start] = (_class(value if kind is op.IN else [(kind, value)]), end)
                start = end
                if self.moves[end] is None:
                    following = self.place()
                    self.free[end].append(following)
                    start = following
            else:
                raise ValueError(_NOT_BYTES)
        return start

    def reached(self, places: set[int]) -> frozenset[int]:
        """The places and all that empty moves lead to."""
        todo, seen = list(places), set(places)
        while todo:
            new = set(self.free[todo.pop()]) - seen
            seen |= new
            todo += new
        return frozenset(seen)


def compiled(rules: Sequence[str], anywhere: bool) -> tuple[list[list[int]], list[frozenset[int]]]:
    """Transition rows and accepted rules of each state of the minimal automaton; 0 is its start.

    With ``anywhere`` a match may begin at every byte, otherwise only at the first; then state
    -1 means that no match can follow.
    """
    threads = _Threads()
    start, accepts = threads.place(), {}
    for number, rule in enumerate(rules):
        first = threads.place()
        threads.free[start].append(first)
        accepts[threads.add(parser.parse(rule), first)] = number
    again = {start} if anywhere else set()
    # Subset construction: a state is the set of places that threads may be in.
    states = {threads.reached({start}): 0}
    rows, todo = [], list(states)
    for state in todo:
        row = []
        moves = [threads.moves[p] for p in state if threads.moves[p]]
        for byte in range(256):
            places = {to for accepted, to in moves if byte in accepted} | again
            if not places:
                row.append(-1)
                continue
            target = threads.reached(places)
            if target not in states:
                states[target] = len(states)
                todo.append(target)
            row.append(states[target])
        rows.append(row)
    found = [frozenset(accepts[p] for p in state if p in accepts) for state in todo]
    return _minimal(rows, found)


def _minimal(rows: list[list[int]], found: list[frozenset[int]]
             ) -> tuple[list[list[int]], list[frozenset[int]]]:
    """Merge states that accept the same whatever follows, by splitting classes until stable."""
    labels = {accepted: i for i, accepted in enumerate(dict.fromkeys(found))}
    group = [labels[accepted] for accepted in found]
    while True:
        keys = [(group[i], *(group[to] if to >= 0 else -1 for to in row))
                for i, row in enumerate(rows)]
        numbers: dict[tuple, int] = {}
        refined = [numbers.setdefault(key, len(numbers)) for key in keys]
        if len(numbers) == len(set(group)):
            break
        group = refined
    first = {number: i for i, number in reversed(list(enumerate(refined)))}
    order = [first[number] for number in range(len(numbers))]
    return ([[refined[to] if to >= 0 else -1 for to in rows[i]] for i in order],
            [found[i] for i in order])
