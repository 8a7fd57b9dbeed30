"""One deterministic automaton for many byte patterns.

Patterns use a small regular subset: literals, ``\\`` escapes, ``[...]`` classes, groups,
``|``, and the repeats ``* + ? {m} {m,} {m,n}``.  All are compiled into one automaton by
subset construction, then minimised.  It reads bytes from right to left, so a single pass tells
where matches of all patterns begin, however many there are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

EMPTY = -1


class _Fragments:
    """Nondeterministic states: ``moves[state]`` lists (byte set or EMPTY, next state)."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int] | int, int]]] = []

    def state(self) -> int:
        self.moves.append([])
        return len(self.moves) - 1

    def pattern(self, text: str, at: int, start: int) -> tuple[int, int]:
        """Add the alternatives from ``at`` on; return (end state, position after them)."""
        end = self.state()
        while True:
            here = start
            while at < len(text) and text[at] not in "|)":
                here, at = self.repeated(text, at, here)
            self.moves[here].append((EMPTY, end))
            if at >= len(text) or text[at] == ")":
                return end, at
            at += 1

    def repeated(self, text: str, at: int, start: int) -> tuple[int, int]:
        begun = at
        _, at = self.atom(text, at, self.state())
        count = re.compile(r"[*+?]|\{(\d+)(,?)(\d*)\}").match(text, at)
        if not count:
            return self.atom(text, begun, start)
        least = {"*": 0, "+": 1, "?": 0}.get(count[0], int(count[1] or 0))
        most = {"*": None, "+": None, "?": 1}.get(count[0], int(count[3]) if count[3] else None if count[2] else least)
        here = start
        for _ in range(least):
            here, _ = self.atom(text, begun, here)
        end = self.state()
        if most is None:
            loop = self.state()
            self.moves[here].append((EMPTY, loop))
            again, _ = self.atom(text, begun, loop)
            self.moves[again].append((EMPTY, loop))
            self.moves[loop].append((EMPTY, end))
        else:
            for _ in range(most - least):
                self.moves[here].append((EMPTY, end))
                here, _ = self.atom(text, begun, here)
            self.moves[here].append((EMPTY, end))
        return end, count.end()

    def atom(self, text: str, at: int, start: int) -> tuple[int, int]:
        if text[at] == "(":
            end, at = self.pattern(text, at + 1, start)
            return end, at + 1
        if text[at] == "[":
            stop = text.index("]", at + 2)
            while text[stop - 1] == "\\":
                stop = text.index("]", stop + 1)
            stop += 1
        else:
            stop = at + (2 if text[at] == "\\" else 1)
        # Which bytes a single class or character accepts is what ``re`` says of each byte.
        accepts = re.compile(text[at:stop].encode(), re.DOTALL).fullmatch
        end = self.state()
        self.moves[start].append((frozenset(b for b in range(256) if accepts(bytes([b]))), end))
        return end, stop


@dataclass(frozen=True)
class Automaton:
    """``table[state + byte]`` is the next state; states are multiples of 256.

    In states from ``accepting`` on a match begins; ``found[state >> 8]`` has a bit per pattern.
    """

    table: list[int]
    found: list[int]
    accepting: int

    def starts(self, data: bytes) -> list[tuple[int, int]]:
        """Every place where a match can begin, from left to right, with the bits of its patterns."""
        table, found, accepting = self.table, self.found, self.accepting
        state, places = 0, []
        for left, byte in enumerate(reversed(data), 1):
            state = table[state + byte]
            if state >= accepting:
                places.append((len(data) - left, found[state >> 8]))
        places.reverse()
        return places


def compile_patterns(patterns: list[str]) -> Automaton:
    """The minimal automaton that finds where each pattern can match."""
    parts = _Fragments()
    root = parts.state()
    spans = []
    for text in patterns:
        start = parts.state()
        spans.append((start, parts.pattern(text, 0, start)[0]))

    # Bytes are read from the right, so every move is turned round: from a pattern's end to its start.
    turned: list[list[tuple[frozenset[int] | int, int]]] = [[] for _ in parts.moves]
    for state, moves in enumerate(parts.moves):
        for on, target in moves:
            turned[target].append((on, state))
    turned[root] = [(EMPTY, end) for _, end in spans]
    parts.moves = turned
    ends = {start: 1 << i for i, (start, _) in enumerate(spans)}

    def closed(states: set[int]) -> frozenset[int]:
        todo, all_states = list(states), set(states)
        while todo:
            for on, target in parts.moves[todo.pop()]:
                if on == EMPTY and target not in all_states:
                    all_states.add(target)
                    todo.append(target)
        return frozenset(all_states)

    # Bytes that no pattern tells apart share a column.
    sets = list({on for moves in parts.moves for on, _ in moves if on != EMPTY})
    columns: dict[tuple[bool, ...], list[int]] = {}
    for byte in range(256):
        columns.setdefault(tuple(byte in s for s in sets), []).append(byte)
    samples = [column[0] for column in columns.values()]

    first = closed({root})
    numbers, order, rows = {first: 0}, [first], []
    for states in order:
        row = []
        for byte in samples:
            reached = closed({t for s in states for on, t in parts.moves[s] if on != EMPTY and byte in on} | {root})
            if reached not in numbers:
                numbers[reached] = len(order)
                order.append(reached)
            row.append(numbers[reached])
        rows.append(row)
    found = [sum({ends[s] for s in states if s in ends}) for states in order]

    # Refine blocks of states until all members of a block move to the same blocks.
    block, count = found, len(set(found))
    while True:
        names: dict[tuple, int] = {}
        block = [names.setdefault((block[s], *(block[t] for t in row)), len(names)) for s, row in enumerate(rows)]
        if len(names) == count:
            break
        count = len(names)

    member = {b: s for s, b in reversed(list(enumerate(block)))}
    ranked = sorted(member, key=lambda b: (found[member[b]] != 0, member[b]))
    place = {b: i * 256 for i, b in enumerate(ranked)}
    table = [0] * (256 * len(ranked))
    for b in ranked:
        for column, target in zip(columns.values(), rows[member[b]]):
            for byte in column:
                table[place[b] + byte] = place[block[target]]
    masks = [found[member[b]] for b in ranked]
    return Automaton(table, masks, 256 * masks.count(0))
