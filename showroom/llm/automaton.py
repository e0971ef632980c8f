"""Regular expressions compiled into one deterministic automaton over bytes.

Expressions are read by Python's own parser, turned into a nondeterministic
automaton, and that into a minimal deterministic one: a transition array over
classes of bytes that no rule tells apart. Literals, classes, groups,
alternatives and greedy repeats are supported; letters match in either case
where asked.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np


class _States:
    """A nondeterministic automaton: empty moves and moves on sets of bytes."""

    def __init__(self):
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def new(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def add(self, tree, start: int, any_case: bool) -> int:
        """Add a parsed expression from ``start`` on; returns its last state."""
        for kind, value in tree:
            name = str(kind)
            if name in ("LITERAL", "IN"):
                allowed = {value} if name == "LITERAL" else self._members(value)
                if any_case:
                    allowed |= {ord(chr(b).swapcase()) for b in allowed if chr(b).isalpha()}
                if max(allowed) > 127:
                    raise ValueError("rules are written in ASCII")
                end = self.new()
                self.moves[start].append((frozenset(allowed), end))
            elif name == "SUBPATTERN":
                end = self.add(value[3], start, any_case)
            elif name == "BRANCH":
                end = self.new()
                for option in value[1]:
                    first = self.new()
                    self.empty[start].append(first)
                    self.empty[self.add(option, first, any_case)].append(end)
            elif name == "MAX_REPEAT":
                least, most, inner = value
                end = start
                for _ in range(least):
                    end = self.add(inner, end, any_case)
                if most == re._constants.MAXREPEAT:
                    loop = self.new()
                    self.empty[end].append(loop)
                    self.empty[self.add(inner, loop, any_case)].append(loop)
                    end = loop
                else:
                    exits = [end]
                    for _ in range(most - least):
                        end = self.add(inner, end, any_case)
                        exits.append(end)
                    for early in exits[:-1]:
                        self.empty[early].append(end)
            else:
                raise ValueError(f"unsupported in a rule: {name}")
            start = end
        return start

    @staticmethod
    def _members(items) -> set[int]:
        members: set[int] = set()
        for kind, value in items:
            if str(kind) not in ("LITERAL", "RANGE"):
                raise ValueError(f"unsupported in a class: {kind}")
            members |= {value} if str(kind) == "LITERAL" else set(range(value[0], value[1] + 1))
        return members

    def reversed(self) -> _States:
        other = _States()
        for _ in self.empty:
            other.new()
        for a, targets in enumerate(self.empty):
            for b in targets:
                other.empty[b].append(a)
        for a, moves in enumerate(self.moves):
            for allowed, b in moves:
                other.moves[b].append((allowed, a))
        return other

    def closed(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for b in self.empty[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        return frozenset(seen)


class Automaton:
    """A minimal deterministic automaton.

    ``classes`` maps each byte to its class. ``table[state + class]`` is the
    next state; states are row offsets. States from ``accepting`` on end a
    match of the rules whose bits ``tags`` holds. State ``dead`` has no way out.
    """

    def __init__(self, states: _States, starts: Sequence[int], ends: dict[int, int], search: bool):
        sets = {allowed for moves in states.moves for allowed, _ in moves}
        kinds: dict[tuple, int] = {}
        classes = [kinds.setdefault(tuple(byte in s for s in sets), len(kinds)) for byte in range(256)]
        samples = [classes.index(k) for k in range(len(kinds))]
        first = states.closed(starts)
        found, rows, order = {first: 0}, [], [first]
        for current in order:  # grows while it is read
            row = []
            for byte in samples:
                reached = {b for a in current for allowed, b in states.moves[a] if byte in allowed}
                after = states.closed(reached | (set(starts) if search else set()))
                if after not in found:
                    found[after] = len(order)
                    order.append(after)
                row.append(found[after])
            rows.append(row)
        tags = [sum({ends[a] for a in s if a in ends}) for s in order]
        self._minimise(np.array(rows), np.array(tags))
        self.classes = bytes(classes)

    def _minimise(self, rows: np.ndarray, tags: np.ndarray) -> None:
        """Split states by tags, then by where their moves lead, until stable."""
        part = np.unique(tags, return_inverse=True)[1]
        while True:
            keys = np.column_stack([part, part[rows]])
            finer = np.unique(keys, axis=0, return_inverse=True)[1].reshape(-1)
            if finer.max() == part.max():
                break
            part = finer
        _, member = np.unique(part, return_index=True)
        order = np.argsort(tags[member] > 0, kind="stable")
        rank = np.empty(len(order), int)
        rank[order] = np.arange(len(order))
        width = rows.shape[1]
        table = rank[part[rows[member[order]]]] * width
        self.start = int(rank[part[0]]) * width
        self.accepting = int((tags[member] == 0).sum()) * width
        self.tags = {i * width: int(t) for i, t in enumerate(tags[member[order]]) if t}
        stuck = [i * width for i in range(len(order)) if (table[i] == i * width).all() and i * width not in self.tags]
        self.dead = stuck[0] if stuck else -1
        self.table = table.reshape(-1).tolist()


def compile_rules(rules: Sequence[tuple[str, bool]]) -> tuple[Automaton, list[Automaton]]:
    """One automaton that finds where matches of any rule end (rule i has bit
    ``1 << i``), and one per rule that reads backwards from an end to the starts.
    A rule is an expression and whether its letters match in either case."""
    together, starts, ends, back = _States(), [], {}, []
    for i, (expression, any_case) in enumerate(rules):
        tree = re._parser.parse(expression)
        starts.append(together.new())
        ends[together.add(tree, starts[-1], any_case)] = 1 << i
        alone = _States()
        first = alone.new()
        last = alone.add(tree, first, any_case)
        back.append(Automaton(alone.reversed(), [last], {first: 1}, search=False))
    return Automaton(together, starts, ends, search=True), back
