"""Several regular expressions compiled into one minimal byte automaton.

Covers what token patterns need: bytes, classes, groups, alternatives and repeats. The
automaton reads a text once from its last byte to its first and tells for every position
which rules have a match that starts there; ``extent`` then finds where that match ends.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

BYTES = 256
RULES = BYTES  # place of a state's accepted rules, behind its moves


class _Fragments:
    """States and moves of a nondeterministic automaton, built from parsed patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.empty: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append(None)
        return len(self.empty) - 1

    def sequence(self, items, start: int, fold: bool) -> int:
        for item in reversed(items) if self.backwards else items:
            start = self.item(*item, start, fold)
        return start

    def item(self, kind, value, start: int, fold: bool) -> int:
        """Adds one parsed item after ``start`` and returns the state behind it."""
        if kind is op.SUBPATTERN:
            return self.sequence(list(value[3]), start, (fold or bool(value[1] & re.I)) and not value[2] & re.I)
        if kind is op.BRANCH:
            end = self.state()
            for option in value[1]:
                first = self.state()
                self.empty[start].append(first)
                self.empty[self.sequence(list(option), first, fold)].append(end)
            return end
        if kind is op.MAX_REPEAT:
            least, most, body = value
            for _ in range(least):
                start = self.sequence(list(body), start, fold)
            if most is op.MAXREPEAT:
                loop, end = self.state(), self.state()
                self.empty[start] += [loop, end]
                self.empty[self.sequence(list(body), loop, fold)] += [loop, end]
                return end
            skipped = [start]
            for _ in range(most - least):
                start = self.sequence(list(body), start, fold)
                skipped.append(start)
            end = self.state()
            for state in skipped:
                self.empty[state].append(end)
            return end
        accepted = _members(kind, value)
        if fold:
            accepted |= {ord(chr(b).swapcase()) for b in accepted if chr(b).isascii() and chr(b).isalpha()}
        end = self.state()
        self.moves[start] = (frozenset(accepted), end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for nxt in self.empty[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)


def _members(kind, value) -> set[int]:
    if kind is op.LITERAL:
        return {value}
    if kind is op.NOT_LITERAL:
        return set(range(BYTES)) - {value}
    if kind is op.RANGE:
        return set(range(value[0], value[1] + 1))
    if kind is op.ANY:
        return set(range(BYTES)) - {ord("\n")}
    if kind is op.IN:
        negated = value[0][0] is op.NEGATE
        found = set().union(*(_members(*x) for x in value[negated:]))
        return set(range(BYTES)) - found if negated else found
    raise ValueError(f"unsupported in a token pattern: {kind}")


class Automaton:
    """The minimal deterministic automaton of ``patterns`` (name to expression).

    ``backwards`` automata accept at every byte where a match of a rule starts, given that
    the text is read from its end. Others accept where a match that began at the first
    byte read ends. A state is an array of the next state for each byte, followed by the
    rules that it accepts.
    """

    def __init__(self, patterns: dict[str, str], backwards: bool = False):
        nfa = _Fragments(backwards)
        start, ends = nfa.state(), {}
        for name, pattern in patterns.items():
            first = nfa.state()
            nfa.empty[start].append(first)
            ends[nfa.sequence(list(_parser.parse(pattern)), first, False)] = name
        begin = nfa.closure([start])
        again = begin if backwards else frozenset()  # a match can begin at every byte
        sets, moves = {begin: 0}, []
        closures: dict[frozenset, frozenset] = {}
        for current in (todo := [begin]):  # subset construction; todo grows on the way
            reached: list[set[int]] = [set() for _ in range(BYTES)]
            for state in current:
                if nfa.moves[state]:
                    accepted, end = nfa.moves[state]
                    for byte in accepted:
                        reached[byte].add(end)
            row = []
            for states in map(frozenset, reached):
                if states not in closures:
                    closures[states] = nfa.closure(states) | again
                after = closures[states]
                if after not in sets:
                    sets[after] = len(sets)
                    todo.append(after)
                row.append(sets[after])
            moves.append(row)
        names = [frozenset(ends[s] for s in states if s in ends) for states in sets]
        # Minimisation: split classes of states until the states of each move alike.
        keys: list = names
        while True:
            known: dict = {}
            group = [known.setdefault(key, len(known)) for key in keys]
            finer = [(group[i], *(group[j] for j in row)) for i, row in enumerate(moves)]
            if len(set(finer)) == len(known):
                break
            keys = finer
        one_of = {g: i for i, g in enumerate(group)}
        rows = {g: [None] * BYTES + [names[i]] for g, i in one_of.items()}
        for g, i in one_of.items():
            rows[g][:BYTES] = [rows[group[j]] for j in moves[i]]
        self.begin = rows[group[0]]
        self.dead = rows[group[sets[frozenset()]]] if frozenset() in sets else None
        self.size = len(rows)

    def starts(self, text: bytes) -> list[tuple[int, frozenset[str]]]:
        """Positions where matches start, in text order, with their rules; for backwards automata."""
        row, found = self.begin, []
        for at, byte in zip(range(len(text) - 1, -1, -1), reversed(text)):
            row = row[byte]
            if row[RULES]:
                found.append((at, row[RULES]))
        return found[::-1]

    def extent(self, text: bytes, start: int) -> int:
        """End of the longest match that starts at ``start``, or ``start``; for forward automata."""
        row, end = self.begin, start
        for at in range(start, len(text)):
            row = row[text[at]]
            if row is self.dead:
                break
            if row[RULES]:
                end = at + 1
        return end
