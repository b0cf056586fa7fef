"""One deterministic automaton for several regular expressions, run over many texts at once."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

TOKEN = re.compile(r"\\x[0-9a-fA-F]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\{\d+\}|.", re.S)


@dataclass
class Fragments:
    """Automaton under construction: per state its steps on sets of bytes and its free steps."""

    steps: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1


def byte_choice(token: str, either_case: bool) -> frozenset[int]:
    """Bytes that a literal, an escape or a character class stands for."""
    expression = re.compile(token.encode(), re.S | (re.I if either_case else 0))
    return frozenset(code for code in range(256) if expression.fullmatch(bytes([code])))


def add_expression(made: Fragments, expression: str, either_case: bool, start: int) -> int:
    """Add an expression after a state and return the state in which it has matched.

    Knows literals, classes, groups, alternatives and the repeats ?, *, + and {n}.
    """
    tokens = TOKEN.findall(expression.replace("(?:", "("))

    def alternatives(at: int, start: int) -> tuple[int, int]:
        end, (at, last) = made.state(), sequence(at, start)
        made.free[last].append(end)
        while at < len(tokens) and tokens[at] == "|":
            at, last = sequence(at + 1, start)
            made.free[last].append(end)
        return at, end

    def sequence(at: int, start: int) -> tuple[int, int]:
        while at < len(tokens) and tokens[at] not in "|)":
            begin, start = start, made.state()
            made.free[begin].append(start)  # so that a repeat can't return to before this part
            first = start
            after, start = part(at, start)
            repeat = tokens[after] if after < len(tokens) else ""
            if repeat in ("?", "*"):
                made.free[first].append(start)
            if repeat in ("*", "+"):
                made.free[start].append(first)
            for _ in range(int(repeat[1:-1]) - 1 if repeat[:1] == "{" and len(repeat) > 1 else 0):
                start = part(at, start)[1]
            at = after + (repeat in ("?", "*", "+") or repeat[:1] == "{")
        return at, start

    def part(at: int, start: int) -> tuple[int, int]:
        if tokens[at] == "(":
            at, end = alternatives(at + 1, start)
            return at + 1, end
        end = made.state()
        made.steps[start].append((byte_choice(tokens[at], either_case), end))
        return at + 1, end

    return alternatives(0, start)[1]


class Automaton:
    """Minimal transition table that reports which expressions occur anywhere in a text."""

    def __init__(self, expressions: list[tuple[str, bool]]):
        """`expressions` are (regular expression, whether letters match in either case)."""
        made = Fragments()
        start = made.state()
        ends = {add_expression(made, text, either_case, start): 1 << k for k, (text, either_case) in enumerate(expressions)}

        def closed(states: set[int]) -> frozenset[int]:
            todo = list(states)
            while todo:
                new = set(made.free[todo.pop()]) - states
                states |= new
                todo += new
            return frozenset(s for s in states if made.steps[s] or s in ends)

        kinds: dict[tuple, int] = {}  # bytes that no step tells apart share a column
        sets = list({chosen for steps in made.steps for chosen, _ in steps})
        self.column = np.array([kinds.setdefault(tuple(code in chosen for chosen in sets), len(kinds)) for code in range(256)])
        examples = [int(np.flatnonzero(self.column == kind)[0]) for kind in range(len(kinds))]
        first = closed({start})
        numbers, todo, table = {first: 0}, [first], []
        for subset in todo:  # subset construction; a match may begin at any byte
            row = []
            for code in examples:
                after = closed({start, *(to for s in subset for chosen, to in made.steps[s] if code in chosen)})
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                row.append(numbers[after])
            table.append(row)
        self.minimise(np.array(table), np.array([sum(ends.get(s, 0) for s in subset) for subset in todo]))

    def minimise(self, table: np.ndarray, found: np.ndarray) -> None:
        """Join states that report the same and lead to joined states, until no group needs a split."""
        group, count = found, 0
        while True:
            _, firsts, group = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
            if len(firsts) == count:
                break
            count = len(firsts)
        self.start = int(group[0])
        self.table = group[table[firsts]].astype(np.int32)
        self.found = found[firsts]
        #: Bytes after which the automaton is always back at its start: no match can hold one.
        self.resets = (self.table == self.start).all(0)[self.column]

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and found expressions (as bits) of each stretch of the data that holds a match.

        The stretches between reset bytes are independent, so all of them advance together, a byte at a time.
        """
        cuts = np.flatnonzero(np.concatenate(([True], self.resets[data], [True])))
        starts, lengths = cuts[:-1], np.diff(cuts) - 1
        order = np.argsort(-lengths, kind="stable")
        order = order[: np.count_nonzero(lengths)]
        starts, lengths = starts[order], lengths[order]
        columns, width, flat = self.column[data].astype(np.int32), self.table.shape[1], self.table.ravel()
        states, found = np.full(len(starts), self.start * width, np.int32), np.zeros(len(starts), self.found.dtype)
        flat, reports = flat * width, np.repeat(self.found, width)
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        for step, count in enumerate(active):
            states[:count] = flat[states[:count] + columns[starts[:count] + step]]
            found[:count] |= reports[states[:count]]
        hit = np.flatnonzero(found)
        return starts[hit], starts[hit] + lengths[hit], found[hit]
