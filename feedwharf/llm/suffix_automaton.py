"""Suffix automaton with vectorized longest-match parsing of byte strings."""

from typing import NamedTuple

import numpy as np

# Byte used to pad strings to a common length. It must not occur in the reference.
PADDING = 0

# CLOSED is a dead state: no match continues from it. States start at 1, so a negative sign can mark a phrase start.
CLOSED, ROOT = 1, 2


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts exactly the substrings of a reference text, with at most three transitions per byte."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton using the online construction of Blumer et al. (1985)."""
        transitions: list[dict[int, int]] = [{}, {}, {}]
        suffix_links = [0, 0, 0]
        depths = [0, 0, 0]
        last = ROOT

        def add_state(outgoing: dict[int, int], suffix_link: int, depth: int) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            depths.append(depth)
            return len(transitions) - 1

        for symbol in reference:
            state, last = last, add_state({}, ROOT, depths[last] + 1)
            while state and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if not state:
                continue
            next_state = suffix_links[last] = transitions[state][symbol]
            if depths[next_state] > depths[state] + 1:
                suffix_links[last] = suffix_links[next_state] = add_state(
                    dict(transitions[next_state]),
                    suffix_links[next_state],
                    depths[state] + 1,
                )
                while state and transitions[state][symbol] == next_state:
                    transitions[state][symbol] = suffix_links[last]
                    state = suffix_links[state]
        rows = [
            (state, symbol, target)
            for state, out in enumerate(transitions)
            for symbol, target in out.items()
        ]
        return cls(*np.array(rows, np.int32).reshape(-1, 3).T.copy())

    def count_phrases(self, strings: np.ndarray) -> np.ndarray:
        """Count the phrases (greedy longest matches against the reference) in each column of a byte matrix.

        A byte that does not occur in the reference counts as its own phrase.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols, minlength=256))
        codes = np.ones(256, np.uint8)
        width = len(alphabet) + 2
        codes[PADDING], codes[alphabet] = 0, np.arange(2, width)

        restarts = np.full(width, -CLOSED * width, np.int32)
        from_root = self.sources == ROOT
        restarts[codes[self.symbols[from_root]]] = -self.targets[from_root] * width
        restarts[codes[PADDING]] = CLOSED * width
        transition_table = np.tile(restarts, self.targets.max(initial=ROOT) + 1)
        transition_table[self.sources * width + codes[self.symbols]] = (
            self.targets * width
        )

        states = np.full(strings.shape[1], CLOSED * width, np.int32)
        counts = np.zeros(strings.shape[1], np.int32)
        for row_codes in np.frombuffer(
            strings.tobytes().translate(codes.tobytes()), np.uint8
        ).reshape(strings.shape):
            states = transition_table.take(np.abs(states) + row_codes)
            counts += states < 0
        return counts
