"""Suffix automata and vectorized greedy longest-match parsing of texts into phrases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Symbol used to pad texts to equal length. It is never part of a phrase.
PADDING = 0

# Parses that start at different offsets in a text almost always converge within this many symbols.
_WARMUP_LENGTH = 96


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts the substrings of a text of `length` symbols.

    It has at most three edges per symbol. State 0 is the initial state.
    """

    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    def count_phrases(
        self, symbol_matrix: np.ndarray, continuations: Sequence[int] = ()
    ) -> np.ndarray:
        """Count the phrases that start in each column of `symbol_matrix` under greedy longest-match parsing.

        An unknown symbol counts as its own phrase. `continuations` lists the columns that continue the previous
        column's text. All columns are parsed in lockstep, with each continuation's start state estimated by a short
        warm-up. If that estimate differs from the previous column's end state, the continuation is reparsed.
        """
        symbol_to_column, table, dead_offset = self._transition_table()

        def parse_columns(
            symbols: np.ndarray, state_offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            counts = np.zeros(len(state_offsets), np.int32)
            for symbol_row in symbols:
                entries = table.take(state_offsets + symbol_to_column.take(symbol_row))
                counts += entries & 1
                state_offsets = entries >> 1
            return counts, state_offsets

        def parse_column(symbols: np.ndarray, state_offset: int) -> tuple[int, int]:
            count = 0
            for table_column in symbol_to_column.take(symbols).tolist():
                state_offset, starts_phrase = divmod(
                    table.item(state_offset + table_column), 2
                )
                count += starts_phrase
            return count, state_offset

        cont_cols = np.asarray(continuations, np.int64)
        starts = np.full(symbol_matrix.shape[1], dead_offset, np.int32)
        _, starts[cont_cols] = parse_columns(
            symbol_matrix[-_WARMUP_LENGTH:].take(cont_cols - 1, axis=1),
            starts[cont_cols],
        )
        phrase_counts, ends = parse_columns(symbol_matrix, starts)
        for col in cont_cols.tolist():
            if starts.item(col) != ends.item(col - 1):
                phrase_counts[col], ends[col] = parse_column(
                    symbol_matrix[:, col], ends.item(col - 1)
                )
        return phrase_counts

    def _transition_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the symbol-to-column lookup, a dense transition table and the row offset of the dead state.

        The dead state is the last state and has no edges. Each entry is twice the next state's row offset, plus one if
        the symbol starts a new phrase. The table is much larger than the edge list, so it is built on demand and a
        task holds only one at a time.
        """
        alphabet = np.unique(self.symbols)
        width = len(alphabet) + 2
        dead_state = int(self.targets.max()) + 1
        symbol_to_column = np.full(256, width - 1, np.int32)
        symbol_to_column[[PADDING, *alphabet]] = np.arange(width - 1)
        columns = symbol_to_column[self.symbols]
        entries = 2 * width * self.targets
        restart_row = np.full(width, 2 * width * dead_state + 1, np.int32)
        restart_row[columns[self.sources == 0]] = entries[self.sources == 0] + 1
        restart_row[symbol_to_column[PADDING]] -= 1
        table = np.tile(restart_row, dead_state + 1)
        table[self.sources * width + columns] = entries
        return symbol_to_column, table, dead_state * width


def suffix_automaton_edges(text: bytes) -> list[tuple[int, int, int]]:
    """Return the automaton's (source, symbol, target) edges, using the online construction of Blumer et al. (1985)."""
    edges: list[dict[int, int]] = [{}]
    links, depths = [-1], [0]

    def add_state(outgoing: dict[int, int], link: int, depth: int) -> int:
        edges.append(outgoing)
        links.append(link)
        depths.append(depth)
        return len(edges) - 1

    current = 0
    for symbol in text:
        suffix = current
        current = add_state({}, 0, depths[current] + 1)
        while suffix >= 0 and symbol not in edges[suffix]:
            edges[suffix][symbol] = current
            suffix = links[suffix]
        if suffix < 0:
            continue
        links[current] = existing = edges[suffix][symbol]
        if depths[existing] > depths[suffix] + 1:
            # Only this state's shorter substrings gain a new occurrence, so move them to a cloned state.
            links[current] = links[existing] = clone = add_state(
                dict(edges[existing]), links[existing], depths[suffix] + 1
            )
            while suffix >= 0 and edges[suffix][symbol] == existing:
                edges[suffix][symbol] = clone
                suffix = links[suffix]
    return [
        (source, symbol, target)
        for source, outgoing in enumerate(edges)
        for symbol, target in outgoing.items()
    ]
