"""Find minimum-cost edits that make conversation roles match ``(s?(ua)+)?``, by dynamic programming over a grammar.

The pattern is a four-state automaton. Each span of rows has a *transfer matrix* holding the minimum-cost edits for
every pair of source and target states. Matrices of adjacent spans combine by the min-plus product. Re-Pair (Larsson
and Moffat, 2000) turns spans that repeat within a batch of conversations into rules, so each product is computed once.

An *audit string* encodes the edits as D, I, K and R; cost ties go to the lexicographically smallest string. These
strings are never materialized for comparison. Inserts belong to the following row, so a span's audit strings are
prefix-free, and a product only needs their sort ``order`` for each source state.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

from nextpick.functions.matrices import counts_to_offsets, expand_run_lengths
from nextpick.llm.words import mix64

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
FINAL_STATES = (START, AFTER_ASSISTANT)

# A row's symbol is the 1-based index of its role's initial (0 for any other role), plus TRUNCATED if it is truncated.
ROLE_INITIALS = "sua"
TRUNCATED = 4
# Symbols for a row that must be deleted and for the end of a conversation, which goes from a final state to START.
UNUSABLE = 8
END = 9

# A third consecutive insert would only return to the state reached by the first.
MAX_INSERTS = 2
_INFINITE_COST = 1 << 58


class EditCosts(NamedTuple):
    """The cost of each edit and the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Edit(NamedTuple):
    """An edit operation: its one-letter code, the role it assigns (if any) and its cost."""

    edit: str
    role: str | None
    cost: int


class TransferMatrices(NamedTuple):
    """Minimum cost, audit string rank and resulting turn count, indexed by symbol, source state and target state."""

    cost: np.ndarray
    order: np.ndarray
    turns: np.ndarray

    def joined(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[TransferMatrices, np.ndarray]:
        """Return the min-plus product for each symbol pair, and the intermediate state on each optimal path."""
        totals = np.minimum(
            self.cost[left][..., None] + self.cost[right][:, None], _INFINITE_COST
        )
        mid_state = (totals * len(STATES) + self.order[left][..., None]).argmin(axis=2)
        pair_idx, source, target = np.indices(mid_state.shape, sparse=True)
        left_idx = (left[pair_idx], source, mid_state)
        right_idx = (right[pair_idx], mid_state, target)
        order = (
            (self.order[left_idx] * len(STATES) + self.order[right_idx])
            .argsort(axis=2)
            .argsort(axis=2)
        )
        return (
            TransferMatrices(
                totals.min(axis=2), order, self.turns[left_idx] + self.turns[right_idx]
            ),
            mid_state,
        )


def build_terminal_matrices(
    costs: EditCosts,
) -> tuple[TransferMatrices, list[list[Edit]]]:
    """Build the transfer matrices of all terminal symbols, and the edit script for each cell in row-major order."""
    transfers = TransferMatrices(
        *np.zeros((3, END + 1, len(STATES), len(STATES)), np.int64)
    )
    scripts = []
    for symbol, source in product(range(END + 1), STATES):
        best = dict.fromkeys(STATES, (_INFINITE_COST, "", []))
        for target, edits in _enumerate_transitions(symbol, source, costs):
            candidate = (
                sum(edit.cost for edit in edits),
                "".join(edit.edit for edit in edits),
                edits,
            )
            best[target] = min(best[target], candidate)
        cost, audits, edits = zip(*best.values())
        transfers.cost[symbol, source], transfers.order[symbol, source] = (
            cost,
            np.argsort(np.argsort(audits)),
        )
        transfers.turns[symbol, source] = [
            len(audit.replace("D", "")) for audit in audits
        ]
        scripts += edits
    return transfers, scripts


def _enumerate_transitions(
    symbol: int, state: int, costs: EditCosts
) -> list[tuple[int, list[Edit]]]:
    """Return the target state and edit script of every transition that consumes ``symbol`` from ``state``."""
    candidates, inserts = [], []
    initial = f"?{ROLE_INITIALS}"[symbol % TRUNCATED]
    penalty = costs.truncated * (symbol >= TRUNCATED)
    for _ in range(MAX_INSERTS + 1):
        expected = "assistant" if state == AFTER_USER else "user"
        if symbol != END:
            candidates.append((state, [*inserts, Edit("D", None, costs.delete)]))
        elif state in FINAL_STATES:
            candidates.append((START, inserts))
        if symbol < UNUSABLE:
            candidates.append(
                (
                    TRANSITIONS[state, expected[0]],
                    [*inserts, Edit("R", expected, costs.rerole + penalty)],
                )
            )
            if (state, initial) in TRANSITIONS:
                candidates.append(
                    (TRANSITIONS[state, initial], [*inserts, Edit("K", None, penalty)])
                )
        inserts = [*inserts, Edit("I", expected, costs.insert)]
        state = TRANSITIONS[state, expected[0]]
    return candidates


def re_pair(
    symbols: np.ndarray, lengths: np.ndarray, n_terminals: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Compress concatenated, non-empty sequences, returning the rules by level and each sequence's root symbol.

    A rule is a pair of symbols and gets the next unused id. Each pass replaces the pairs that are at least half as
    frequent as the most frequent pair, producing one level of rules. When two pairs overlap, the more frequent takes
    priority. In a run of identical symbols, every other pair is replaced.
    """
    seq_ids = expand_run_lengths(lengths)[0]
    levels = []
    while len(starts := np.flatnonzero(seq_ids[1:] == seq_ids[:-1])):
        pairs, pair_idx, counts = np.unique(
            symbols[starts] << 32 | symbols[starts + 1], False, True, True
        )
        priority = np.full(len(symbols), -1)
        priority[starts] = np.lexsort((mix64(pairs.view(np.uint64)), counts)).argsort()[
            pair_idx
        ]
        is_candidate = (priority[starts] >= priority[starts - 1]) & (
            priority[starts] >= priority[starts + 1]
        )
        is_candidate &= 2 * counts[pair_idx] >= counts.max()
        starts = starts[is_candidate]
        pair_idx = pair_idx[is_candidate]
        selected = (
            starts
            - np.maximum.accumulate(
                np.where(np.diff(starts, prepend=-2) > 1, starts, 0)
            )
        ) % 2 == 0
        used_pairs, rule_idx = np.unique(pair_idx[selected], return_inverse=True)

        symbols = symbols.copy()
        symbols[starts[selected]] = n_terminals + sum(map(len, levels)) + rule_idx
        symbols = np.delete(symbols, starts[selected] + 1)
        seq_ids = np.delete(seq_ids, starts[selected] + 1)
        levels.append(np.column_stack(np.divmod(pairs[used_pairs], 1 << 32)))
    return levels, symbols


class Grammar:
    """Sequences compressed into shared rules, each with a transfer matrix. ``roots`` holds each sequence's root symbol.

    A rule's two symbols and intermediate states form a rope that represents its audit strings without storing them.
    """

    def __init__(
        self, terminals: TransferMatrices, symbols: np.ndarray, lengths: np.ndarray
    ):
        self._terminals = offset = len(terminals.cost)
        levels, self.roots = re_pair(symbols.astype(np.int64), lengths, offset)
        self.rules = np.vstack([np.empty((0, 2), np.int64), *levels])
        padding = (0, len(self.rules)), (0, 0), (0, 0)
        self.transfers = TransferMatrices(
            *(np.pad(matrices, padding) for matrices in terminals)
        )
        self._middles = np.zeros_like(self.transfers.cost)
        for level in levels:
            products, mid_states = self.transfers.joined(*level.T)
            for matrices, level_matrices in zip(
                (*self.transfers, self._middles), (*products, mid_states)
            ):
                matrices[offset : offset + len(level)] = level_matrices
            offset += len(level)

    def unfold(
        self, sources: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand each sequence's optimal path between the given states into terminals and their source/target states."""
        symbols = self.roots
        while (is_rule := symbols >= self._terminals).any():
            rules = symbols[is_rule]
            left_idx = counts_to_offsets(1 + is_rule)[:-1][is_rule]
            mid_states = self._middles[rules, sources[is_rule], targets[is_rule]]
            symbols, sources, targets = (
                np.repeat(column, 1 + is_rule) for column in (symbols, sources, targets)
            )
            symbols[left_idx], symbols[left_idx + 1] = self.rules[
                rules - self._terminals
            ].T
            targets[left_idx] = sources[left_idx + 1] = mid_states
        return symbols, sources, targets
