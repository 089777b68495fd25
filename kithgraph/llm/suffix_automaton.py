"""Find the periodic runs of a sequence while building its suffix automaton.

The automaton's suffix links form a tree, in which the path from the last state to the root represents all suffixes of
the current prefix (Blumer et al., "The smallest automaton recognizing the subwords of a text"). Each state is coloured
with the end position of its latest occurrence, so appending a symbol recolours that whole path. States of one colour
form a path segment, and a link-cut tree that stores those segments as its preferred paths recolours them in a single
access, in amortised logarithmic time (Sleator and Tarjan, "Self-adjusting binary search trees").
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

# State 0 is the null sentinel in all lists, and state 1 represents the empty string.
_NONE, _ROOT = 0, 1


class Run(NamedTuple):
    """A maximal repetition of ``length`` symbols that begins at ``start`` and has smallest period ``period``."""

    start: int
    length: int
    period: int


class _LinkCutTree:
    """A link-cut tree. Each single-colour path is a splay tree, ordered by depth, whose root stores the colour.

    The parent pointer of a splay root is its path-parent pointer.
    """

    def __init__(self, capacity: int):
        self._parent, self._left, self._right, self._colour = (
            [_NONE] * capacity for _ in range(4)
        )

    def insert_above(self, node: int, child: int) -> None:
        """Insert ``node`` between ``child`` and its parent, with the same colour as ``child``."""
        self._splay(child)
        left_subtree = self._left[node] = self._left[child]
        self._parent[left_subtree], self._left[child], self._parent[node] = (
            node,
            node,
            child,
        )

    def paint_from_leaf(
        self, leaf: int, parent_node: int, colour: int
    ) -> list[tuple[int, int]]:
        """Attach a new leaf to ``parent_node`` and recolour the path from the leaf to the root.

        Returns the deepest node and the previous colour of each segment on that path.
        """
        parent = self._parent
        right = self._right
        colours = self._colour
        segments = []
        parent[leaf], child, node = parent_node, leaf, parent_node
        while node:
            self._splay(node)
            segments.append((node, colours[node]))
            colours[right[node]] = colours[node]
            right[node], child, node = child, node, parent[node]
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> None:
        parent = self._parent
        left = self._left
        right = self._right
        while left[ancestor := parent[node]] == node or right[ancestor] == node:
            grandparent = parent[ancestor]
            if left[grandparent] == ancestor or right[grandparent] == ancestor:
                self._rotate(
                    ancestor
                    if (left[grandparent] == ancestor) == (left[ancestor] == node)
                    else node
                )
                ancestor = grandparent
            self._rotate(node)
            self._colour[node] = self._colour[ancestor]

    def _rotate(self, node: int) -> None:
        parent = self._parent
        left = self._left
        right = self._right
        old_parent = parent[node]
        grandparent = parent[old_parent]
        if left[grandparent] == old_parent:
            left[grandparent] = node
        elif right[grandparent] == old_parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[old_parent] == node else (right, left)
        )
        inner_child = same_side[old_parent] = opposite_side[node]
        opposite_side[node], parent[inner_child], parent[old_parent], parent[node] = (
            old_parent,
            old_parent,
            node,
            grandparent,
        )


def repeated_suffixes(symbols: list[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(end, previous_end, length)`` for every segment that is recoloured as the symbols are appended.

    The previous occurrence of the ``length`` symbols ending at ``end`` ends at ``previous_end`` (both exclusive), and
    that match cannot be extended to the left.
    """
    tree = _LinkCutTree(2 * len(symbols) + 2)
    transitions = [{}, {}]
    links = [_NONE, _NONE]
    lengths = [0, 0]
    last = _ROOT
    for end, symbol in enumerate(symbols, 1):
        state, last = last, len(lengths)
        transitions.append({})
        lengths.append(end)
        while state and symbol not in transitions[state]:
            transitions[state][symbol], state = last, links[state]
        target = transitions[state][symbol] if state else _ROOT
        links.append(target)
        if state and lengths[target] > lengths[state] + 1:
            clone = len(lengths)
            transitions.append(transitions[target].copy())
            lengths.append(lengths[state] + 1)
            links.append(links[target])
            links[target] = links[last] = clone
            while transitions[state].get(symbol) == target:
                transitions[state][symbol], state = clone, links[state]
            tree.insert_above(clone, target)
        for deepest, previous_end in tree.paint_from_leaf(last, links[last], end):
            yield end, previous_end, lengths[deepest]


def find_runs(
    symbols: Iterable[Hashable], min_length: int = 2, min_exponent: int = 2
) -> list[Run]:
    """Return all runs of at least ``min_length`` symbols and ``min_exponent`` periods, sorted by start and period.

    If two occurrences of a repeated suffix end at most its length apart, they form a square, and the earlier one
    begins at the start of the run. Their distance is the smallest period, since a smaller one would imply a more
    recent occurrence. Each later symbol of the run yields the same start and period, which extends the run.
    """
    run_ends = {}
    for end, previous_end, length in repeated_suffixes(list(symbols)):
        if length >= (min_exponent - 1) * (period := end - previous_end):
            run_ends[previous_end - length, period] = end
    runs = (
        Run(start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    )
    return [run for run in runs if run.length >= min_length]
