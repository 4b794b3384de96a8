"""Longest common extensions of a sequence, answered from its suffix tree.

The tree is built from left to right in linear time (Ukkonen's construction). A
tour around it meets the leaves in the order of their suffixes; how far two
suffixes agree is the depth of their lowest common ancestor, the shallowest node
that the tour touches between their leaves. A table of minima over stretches of
the tour answers any number of such questions at once, each in constant time.
"""

from __future__ import annotations

import numpy as np


def _tree(symbols: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Edges of the suffix tree of ``symbols``, whose last one is unique: the child
    by (node << width) + first symbol, and where each node's edge begins and ends.
    Node 0 is the root, and leaves have no end."""
    edges: dict[int, int] = {}
    begin, end, link = [0], [0], [0]
    open_end = len(symbols)
    node = edge = length = waiting = 0
    for at, symbol in enumerate(symbols):
        waiting += 1
        inner = 0
        while waiting:
            if not length:
                edge = at
            key = (node << width) + symbols[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begin)
                begin.append(at)
                end.append(open_end)
                link.append(0)
                if inner:
                    link[inner] = node
                inner = 0
            else:
                first = begin[child]
                size = end[child] - first
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                if symbols[first + length] == symbol:
                    length += 1
                    if inner:
                        link[inner] = node
                    break
                # The edge is cut in two where the new suffix leaves it.
                cut = len(begin)
                edges[key] = cut
                begin += (first, at)
                end += (first + length, open_end)
                link += (0, 0)
                begin[child] = first + length
                edges[(cut << width) + symbols[first + length]] = child
                edges[(cut << width) + symbol] = cut + 1
                if inner:
                    link[inner] = cut
                inner = cut
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return edges, begin, end


class Extensions:
    """How far any two suffixes of ``symbols`` (integers from 1) agree, and the
    ``rank`` of every suffix, that of the empty one included."""

    def __init__(self, symbols: np.ndarray) -> None:
        total = len(symbols) + 1
        width = int(symbols.max(initial=0)).bit_length()
        edges, begin, end = _tree([*symbols.tolist(), 0], width)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        child = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        first = np.searchsorted(keys[order] >> width, np.arange(len(begin) + 1)).tolist()
        del edges, keys, order

        # Between two leaves the tour turns at their lowest common ancestor.
        leaves, turns = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, turn = stack.pop()
            depth += end[node] - begin[node]
            low, high = first[node], first[node + 1]
            if low == high:
                leaves.append(total - depth)
                turns.append(turn)
                continue
            for i in range(high - 1, low, -1):
                stack.append((child[i], depth, depth))
            stack.append((child[low], depth, turn))
        self.rank = np.empty(total, np.int64)
        self.rank[leaves] = np.arange(total)
        self._least = [np.array(turns, np.int32)]
        while 2 << (len(self._least) - 1) <= total:
            step = 1 << (len(self._least) - 1)
            last = self._least[-1]
            self._least.append(np.minimum(last[:-step], last[step:]))

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of symbols in which the suffixes at ``left`` and ``right`` agree, for pairs of different ones."""
        a, b = self.rank[left], self.rank[right]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(b - a)[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self._least[k][a[at]], self._least[k][b[at] - (1 << k)])
        return out
