"""Deep-shallow sorting of strings with long common prefixes.

The first bytes are compared as machine words (multikey quicksort with a word
as its digit).  Strings that agree on all of them are inserted into a blind
trie, which holds only the positions where strings part: an insertion reads a
few single bytes on its way down and then compares with one string in full.
"""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 24


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two strings share at their start."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


class _Node:
    __slots__ = ("at", "branches", "sample")

    def __init__(self, at: int, branches: dict, sample: int):
        self.at, self.branches, self.sample = at, branches, sample


def blind_trie_order(strings: list[bytes], members: list[int]) -> list[int]:
    """``members`` (places in ``strings``, no string twice) in the strings' order."""
    root: _Node | int = members[0]
    for new in members[1:]:
        text, node = strings[new], root
        while isinstance(node, _Node):
            node = node.branches.get(text[node.at] if node.at < len(text) else -1, node.sample)
        other = strings[node]
        at = common_prefix(text, other)
        above, key, node = None, None, root
        while isinstance(node, _Node) and node.at < at:
            above, key = node, text[node.at]
            node = node.branches[key]
        branch = text[at] if at < len(text) else -1
        if isinstance(node, _Node) and node.at == at:
            node.branches[branch] = new
            continue
        fork = _Node(at, {branch: new, other[at] if at < len(other) else -1: node}, new)
        if above is None:
            root = fork
        else:
            above.branches[key] = fork
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Node):
            stack.extend(node.branches[key] for key in sorted(node.branches, reverse=True))
        else:
            order.append(node)
    return order


def deep_shallow_order(strings: list[bytes]) -> list[int]:
    """The order of distinct strings of at least ``SHALLOW_BYTES`` each."""
    if not strings:
        return []
    heads = np.frombuffer(b"".join(s[:SHALLOW_BYTES] for s in strings), ">u8")
    words = heads.reshape(len(strings), -1)
    order = np.lexsort(words.T[::-1])
    parts = np.flatnonzero((words[order[1:]] != words[order[:-1]]).any(axis=1)) + 1
    out: list[int] = []
    for group in np.split(order, parts):
        out += blind_trie_order(strings, group.tolist()) if len(group) > 1 else group.tolist()
    return out
