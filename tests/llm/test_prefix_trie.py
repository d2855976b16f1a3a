"""The conversation prefix tree against plain dictionaries.  All chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from gridframe.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations):
    """The expected rows for ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        size = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest())
    return rows


def as_dict(df):
    rows = df.collect()
    found = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


def plain_order(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, _ in sorted(
            rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            conversations[conv_id].append((role or "", text or ""))
    return conversations


def test_two_fattest_number_has_the_most_trailing_zeros():
    for low in range(40):
        for high in range(low + 1, 41):
            assert prefix_trie.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_trie_holds_every_prefix_once():
    rng = random.Random(5)
    for _ in range(200):
        words = ["".join(rng.choices("ab", k=rng.randint(1, 20))) for _ in range(rng.randint(1, 25))]
        trie, expected = prefix_trie.ZFastTrie(), defaultdict(list)
        for i, word in enumerate(words):
            keys = b"".join(hashlib.blake2b(word[:n].encode(), digest_size=16).digest() for n in range(len(word) + 1))
            trie.insert(keys, np.arange(len(word)), 0, (1, i), i)
            for n in range(1, len(word) + 1):
                expected[keys[n * 16:n * 16 + 16]].append((i, n - 1))
        rows = trie.expand().to_pylist()
        found = {np.array([r["one"], r["two"]]).tobytes(): (r["first"], r["second"], r["least"], r["depth"]) for r in rows}
        assert len(rows) == len(found)
        assert found == {key: (len(m), sum(i for i, _ in m), m[0][0], m[0][1]) for key, m in expected.items()}


def test_tree_of_odd_conversations(spark):
    rng = random.Random(7)
    rows = [(c, t, rng.choice(["user", None, "assistant"]), rng.choice(["hi", None, "", "grüß dich"]), "x")
            for c in range(80) for t in range(rng.randint(1, 6))]
    rows += rows[:9]  # repeated rows are turns of their own
    rows += [(81, None, "user", "first"), (81, None, "user", "also first"), (81, -4, "user", "later"), (None, 1, "user", "lost")]
    rows = [(*r, "x")[:5] for r in rows]
    expected = plain_tree(plain_order(rows))
    assert as_dict(prefix_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5))) == expected


def test_long_conversations_span_tasks(spark):
    shared = [("user", f"t{i}") for i in range(2100)]
    talks = {1: shared, 2: shared, 7: shared[:1500] + [("user", "other")] * 900, 9: shared[:1023], 11: shared[:3]}
    rows = [(c, i, *turn, None) for c, turns in talks.items() for i, turn in enumerate(turns)]
    tree = prefix_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA))
    assert as_dict(tree) == plain_tree(talks)


def test_conversations_without_turns_end_at_the_top(spark):
    placed = prefix_trie.place_turns(spark.createDataFrame([(4, 1, "user", "hello", None)], SCHEMA))
    ids = spark.createDataFrame([(3,), (4,), (None,)], "conv_id long")
    talks = {3: [], 4: [("user", "hello")]}
    assert as_dict(prefix_trie.merge_prefixes(placed, ids)) == plain_tree(talks)


def test_no_conversations_give_no_rows(spark):
    assert prefix_trie.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
