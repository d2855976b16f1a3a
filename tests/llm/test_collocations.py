"""Phrase mining against plain counting.  All texts here are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from gridframe.llm import collocations
from gridframe.llm.shingles import mix

SCHEMA = "text string, lang string, phrase string, a int"


def plain_collocations(rows, top):
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            cut = [w for w in re.split(r"[ \t]+", piece) if w]
            words[lang] += len(cut)
            for n in (1, 2, 3):
                counts[lang].update(tuple(cut[i:i + n]) for i in range(len(cut) - n + 1))
    result = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= 10}
        around = defaultdict(int)
        for p, a in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    around[part] = max(around[part], a)
        found = []
        for p, a in frequent.items():
            if len(p) == 2 and around[p] and 100 * around[p] >= 50 * a:
                continue
            score, _, left, right = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]])
                                        for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


def sample_rows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(30)] + ["New", "york", "été", "the"]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary, [1] * 33 + [40], k=rng.randint(0, 60))
        words += rng.choice([["new", "york", "CITY"], ["new york"], ["a b", "été"], [".", "york"], []])
        rows.append((rng.choice([" ", "  ", "\t", ", ", "\n", " "]).join(words), rng.choice(["en", None, "und", "fr", ""])))
    return [*rows, *rows[:20], (None, "en"), ("", None), ("word " * 3000, "de"), ("x y " * 40 + "\x00", "long")]


def test_permutation_is_undone():
    values = np.random.default_rng(1).integers(0, 1 << 63, 1000).astype(np.uint64)
    assert (collocations.unmix(mix(values)) == values).all()


def test_filters_give_back_what_they_counted():
    rng = np.random.default_rng(2)
    for range_bits in (0, 1, 5):
        values, merged = [rng.integers(0, 900, n).astype(np.uint64) << np.uint64(40) for n in (1, 700, 4000)], {}
        for part in values:
            counters = collocations.QuotientFilter()
            counters.add(part)
            for row in counters.segments(range_bits).to_pylist():
                merged.setdefault(row["range"], collocations.QuotientFilter()).load(row, range_bits)
        found = {}
        for counters in merged.values():
            keys, counts = counters.merge()
            found |= dict(zip(collocations.unmix(keys).tolist(), counts.tolist(), strict=True))
        assert found == Counter(np.concatenate(values).tolist())


def test_phrases_equal_plain_counts(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    for top, listed in ((2000, 1 << 20), (7, 12), (2000, 0)):
        found = sorted(map(tuple, collocations.find_collocations(docs, top, listed).collect()))
        assert found == plain_collocations(rows, top)


def test_large_counts_are_scored_exactly(spark):
    a, left, right = 9_999_999_999, 10_000_000_019, 9_999_999_999
    known = spark.createDataFrame([([1], "so", "en", left), ([2], "long", "en", right)],
                                  "phrase array<long>, text string, lang string, a long")
    row = collocations._scored(spark.createDataFrame([([1, 2], a)], "phrase array<long>, a long"), known).first()
    assert row.score == 10**6 * a * a // (left * right)


def test_no_texts_give_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
