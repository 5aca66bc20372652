"""Spelling variants against a comparison of all words."""

import random

import pytest

from churnlens.llm import spelling


def edits(a, b):
    """Whether b is a with one letter replaced, inserted or deleted."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("shard_words", [1 << 14, 20])
def test_equals_comparing_all_words(spark, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "_SHARD_WORDS", shard_words)
    monkeypatch.setattr(spelling, "_LEAF", 4)
    rng = random.Random(3)
    counts = {"".join(rng.choices("abcé", k=rng.randint(4, 7))): rng.choice([3, 3, 5, 12, 40, 90]) for _ in range(400)}
    counts["a" * 3000] = 4  # made up: a run of letters without blanks, and its near word
    counts["a" * 3001] = 9
    words = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == expected(counts)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_counts_words(documents):
    docs = documents((1, "Straße ÉTUDE étude Étude abc"), (1, None), (None, "straße, STRAßE! ab"), (3, ""), near="x", n="y")
    found = spelling.count_words(docs, min_count=1).collect()
    assert {tuple(r) for r in found} == {("straße", 3), ("étude", 1), ("Étude", 2)}  # only A-Z are lower-cased
