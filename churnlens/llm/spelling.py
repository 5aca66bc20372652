"""Spelling variants: words one edit apart, and the form that each is a variant of.

A word is a vector of letter counts.  Replacing a letter adds one to a count and takes
one from another; inserting or deleting one changes a single count.  K-d trees over
these vectors, one for each length, therefore find all words within an edit: the
search goes down the branches that so few changes can reach and prunes all others.
The top of each tree, fitted to a bounded sample, deals the words out to shards;
each shard searches its own words with a tree of its own.  What a search finds is
then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import bounded_sample, in_small_batches

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as its variant.
RATIO = 2

#: Different words that a task counts before it hands them on.
_HELD = 1 << 18
#: Words that the tops of the trees are fitted to, at most.
_SAMPLE = 1 << 15
#: Words meant for a shard, and for a leaf of a shard's tree.
_SHARD_WORDS, _LEAF = 1 << 14, 64
#: Letters share counters, which can only bring words closer.
_COUNTERS = 64
_CELLS = 1 << 22
_FREE, _SPENT = -1, -2

#: A node: (counter, greatest count of the lower side, lower node, upper node); a leaf: its number.
Node = tuple[int, int, "Node", "Node"] | int


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of the texts and their occurrences ``n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.
    Shorter and rarer ones are left out.  Null texts have none.
    """
    runs = re.compile("[A-Za-zÀ-ÿ]{%d,}" % min_letters)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()

        def table() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.encode().lower() for w in found], "n": list(found.values())})

        for batch in batches:
            for text in batch["text"]:
                found.update(runs.findall(text or ""))
                if len(found) > _HELD:
                    yield table()
                    found.clear()
        yield table()

    return (in_small_batches(docs).select("text").mapInPandas(counted, "word binary, n long")
            .groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _letters(words: np.ndarray) -> np.ndarray:
    """Code points of equally long words, a row for each."""
    return np.array(words, str).view(np.uint32).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(letters), _COUNTERS), np.int32)
    for column in letters.T:
        counts[np.arange(len(letters)), column % _COUNTERS] += 1
    return counts


def _build(points: np.ndarray, leaf: int) -> tuple[Node, list[np.ndarray]]:
    """A tree that halves the points as evenly as it can, down to ``leaf``, and the rows of its leaves."""
    leaves = []

    def grow(rows: np.ndarray) -> Node:
        if len(rows) > leaf:
            here = points[rows]
            middle = np.partition(here, len(rows) // 2, 0)[len(rows) // 2]
            cuts = np.stack([middle - 1, middle])
            uneven = np.abs((here[None] <= cuts[:, None]).mean(1) - 0.5)
            side, counter = np.unravel_index(uneven.argmin(), uneven.shape)
            if uneven[side, counter] < 0.5:
                cut = int(cuts[side, counter])
                low = here[:, counter] <= cut
                return int(counter), cut, grow(rows[low]), grow(rows[~low])
        leaves.append(rows)
        return len(leaves) - 1

    return grow(np.arange(len(points))), leaves


def _search(tree: Node, points: np.ndarray, longer: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The leaves that hold what one edit can make of the points: words ``longer`` by 1, 0 or -1.

    Yields leaf, rows of the points, and whether they lie in that leaf unchanged.
    """
    # The counter that gave or took the letter; _FREE while there is an edit left, _SPENT if there never was.
    added = np.full(len(points), _FREE if longer >= 0 else _SPENT)
    taken = np.full(len(points), _FREE if longer <= 0 else _SPENT)
    todo = [(tree, np.arange(len(points)), added, taken)]
    while todo:
        node, rows, added, taken = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows, (added < 0) & (taken < 0)
            continue
        counter, cut, lower, upper = node
        count = points[rows, counter] + (added == counter) - (taken == counter)
        low, up, down = count <= cut, (count == cut) & (added == _FREE), (count == cut + 1) & (taken == _FREE)
        todo.append((lower, np.concatenate([rows[low], rows[down]]), np.concatenate([added[low], added[down]]),
                     np.concatenate([taken[low], np.full(down.sum(), counter)])))
        todo.append((upper, np.concatenate([rows[~low], rows[up]]),
                     np.concatenate([added[~low], np.full(up.sum(), counter)]), np.concatenate([taken[~low], taken[up]])))


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced, inserted or deleted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    before = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return before + after >= a.shape[1]


def _near_pairs(seekers: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of seekers and of words that are one edit apart; all seekers have one length, all words another or the same."""
    ours, theirs = _letters(seekers), _letters(words)
    points, others = _letter_counts(ours), _letter_counts(theirs)
    odd, other_odd = (np.packbits(p & 1, 1).view(np.uint64).ravel() for p in (points.astype(np.uint8), others.astype(np.uint8)))
    longer = theirs.shape[1] - ours.shape[1]
    tree, leaves = _build(others, _LEAF)
    for leaf, rows, _ in _search(tree, points, longer):
        held = leaves[leaf]
        step = max(1, _CELLS // len(held))
        for i in range(0, len(rows), step):
            some = rows[i:i + step]
            a, b = np.nonzero(np.bitwise_count(odd[some, None] ^ other_odd[None, held]) <= 2)
            a, b = some[a], held[b]
            near = _one_edit(ours[a], theirs[b])
            yield a[near], b[near]


def _nearest(shard: pd.DataFrame) -> pd.DataFrame:
    """Per seeking word of a shard: its near words there, and the most frequent of them."""
    own = shard[shard["own"]].sort_values("word")
    words, counts = own["word"].to_numpy(), own["n"].to_numpy()
    found = []
    for _, seeking in shard.groupby(shard["word"].str.len()):
        seekers, n = seeking["word"].to_numpy(), seeking["n"].to_numpy()
        pairs = list(_near_pairs(seekers, words)) if len(words) else []
        a, b = (np.concatenate([np.empty(0, int), *side]) for side in (zip(*pairs) if pairs else ([], [])))
        order = np.lexsort((b, -counts[b], a))
        first, at, near = np.unique(a[order], return_index=True, return_counts=True)
        best = b[order][at]
        found.append(pd.DataFrame({"word": seekers[first], "n": n[first], "n_near": near, "near": words[best],
                                   "near_n": counts[best]}))
    return pd.concat(found)


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: ``n_near``, the most frequent (``near``), and its count ``near_n``.

    ``words`` has distinct words and their counts ``n``.  Equally frequent near words go by code points.
    """
    sample = pd.Series([r[0] for r in bounded_sample(words.select("word"), _SAMPLE, "word").collect()], dtype=object)
    leaf = max(8, _SHARD_WORDS * len(sample) // max(words.count(), 1))
    trees = {length: _build(_letter_counts(_letters(same.to_numpy())), leaf)[0]
             for length, same in sample.groupby(sample.str.len())}

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["word"].str.len()):
                points = _letter_counts(_letters(same["word"].to_numpy()))
                for longer in (-1, 0, 1):
                    for shard, rows, home in _search(trees.get(length + longer, 0), points, longer):
                        yield same.iloc[rows].assign(length=length + longer, shard=shard, own=home & (longer == 0))

    return (words.select("word", "n").mapInPandas(dealt, "word string, n long, length int, shard int, own boolean")
            .groupBy("length", "shard")
            .applyInPandas(_nearest, "word string, n long, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to.  Each round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = (steps.alias("a").join(steps.alias("b"), F.expr("a.root = b.word"), "left")
                   .select("a.word", F.coalesce("b.root", "a.root").alias("root"), F.col("b.root").isNotNull().alias("moved"))
                   .checkpoint())
        steps = further.drop("moved")
        if further.where("moved").isEmpty():
            return steps


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word with its form and root.

    ``words`` has distinct words and their counts ``n``.  A word's ``form`` is its most
    frequent near word, if that is ``ratio`` times as frequent or more; ``root`` is where
    the forms lead in the end, the word itself if it has none.  Also returns n,
    ``n_near`` (number of near words) and ``form_n``.  Null words are left out.
    """
    words = words.where("word IS NOT NULL").select("word", "n").checkpoint()
    formed = F.col("near_n") >= ratio * F.col("n")
    found = (words.join(near_words(words), "word", "left")
             .select("word", F.when(formed, F.col("near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near_n")).alias("form_n"))
             .checkpoint())
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
