"""Quality rules judged together by an isolation forest.

Each text gives a few rule statistics.  Fixed rules reject what is too short or
mostly repeats itself.  The rest is judged by how quickly random splits of the
statistics isolate a text from good ones: the fewer splits, the odder it is.
Labelled rows set how odd a text may be.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import bounded_sample

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct")
TREES, TREE_ROWS = 100, 256
#: Labelled rows that the forest and its threshold are fitted to, at most.
FIT_ROWS = 20_000
#: The threshold may reject at most this share of the good labelled rows.
GOOD_LOST = 0.005


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in STATISTICS, over the whole text; null counts as empty.

    Words are parted by ASCII white space.  n_dup_lines are lines with a word that
    equal an earlier line; n_repeat_words the words in windows of three that occur
    twice or more; n_upper, n_marks and n_distinct the words in capitals, those
    with a mark in front or behind, and the different ones.
    """
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    symbols = sum(raw.count(c) for c in b"#*$%&|<>")
    lines = Counter(x for x in raw.split(b"\n") if x.strip())
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(windows) < n - 2:
        end = 0  # of the words counted so far
        for i, w in enumerate(zip(words, words[1:], words[2:])):
            if windows[w] > 1:
                repeated += i + 3 - max(end, i)
                end = i + 3
    chars = len(text or "") - sum(map(raw.count, b" \t\n\r\v\f"))
    return (n, chars, symbols, lines.total() - len(lines), repeated, sum(map(bytes.isupper, words)),
            sum(1 for w in words if not (w[0] > 127 or w[:1].isalnum()) or w[-1] in b"!%$&*#|"), len(set(words)))


def shape(stats: np.ndarray) -> np.ndarray:
    """Statistics as rates that don't depend on the length of a text."""
    words = np.maximum(stats[:, :1], 1)
    rates = stats[:, [1, 2, 4, 5, 6, 7]] / words
    rates[:, 5] = np.log(rates[:, 5] * words[:, 0] ** 0.5 + 1e-9)  # different words grow with the root of all words
    return np.column_stack([rates, np.log1p(stats[:, 3])])


@dataclass
class Forest:
    """Trees as arrays: feature (-1 at a leaf), split, left child (the right one follows), path length."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    limit: float = 1.0

    def oddness(self, points: np.ndarray) -> np.ndarray:
        """From 0 to 1; about 0.5 for ordinary points."""
        total = np.zeros(len(points))
        for feature, split, left, length in self.trees:
            at = np.zeros(len(points), int)
            while (inner := np.flatnonzero(feature[at] >= 0)).size:
                node = at[inner]
                at[inner] = left[node] + (points[inner, feature[node]] > split[node])
            total += length[at]
        return 2.0 ** (-total / len(self.trees) / _usual_path(TREE_ROWS)) if self.trees else np.zeros(len(points))


def _usual_path(n: int) -> float:
    """Mean path to a row in a random search tree of n rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(points: np.ndarray, margin: np.ndarray, seed: int = 11) -> Forest:
    """Random trees, each over at most TREE_ROWS points.

    Splits are drawn up to ``margin`` beyond the points, so a value that none of
    them has ends in an empty leaf, even where all of them are alike.
    """
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(TREE_ROWS)))
    trees = []
    for _ in range(TREES if len(points) else 0):
        nodes: list[list[float]] = [[-1, 0, 0, 0]]
        todo = [(0, points[rng.permutation(len(points))[:TREE_ROWS]], 0)]
        while todo:
            at, rows, level = todo.pop()
            low, high = (rows.min(0) - margin, rows.max(0) + margin) if len(rows) else (margin, margin)
            varied = np.flatnonzero(high > low)
            if level == depth or len(rows) < 2 or not len(varied):
                nodes[at][3] = level + _usual_path(len(rows))
                continue
            feature = int(rng.choice(varied))
            split = rng.uniform(low[feature], high[feature])
            nodes[at][:3] = [feature, split, len(nodes)]
            right = rows[:, feature] > split
            todo += [(len(nodes), rows[~right], level + 1), (len(nodes) + 1, rows[right], level + 1)]
            nodes += [[-1, 0, 0, 0], [-1, 0, 0, 0]]
        columns = np.array(nodes).T
        trees.append((columns[0].astype(int), columns[1], columns[2].astype(int), columns[3]))
    return Forest(trees)


def fails_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def statistics_of(text: Column) -> Column:
    """Struct of the statistics of a text."""
    @F.pandas_udf(", ".join(f"{c} long" for c in STATISTICS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=list(STATISTICS), dtype="int64")
    return counted.asNondeterministic()(text)


def learn_forest(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Forest:
    """Fit to documents with labels (doc_id, quality: 1 good, 0 bad), at most ``rows`` by a hash of doc_id.

    The forest learns what good rows look like.  Its limit is the oddness that
    tells most bad rows at the price of few good ones.  Without good rows nothing
    is odd.
    """
    chosen = bounded_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), rows, "doc_id")
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``rows`` rows at most
              .select("quality", statistics_of(F.col("text")).alias("s")).select("quality", "s.*").toPandas())
    stats, good = sample[list(STATISTICS)].to_numpy(), sample["quality"].to_numpy() == 1
    judged = (stats[:, 0] >= MIN_WORDS) & (100 * stats[:, 4] <= MAX_REPEAT_PERCENT * stats[:, 0])
    points, good = shape(stats[judged]), good[judged]
    forest = grow_forest(points[good], np.ptp(points, axis=0) / 4 if len(points) else None)
    if not good.any():
        return forest
    oddness = forest.oddness(points)
    cuts = np.unique(oddness[good])[-max(1, int(GOOD_LOST * good.sum())):]
    gain = [((oddness > c) & ~good).sum() - ((oddness > c) & good).sum() for c in cuts]
    forest.limit = float(cuts[int(np.argmax(gain))])
    return forest


def judge(docs: DataFrame, forest: Forest) -> DataFrame:
    """doc_id, the statistics, ``base_failed`` (fixed rules), ``oddness`` and ``kept`` of every document."""
    @F.pandas_udf(", ".join(f"{c} long" for c in STATISTICS) + ", oddness double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            stats = np.array([statistics(t) for t in texts], np.int64).reshape(-1, len(STATISTICS))
            yield pd.DataFrame(stats, columns=list(STATISTICS)).assign(oddness=forest.oddness(shape(stats)))
    return (docs.select("doc_id", judged.asNondeterministic()("text").alias("s")).select("doc_id", "s.*")
            .withColumn("base_failed", fails_rules(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("oddness") <= forest.limit)))
