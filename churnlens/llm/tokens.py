"""Token counts of greedy longest-match tokenisation in linear time.

The vocabulary becomes a trie with failure links.  Where a match can't go on, the
link leads to the node for what remains once the longest tokens are taken off the
front, and a number stored with the node says how many tokens that takes off.
Every byte is read once, and no token is ever built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are parted before tokens are matched: words with the blank before them, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts that a task remembers before it starts afresh.
REMEMBERED = 400_000


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@dataclass
class Matcher:
    """``child``: node by 256 * parent + byte. ``fail``: where to go on, -1 if nowhere. ``popped``: tokens taken off."""

    child: dict[int, int]
    fail: list[int]
    popped: list[int]

    def count(self, part: bytes) -> int:
        """Number of tokens; a byte that no token begins with counts as one by itself."""
        child, fail, popped = self.child, self.fail, self.popped
        node = total = 0
        for byte in part:
            while (to := child.get(node << 8 | byte)) is None and node and fail[node] >= 0:
                total += popped[node]
                node = fail[node]
            if to is None:
                total += 1
                to = 0
            node = to
        while node:
            total += popped[node]
            node = fail[node]
        return total


def build_matcher(vocabulary: list[bytes]) -> Matcher:
    """Every single byte that occurs in a token becomes a token too, so a match can always go on."""
    child: dict[int, int] = {}
    parents, ends = [(0, 0)], {0}
    tokens = {*vocabulary, *(bytes([b]) for token in vocabulary for b in token)} - {b""}
    for token in tokens:
        node = 0
        for byte in token:
            key = node << 8 | byte
            if key not in child:
                child[key] = len(parents)
                parents.append((node, byte))
            node = child[key]
        ends.add(node)
    fail, popped = [-1] * len(parents), [0] * len(parents)
    level = [n for n in range(1, len(parents)) if parents[n][0] == 0]
    below: dict[int, list[int]] = {}
    for node in range(1, len(parents)):
        below.setdefault(parents[node][0], []).append(node)
    while level:  # a link leads to a shorter string, so level by level all that it needs is there
        for node in level:
            parent, byte = parents[node]
            if node in ends:
                fail[node], popped[node] = 0, 1
                continue
            at, taken = fail[parent], popped[parent]
            while child.get(at << 8 | byte) is None:
                taken += popped[at]
                at = fail[at]
            fail[node], popped[node] = child[at << 8 | byte], taken
        level = [n for node in level for n in below.get(node, ())]
    return Matcher(child, fail, popped)


class _Counted(dict):
    def __init__(self, matcher: Matcher) -> None:
        self.matcher = matcher

    def __missing__(self, part: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[part] = count = self.matcher.count(part.encode())
        return count


def count_tokens(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """doc_id, ``n_tokens`` and ``n_parts`` of every document; null and empty texts have none."""
    @F.pandas_udf("n_tokens long, n_parts long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parts_of, counts = regex.compile(PATTERN).findall, _Counted(matcher)
        for texts in batches:
            rows = [(sum(map(counts.__getitem__, parts := parts_of(t or ""))), len(parts)) for t in texts]
            yield pd.DataFrame(rows, columns=["n_tokens", "n_parts"], dtype="int64")
    return docs.select("doc_id", counted.asNondeterministic()("text").alias("r")).select("doc_id", "r.*")
