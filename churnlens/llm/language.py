"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a language's sample; the
language that needs the fewest, each weighed by what naming a phrase of its
sample costs, is the text's.  A suffix automaton of the sample gives the longest
match in one step a character.  Phrases end with the word, so the count of a word
is worked out once and remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents and characters that a language is learned from, at most.
SAMPLE_DOCS, SAMPLE_CHARS = 200, 60_000
#: Most picked documents that are sent to every task.
BROADCAST_ROWS = 1_000_000
#: Words that a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Sums for a text are kept side by side in one integer, this many bits each.
_FIELD = 40
UNKNOWN = "und"


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at < 0:
            continue
        to = moves[at][c]
        if length[to] != length[at] + 1:
            clone = len(moves)
            moves.append(dict(moves[to]))
            length.append(length[at] + 1)
            link.append(link[to])
            link[to] = clone
            while at >= 0 and moves[at].get(c) == to:
                moves[at][c] = clone
                at = link[at]
            to = clone
        link[new] = to
    return moves


def phrases(word: str, moves: list[dict[str, int]]) -> int:
    """Number of longest matches that make up a word; an unknown character is one by itself."""
    count, state = 0, 0
    for c in word:
        if c in moves[state]:
            state = moves[state][c]
        else:
            count += state > 0
            state = moves[0].get(c, 0)
            count += state == 0
    return count + (state > 0)


class _Parsed(dict):
    """For each word as written its phrases in every language and, last, its letters."""

    def __init__(self, automata: list[list[dict[str, int]]]) -> None:
        self.automata = automata

    def __missing__(self, written: str) -> int:
        word = "".join(filter(str.isalpha, written))
        total = len(word)
        for moves in self.automata:
            total = total << _FIELD | (phrases(f" {word} ", moves) if word else 0)
        if len(self) >= REMEMBERED:
            self.clear()
        self[written] = total
        return total


@dataclass
class Languages:
    """Names, the automaton of each and the bits that name a phrase in it."""

    names: list[str]
    automata: list[list[dict[str, int]]]
    bits: list[float]

    def identify(self, texts: Iterator[str | None], parsed: _Parsed) -> Iterator[tuple[str, float]]:
        """Language and certainty: the runner-up's share of the bits that it and the best need."""
        for text in texts:
            total = sum(map(parsed.__getitem__, (text or "").lower().split()))
            counts = [(total >> _FIELD * i) & (1 << _FIELD) - 1 for i in range(len(self.names))][::-1]
            if not self.names or not total:
                yield UNKNOWN, 0.0
                continue
            needed = sorted((count * bits, name) for count, bits, name in zip(counts, self.bits, self.names))
            yield needed[0][1], needed[1][0] / (needed[0][0] + needed[1][0]) if len(needed) > 1 else 1.0


def learn_languages(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> Languages:
    """Learn from rows with doc_id, text and lang, by language at most ``docs`` documents and ``chars``
    characters of different words, chosen by a hash of doc_id.  Rows without lang or text teach nothing."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    # Spark keeps the first rows of each language in every task before it deals them out by language.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = (known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= docs)
              .select("doc_id", "lang", "rank").checkpoint())
    if picked.count() <= BROADCAST_ROWS:  # then the texts needn't move to be picked
        picked = F.broadcast(picked)
    words: dict[str, dict[str, None]] = {}
    for row in known.select("doc_id", "lang", "text").join(picked, ["doc_id", "lang"]).orderBy("lang", "rank").toLocalIterator():
        own = words.setdefault(row["lang"], {})
        for written in row["text"].lower().split():
            own[f" {''.join(filter(str.isalpha, written))} "] = None
    names = sorted(words)
    samples = []
    for name in names:
        sample, size = [], 0
        for word in words[name]:
            size += len(word)
            if size > chars:
                break
            sample.append(word)
        samples.append("\n".join(sample))
    return Languages(names, [suffix_automaton(s) for s in samples], [log2(len(s) + 2) for s in samples])


def identify_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` of every document; texts without a letter are ``und``, score 0."""
    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parsed = _Parsed(languages.automata)
        for texts in batches:
            yield pd.DataFrame(list(languages.identify(iter(texts), parsed)), columns=["lang_pred", "score"])
    return docs.select("doc_id", identified.asNondeterministic()("text").alias("r")).select("doc_id", "r.*")
