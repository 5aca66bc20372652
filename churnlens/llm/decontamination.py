"""Search of a corpus for benchmark passages, also paraphrased ones.

Benchmark passages become TF-IDF vectors, with document counts over the whole
corpus outside the passages' own occurrences, and a randomised SVD of their matrix gives a space of few dimensions.
Every window of every document is folded into that space; the passages of high
cosine are candidates, and those of common words wherever a run of them stands.  A candidate counts as a leak when a longest common
subsequence finds enough of the passage's telling words in order; below a clear
majority the end of the passage, its answer, must be there as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a half window; windows overlap by half.
HALF = 20
#: Longer passages are looked for in pieces, as a window holds too little of them.
PIECE = 3 * HALF
#: Dimensions of the latent space, and columns that hashed words share.
RANK, COLUMNS = 64, 1 << 15
MIN_COSINE = 0.45
#: Share of a passage's telling words found in order: enough, and enough with the answer.
SURE, LIKELY = 0.75, 0.5
#: Fewer telling words than this aren't enough; of all words then so many must be found.
FEWEST, PLAIN = 5, 0.9
#: A window with fewer of them can't be the best part of such a match.
LEAST = 0.2
#: Benchmark passages that one pass over the documents looks for.
ITEMS_A_PASS = 20_000
#: A word in more than this share of the documents tells nothing and hardly weighs.
COMMON = 0.02
#: Words of a run that makes a passage of common words a candidate.  A passage found to ``PLAIN`` has such a run.
RUN = 5

_APART = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words as UTF-8, parted at anything in ASCII but letters and digits."""
    return (text or "").lower().encode().translate(_APART).split()


def _runs(ids: np.ndarray, *steps: int) -> np.ndarray:
    """A 64-bit key for each place, of the ids there and so many places on."""
    size = max(len(ids) - max(steps), 0)
    key = ids[:size].astype(np.uint64)
    for step in steps:
        key = (key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + ids[step:step + size].astype(np.uint64)
    return key


class _Keys:
    """A set of 64-bit keys; a table of bits spares most searches."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._cell(self.keys)] = True

    @staticmethod
    def _cell(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(42)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the keys in the set stand."""
        at = np.flatnonzero(self.maybe[self._cell(keys)])
        if not len(at):
            return at
        near = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        return at[self.keys[near] == keys[at]]


#: Three words within four, in order: what a copy keeps though one word in three is replaced.
_TRIPLES = (1, 2), (1, 3), (2, 3)


def _own_triples(passages: list[list[int]]) -> _Keys:
    """Triples of words that only one passage has.  What several share is common speech."""
    each = [np.unique(np.concatenate([_runs(np.array(ws), *steps) for steps in _TRIPLES])) for ws in {*map(tuple, passages)}]
    keys, n = np.unique(np.concatenate(each), return_counts=True)
    return _Keys(keys[n == 1])


@dataclass
class Passages:
    """What a task needs to search for a set of benchmark passages."""

    items: list
    words: list[list[bytes]]
    terms: dict[bytes, int]
    idf: np.ndarray
    telling: np.ndarray
    basis: np.ndarray

    def __post_init__(self) -> None:
        self.fold = (self.basis[[zlib.crc32(t) % COLUMNS for t in self.terms]] * self.idf[:, None]).astype(np.float32)
        ids = [[self.terms[w] for w in ws] for ws in self.words]
        pieces = [(i, piece) for i, ws in enumerate(ids) for piece in np.array_split(ws, -(-len(ws) // PIECE))]
        latent = np.array([self.fold[piece].sum(0) for _, piece in pieces], np.float32)
        self.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        self.item_of = np.array([i for i, _ in pieces])
        self.piece_needed = np.array([self.telling[piece].sum() for _, piece in pieces])
        picked = [[t for t in ws if self.telling[t]] for ws in ids]
        self.needed = np.array([len(p) for p in picked])
        # Too few telling words prove nothing: then all words must be there, nearly in full.
        self.plain = self.needed < FEWEST
        picked = [ws if plain else p for ws, p, plain in zip(ids, picked, self.plain)]
        self.fold_and_count = np.hstack([self.fold, self.telling[:, None]]).astype(np.float32)
        self.whole = [_masks(p) for p in picked]
        self.answer = [_masks(p[-max(1, len(p) // 4):]) for p in picked]
        self.runs: dict[int, dict[int, list[int]]] = {}  # by length and key, the passages of common words
        for item in np.flatnonzero(self.plain):
            size = min(RUN, len(ids[item]))
            for key in {*_runs(np.array(ids[item]), *range(1, size)).tolist()} if size > 1 else {ids[item][0]}:
                self.runs.setdefault(size, {}).setdefault(key, []).append(int(item))
        self.run_keys = {size: _Keys(np.array([*runs], np.uint64)) for size, runs in self.runs.items()}

    def found_in(self, text: str | None) -> list:
        """The items that a text holds, in their order."""
        words = words_of(text)
        ids = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int32, len(words))
        places = np.flatnonzero(ids >= 0)
        if not len(places):
            return []
        half, starts = np.unique(places // HALF, return_index=True)
        halves = np.zeros((len(words) // HALF + 2, self.fold.shape[1] + 1), np.float32)
        halves[half] = np.add.reduceat(self.fold_and_count[ids[places]], starts)
        windows, telling = np.split(halves[:-1] + halves[1:], [-1], axis=1)
        cosine = windows @ self.latent.T / np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
        # The cosine of a passage with few telling words drowns in its neighbours' words; these words find it.
        needed = self.piece_needed
        few = self.plain[self.item_of] & (needed > 0)
        near = ((cosine >= MIN_COSINE) & (telling >= LEAST * needed)) | (few & (telling >= LIKELY * needed))
        window, piece = np.nonzero(near)
        hits = {*zip(window.tolist(), self.item_of[piece].tolist())}
        for size, keys in self.run_keys.items():
            run = _runs(ids[places], *range(1, size)) if size > 1 else ids[places].astype(np.uint64)
            for at in keys.places(run):
                hits.update((int(places[at]) // HALF, item) for item in self.runs[size][int(run[at])])
        found: set[int] = set()
        for window, item in sorted(hits):
            if item not in found:
                reach = len(self.words[item])
                region = ids[max(0, window * HALF - reach):(window + 2) * HALF + reach]
                if self._holds(item, region[region >= 0].tolist()):
                    found.add(item)
        return [self.items[i] for i in sorted(found)]

    def _holds(self, item: int, region: list[int]) -> bool:
        share = _common(self.whole[item], region)
        if self.plain[item]:
            return share >= PLAIN
        return share >= SURE or share >= LIKELY and _common(self.answer[item], region) >= LIKELY


def _masks(ids: list[int]) -> tuple[int, dict[int, int]]:
    masks: dict[int, int] = {}
    for i, t in enumerate(ids):
        masks[t] = masks.get(t, 0) | 1 << i
    return len(ids), masks


def _common(passage: tuple[int, dict[int, int]], region: list[int]) -> float:
    """Length of the longest common subsequence, as a share of the passage.  Bit i of ``rest`` is
    cleared when one more word of the passage is matched at i."""
    size, masks = passage
    full = rest = (1 << size) - 1
    for t in region:
        if t in masks:
            hit = rest & masks[t]
            rest = ((rest + hit) | (rest - hit)) & full
    return 1 - rest.bit_count() / size


def _document_counts(docs: DataFrame, terms: dict[bytes, int], passages: list[list[bytes]]) -> np.ndarray:
    """For each term the number of documents with it, and at the end the number of documents.

    Words in the order of a passage don't count: else a passage that is copied
    often would seem to be common speech.
    """
    own = _own_triples([[terms[w] for w in ws] for ws in passages])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text)
                ids = np.fromiter(map(terms.get, words, repeat(-1)), np.int64, len(words))
                ids = ids[ids >= 0]
                copied = np.zeros(len(ids), bool)
                for steps in _TRIPLES:
                    at = own.places(_runs(ids, *steps))
                    for step in (0, *steps):
                        copied[at + step] = True
                total[np.unique(ids[~copied])] += 1
            total[-1] += len(batch)
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(len(terms) + 1, np.int64)
    for r in docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        out[r[0]] = r[1]
    return out


def latent_basis(passages: DataFrame, terms: dict[bytes, int], idf: np.ndarray, rank: int = RANK,
                 rounds: int = 3) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, by subspace iteration from a random start.

    Tasks multiply their rows with the current subspace and send back sums of a
    fixed size, ``COLUMNS`` by ``rank``; the matrix itself is never gathered.
    """
    column = np.array([zlib.crc32(t) % COLUMNS for t in terms])
    used = np.unique(column)
    place = np.searchsorted(used, column)
    space = np.linalg.qr(np.random.default_rng(7).standard_normal((len(used), min(rank, len(used)))))[0]
    rows = passages.select("text").repartition(4)
    for _ in range(rounds):
        def multiply(batches: Iterator[pd.DataFrame], space: np.ndarray = space) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(space)
            for batch in batches:
                for text in batch["text"]:
                    ids = np.array([terms[w] for w in words_of(text)], int)
                    np.add.at(total, place[ids], idf[ids, None] * (idf[ids] @ space[place[ids]])[None, :])
            yield pd.DataFrame({"total": [total.tobytes()]})

        parts = rows.mapInPandas(multiply, "total binary").collect()
        space = np.linalg.qr(sum(np.frombuffer(p[0]).reshape(space.shape) for p in parts))[0]
    basis = np.zeros((COLUMNS, space.shape[1]), np.float32)
    basis[used] = space
    return basis


def prepare(docs: DataFrame, benchmark: DataFrame) -> list[Passages]:
    """Searchable passages, in sets of at most ``ITEMS_A_PASS``.  Passages without a word are left out."""
    passes = -(-benchmark.count() // ITEMS_A_PASS)
    out = []
    for i in range(passes):
        part = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        rows = [(r[0], w) for r in part.orderBy("item_id", "text").collect() if (w := words_of(r[1]))]
        if not rows:
            continue
        terms = {t: k for k, t in enumerate(sorted({w for _, ws in rows for w in ws}))}
        counts = _document_counts(docs, terms, [r[1] for r in rows])
        telling = counts[:-1] <= np.maximum(COMMON * counts[-1], 3)
        idf = np.where(telling, np.log((counts[-1] + 1) / (counts[:-1] + 1)), 0) + 0.01
        out.append(Passages([r[0] for r in rows], [r[1] for r in rows], terms, idf, telling,
                            latent_basis(part, terms, idf)))
    return out


def leaked_items(text: Column, passages: Passages) -> Column:
    """The item_ids of the passages that a text holds; empty for null and clean texts."""
    @F.pandas_udf("array<long>")
    def items(texts: pd.Series) -> pd.Series:
        return pd.Series([passages.found_in(t) for t in texts], dtype=object)
    return items.asNondeterministic()(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark passage found in it: doc_id, item_id."""
    found = F.array().cast("array<long>")
    for passages in prepare(docs, benchmark):
        found = F.concat(found, leaked_items(F.col("text"), passages))
    return docs.select("doc_id", found.alias("items")).select("doc_id", F.explode("items").alias("item_id"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for passages in prepare(docs, benchmark):
        docs = docs.where(F.size(leaked_items(F.col("text"), passages)) == 0)
    return docs
