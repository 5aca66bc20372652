"""Stupid-backoff scores of documents under a bigram model of the whole corpus.

S(w | u) = c(u w) / c(u) where the corpus has the pair elsewhere, else 0.4 times
the share of w among all words.  A pair's own occurrences in the document are left
out of its counts, else a document would vouch for itself.

A table counts every word by a 64-bit hash.  Its more frequent words, a bounded
number, go to every task; each rarer word has a home partition that gets all pairs
with it and so counts it exactly.  Pairs of listed words are partitioned by a hash.
Pairs of two very frequent words, which would crowd a partition, are counted with
the words.  Pairs are scored where they are counted, and summed per document.
Documents' pairs and sums travel in packed arrays, one row for each batch and
partition, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import bounded_sample

BACKOFF = 0.4
#: A word that is at least one in so many words is listed in every task; these are no more than that.
LISTED = 1 << 20
#: Words whose pairs are counted apart, chosen from a sample of documents.
FREQUENT, SAMPLE_DOCS = 1024, 1000
#: Words of the corpus for each partition of pairs.
PARTITION_WORDS = 1_200_000
#: Characters of text whose pairs are packed together.
PACKED_CHARS = 4_000_000
#: Stands for a null doc_id in packed arrays.
_NO_ID = np.iinfo(np.int64).min
#: Words are coded by their place in the list, rarer ones by their hash with this bit set.
_RARE = np.uint64(1 << 63)
#: Code of what comes before a document's first word.
_START = np.uint64((1 << 32) - 1)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words, parted by ASCII white space, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _place(hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Place of each hash in a sorted array, else -1."""
    if not len(among):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(among, hashes), len(among) - 1)
    return np.where(among[at] == hashes, at, -1)


@dataclass
class WordCounts:
    """``listed``: sorted hashes of the more frequent words. ``counts``: theirs, and 0 at the end.
    ``top``: their places among the most frequent words, else -1, and -1 at the end.
    ``pairs``: counts of pairs of the most frequent words. ``words``: number of all words."""

    listed: np.ndarray
    counts: np.ndarray
    top: np.ndarray
    pairs: np.ndarray
    words: int

    def log_scores(self, first: np.ndarray, second: np.ndarray, pair: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Log of S for pairs counted ``pair`` times in the corpus and ``own`` times in the document,
        of words counted ``first`` and ``second`` times."""
        others = pair - own
        lower = np.maximum(second - own, BACKOFF) * BACKOFF / self.words
        return np.log(np.where(others > 0, others / np.maximum(first - own, 1), lower))


def count_words(docs: DataFrame, frequent: int = FREQUENT, listed: int = LISTED) -> WordCounts:
    """Count all words, and the pairs of the most frequent ones, in one pass."""
    seen: dict[int, int] = {}
    for row in bounded_sample(docs.select("doc_id", "text"), SAMPLE_DOCS, "doc_id").toLocalIterator():
        for h, n in zip(*np.unique(word_hashes(row["text"]), return_counts=True)):
            seen[int(h)] = seen.get(int(h), 0) + int(n)
    top = np.sort(np.array(sorted(seen, key=lambda h: (-seen[h], h))[:frequent], np.uint64))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(len(top) ** 2, np.int64)
        for batch in _cut(batches):
            texts = [word_hashes(text) for text in batch["text"]]
            for hashes in texts:
                at = _place(hashes, top)
                both = (at[:-1] >= 0) & (at[1:] >= 0)
                np.add.at(pairs, at[:-1][both] * len(top) + at[1:][both], 1)
            words, n = np.unique(np.concatenate(texts), return_counts=True)
            yield pd.DataFrame({"pair": False, "key": words.view(np.int64), "n": n})
        yield pd.DataFrame({"pair": True, "key": np.flatnonzero(pairs), "n": pairs[pairs > 0]})

    table = (docs.select("text").mapInPandas(count, "pair boolean, key long, n long")
             .groupBy("pair", "key").agg(F.sum("n").alias("n")).checkpoint())
    words = table.where(~F.col("pair")).agg(F.sum("n")).first()[0] or 0
    kept = table.where(F.col("pair") | (F.col("n") * listed >= words) | F.col("key").isin(top.view(np.int64).tolist())).toArrow()
    pair, key, n = (kept[c].to_numpy() for c in ("pair", "key", "n"))
    pairs = np.zeros(len(top) ** 2, np.int64)
    pairs[key[pair]] = n[pair]
    hashes, n = key[~pair].view(np.uint64), n[~pair]
    order = np.argsort(hashes)
    return WordCounts(hashes[order], np.append(n[order], 0), np.append(_place(hashes[order], top), -1),
                      pairs.reshape(len(top), len(top)), max(words, 1))


def _packed(to: np.ndarray, arrays: dict[str, np.ndarray], key: str) -> pd.DataFrame:
    """One row for each value of ``to``, with the arrays' entries that go there."""
    order = np.argsort(to, kind="stable")
    values, starts = np.unique(to[order], return_index=True)
    ends = [*starts[1:], len(to)]
    return pd.DataFrame({key: values} | {name: [x[order[a:b]].tobytes() for a, b in zip(starts, ends)]
                                         for name, x in arrays.items()})


def _unpacked(column: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x, kind) for x in column if x)])


def _mixed(keys: np.ndarray) -> np.ndarray:
    """24 well-mixed bits of each key."""
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of about ``PACKED_CHARS`` characters, which bounds the memory that their pairs take."""
    for batch in batches:
        for _, part in batch.groupby(batch["text"].str.len().fillna(0).astype("int64").cumsum() // PACKED_CHARS):
            yield part


def _home(codes: np.ndarray, partitions: int) -> np.ndarray:
    return _mixed(codes) % partitions


def _deal(batches: Iterator[pd.DataFrame], counts: WordCounts, partitions: int) -> Iterator[pd.DataFrame]:
    """Pack the pairs of each batch by partition; one row also carries what needs no pair table.

    A pair of two rare words goes to the homes of both.
    """
    for batch in _cut(batches):
        ids = batch["doc_id"].fillna(_NO_ID).astype("int64").to_numpy()
        firsts, seconds = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        docs, owns = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        sizes, sums = np.zeros(len(batch), np.int64), np.zeros(len(batch))
        for i, text in enumerate(batch["text"]):
            hashes = word_hashes(text)
            sizes[i] = len(hashes)
            if not len(hashes):
                continue
            words, at = np.unique(hashes, return_inverse=True)
            place = _place(words, counts.listed)
            code, count, top = np.where(place >= 0, place.astype(np.uint64), words | _RARE), counts.counts[place], counts.top[place]
            pair, own = np.unique(at[:-1] * len(words) + at[1:], return_counts=True)
            one, two = np.divmod(pair, len(words))
            known = (top[one] >= 0) & (top[two] >= 0)
            a, b, n = one[known], two[known], own[known]
            sums[i] = n @ counts.log_scores(count[a], count[b], counts.pairs[top[a], top[b]], n)
            first, second, own = code[one[~known]], code[two[~known]], own[~known]
            if place[at[0]] >= 0:
                sums[i] += np.log(max(count[at[0]] - 1, BACKOFF) / counts.words)
            else:
                first, second, own = np.append(first, _START), np.append(second, code[at[0]]), np.append(own, 1)
            firsts.append(first)
            seconds.append(second)
            owns.append(own.astype(np.int32))
            docs.append(np.full(len(own), ids[i]))
        first, second, doc, own = map(np.concatenate, (firsts, seconds, docs, owns))
        listed = (first < _RARE) & (second < _RARE)
        pair = first[listed] << np.uint64(32) | second[listed]
        yield _packed(_home(pair, partitions), {"pairs": pair, "docs": doc[listed], "owns": own[listed]}, "partition")
        first, second, doc, own = (x[~listed] for x in (first, second, doc, own))
        home, other = _home(np.where(first < _RARE, second, first), partitions), _home(second, partitions)
        again = np.flatnonzero((first >= _RARE) & (second >= _RARE) & (home != other))
        both = np.append(np.arange(len(home)), again)
        yield _packed(np.append(home, other[again]), {"firsts": first[both], "seconds": second[both], "docs": doc[both],
                                                      "owns": own[both]}, "partition")
        yield pd.DataFrame({"partition": [int(abs(ids[0])) % partitions], "docs": [ids.tobytes()], "words": [sizes.tobytes()],
                            "logs": [sums.tobytes()]}) if len(ids) else pd.DataFrame()


def _pair_logs(part: pd.DataFrame, counts: WordCounts, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and summands of the pairs dealt to a partition."""
    listed, rare = part[part["pairs"].notna()], part[part["firsts"].notna()]
    pair, first, second = (_unpacked(x, np.uint64) for x in (listed["pairs"], rare["firsts"], rare["seconds"]))
    key = np.append(pair, first * np.uint64(0x9E3779B97F4A7C15) + second | _RARE)
    first, second = np.append(pair >> np.uint64(32), first), np.append(pair & _START, second)
    doc, own = (np.append(_unpacked(listed[c], kind), _unpacked(rare[c], kind)).astype(np.int64)
                for c, kind in (("docs", np.int64), ("owns", np.int32)))
    _, at = np.unique(key, return_inverse=True)
    total = np.bincount(at, own).astype(np.int64)[at]
    total[first == _START] = 1  # no word before it: only the word's own count tells
    # Every occurrence of a word that is at home here is the second of a pair here.
    words, at = np.unique(second[second >= _RARE], return_inverse=True)
    n = np.append(np.bincount(at, own[second >= _RARE]), 0).astype(np.int64)

    def count(codes: np.ndarray) -> np.ndarray:
        out, far = np.zeros(len(codes), np.int64), codes >= _RARE
        out[far] = n[_place(codes[far], words)]
        near = ~far & (codes != _START)
        out[near] = counts.counts[codes[near].astype(np.int64)]
        return out

    logs = own * counts.log_scores(count(first), count(second), total, own) - np.where(first == _START, np.log(BACKOFF), 0)
    # Of a pair's two homes, the one counts that knows the word its score needs.
    needed = np.where(total > own, first, second)
    here = (first < _RARE) | (second < _RARE) | (_home(needed, partitions) == int(part["partition"].iloc[0]))
    return doc[here], logs[here]


def score_documents(docs: DataFrame, counts: WordCounts | None = None) -> DataFrame:
    """doc_id, ``n_words`` and ``score``, the mean natural log of S for each word.

    Documents without a word score null.  Rows that repeat a doc_id are one
    document, and so are those with a null doc_id.
    """
    counts = counts or count_words(docs)
    partitions = -(-counts.words // PARTITION_WORDS)
    dealt = {"partition": "int"} | dict.fromkeys(["pairs", "firsts", "seconds", "docs", "owns", "words", "logs"], "binary")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _deal(batches, counts, partitions):
            yield part.reindex(columns=list(dealt))

    def score(part: pd.DataFrame) -> pd.DataFrame:
        ready = part[part["words"].notna()]
        docs, logs = _pair_logs(part, counts, partitions)
        ids, at = np.unique(np.append(docs, _unpacked(ready["docs"], np.int64)), return_inverse=True)
        words = np.append(np.zeros(len(docs), np.int64), _unpacked(ready["words"], np.int64))
        logs = np.append(logs, _unpacked(ready["logs"], np.float64))
        return _packed(_mixed(ids) % partitions, {"docs": ids, "words": np.bincount(at, words).astype(np.int64),
                                                  "logs": np.bincount(at, logs)}, "range")

    def add(part: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(_unpacked(part["docs"], np.int64), return_inverse=True)
        return pd.DataFrame({"doc_id": ids, "n_words": np.bincount(at, _unpacked(part["words"], np.int64)).astype(np.int64),
                             "log_score": np.bincount(at, _unpacked(part["logs"], np.float64))})

    known = F.when(F.col("doc_id") != int(_NO_ID), F.col("doc_id"))
    return (docs.select("doc_id", "text").mapInPandas(deal, ", ".join(f"{c} {t}" for c, t in dealt.items()))
            .groupBy("partition").applyInPandas(score, "range int, docs binary, words binary, logs binary")
            .groupBy("range").applyInPandas(add, "doc_id long, n_words long, log_score double")
            .select(known.alias("doc_id"), "n_words",
                    F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("score")))
