"""Toxicity scores from a weighted lexicon found by one automaton pass.

The lexicon is learned from labelled documents: word beginnings that toxic
documents hold far more often than clean ones, weighted by that log ratio.
Texts are folded first, so look-alike letters and digits standing for letters
don't hide a word.  A score is the weight found for the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import bounded_sample, bucket_of

#: Greek and Cyrillic letters that look like Latin ones, and digits and signs used for letters.
LOOKALIKES = dict(zip("авеіјкмнорстухѕαεικνορτυχ013457@$", "abeijkmhopctyxsaeiknoptuxoieastas"))
#: Full-width forms lie at a fixed distance from ASCII.
FOLD = str.maketrans(LOOKALIKES | {chr(c + 0xFEE0): LOOKALIKES.get(chr(c), chr(c)) for c in range(0x21, 0x7F)}
                     | {"​": "", "‍": "", "­": ""})
#: Words added to a text's length, so that one hit in a short text isn't everything.
SMOOTHING = 10.0


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


@dataclass
class Lexicon:
    """``weights``: by word beginning. ``exceptions``: phrases in which a hit doesn't count.
    ``half``: the density that scores 0.5."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    half: float = 1.0

    def densities(self, texts: Iterator[str | None]) -> Iterator[float]:
        """Weight of the hits for each square root of the length in words; null and empty give 0."""
        finder = ahocorasick.Automaton()
        for phrase in self.exceptions:
            finder.add_word(phrase, (len(phrase), 0.0))
        for term, weight in self.weights.items():
            finder.add_word(term, (len(term), weight))
        if len(finder):
            finder.make_automaton()
        for text in texts:
            if not text or not len(finder):
                yield 0.0
                continue
            folded, total = fold(text), 0.0
            hits = [(end - size + 1, -size, weight) for end, (size, weight) in finder.iter(folded)]
            covered = 0
            for start, size, weight in sorted(hits):  # the longest of those that start together
                if start >= covered and (weight == 0 or start == 0 or not folded[start - 1].isalpha()):
                    total += weight
                    covered = start - size
            yield total / (len(folded.split()) + SMOOTHING) ** 0.5 if total else 0.0

    def score(self, text: Column) -> Column:
        """Toxicity from 0 to 1."""
        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                density = np.fromiter(self.densities(iter(batch)), float, len(batch))
                yield pd.Series(density / (density + self.half))
        return scores.asNondeterministic()(text)


def _beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct word beginnings of each text, and its whole words marked with a final blank."""
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {"".join(c for c in w if c.isalpha()) for w in fold(text or "").split()}
            terms = {w[:n] for w in words for n in range(4, min(len(w), 12) + 1)} | {f"{w} " for w in words if w}
            yield pd.DataFrame({"term": list(terms), "toxic": toxic})


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows_of_each: int = 4000, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn weights, exceptions and the 0.5 point from documents with labels (doc_id, toxic: 0 or 1).

    The fit uses at most ``rows_of_each`` toxic and as many clean rows, chosen by
    a hash of doc_id.  Without toxic rows the lexicon is empty and all scores are 0.
    """
    toxic, clean = (bounded_sample(labels.where(F.col("toxic") == y).select("doc_id", "toxic"), rows_of_each, "doc_id")
                    for y in (1, 0))
    chosen = docs.select("doc_id", "text").join(F.broadcast(toxic.unionByName(clean)), "doc_id")  # twice that at most
    # Of near copies one is enough: else the rare words they share look telling.  They mostly agree in
    # the least hashes of their long words; several of these, since toxic documents may share one or two.
    rare = F.slice(F.array_sort(F.array_distinct(F.transform(
        F.filter(F.split("text", r"\s+"), lambda w: F.length(w) >= 10), lambda w: F.xxhash64(w)))), 1, 4)
    both = (chosen.withColumn("same", F.when(F.size(rare) == 4, F.xxhash64(rare)).otherwise(F.xxhash64("text")))
            .dropDuplicates(["same", "toxic"]).drop("same").checkpoint())
    # A quarter doesn't count terms: it sets the 0.5 point, on words that may be new.
    sample = both.where(bucket_of("doc_id", 4) != 0)
    sizes = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return Lexicon({}, list(exceptions))
    counts = (sample.repartition(8, "doc_id").mapInPandas(_beginnings, "term string, toxic int").groupBy("term")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    weight = F.log((F.col("bad") + 0.5) / (n_toxic + 1)) - F.log((F.col("good") + 0.5) / (n_clean + 1))
    # A term must be frequent among toxic rows and rare among clean ones.
    least = max(3, n_toxic // 100)
    telling = {r["term"]: r for r in counts.where((F.col("bad") >= least) & (F.col("bad") > 19 * F.col("good")))
               .withColumn("weight", weight).collect()}
    weights = _shortest(telling)

    @F.pandas_udf("boolean")
    def begins(terms: pd.Series) -> pd.Series:
        return pd.Series([any(t[:n] in weights for n in range(1, len(t))) for t in terms], dtype=bool)

    harmless = [r["term"] for r in counts.where(F.col("term").endswith(" ") & (F.col("good") > F.col("bad")))
                .where(begins("term")).select("term").collect()] if weights else []
    lexicon = Lexicon(weights, [*exceptions, *harmless])
    rows = both.where(bucket_of("doc_id", 4) == 0).select("text", "toxic").toPandas()
    lexicon.half = _half(np.fromiter(lexicon.densities(iter(rows["text"])), float, len(rows)),
                         rows["toxic"].to_numpy())
    return lexicon


def _shortest(telling: dict) -> dict[str, float]:
    """Of terms that begin with one another the shortest, drawn out while nearly all its rows have more."""
    begins = {t: r["bad"] for t, r in telling.items() if not t.endswith(" ")}
    main = {}  # by term, the longer term that nearly all its rows have
    for term in sorted(begins):
        if begins[term] >= 0.95 * begins.get(term[:-1], float("inf")):
            main[term[:-1]] = term
    weights: dict[str, float] = {}
    for term in begins:
        if not any(term[:n] in begins for n in range(1, len(term))):
            while term in main:
                term = main[term]
            weights[term] = telling[term]["weight"]
    return weights


def _half(density: np.ndarray, toxic: np.ndarray) -> float:
    """The density between two neighbours that best tells toxic from clean rows, by F1."""
    found = np.unique(density[density > 0])
    if not len(found):
        return 1.0
    cuts = [found[0] / 2, *((found[:-1] + found[1:]) / 2)]
    f1 = [2 * (toxic[density >= c] == 1).sum() / ((density >= c).sum() + toxic.sum()) for c in cuts]
    return float(cuts[int(np.argmax(f1))])
