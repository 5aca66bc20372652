"""How far the sources of a corpus differ in their words.

For each language, every source's counts of the kept terms become smoothed shares.
The divergence of a source from another is the sum over all kept terms of
(p - q)^2 / q, in billionths, rounded down for each term.

Terms fall into levels: those that a source has equally often.  Each level is a
bitmap over the terms.  ANDing a level of one source with a level of another and
counting the bits gives the number of terms with that pair of counts, so the formula
is worked out once for each pair of levels instead of once for each term.  The terms
that a source lacks are the complement of its levels.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents that must have a term for it to be kept.
MIN_DOCS = 3
#: Terms reported for each source.
TOP_TERMS = 200
UNIT = 1_000_000_000

#: ASCII letters and all bytes of other characters.
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Different terms that a task counts before it hands them on.
_HELD = 1 << 18
#: Counts meant for one group of terms.
_GROUP_ROWS = 1 << 18
#: Terms of a bitmap.
_BITS = 128
_CELLS = 1 << 22


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> Iterator[pd.DataFrame]:
        for (lang, source), found in counts.items():
            having = docs[lang, source]
            yield pd.DataFrame({"lang": lang, "source": source, "term": list(found), "n": list(found.values()),
                                "docs": [having[t] for t in found]})

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = _TERM.findall(text.lower())
            found = counts[lang, source]
            held -= len(found)
            found.update(terms)
            docs[lang, source].update(set(terms))
            held += len(found)
            if held > _HELD:
                yield from counted()
                counts.clear(), docs.clear()
                held = 0
    yield from counted()


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term in each lang and source.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased.
    """
    return (docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
            .mapInPandas(_counted, "lang string, source string, term binary, n long, docs long")
            .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str | Column, total: Column) -> Column:
    """Smoothed share in billionths; exact for counts of any size."""
    scaled = (F.coalesce(count, F.lit(0)) + 1).cast("decimal(28,0)") * UNIT
    return F.call_function("div", scaled, total.cast("decimal(28,0)")) + 1


def _between(sources: pd.DataFrame) -> pd.DataFrame:
    """Divergences over one group of terms between all sources of a language.

    Rows with term_id -1 hold each source's share of a term that it lacks.
    """
    lacking = sources[sources["term_id"] < 0].sort_values("source")
    names = lacking["source"].to_numpy()
    held = sources[sources["term_id"] >= 0].sort_values(["total", "term_id"])  # terms of like counts share bitmaps
    ids = held["term_id"].to_numpy()
    term = np.cumsum(np.diff(ids, prepend=ids[:1]) != 0)
    source = np.searchsorted(names, held["source"].to_numpy())
    share = held["share"].to_numpy()
    found = np.zeros((len(names), len(names)), np.int64)
    terms = term[-1] + 1 if len(term) else 0
    for start in range(0, terms, _BITS):
        rows = slice(*np.searchsorted(term, [start, start + _BITS]))
        level, of = np.unique(source[rows] << 31 | share[rows], return_inverse=True)
        bits = np.zeros((len(level) + len(names), _BITS), bool)
        bits[of, term[rows] - start] = True
        bits[len(level):, :terms - start] = True
        bits[len(level) + source[rows], term[rows] - start] = False
        bits = np.packbits(bits, 1).view(np.uint64)
        owner = np.concatenate([level >> 31, np.arange(len(names))])
        p = np.concatenate([level & (1 << 31) - 1, lacking["share"].to_numpy()])
        step = max(1, _CELLS // bits.size)
        for i in range(0, len(bits), step):
            joint = np.bitwise_count(bits[i:i + step, None] & bits[None]).sum(2, dtype=np.int64)
            a, b = joint.nonzero()
            away = p[a + i] - p[b]
            np.add.at(found, (owner[a + i], owner[b]), joint[a, b] * (away * away // p[b]))
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names[one], "item": names[other],
                         "value": found[one, other]})


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    Returns lang, source, part, item, value and rank.  Rows of part ``pair`` hold the
    divergence from each other source.  Rows of part ``term`` hold the ``top_terms``
    terms that a source uses more than its language does, with their divergence.
    Ranks go by value, then item.

    Null texts, langs and sources count as empty ones.  A source without terms is
    compared like any other; all divergences of a language without kept terms are 0.
    No documents give no rows.  Rows repeated under one doc_id count as documents.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = count_terms(docs).checkpoint()
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs)
            .select("lang", "term", "total", F.monotonically_increasing_id().alias("term_id")).checkpoint())
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("all"))
    uses = counts.drop("docs").join(kept, ["lang", "term"]).checkpoint()
    groups = (docs.select("lang", "source").distinct()
              .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
              .join(langs, "lang", "left")
              .select("lang", "source", (F.coalesce("words", F.lit(0)) + F.col("terms")).alias("size"),
                      (F.col("all") + F.col("terms")).alias("lang_size")).checkpoint())

    parts = 1 + uses.count() // _GROUP_ROWS
    shared = uses.join(groups, ["lang", "source"]).withColumn("share", _share("n", F.col("size")))
    lacked = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "source", F.lit(-1).alias("term_id"),
        F.lit(0).alias("total"), F.coalesce(_share(F.lit(0), F.col("size")), F.lit(1)).alias("share"))
    pairs = (shared.select("lang", F.pmod(F.xxhash64("term_id"), F.lit(parts)).cast("int").alias("part"), "source",
                           "term_id", "total", "share")
             .union(lacked).groupBy("lang", "part")
             .applyInPandas(_between, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    p, q = F.col("share"), F.col("lang_share")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shared.withColumn("lang_share", _share("total", F.col("lang_size"))).where(p > q)
             .select("lang", "source", F.col("term").alias("item"),
                     F.call_function("div", (p - q) * (p - q), q).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).select(columns)
            .union(terms.withColumn("part", F.lit("term")).select(columns)))
