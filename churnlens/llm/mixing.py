"""Mixing of sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Slot i takes the point
i * golden ratio mod 1; the cumulative target shares say which source owns that
point.  The points fill the unit interval evenly, so every stretch of the mix,
not only the whole, is near its targets.  A source's documents are shuffled by a
hash and laid end to end; its r-th slot takes the r-th block of that stream, from
the start again when the stream is used up.  So the points decide how many blocks a
source gives, within a few blocks of its target.  A few blocks matter to a small
source: one whose target is under ``STEADY`` blocks gets its target to the word
instead, and blocks for which it owns no point share the slots of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import with_running_total

#: Slots of a mix.
SLOTS = 1 << 17
GOLDEN = 0.6180339887498949
#: Blocks from which a source's points alone decide what it gives.
STEADY = 1 << 10
#: Most often that a document may be taken.
REPEATS = 3

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Per source its size and target: weights 1, 2, 3, repeating, in code-point order, null last.

    The targets share the words of all sources by weight.  One that passes
    ``repeats`` times its source's size stops there, and the rest is shared again
    by weight.  In the order of size by weight the stopped sources come first, so
    running sums find them in one pass over one row per source.
    """
    each = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    by_fill = every.orderBy("fill", F.col("source").asc_nulls_last())
    upto = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    weighed = each.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    level = weighed.withColumn("fill", F.col("source_size") * repeats / F.col("weight"))
    level = (level.withColumn("rest", F.sum("source_size").over(every)
                              - repeats * F.coalesce(F.sum("source_size").over(upto), F.lit(0)))
             .withColumn("share", F.col("rest") / F.sum("weight").over(onward))
             .withColumn("place", F.row_number().over(by_fill)))
    # The first source that its share doesn't fill sets the level for all after it.
    stops = F.min(F.when(F.col("fill") >= F.col("share"), F.struct("place", "share"))).over(every)
    return (level.withColumn("level", stops["share"])
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("source_size") * F.lit(float(repeats)), F.col("weight") * F.col("level")),
                               F.lit(0.0)).alias("target")))


def schedule(targets: DataFrame, slots: int = SLOTS, repeats: int = REPEATS) -> DataFrame:
    """The mix's blocks: ``slot``, ``source``, ``rank`` among the source's blocks, ``block_words``.

    It has at most one row for each slot and one for each source, at any size of the corpus.
    """
    every = Window.partitionBy(F.lit(0))
    upto = every.orderBy(F.col("source").asc_nulls_last())
    edges = (targets.where("target > 0")
             .withColumn("upper", F.sum("target").over(upto) / F.sum("target").over(every))
             .agg(F.sort_array(F.collect_list(F.struct("upper", "source"))).alias("edges"),
                  F.sum("target").alias("total")))
    drawn = (targets.sparkSession.range(slots).withColumnRenamed("id", "slot")
             .join(F.broadcast(edges))
             .withColumn("block_words", F.greatest(F.ceil(F.col("total") / slots), F.lit(1)))
             .where("slot * block_words < total")
             .withColumn("point", (F.col("slot") * GOLDEN) % 1.0)
             .withColumn("owner", F.expr("coalesce(filter(edges, e -> e.upper > point)[0], element_at(edges, -1))"))
             .select("slot", F.col("owner.source").alias("source"))
             .withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1))
    owned = drawn.groupBy(F.col("source").alias("owner")).agg(F.count(F.lit(1)).alias("points"))
    by_points = F.least(F.col("points") * F.col("width"), F.col("source_size") * repeats)
    due = (targets.where("target > 0").withColumn("total", F.sum("target").over(every))
           .withColumn("width", F.greatest(F.ceil(F.col("total") / slots), F.lit(1)))
           .join(owned, F.expr("source <=> owner"), "left")
           .select("source", "total", "width", F.when(F.col("target") >= F.col("width") * STEADY, by_points)
                   .otherwise(F.round("target")).cast("long").alias("due")).where("due > 0")
           .withColumn("rank", F.explode(F.expr("sequence(0L, (due - 1) div width)"))))
    # Sources start at different points, else all small ones would share the same slot.
    point = ((F.col("b.rank") + 1) * GOLDEN + F.pmod(F.xxhash64("b.source"), F.lit(1 << 20)) / (1 << 20)) % 1.0
    shared = F.floor(point * F.ceil(F.col("total") / F.col("width")))
    return (due.alias("b").join(F.broadcast(drawn).alias("d"), F.expr("b.source <=> d.source AND b.rank = d.rank"), "left")
            .select(F.coalesce("slot", shared).alias("slot"), "b.source", "b.rank",
                    F.expr("least(width, due - b.rank * width)").alias("block_words")))


def mix(sized: DataFrame, slots: int = SLOTS, repeats: int = REPEATS) -> DataFrame:
    """The pieces of documents that fill the mix, and what was wanted.

    ``sized`` has doc_id, source and size (words); it is read several times, so
    pass a table, not a plan that counts words.  Returns one row for each piece:
    ``slot`` (its place in the mix), doc_id, source, size, source_size, target and
    ``words``.  A document that the mix doesn't reach has one row with null slot
    and 0 words.  No document is taken more than ``repeats`` times.
    """
    targets = source_targets(sized, repeats).checkpoint()
    plan = schedule(targets, slots, repeats)
    blocks = F.broadcast(plan)  # a row for each slot and source at most
    width = targets.agg(F.greatest(F.ceil(F.sum("target") / slots), F.lit(1)).alias("width"))
    placed = with_running_total(sized.select("doc_id", "source", "size"), F.col("source"), ["doc_id"],
                                F.col("size"), "start")
    spread = (placed.alias("d").join(F.broadcast(width))
              .join(targets.alias("t"), F.expr("d.source <=> t.source"))
              .select("doc_id", "d.source", "size", "source_size", "target", "start", "width")
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("first", F.col("turn") * F.col("source_size") + F.col("start"))
              .withColumn("last", F.col("first") + F.greatest("size", F.lit(1)) - 1)
              .withColumn("block", F.explode(F.expr("sequence(first div width, last div width)"))))
    words = F.least(F.col("last") + 1, F.col("block") * F.col("width") + F.col("block_words")) - F.greatest(
        "first", F.col("block") * F.col("width"))
    return (spread.alias("s").join(blocks.alias("b"), F.expr(
        "s.source <=> b.source AND s.block = b.rank AND s.first < b.rank * s.width + b.block_words"), "left")
            .where("slot IS NOT NULL OR turn = 0")
            .select("slot", "doc_id", "s.source", "size", "source_size", "target",
                    F.when(F.col("slot").isNotNull() & (F.col("size") > 0), words).otherwise(0).alias("words")))


def words_taken(pieces: DataFrame) -> DataFrame:
    """Per document, the words that a mix takes from it, repeats counted, and the first slot that it fills."""
    return (pieces.groupBy("doc_id", "source", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.min(F.when(F.col("words") > 0, F.col("slot"))).alias("first_slot")))


def apply_mix(docs: DataFrame, sized: DataFrame) -> DataFrame:
    """The documents, each as often as a mix of ``sized`` takes it (the nearest whole number of times).

    Documents without a word fill no part of a mix and are left out.  Rows that
    repeat a doc_id share what the mix takes from them evenly.
    """
    both = (mix(sized).select("doc_id", F.lit(0).alias("size"), "words")
            .union(sized.select("doc_id", "size", F.lit(0))))
    copies = (both.groupBy("doc_id").agg(F.sum("size").alias("size"), F.sum("words").alias("words")).where("size > 0")
              .withColumn("copies", F.round(F.expr("try_divide(words, size)")).cast("int")).where("copies > 0")
              .select("doc_id", F.explode(F.expr("sequence(1, copies)"))))
    return docs.alias("d").join(copies.alias("c"), F.expr("d.doc_id <=> c.doc_id")).select("d.*")
