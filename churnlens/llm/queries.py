"""Published queries over the corpus tables of a data folder: documents, labels, benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (decontamination, divergence, language, language_model, mixing, packing, pii, quality, sharding,
                           simhash, tokens, toxicity)
from churnlens.llm.tables import bucket_of, read

#: Three regions of two racks of four shards.
SHARDS = sharding.regular_tree(3, 2, 4)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place documents on 24 shards of equal weight, and where a 25th shard would take them.

    doc_id and the number of shards decide.  Null texts have no bytes.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), sharding.with_new_region(SHARDS)).alias("grown_shard")).checkpoint()
    return (sharding.shard_documents(docs, SHARDS)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages: a row for each document and passage."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """The lexicon learned from the labelled documents that aren't held out."""
    return toxicity.learn_lexicon(read(spark, data_dir, "documents"),
                                  read(spark, data_dir, "labels").where(bucket_of("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document; one in five is held out from learning."""
    lexicon = toxicity_lexicon(spark, data_dir)
    return (read(spark, data_dir, "documents")
            .select("doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), lexicon.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources in target proportions takes from each document."""
    sized = read(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    return (mixing.words_taken(mixing.mix(sized))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Greedy longest-match token counts of every document.

    ``vocabulary`` is a rank file; by default the byte vocabulary in the folder
    that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokens.count_tokens(read(spark, data_dir, "documents"), tokens.build_matcher(tokens.read_vocabulary(path)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain kinds, and all spans."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    plain = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain],
        F.sha2(listed(of(*plain)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    docs = read(spark, data_dir, "documents")
    forest = quality.learn_forest(docs, read(spark, data_dir, "labels"))
    return quality.judge(docs, forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "oddness")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one in four is held out from learning."""
    docs = read(spark, data_dir, "documents")
    languages = language.learn_languages(docs.select("doc_id", "text", "lang").where(bucket_of("doc_id", 4) != 2))
    return (language.identify_languages(docs, languages)
            .select("doc_id", (bucket_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a bigram model of all documents predicts each one."""
    return language_model.score_documents(read(spark, data_dir, "documents"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's words differ from those of the other sources of its language."""
    return divergence.audit_sources(read(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048 tokens.

    ``tokenizer`` is a tokenizer file; by default the word vocabulary in the folder
    that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        packed = packing.pack_documents(read(spark, data_dir, "documents"), file.read())
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
