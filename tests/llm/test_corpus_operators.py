"""Operators that compare or arrange documents, against brute force over small tables."""

import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import xxhash
from pyspark.sql import functions as F

from churnlens.llm import components, decontamination, language_model, mixing, sharding, simhash


def sentence(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}q{rng.randrange(3)}" for _ in range(n))


def test_shards_are_gapless_and_grow_into_the_new_one_only(spark, documents):
    docs = documents(*[(i, "t") for i in range(3000)], (None, None), (7, "t"))
    tree = sharding.regular_tree(3, 2, 4)
    slots = defaultdict(list)
    for r in sharding.shard_documents(docs, tree).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(24)) and max(map(len, slots.values())) < 1.6 * 3000 / 24
    grown = sharding.with_new_region(tree)
    moved = docs.select(sharding.shard_of(F.col("doc_id"), tree).alias("a"),
                        sharding.shard_of(F.col("doc_id"), grown).alias("b")).where("a <> b")
    assert {r["b"] for r in moved.collect()} == {24} and moved.count() < 250
    assert sharding.shard_documents(docs.limit(0), tree).count() == 0


def test_a_changed_weight_moves_documents_of_its_subtree_only(spark):
    keys, tree = spark.range(4000), sharding.regular_tree(2, 2, 2)
    heavier = tree | {"region1": {"rack0": {4: 3.0, 5: 1.0}, "rack1": {6: 1.0, 7: 1.0}}}
    moved = (keys.select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
             .where("a <> b").collect())
    assert moved and all(r["b"] >= 4 for r in moved)


def test_mix_meets_targets(spark):
    rows = [(i, ["a", "b", "b", "c", None][i % 5], i % 7) for i in range(900)] + [(1000, "d", 4)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").checkpoint()
    taken = mixing.words_taken(mixing.mix(sized)).collect()
    assert len(taken) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in taken)
    size, got, target = Counter(), Counter(), {}
    for r in taken:
        size[r["source"]] += r["size"]
        got[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    weights, total, open_ = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])), sum(size.values()), set(size)
    want = {}
    while True:  # share, stop what overflows, share again
        left = total - sum(want.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * size[s]}
        if not over:
            want |= share
            break
        want |= {s: 3.0 * size[s] for s in over}
        open_ -= over
    assert all(abs(target[s] - want[s]) < 1e-6 * total and abs(got[s] - want[s]) <= 6 for s in size)
    assert mixing.mix(sized.limit(0)).count() == 0


def test_small_sources_beside_a_large_one_meet_their_targets(spark):
    rows = [(i, "large", 1000) for i in range(1000)] + [(2000 + i, f"small{i % 12}", 50 + i) for i in range(24)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").checkpoint()
    taken = mixing.words_taken(mixing.mix(sized, slots=64)).groupBy("source", "target").agg(F.sum("taken").alias("taken"))
    assert taken.count() == 13 and all(abs(r["taken"] - r["target"]) <= 0.5 for r in taken.collect())


def test_every_stretch_of_a_mix_is_near_its_targets(spark):
    rows = [(i, ["a", "b", "c"][i % 3], 40) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").checkpoint()
    pieces = mixing.mix(sized, slots=8192).where("slot IS NOT NULL").groupBy(
        F.floor(F.col("slot") / 512).alias("stretch"), "source").agg(F.sum("words").alias("words")).collect()
    words = {(r["stretch"], r["source"]): r["words"] for r in pieces}
    for stretch in range(15):
        total = sum(words[stretch, s] for s in "abc")
        assert all(abs(words[stretch, s] / total - share / 6) < 0.01 for s, share in zip("abc", (1, 2, 3)))
    width = -(-3000 * 40 // 8192)
    for r in mixing.words_taken(mixing.mix(sized, slots=8192)).groupBy("source", "target").agg(F.sum("taken").alias("n")).collect():
        assert r["n"] % width == 0 and abs(r["n"] - r["target"]) <= 4 * width  # whole blocks, one for each point


def test_documents_are_repeated_as_the_mix_takes_them(spark):
    rows = [(i, "a", "x " * 5) for i in range(40)] + [(i, "b", "y " * 5) for i in range(50, 450)]
    rows += [(900, "a", None), (901, None, ""), (None, "a", "x " * 5), (49, "a", "x " * 5), (49, "a", "x " * 5)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, copies int")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    kept = mixing.apply_mix(docs, sized)
    assert kept.columns == docs.columns
    times = Counter((r["source"], r["doc_id"]) for r in kept.collect())
    # "a" is stopped at three times its size; a repeated row counts with its twin.
    assert all(times["a", i] == 3 for i in [*range(40), None]) and times["a", 49] == 6
    assert not {900, 901} & {i for _, i in times} and 0 < sum(n for (s, _), n in times.items() if s == "b") < 400
    assert mixing.apply_mix(docs.limit(0), sized.limit(0)).count() == 0


def test_word_count(documents):
    texts = [None, "", " ", "a", " a  b\n\tc d "]
    rows = documents(*enumerate(texts)).select("doc_id", mixing.word_count(F.col("text")).alias("n")).collect()
    assert [r["n"] for r in sorted(rows)] == [0, 0, 0, 1, 3]


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 40)  # several shards, several nodes in each
    monkeypatch.setattr(simhash, "LEAF", 16)
    rng = random.Random(8)
    base = [sentence(rng, 120) for _ in range(60)]
    rows = [(i, base[i % 60] if i < 90 else " ".join(base[i % 60].split()[:-rng.randrange(1, 4)])) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "Ünï x"), (303, "ünï X"), (304, " ")]
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(documents(*rows)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert all(found[i][0] % (1 << 64) == prints[i] for i in prints)
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] > root[j]:
                    root[i], changed = root[j], True
    assert {i: c for i, (_, c) in found.items()} == root
    assert len({*root.values()}) < 120


def test_one_document_of_each_group_stays(documents):
    text = sentence(random.Random(1), 50)
    kept = simhash.keep_one_of_each(documents((5, text), (3, text), (3, text), (4, "other words here"), (None, "a b c d")))
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 4]
    assert kept.columns == ["doc_id", "text", "value"]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9)]
    found = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 100 for i in range(100, 141)) and all(found[i] == 7 for i in range(200, 260))
    assert found[9] == found[8] == 8 and 5 not in found
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_leaks_and_paraphrases_are_found(spark, documents):
    rng = random.Random(9)
    items = [(i, sentence(rng, rng.randrange(15, 60), 20000)) for i in range(80)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    rows = [(i, sentence(rng, rng.randrange(5, 900), 20000)) for i in range(400)]
    planted = {}
    for i in range(0, 400, 5):
        item, words = i // 5, items[i // 5][1].split()
        if i % 2:  # reworded: one word in five replaced
            words = [w if k % 5 else f"new{rng.randrange(999)}" for k, w in enumerate(words)]
        rows[i] = (i, f"{rows[i][1]} {' '.join(words).upper()}\n{sentence(rng, 30, 20000)}")
        planted[i] = item
    found = decontamination.find_leaks(documents(*rows, (900, None), (901, "")), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == set(planted.items())
    clean = decontamination.without_leaks(documents(*rows, (900, None)), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, _ in rows} - set(planted) | {900}
    assert decontamination.find_leaks(documents(*rows), benchmark.limit(0)).count() == 0


def test_leaks_into_many_documents_are_found(spark, documents):
    rng = random.Random(12)
    words = sentence(rng, 40, 20000).split()
    common = "it is what it was and so it will be for all of us".split()
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(common)), (3, sentence(rng, 30, 20000))],
                                      "item_id long, text string")
    reworded = " ".join(w if k % 4 else f"new{k}" for k, w in enumerate(words))
    rare = benchmark.where("item_id = 3").first()["text"].split()[0]
    rows = [(i, f"{' '.join(rng.sample(common, 14))} {sentence(rng, 200, 20000)}") for i in range(300)]
    rows[:60] = [(i, f"{t} {reworded if i % 2 else ' '.join(words)}") for i, t in rows[:60]]
    rows[60:70] = [(i, f"{t} {rare} {' '.join(common)} {rare}") for i, t in rows[60:70]]
    found = decontamination.find_leaks(documents(*rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1 if i < 60 else 2) for i in range(70)}


def test_long_passages_are_found(spark, documents):
    rng = random.Random(13)
    passage = sentence(rng, 500, 20000)
    benchmark = spark.createDataFrame([(1, passage), (2, sentence(rng, 40, 20000))], "item_id long, text string")
    rows = [(i, sentence(rng, 300, 20000)) for i in range(50)]
    rows[7] = (7, f"{rows[7][1]} {passage} {rows[8][1]}")
    assert [tuple(r) for r in decontamination.find_leaks(documents(*rows), benchmark).collect()] == [(7, 1)]


def assert_plain_scores(found, rows):
    words = {i: (t or "").split() for i, t in rows}
    single = Counter(w for ws in words.values() for w in ws)
    pairs = Counter(p for ws in words.values() for p in zip(ws, ws[1:]))
    total = sum(single.values())
    for i, ws in words.items():
        if not ws:
            assert found[i] == (0, None)
            continue
        logs = [log(max(single[ws[0]] - 1, 0.4) / total)]
        own = Counter(zip(ws, ws[1:]))
        for (u, w), n in own.items():
            others = pairs[u, w] - n
            s = others / (single[u] - n) if others else 0.4 * max(single[w] - n, 0.4) / total
            logs.append(n * log(s))
        assert found[i][0] == len(ws) and np.isclose(found[i][1], sum(logs) / len(ws))


def test_language_model_equals_plain_counts(documents, monkeypatch):
    monkeypatch.setattr(language_model, "PARTITION_WORDS", 3000)
    rng = random.Random(10)
    rows = [(i, sentence(rng, rng.randrange(1, 80), 300)) for i in range(300)] + [(500, None), (501, " ")]
    docs = documents(*rows)
    for more in {}, {"listed": 900}:  # all words listed, and about half of them
        counts = language_model.count_words(docs, frequent=20, **more)
        found = language_model.score_documents(docs, counts).collect()
        assert_plain_scores({r["doc_id"]: (r["n_words"], r["score"]) for r in found}, rows)
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_language_model_counts_many_words_apart(documents):
    rng = random.Random(11)
    rows = [(i, sentence(rng, 1000, 400000)) for i in range(400)]
    found = language_model.score_documents(documents(*rows)).collect()
    assert_plain_scores({r["doc_id"]: (r["n_words"], r["score"]) for r in found}, rows)
