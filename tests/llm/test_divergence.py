"""Source divergence against the formula, term by term."""

import random
import re
from collections import Counter

from churnlens.llm import divergence


def expected(rows, top):
    texts = [(lang or "", source or "", [w.lower() for w in re.findall("[A-Za-z\x80-\U0010ffff]+", text or "")])
             for lang, source, text in rows]
    found = set()
    for lang in {t[0] for t in texts}:
        sources = {s: Counter() for la, s, _ in texts if la == lang}
        docs = Counter()
        for la, s, words in texts:
            if la == lang:
                sources[s].update(words)
                docs.update(set(words))
        kept = [w for w, n in docs.items() if n >= 3]

        def shares(counts):
            size = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // size for w in kept}

        def ranked(part, source, values):
            for i, (item, value) in enumerate(sorted(values, key=lambda v: (-v[1], v[0].encode())), 1):
                found.add((lang, source, part, item, value, i))

        share = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        away = lambda p, q: (p - q) ** 2 // q
        for s, p in share.items():
            ranked("pair", s, [(o, sum(away(p[w], q[w]) for w in kept)) for o, q in share.items() if o != s])
            terms = [(w, away(p[w], whole[w])) for w in kept if sources[s][w] and p[w] > whole[w]]
            ranked("term", s, sorted(terms, key=lambda v: (-v[1], v[0].encode()))[:top])
    return found


def test_equals_formula(spark):
    rng = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["été", "日本", "ÉTÉ"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]),
             " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 80)))) for _ in range(200)]
    rows += [("en", "mute", None), ("en", "mute", ""), ("xx", "one", "alone here"), ("xx", "two", "1 2 3"), rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, part string, n int")
    got = divergence.audit_sources(docs, top_terms=20).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, 20)


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
