"""Operators that judge one text at a time, against plain versions of the same rules."""

import random
import re

import numpy as np
import pytest

from churnlens.llm import language, pii, quality, tokens, toxicity

#: Made-up texts that probe the edges of the personal-data rules.
EDGES = ["", "a@b.c", "a@b@c.de x@y.com@z.org", "1.2.3.4.5.6.7.8", "256.1.1.1 1.2.3", "+1 (5) 55-1234567 +12", "++123",
         "4111 1111-1111 1111", "4111111111111112", "password: abc123x", "https://me:pw1@host.example/x", "é+1234567890é",
         "user.name+tag@mail.example.com.", "@", "+", "1.2.3.4.", "+1 234 567 890 1.2.3.4", "0000.0.0.01"]


def plain_spans(text):
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    for order, (kind, rule) in enumerate(rules):
        for m in re.finditer(rule, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".") if kind == "ip"),
                    "card": 14 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                yield m.start(), order, (m.start(), kind, m.end())


def test_personal_data_equals_patterns():
    rng, finder = random.Random(3), pii.anchors()
    texts = EDGES + ["".join(rng.choices("a1.@+ -(4é", k=40)) for _ in range(3000)]
    for text in texts:
        found = [s for s in pii.find_spans(text, finder) if s[1] in ("email", "ip", "card", "phone")]
        assert found == [s for *_, s in sorted(plain_spans(text))], text
    assert (8, "link", 27) in pii.find_spans("https://me:pw1@host.example/x", finder)


#: Made-up accounts and secrets: text, and what is found after its bar.
PRIVATE = ["IBAN: |DE89 3704 0044 0532 0130 00", "my IBAN |DE89370400440532013000", "iban |GB82 WEST 1234 5698 7654 32| OK 12",
           "account number: |12345678", "Account no. |1234-5678 90", "ssn |123-45-6789", "Passport is |AB1234567",
           "passwort=|geheimwort", "password: |hunter2!x", 'api_key = "|abcdef123|"', "(password: |abc123x|).",
           "key |AKIA" + "A1" * 8, "|ghp_" + "a1" * 18, "|eyJhbGci.eyJzdWIi.c2ln-_x| end",
           "|-----BEGIN RSA PRIVATE KEY-----\nabc+/=\n-----END RSA PRIVATE KEY-----"]
PUBLIC = ["IBAN: DE88 3704 0044 0532 0130 00", "account of 12 people", "accounting 12345678", "password: required",
          "ssn 123-456-789", "the secret of success", "token", "Account number: 12", "AKIA short", "iban DE89", "password = ", "pwd:"]


def test_accounts_and_secrets():
    finder = pii.anchors()

    def private(text):
        return [text[s:e] for s, kind, e in pii.find_spans(text, finder) if kind in ("account", "secret")]

    for text in PRIVATE:
        assert private(text.replace("|", "")) == [text.split("|")[1]], text
    assert [private(t) for t in PUBLIC] == [[]] * len(PUBLIC)


def test_personal_data_of_rows(documents):
    rows = pii.find_personal_data(documents((1, None), (2, "a@b.c"), (2, "a@b.c"), (None, ""))).collect()
    assert sorted((r["doc_id"] or 0, len(r["spans"])) for r in rows) == [(0, 0), (1, 0), (2, 1), (2, 1)]


def test_statistics_equal_plain_counts():
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choices(["a ", "b ", "é\n", "a b\n", "#$ ", "\t", " ", "C! "], k=rng.randrange(40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
        assert quality.statistics(text)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                                len(lines) - len(set(lines)), len(covered))


def test_forest_finds_odd_texts(spark, documents):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(400)]
    good = [(i, " ".join(rng.choices(words, k=120))) for i in range(300)]
    bad = [(i, " ".join(w.upper() + "%%%" for w in rng.choices(words, k=120))) for i in range(300, 360)]
    labelled = spark.createDataFrame([(i, t, int(i < 300)) for i, t in good + bad], "doc_id long, text string, quality int")
    forest = quality.learn_forest(labelled.drop("quality"), labelled)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(documents(*good, *bad, (999, None)), forest).collect()}
    assert sum(kept[i] for i, _ in good) > 290 and sum(kept[i] for i, _ in bad) < 6 and not kept[999]
    empty = quality.learn_forest(labelled, labelled.limit(0))
    assert quality.judge(documents(good[0]), empty).first()["kept"]


def greedy(part, vocabulary):
    n = 0
    while part:
        size = next((k for k in range(len(part), 0, -1) if part[:k] in vocabulary), 1)
        part, n = part[size:], n + 1
    return n


def test_token_counts_equal_greedy_matching(documents):
    rng = random.Random(2)
    vocabulary = {bytes(rng.choices(b"abc", k=rng.randrange(1, 7))) for _ in range(60)}
    matcher = tokens.build_matcher(sorted(vocabulary))
    vocabulary |= {b"a", b"b", b"c"}
    for _ in range(3000):
        part = bytes(rng.choices(b"abcabcabcz", k=rng.randrange(25)))
        assert matcher.count(part) == greedy(part, vocabulary)
    rows = tokens.count_tokens(documents((1, None), (2, ""), (3, "abc abc")), matcher).collect()
    assert [(r["n_tokens"], r["n_parts"]) for r in rows][:2] == [(0, 0), (0, 0)] and rows[2]["n_parts"] == 2


def test_suffix_automaton_accepts_substrings_only():
    text = "abracadabra abba"
    moves = language.suffix_automaton(text)
    for word in {text[i:j] for i in range(16) for j in range(i, 17)} | {"bb ", "rr", "cadb"}:
        state = 0
        for c in word:
            state = moves[state].get(c) if state is not None else None
        assert (state is not None) == (word in text)
    assert language.phrases("abrarac", moves) == 2  # abra, rac


def test_languages_of_unseen_texts(spark, documents):
    """Two made-up languages with syllables of their own."""
    rng = random.Random(4)

    def speak(syllables, n=60):
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))

    one, two = ["ka", "lo", "mi", "tu"], ["schn", "ei", "gr", "ölp"]
    known = spark.createDataFrame([(i, speak(one if i % 2 else two), "one" if i % 2 else "two") for i in range(40)]
                                  + [(99, None, "one"), (98, "kalo", None)], "doc_id long, text string, lang string")
    learned = language.learn_languages(known)
    assert learned.names == ["one", "two"]
    texts = documents(*[(i, speak(one if i % 2 else two, 8)) for i in range(20)], (50, None), (51, "12 %"), (52, ""))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(texts, learned).collect()}
    assert all(found[i][0] == ("one" if i % 2 else "two") and 0 <= found[i][1] <= 1 for i in range(20))
    assert [found[i] for i in (50, 51, 52)] == [("und", 0.0)] * 3
    nothing = language.learn_languages(known.limit(0))
    assert language.identify_languages(texts, nothing).first()["lang_pred"] == "und"


def test_toxicity_of_unseen_texts(spark, documents):
    """The insults are made up for the test."""
    rng = random.Random(6)
    words = ["".join(rng.choices("bcdaeio", k=7)) for _ in range(3000)]

    def write(insult, n=50):
        text = rng.choices(words, k=n)
        return " ".join([*text[:n // 2], *insult, *text[n // 2:]])

    rows = [(i, write(["zorgle"] if i % 4 == 0 else []), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = toxicity.learn_lexicon(labelled.drop("toxic"), labelled)
    assert any("zorgle".startswith(term) for term in learned.weights)
    texts = documents((1, write(["Zorgle!"])), (2, write(["z0rg1e"])), (3, write([])), (4, None), (5, ""),
                      (6, write(["zоrgle"])))  # with a Cyrillic o
    learned.weights = {"zorgle": 5.0}
    score = {r["doc_id"]: r["s"] for r in texts.select("doc_id", learned.score(texts["text"]).alias("s")).collect()}
    assert score[1] >= 0.5 and score[6] >= 0.5 and score[3] == score[4] == score[5] == 0.0
    learned.exceptions = ["zorgle cake"]
    assert list(learned.densities(iter(["a zorgle cake", "xzorgle"]))) == [0.0, 0.0]
    nobody = toxicity.learn_lexicon(labelled, labelled.where("toxic = 0"))
    assert not nobody.weights


def test_digits_fold_to_letters():
    assert toxicity.fold("1D10T") == "idiot"


@pytest.mark.parametrize("text", ["", None])
def test_empty_texts_have_no_counts(text):
    assert quality.statistics(text) == (0,) * len(quality.STATISTICS)
    assert np.isfinite(quality.shape(np.array([quality.statistics(text)]))).all()
