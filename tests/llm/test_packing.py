"""Packing: every token comes back, once, and no sequence passes a limit."""

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from churnlens.llm import packing
from churnlens.llm.packing import Limits


def ids_of(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


@pytest.fixture
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def check(pieces, limits):
    """The sequences are gapless and within the limits; returns each example's tokens and the tokens per sequence."""
    examples, sizes = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id, p.start)):
        whole = examples.setdefault(p.doc_id, [])
        assert p.start == len(whole)
        whole += ids_of(p.ids)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        tokens, segments, loss = sizes.get(p.sequence_id, (0, 0, 0))
        assert p.offset == tokens and p.ids
        n = len(p.ids) // 4
        sizes[p.sequence_id] = tokens + n, segments + 1, loss + (n if p.loss is None else n - p.loss.count(0))
    assert all(t <= limits.tokens and s <= limits.segments and n <= limits.loss for t, s, n in sizes.values())
    return examples, [t for t, _, _ in sizes.values()]


def test_documents_come_back(documents, tokenizer):
    odd = ["", None, " \t\n\x0b\x0c", "it's O'Neil's, can't 'tis", "ÉTÉ été ́x", "日本語 テキスト", "a b c\x85d",
           "ΣΑΣ İstanbul ǅ", "<|endoftext|>x <|startoftext|>", "1234 ½²³ x²", "😀👍🏽 ok", "word " * 3000, "x" * 9000]
    limits = Limits(tokens=256, segments=8, loss=256)
    got = packing.pack_documents(documents(*enumerate(odd)), tokenizer, limits).collect()
    model = Tokenizer.from_str(tokenizer)
    examples, _ = check(got, limits)
    assert examples == {i: model.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(odd)}
    assert all(p.doc_tokens == len(examples[p.doc_id]) for p in got)


@pytest.mark.parametrize("groups", [1, 3])
def test_limits_hold_at_once(spark, groups):
    """Made-up chats: some tokens bear loss, others don't."""
    rng = random.Random(11)
    rows = []
    for i in range(300):
        n = rng.choice([0, 1, 5, 40, 90, 700])
        loss = bytearray(rng.choices([0, 1], [rng.random(), rng.random()], k=n))
        rows.append((i, n, bytearray(struct.pack(f"<{n}I", *range(n))), None if i % 7 == 0 else loss))
    limits = Limits(tokens=128, segments=6, loss=50, shortest=4)
    got = packing.pack(spark.createDataFrame(rows, packing.EXAMPLES), groups, limits).collect()
    examples, _ = check(got, limits)
    assert examples == {i: list(range(n)) for i, n, _, _ in rows if n}


def test_little_padding(documents, tokenizer):
    rng = random.Random(7)
    docs = documents(*((i, "word " * rng.randint(1, 900)) for i in range(400)))
    limits = Limits(tokens=512, loss=512)
    _, sizes = check(packing.pack_documents(docs, tokenizer, limits).collect(), limits)
    assert len(sizes) * 512 < 1.005 * sum(sizes) + 512


def test_no_documents(documents, tokenizer, spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, tokenizer).collect() == []
