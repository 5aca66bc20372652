"""Packing of tokenised examples into training sequences.

Three limits hold for a sequence at once: its tokens, its segments and its tokens
that bear loss.  Examples longer than a sequence are cut.  The pieces are dealt
into groups by hash, and each group is packed on its own.  The next piece of a
sequence is the one whose size, as a vector over the limits, has the greatest dot
product with the room that is left: pieces that use the limits in the proportion in
which there is room.  When no whole piece fits, one is cut to fill the rest.
"""

from __future__ import annotations

import os
import string
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm.tables import in_small_batches

#: Bytes of text meant for a group.
GROUP_BYTES = 1 << 22
#: Different words whose tokens a task remembers.
_WORDS = 1 << 19
#: Bytes of tokens that a task hands on at once.
_HELD = 1 << 22
_TOKEN = 4
_MARKS = string.punctuation.encode()

EXAMPLES = "doc_id long, doc_tokens long, ids binary, loss binary"
Step = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
PIECES = "doc_id long, start long, doc_tokens long, ids binary, loss binary"


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most, and the ``shortest`` room that is worth cutting a piece for."""

    tokens: int = 2048
    segments: int = 256
    loss: int = 2048
    shortest: int = 8


@dataclass
class _Piece:
    """Neighbouring tokens of an example: 32-bit ids, and a byte for each that is 0 if it bears no loss (None: all do)."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: bytes
    loss: bytes | None

    def size(self) -> tuple[int, int, int]:
        tokens = len(self.ids) // _TOKEN
        return tokens, 1, tokens if self.loss is None else tokens - self.loss.count(0)

    def cut(self, start: int, end: int) -> "_Piece":
        return _Piece(self.doc_id, self.start + start, self.doc_tokens, self.ids[start * _TOKEN:end * _TOKEN],
                      self.loss and self.loss[start:end])

    def reach(self, start: int, tokens: int, loss: int) -> int:
        """Where the longest stretch from ``start`` ends that has at most so many tokens, and so many with loss."""
        most = min(len(self.ids) // _TOKEN - start, tokens)
        if self.loss is None:
            return start + min(most, loss)
        return start + int(np.searchsorted(np.cumsum(np.frombuffer(self.loss, np.uint8, most, start) != 0), loss, "right"))


def _encoder(tokenizer: str, end: int) -> Step:
    """Turns texts into examples; a word's tokens are worked out once."""
    last = end.to_bytes(_TOKEN, "little")

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
        whole, known = Tokenizer.from_str(tokenizer), {}
        merges = Tokenizer(whole.model)  # all that a word of ASCII letters needs

        def learn(words: set[bytes], model: Tokenizer) -> None:
            found = model.encode_batch_fast([w.decode(errors="replace") for w in words], add_special_tokens=False)
            known.update((w, struct.pack(f"<{len(f.ids)}I", *f.ids)) for w, f in zip(words, found))

        def tokens(text: bytes) -> bytes:
            words = text.split()
            if len(known) > _WORDS:
                known.clear()
            new = set(words).difference(known)
            parted = {w: (stem.lower(), w[len(stem):]) for w in new if (stem := w.rstrip(_MARKS)).isalpha()}
            learn(new.difference(parted).union(tail for _, tail in parted.values()).difference(known), whole)
            learn({stem for stem, _ in parted.values()}.difference(known), merges)
            known.update((w, known[stem] + known[tail]) for w, (stem, tail) in parted.items())
            return b"".join(map(known.__getitem__, words)) + last

        for batch in batches:
            for rows in np.array_split(np.arange(len(batch)), 1 + batch["text"].str.len().sum() // _HELD):
                ids = [tokens(text) for text in batch["text"].iloc[rows]]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[rows].to_numpy(), "doc_tokens": [len(i) // _TOKEN for i in ids],
                                    "ids": ids, "loss": None})

    return encoded


def _pieces(rows: pd.DataFrame) -> Iterator[_Piece]:
    starts = rows["start"] if "start" in rows else [0] * len(rows)
    for doc_id, start, tokens, ids, loss in zip(rows["doc_id"], starts, rows["doc_tokens"], rows["ids"], rows["loss"]):
        yield _Piece(doc_id, start, tokens, ids, loss)


def _table(pieces: list[_Piece], **more: list[int]) -> pd.DataFrame:
    return pd.DataFrame({**{c: [getattr(p, c) for p in pieces] for c in ("doc_id", "start", "doc_tokens", "ids", "loss")},
                         **more})


def _fitter(limits: Limits) -> Step:
    """Cuts examples into pieces that each fit an empty sequence."""
    def fitting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for example in _pieces(batch):
                start, tokens = 0, len(example.ids) // _TOKEN
                while start < tokens:
                    end = example.reach(start, limits.tokens, limits.loss)
                    held.append(example.cut(start, end))
                    size += (end - start) * _TOKEN
                    start = end
                if size > _HELD:
                    yield _table(held)
                    held, size = [], 0
            yield _table(held)

    return fitting


def _sequences(pieces: list[_Piece], limits: Limits) -> Iterator[list[_Piece]]:
    """Fill sequences one after the other.  Each piece must fit an empty one."""
    by_size = defaultdict(list)
    for piece in pieces:
        by_size[piece.size()].append(piece)
    sizes = np.array(sorted(by_size, reverse=True)).reshape(-1, 3)
    stacks = [by_size[tuple(s)] for s in sizes.tolist()]
    left = np.array([len(s) for s in stacks], int)
    full = np.array([limits.tokens, limits.segments, limits.loss])
    weights = sizes / full.astype(float) ** 2
    rest = None  # of the piece cut last; it opens the next sequence
    while rest or left.any():
        sequence = [rest] if rest else []
        room, rest = full - (rest.size() if rest else 0), None
        while not rest and left.any() and room[0] and room[1]:
            fits = (left > 0) & (sizes <= room).all(1)
            whole = fits.any()
            if not whole and min(room[0], room[2]) < limits.shortest:
                break
            best = int(np.where(fits, weights @ room, -1).argmax() if whole else (left > 0).argmax())
            piece = stacks[best].pop()
            left[best] -= 1
            if not whole:
                end = piece.reach(0, room[0], room[2])
                piece, rest = piece.cut(0, end), piece.cut(end, piece.size()[0])
            sequence.append(piece)
            room = room - piece.size()
        yield sequence


def _pack(pieces: DataFrame, groups: int, limits: Limits) -> DataFrame:
    def packed(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        pieces, sequence_ids, offsets = [], [], []
        rows = rows.sort_values(["doc_id", "start", "ids"])  # so that reruns agree
        for i, sequence in enumerate(_sequences(list(_pieces(rows)), limits)):
            pieces += sequence
            sequence_ids += [(key[0] << 32) + i] * len(sequence)
            offsets += [0, *accumulate(len(p.ids) // _TOKEN for p in sequence[:-1])]
        return _table(pieces, sequence_id=sequence_ids, offset=offsets)

    return (pieces.groupBy(F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)).alias("group"))
            .applyInPandas(packed, PIECES + ", sequence_id long, offset long"))


def pack(examples: DataFrame, groups: int, limits: Limits = Limits()) -> DataFrame:
    """Pack examples into sequences within the limits.

    ``examples`` has doc_id, doc_tokens, ``ids`` (little-endian 32-bit token ids) and
    ``loss`` (a byte for each token, 0 for those without loss; null if all bear loss).
    They are packed in so many ``groups``, each in one task; all but the last sequence
    of a group are as full as the limits allow.

    Returns the pieces: the example's columns with the piece's own ids and loss,
    ``start`` (the example's tokens before it), sequence_id (unique, with gaps
    between groups) and ``offset`` in the sequence.  Each token is in one piece.  An
    example without tokens has no piece.  Examples may repeat, and share a null doc_id.
    """
    return _pack(examples.select("doc_id", "doc_tokens", "ids", "loss").mapInPandas(_fitter(limits), PIECES), groups, limits)


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end: int = 1) -> DataFrame:
    """Pack the tokens of each text and then the token ``end``; all bear loss.  See ``pack``.

    ``tokenizer`` is the JSON text of a tokenizer that lower-cases, parts words at white
    space and wherever letters meet other characters, and joins punctuation.  Null texts
    are empty.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    encoded, fitting = _encoder(tokenizer, end), _fitter(limits)
    pieces = (in_small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
              .mapInPandas(lambda batches: fitting(encoded(batches)), PIECES))
    return _pack(pieces, 1 + size // GROUP_BYTES, limits)
