"""Personal data in texts, found from anchors.

One automaton pass finds what personal data can't lack: an at-sign, a plus, a
digit, the scheme of a link, cues such as "password" or "account", and the beginnings
of well-known keys.  From each anchor a small parser walks outwards to the boundaries
of the address or number and validates it.  Kinds: email, ip, card and phone numbers;
account, an account or identity number after a cue; link, an address that names a user
before its host; secret, a password after a cue or a key of a known form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = frozenset("0123456789")
HOST = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-")
LOCAL = HOST | frozenset("._%+")
DIALLED = DIGITS | frozenset(" ().-")
KINDS = ("email", "ip", "card", "phone", "account", "link", "secret")
#: Words that announce a password or key.
PASSWORD_CUES = ("password", "passwort", "passwd", "pwd", "passphrase", "token", "api_key", "api-key", "api key", "apikey",
                 "secret")
#: Words that announce a number, and what the number looks like.
NUMBER_CUES = {
    **dict.fromkeys(("account", "acct", "konto"), r"[0-9](?:[ -]?[0-9]){5,16}"),
    "iban": r"[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}",
    **dict.fromkeys(("ssn", "social security"), r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
    "passport": r"[A-Za-z]{0,2}[0-9]{6,9}",
}
#: Beginnings of keys that show what they are, and the rest of each key.
KEYS = {"AKIA": "[0-9A-Z]{16}", "ghp_": "[0-9A-Za-z]{36}", "github_pat_": "[0-9A-Za-z_]{40,}", "glpat-": "[0-9A-Za-z_-]{20}",
        "sk_live_": "[0-9A-Za-z]{20,}", "xoxb-": "[0-9A-Za-z-]{20,}", "xoxp-": "[0-9A-Za-z-]{20,}", "AIza": "[0-9A-Za-z_-]{35}",
        "eyJ": r"[\w-]+\.eyJ[\w-]+\.[\w-]+",
        "-----BEGIN": r"[A-Z ]* PRIVATE KEY-----[\sA-Za-z0-9+/=]*-----END[A-Z ]* PRIVATE KEY-----"}
SCHEMES = ("http://", "https://", "ftp://", "ssh://")

Span = tuple[int, str, int]


def _run(text: str, at: int, allowed: frozenset[str], step: int = 1) -> int:
    """Where the run of allowed characters that starts at ``at`` ends (one before, if step is -1)."""
    while 0 <= at < len(text) and text[at] in allowed:
        at += step
    return at


def _email(text: str, sign: int, after: int) -> tuple[int, int] | None:
    start = max(after, _run(text, sign - 1, LOCAL, -1) + 1)
    end = _run(text, sign + 1, HOST)
    if start >= sign or end == sign + 1:
        return None
    dots = 0
    while end + 1 < len(text) and text[end] == "." and text[end + 1] in HOST:
        end = _run(text, end + 1, HOST)
        dots += 1
    return (start, end) if dots else None


def _addresses(text: str, start: int) -> Iterator[tuple[int, int, bool]]:
    """The groups of four among the dotted numbers from ``start``, and whether each is an address."""
    ends, at = [], start
    while True:
        end = _run(text, at, DIGITS)
        ends.append((at, end))
        if end + 1 >= len(text) or text[end] != "." or text[end + 1] not in DIGITS:
            break
        at = end + 1
    for i in range(0, len(ends) - 3, 4):
        parts = ends[i:i + 4]
        yield parts[0][0], parts[3][1], all(int(text[a:b].lstrip("0")[:4] or 0) <= 255 for a, b in parts)
    yield at, ends[-1][1], False


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _number(text: str, start: int) -> int:
    """End of the digits from ``start`` that at most one blank or hyphen parts."""
    end = _run(text, start, DIGITS)
    while end + 1 < len(text) and text[end] in " -" and text[end + 1] in DIGITS:
        end = _run(text, end + 1, DIGITS)
    return end


def _phone(text: str, plus: int) -> int | None:
    if plus + 1 >= len(text) or text[plus + 1] not in DIGITS:
        return None
    end = _run(text, plus + 2, DIALLED)
    while end > plus + 3 and text[end - 1] not in DIGITS:
        end -= 1
    return end if end > plus + 3 and text[end - 1] in DIGITS else None


_END = r"(?![0-9A-Za-z])"
_TO_NUMBER = re.compile(r"(?:[ _-]?(?:number|num|no|nr|id)\b\.?)?[ \t]*(?:is\b|[:=#])?[ \t]*", re.I)
_NUMBERS = {cue: re.compile(form + _END) for cue, form in NUMBER_CUES.items()}
_PASSWORD = re.compile(r"""["']?(?:[ \t]*[:=][ \t]*["']|[ \t]*[:=][ \t]*)([^\s"'<>,;]{6,})""")
_KEYS = {start: re.compile(rest + _END if start[0] != "-" else rest) for start, rest in KEYS.items()}


def _account(text: str, cue: str, cue_end: int) -> tuple[int, int] | None:
    """The number after a cue, which words such as "number is" may part from it."""
    start = _TO_NUMBER.match(text, cue_end).end()
    if not (found := _NUMBERS[cue].match(text, start)):
        return None
    end = found.end()
    if cue != "iban":
        return start, end
    # Words may follow, so the longest beginning whose check digits are right counts.
    while end - start >= 15 and not _iban(text[start:end]):
        end = max(text.rfind(" ", start, end), start)
    return (start, end) if end - start >= 15 else None


def _iban(text: str) -> bool:
    """Whether an account number leaves 1 when divided by 97, its first four characters put last."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _password(text: str, cue_end: int) -> tuple[int, int] | None:
    """The value after a cue and a colon or equals sign; letters alone count only right after an equals sign."""
    found = _PASSWORD.match(text, cue_end)
    if not found:
        return None
    start, end = found.span(1)
    while text[end - 1] in ".)]}":
        end -= 1
    letters = text[start:end].isalpha() and text[start - 1] != "="
    return None if letters or end - start < 6 else (start, end)


def _link(text: str, scheme_end: int) -> tuple[int, int] | None:
    """From the user's name to the end of the host."""
    user = _run(text, scheme_end, LOCAL | {":"})
    end = _run(text, user + 1, HOST | {"."})
    return (scheme_end, end) if text[user:user + 1] == "@" and scheme_end < user and end > user + 1 else None


def anchors() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for digit in DIGITS:
        finder.add_word(digit, "digit")
    finder.add_word("@", "email")
    finder.add_word("+", "phone")
    for kind, cues in (("account", NUMBER_CUES), ("password", PASSWORD_CUES)):
        for cue in cues:
            for form in (cue, cue.upper(), cue.capitalize(), cue.title()):
                finder.add_word(form, f"{kind} {cue}")
    for start in KEYS:
        finder.add_word(start, f"key {start}")
    for scheme in SCHEMES:
        finder.add_word(scheme, "link")
    finder.make_automaton()
    return finder


def find_spans(text: str | None, finder: ahocorasick.Automaton) -> list[Span]:
    """All spans as (start, kind, end) in code points, end exclusive, by start and kind.

    Spans of one kind never overlap; of those that would, the leftmost counts.  A
    candidate that fails its check is passed over as a whole.
    """
    found: list[Span] = []
    after = dict.fromkeys(KINDS, 0)
    for at, kind in finder.iter(text) if text else ():
        if kind == "email":
            if span := _email(text, at, after["email"]):
                found.append((span[0], "email", span[1]))
                after["email"] = span[1]
        elif kind == "phone":
            if end := _phone(text, at):
                if 10 <= sum(c in DIGITS for c in text[at:end]) <= 15:
                    found.append((at, "phone", end))
        elif kind == "link":
            if span := _link(text, at + 1):
                found.append((span[0], "link", span[1]))
        elif kind != "digit":
            way, _, cue = kind.partition(" ")
            if way == "account":
                span = _account(text, cue, at + 1)
            elif way == "password":
                span = _password(text, at + 1)
            else:
                span = (at + 1 - len(cue), key.end()) if (key := _KEYS[cue].match(text, at + 1)) else None
            kind = "account" if way == "account" else "secret"
            if span and span[0] >= after[kind]:
                found.append((span[0], kind, span[1]))
                after[kind] = span[1]
        else:
            if at >= after["ip"]:
                for start, end, valid in _addresses(text, at):
                    if valid:
                        found.append((start, "ip", end))
                    after["ip"] = end
            if at >= after["card"]:
                after["card"] = end = _number(text, at)
                digits = "".join(c for c in text[at:end] if c in DIGITS) if end - at >= 14 else ""
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((at, "card", end))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def personal_data(text: Column) -> Column:
    """Array of structs (start, kind, end) for each text; empty for null and empty texts."""
    @F.pandas_udf("array<struct<start: int, kind: string, end: int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = anchors()
        for batch in batches:
            yield pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in find_spans(t, finder)] for t in batch],
                            dtype=object)
    return spans.asNondeterministic()(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of every document."""
    return docs.select("doc_id", personal_data(F.col("text")).alias("spans"))
