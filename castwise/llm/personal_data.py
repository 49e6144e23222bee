"""Personal data in texts, found by anchors.

An Aho-Corasick automaton finds the cues that every kind of span must contain: at-signs, plus
signs before a digit, digits, URL schemes and the names of identifiers. A small deterministic
parser then expands each cue to the boundaries of its span and validates it.

Kinds, in the order that ties take: ``email``, ``ip`` (parts up to 255), ``card`` (14 to 19 digits
that pass the Luhn check), ``phone`` (+ and 10 to 15 digits), ``login`` (a URL with a user part, up
to its at-sign), and ``account`` (the value that follows a cue such as "IBAN" or "account no"; an IBAN's check
digits must be right).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castwise.llm.tables import read

KINDS = ["email", "ip", "card", "phone", "login", "account"]
BASE_KINDS = KINDS[:4]

# Words that announce an account or identity number.
ACCOUNT_CUES = ["iban", "account no", "account number", "acct", "passport", "ssn"]
SCHEMES = ["http://", "https://", "ftp://"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_USER = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?@")
_ACCOUNT = re.compile(r"[ :.#=]{0,4}([A-Z]{0,4}[0-9](?:[ -]?[A-Z0-9]){5,32})(?![A-Za-z0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
        found.add_word("+" + digit, ("phone", 2))
    for scheme in SCHEMES:
        found.add_word(scheme, ("login", len(scheme)))
    for cue in ACCOUNT_CUES:
        found.add_word(cue, ("account", len(cue)))
    found.make_automaton()
    return found


def valid_account(value: str) -> bool:
    """Whether an account number that looks like an IBAN has its check digits right; others pass."""
    plain = re.sub("[ -]", "", value)
    if len(plain) < 15 or not _IBAN.match(plain):
        return True
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_spans(text: str, cues: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, end exclusive, by start and then by kind.

    Spans of one kind never overlap. A candidate that fails its validation is dropped whole, and
    the search for that kind goes on behind it.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)  # per kind, where the last candidate ended
    # Bytes only lower ASCII letters, so all positions stay.
    for last, (cue, length) in cues.iter(text.encode().lower().decode()):
        at = last - length + 1
        if cue == "digit":
            if at >= done["ip"]:
                if m := _IP.match(text, at):
                    done["ip"] = m.end()
                    if all(int(part[-4:]) <= 255 and not part[:-4].strip("0")
                           for part in m[0].split(".")):
                        spans.append((at, m.end(), "ip"))
                else:
                    done["ip"] = _DIGITS.match(text, at).end()
            if at >= done["card"]:
                if m := _NUMBER.match(text, at):
                    done["card"] = m.end()
                    digits = _NOT_DIGIT.sub("", m[0])
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append((at, m.end(), "card"))
        elif at < done[cue]:
            continue
        elif cue == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                spans.append((start, m.end(), "email"))
        elif cue == "phone":
            if m := _PHONE.match(text, at):
                done["phone"] = m.end()
                if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    spans.append((at, m.end(), "phone"))
        elif cue == "login":
            if m := _USER.match(text, last + 1):
                done["login"] = m.end()
                spans.append((at, m.end(), "login"))
        elif m := _ACCOUNT.match(text, last + 1):
            done["account"] = m.end()
            if valid_account(m[1]):
                spans.append((*m.span(1), "account"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cues = _automaton()
    for batch in batches:
        found = [[{"start": s, "end": e, "kind": k} for s, e, k in find_spans(t or "", cues)]
                 for t in batch.column("text").to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)],
                                         names=["doc_id", "found"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and ``found``, an array of (start, end, kind).

    Every row gives a row, repeated ones too; null and empty texts have no spans. Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        _find, "doc_id bigint, found array<struct<start: bigint, end: bigint, kind: string>>")


def _of_kind(*kinds: str) -> Column:
    return F.filter("found", lambda s: s.kind.isin(*kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind and all spans for every document of a folder."""
    found = personal_data(read(spark, folder, "documents", "doc_id", "text"))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(_joined(_of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"), *counts[4:])
