"""Personal data in texts: regular expressions propose, checksums confirm, context scores.

Candidates of a kind are leftmost and do not overlap.  A validator then confirms each: parts
of an address at most 255, the Luhn sum of a card, the remainder modulo 97 of an IBAN, the
digit count of a phone number.  What fails is dropped.  The score starts at the kind's own
trust and moves with words near the span ("card", "call", "version", ...).

Expressions start only where a candidate can start and never give back what they matched,
so the cost stays linear in texts with very long runs.

Defined cases: a missing or empty text has no spans; repeated rows are scanned each on their
own; very long texts are scanned whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.common import map_texts

#: Characters before and after a span that count as its context.
CONTEXT = 40
#: Spans scored below this are not masked.
MASK_FROM = 0.5


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number) if d.isdigit()]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def n_digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


def iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    trust: float
    supports: re.Pattern
    doubts: re.Pattern


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE)


KINDS = (
    Kind("email", re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"), lambda _: True, 0.9,
         _words("e-?mail", "contact", "write", "correo", "courriel"), _words("example")),
    Kind("ip", re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
         lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in s.split(".")), 0.7,
         _words("ip", "address", "host", "server", "login"), _words("version", "release", "section")),
    Kind("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), lambda s: 13 <= n_digits(s) <= 19 and luhn(s), 0.8,
         _words("card", "visa", "credit", "payment", "tarjeta", "karte", "carte"), _words("isbn", "order", "serial")),
    Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 9 <= n_digits(s) <= 15, 0.7,
         _words("phone", "call", "tel", "mobile", "fax", "telefon", "tel[eé]fono"), _words("score", "offset")),
    Kind("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), iban, 0.9,
         _words("iban", "bank", "account", "konto", "cuenta", "compte"), _words("serial")),
)
ORDER = tuple(kind.name for kind in KINDS)

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")


def _candidates(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    if kind.name != "email":
        yield from (m.span() for m in kind.pattern.finditer(text))
        return
    # An address is found at its "@", then extended back over the name before it.
    free = 0
    for match in kind.pattern.finditer(text):
        at = match.start()
        name = _LOCAL.match(text[free:at][::-1]).end()
        free = match.end() if name else at + 1
        if name:
            yield at - name, free


def personal_spans(text: str) -> list[dict]:
    """Spans of one text, by kind as listed in ``KINDS``, then by start."""
    spans = []
    for kind in KINDS:
        for start, end in _candidates(kind, text):
            if kind.valid(text[start:end]):
                near = f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}"
                score = kind.trust + 0.1 * bool(kind.supports.search(near)) - 0.3 * bool(kind.doubts.search(near))
                spans.append({"kind": kind.name, "start": start, "end": end, "score": round(score, 2)})
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(kind, start, end, score)`` in code points."""
    return map_texts(docs, "spans array<struct<kind:string,start:int,end:int,score:double>>",
                     lambda: lambda texts: [(personal_spans(t),) for t in texts])


def masked_text(text: str, least_score: float = MASK_FROM) -> str:
    """``text`` with each stretch of personal data replaced by its kind, such as ``[EMAIL]``."""
    parts, done = [], 0
    for span in sorted(personal_spans(text), key=lambda s: (s["start"], -s["end"])):
        if span["score"] >= least_score and span["end"] > done:
            if span["start"] >= done:
                parts += [text[done:span["start"]], f"[{span['kind'].upper()}]"]
            done = span["end"]
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame, least_score: float = MASK_FROM) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` counted anew; other columns stay.

    A missing text stays missing.
    """
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked_text(t, least_score), na_action="ignore")

    changed = docs.withColumn("text", masked("text"))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else changed
