"""Secrets in texts: credentials, access keys and tokens.

All rules are compiled into one deterministic automaton that passes once over the bytes
of a text and tells where secrets of any rule begin.  How far each reaches is read off at its
place, so a text costs one table lookup per byte, whatever the number of rules.

Spans of one kind are leftmost, do not overlap, and count code points.

Defined cases: a missing or empty text has no spans; repeated rows are scanned each on
their own; very long texts are scanned whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quoteflow.llm.automaton import compile_patterns
from quoteflow.llm.common import map_texts


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds candidates; the last group, or the whole match, needs ``least`` characters."""

    kind: str
    pattern: str
    least: int


#: Lengths are checked after matching where they can be: counts in patterns multiply the
#: automaton's states.  "assign" spells both cases of its keywords, as there are no flags.
_KEYWORDS = "|".join(("password", "passwd", "secret", "token", "api_?key"))
RULES = (
    SecretRule("assign", "(" + re.sub("[a-z]", lambda c: f"[{c[0].upper()}{c[0]}]", _KEYWORDS)
               + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    SecretRule("access", "AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "[0-9a-f]{32,}", 32),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    SecretRule("code_host_token", "gh[oprsu]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 15),
)
KINDS = tuple(rule.kind for rule in RULES)


def code_points(data: bytes, places: set[int]) -> dict[int, int]:
    """The number of code points before each of these bytes of UTF-8 text, counted in one walk."""
    counts, last, count = {}, 0, 0
    for place in sorted(places):
        count += len(data[last:place].decode())
        counts[place] = count
        last = place
    return counts


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(kind, start, end)`` by start, then rule order."""
    # The automaton's patterns have no \\x escapes; the space is written out for it.
    automaton = compile_patterns([rule.pattern.replace(r"\x20", " ") for rule in RULES])

    def make() -> Callable[[list[str]], list[tuple]]:
        exact = [re.compile(rule.pattern.encode()) for rule in RULES]

        def spans(text: str) -> list[dict]:
            data = text.encode("utf-8", "replace")
            found, ends = [], [0] * len(RULES)
            for place, bits in automaton.starts(data):
                for i, rule in enumerate(RULES):
                    if bits >> i & 1 and place >= ends[i]:
                        match = exact[i].match(data, place)
                        ends[i] = match.end()
                        if len(match[exact[i].groups]) >= rule.least:
                            found.append((place, i, match.end()))
            at = code_points(data, {place for start, _, end in found for place in (start, end)})
            return [{"kind": KINDS[i], "start": at[start], "end": at[end]} for start, i, end in sorted(found)]

        return lambda texts: [(spans(t),) for t in texts]

    return map_texts(docs, "spans array<struct<kind:string,start:int,end:int>>", make)
