"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds what such data can't lack: at
signs, digits, plus signs, address schemes and words that announce an account.
From each anchor a small parser expands to the boundaries and validates. The
rest of the text is never looked at again.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.tables import texts, with_arrow_columns

# In the order in which they are reported.
KINDS = ["email", "ip", "card", "phone", "address", "account"]
CUES = ["account", "acct", "iban", "passport", "customer id", "user id", "social security"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9.]+")
# Tried once for each run of digits, however long it is.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
SPACED = re.compile(r"[0-9\x20-]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# An address that names its user: user[:password]@host.
USER_ADDRESS = re.compile(r"""://[^\x20\x09-\x0D/?#@"'<>]+@[^\x20\x09-\x0D"'<>]+""")
ACCOUNT = re.compile(r"(?i:\x20?(?:number|no\.?|nr\.?|id))?[\x20:#=]{1,3}([A-Z]{0,4}[0-9](?:[\x20-]?[A-Z0-9]){4,33})(?![A-Za-z0-9])")


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ["@", "+", "://", *"0123456789"]:
        found.add_word(anchor, anchor if not anchor.isdigit() else "0")
    for cue in CUES:
        found.add_word(cue, "cue")
    found.make_automaton()
    return found


def lowered(text: str) -> str:
    """The text in lower case, with every character in its place: only a dotted capital I would become two."""
    return text.replace("\u0130", "i").lower()


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def expand_left(text: str, at: int, allowed: frozenset, least: int = 0) -> int:
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """All finds as (rank of kind, start, end), sorted."""
    found = []
    email_end = ip_end = card_end = address_end = 0
    for last, anchor in anchors().iter(lowered(text)):
        if anchor == "0":
            if last >= ip_end:
                ip_end = DOTTED.match(text, last).end()
                found += [(1, m.start(), m.end()) for m in IP.finditer(text, last, ip_end)
                          if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
            if last >= card_end:
                card_end = SPACED.match(text, last).end()
                for m in CARD.finditer(text, last, card_end):
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and luhn(digits):
                        found.append((2, m.start(), m.end()))
        elif anchor == "@":
            start = expand_left(text, last, LOCAL_PART, email_end)
            if start < last and (m := DOMAIN.match(text, last + 1)):
                email_end = m.end()
                found.append((0, start, email_end))
        elif anchor == "+":
            if (m := PHONE.match(text, last)) and 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((3, last, m.end()))
        elif anchor == "://":
            if last >= address_end and (m := USER_ADDRESS.match(text, last - 2)):
                address_end = m.end()
                found.append((4, expand_left(text, last - 2, SCHEME), address_end))
        elif (m := ACCOUNT.match(text, last + 1)) and sum(c.isdigit() for c in m[1]) >= 6:
            found.append((5, m.start(1), m.end(1)))
    return sorted(found)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds `spans` to every row: an array of (kind, start, end) by kind, then start.

    Whole texts are searched. Positions are code points from 0, the end is
    exclusive. A null text counts as empty; finds of different kinds may overlap,
    those of one kind don't.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(batch: pa.RecordBatch) -> list:
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in personal_spans(t)]
                          for t in texts(batch, text)], arrow)]

    return with_arrow_columns(docs, [T.StructField("spans", T.ArrayType(span))], compute)
