"""Finds credentials in texts by reading their assignments.

Every `=` or `:` is taken as the middle of an assignment: the name stands
before it, the literal after it, in quotes or, as in configuration files, without.
Literals bound to names that speak of credentials are reported.  A plain name on the right side stands for the
literal it was given earlier in the text, so a secret is also found when it reaches
its telling name by way of another constant.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame

from metergrid.llm.texts import map_texts

#: Kinds of finding; spans that start together are listed in this order.
KINDS = ("assign", "access", "hex", "literal", "constant")
BASE_KINDS = KINDS[:3]

OPERATOR = re.compile(r"[:=]")
#: The names whose plain values are always reported, as they end before an operator.
CREDENTIAL_NAME = re.compile(r"(?:password|passwd|secret|token|api_?key)\Z", re.IGNORECASE | re.ASCII)
PLAIN_VALUE = re.compile(r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")

NAME = re.compile(r"[A-Za-z_][\w.-]*\Z")
QUOTED = re.compile(r"""\x20*(?:"([^"\n]++)"|'([^'\n]++)')""")
#: A value without quotes ends before a blank or before the next assignment of a list.
UNQUOTED = re.compile(r"""\x20*((?![\s"'=:])(?:[^\s,;&]|[,;&](?!\s|\Z|["']?[\w.-]++["']?[:=]))++)""")
#: Calls, indexed names, numbers and times, which stand without quotes but are no credentials.
EXPRESSION = re.compile(r"""[A-Za-z_][\w.]*[(\[](?:\D*|.*[\])(\["'])\Z|[\d.,:TZ+/-]+\Z""")
#: The name of a variable or member, possibly with a path.
REFERENCE = re.compile(r"\$?[A-Za-z_.]+\Z")
IDENTIFIER = re.compile(r"\x20*([A-Za-z_]\w*)(?![\w(.\[])")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How strongly a part of a name speaks of a credential.
PART_WEIGHT = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "apikey": 1.0, "credential": 1.0, "credentials": 1.0,
    "token": 0.8, "auth": 0.6, "key": 0.4, "api": 0.4, "private": 0.4, "access": 0.3, "signing": 0.3, "encryption": 0.3,
}
#: Literals that documentation puts where a credential belongs.
PLACEHOLDER = re.compile(r"example|changeme|change_me|your|placeholder|dummy|redacted|\*{3}|x{4}|\$\{|<|\{\{|%\(", re.IGNORECASE)

Span = tuple[int, int, str]


def name_score(name: str) -> float:
    """0 to 1: how clearly a name speaks of a credential."""
    return min(1.0, sum(PART_WEIGHT.get(part.lower(), 0.0) for part in NAME_PART.findall(name)))


def literal_score(literal: str) -> float:
    """0 to 1: how much a literal looks like a credential rather than a word or a placeholder."""
    if len(literal) < 8 or PLACEHOLDER.search(literal):
        return 0.0
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    mixed = sum(map(bool, (re.search(r"[a-z]", literal), re.search(r"[A-Z]", literal), re.search(r"\d", literal), re.search(r"[^\w\s]", literal))))
    prose = literal.count(" ") * 20 > len(literal)
    return min(1.0, bits / 3) * (0.4, 0.8, 1.0, 1.0)[mixed - 1] * (0.5 if prose else 1.0)


def refers(value: str) -> bool:
    """Whether a value without quotes is code that fetches a credential, not the credential."""
    return bool(EXPRESSION.match(value) or REFERENCE.match(value) and name_score(value) >= 0.4)


def assignments(text: str) -> list[Span]:
    """Spans of credentials that some name is given."""
    found: list[Span] = []
    constants: dict[str, tuple[int, int]] = {}
    scores: dict[tuple[int, int], float] = {}
    used = before = read = 0
    for operator in OPERATOR.finditer(text):
        at, start = operator.start(), max(used, before)
        before = at + 1
        if at < used:
            continue
        name = text[start:at].rstrip(" ")
        name = name[:-1] if name[-1:] in ("'", '"') else name
        ending = CREDENTIAL_NAME.search(name, max(0, len(name) - 8))
        if ending and (plain := PLAIN_VALUE.match(text, at + 1)):
            used = plain.end()
            if len(plain[1]) >= 8:
                found.append((start + ending.start(), used, "assign"))
                continue
        target = NAME.search(name, max(0, len(name) - 80))
        if not target:
            continue
        kind, span = "literal", None
        if quoted := QUOTED.match(text, at + 1):
            span = quoted.span(quoted.lastindex)
        elif (value := IDENTIFIER.match(text, at + 1)) and value[1] in constants:
            kind, span = "constant", constants[value[1]]
        elif at >= read and name_score(target[0]) >= 0.6 and (value := UNQUOTED.match(text, at + 1)):
            # What a value holds is not read again as values of its own.
            read = value.end()
            span = None if refers(value[1]) else value.span(1)
        if span:
            constants[target[0]] = span
            if (named := name_score(target[0])) >= 0.6:
                if span not in scores:
                    scores[span] = literal_score(text[slice(*span)])
                if named * scores[span] >= 0.6:
                    found.append((*span, kind))
    return found


def find_secrets(text: str) -> list[Span]:
    """All findings in a text as (start, end, kind), by start and then by kind."""
    found = assignments(text)
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_ID.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in LONG_HEX.finditer(text)]
    if any(kind not in BASE_KINDS for _, _, kind in found):
        base = sorted(x for x in found if x[2] in BASE_KINDS)
        starts, ends = [x[0] for x in base], [0, *accumulate((x[1] for x in base), max)]
        found = [x for x in dict.fromkeys(found) if x[2] in BASE_KINDS or ends[bisect_left(starts, x[1])] <= x[0]]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, counts n_assign, n_access and n_hex, base_sha256 and spans.

    `spans` lists every finding as kind:start:end in characters, the end
    excluded.  `base_sha256` digests the same list without what only the reading of
    assignments adds (`literal`, `constant`).  Null and empty texts have no
    findings.  Every row gives one row, so repeated rows repeat.
    """

    def work(texts: list[str]) -> list:
        found = list(map(find_secrets, texts))
        counts = [Counter(kind for _, _, kind in spans) for spans in found]
        digests = [hashlib.sha256(joined([x for x in spans if x[2] in BASE_KINDS]).encode()).hexdigest() for spans in found]
        return [*([c[kind] for c in counts] for kind in BASE_KINDS), digests, list(map(joined, found))]

    return map_texts(docs, work, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", id_col, text_col)
