"""Find personal data, also where it is disguised.

Plain e-mail and IP addresses, card and phone numbers are found in the text as it stands.  A
transducer then rewrites disguises (look-alike letters, spelled digits, "at" and "dot" written out)
and keeps, for every character it writes, the span it came from.  The same detectors run over the
rewritten text, and what they add is reported at its place in the original, also where the plain
detectors found a part of it.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import cols, table
from lakeforge.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Latin look-alikes: Cyrillic and Greek letters, with the letters they pass for, then the four signs that
# case-insensitive patterns take for an i, k or s.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα" "ıİ\u212Aſ", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoa" "iIKs"))
DASHES = "‐‑‒–—−"
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
          "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DIGIT = "|".join(DIGITS)
# A written-out "dot" may stand alone, and an "at" only where one follows: "at home.Now" is prose.
DISGUISED = re.compile(
    rf"(?P<digits>\b(?:{DIGIT})(?:[ -](?:{DIGIT}))*\b)"
    r"|(?P<at>(?:(?<!\s)\s+)?[\[({<]\s*(?:at|@)\s*[\])}>]\s*|(?<!\s)\s+at\s+(?=[\w-]+(?:\s+dot\s+|\s*[\[({<]\s*(?:dot|\.))))"
    r"|(?P<dot>(?:(?<!\s)\s+)?[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<=\w)\s+dot\s+(?=\w))"
    r"|(?P<plus>\bplus\s+(?=[0-9]|(?:" + DIGIT + r")\b))", re.IGNORECASE)
# Found in every text in which DISGUISED finds something.
HINT = re.compile(r"[\[({<]\s*(?:at|dot|@|\.)|\sdot\s|\b(?:" + DIGIT + r")\b|\bplus\s", re.IGNORECASE)


def _folded() -> dict[int, str]:
    """One ASCII character for each look-alike, dash, full-width character and foreign digit."""
    out = {ord(c): to for c, to in LOOKALIKES.items()} | {ord(c): "-" for c in DASHES}
    out |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)} | {0x3000: " ", 0xA0: " ", 0x3002: ".", 0x2024: "."}
    return out | {c: str(unicodedata.digit(chr(c))) for c in range(0x660, 0x10000) if unicodedata.category(chr(c)) == "Nd"}


FOLDED = _folded()
FOREIGN = re.compile("[" + "".join(re.escape(chr(c)) for c in sorted(FOLDED)) + "]")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def detect(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of plain identifiers, by kind, then start; spans of a kind never overlap."""
    found, floor = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):  # the part before the @ reaches back to the last address at most
            start = m.start()
            while start > floor and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                floor = m.end()
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def rewrite(text: str) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """The text without disguises; where each of its segments starts; and each segment's source span,
    with whether it was copied character by character."""
    plain = text.translate(FOLDED) if FOREIGN.search(text) else text
    out, starts, sources, at, size = [], [], [], 0, 0
    for m in DISGUISED.finditer(plain):
        kind = m.lastgroup
        if kind == "digits":
            new = "".join(DIGITS[w.lower()] for w in re.split("[ -]", m.group()))
        else:
            new = {"at": "@", "dot": ".", "plus": "+"}[kind]
        for part, span in ((plain[at:m.start()], (at, m.start(), True)), (new, (m.start(), m.end(), False))):
            if part:
                out.append(part)
                starts.append(size)
                sources.append(span)
                size += len(part)
        at = m.end()
    out.append(plain[at:])
    starts.append(size)
    sources.append((at, len(plain), True))
    return "".join(out), starts, sources


def detect_disguised(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Identifiers that only show once disguises are rewritten, as spans of the original text; those
    within a known one are left out.  One that reaches beyond is whole where the known one is a part."""
    if not (HINT.search(text) or FOREIGN.search(text)):
        return []
    plain, starts, sources = rewrite(text)
    taken, added = sorted((a, b) for _, a, b in known), []
    reach = [0, *accumulate((b for _, b in taken), max)]  # how far the first spans go

    def source(position: int, end: bool) -> int:
        k = bisect_right(starts, position) - 1
        a, b, copied = sources[k]
        return a + position - starts[k] + end if copied else (b if end else a)

    for kind, start, end in detect(plain):
        a, b = source(start, False), source(end - 1, True)
        if reach[bisect_right(taken, (a, len(text) + 1))] < b:
            added.append((kind, a, b))
    return added


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``, an array of (kind, start, end, disguised) by kind, then start, for each row.

    Offsets count code points of the whole text; the end is exclusive.  NULL and empty texts have an
    empty array.  Equal rows give equal rows.
    """
    def scan(texts: list[str | None]) -> tuple[range, list]:
        found = []
        for text in texts:
            plain = detect(text) if text else []
            spans = [(*s, False) for s in plain] + [(*s, True) for s in (detect_disguised(text, plain) if text else [])]
            spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            found.append([dict(zip(("kind", "start", "end", "disguised"), s)) for s in spans])
        return range(len(texts)), [found]

    return map_texts(docs, scan, "found array<struct<kind:string,start:int,end:int,disguised:boolean>>")


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier in ``text`` replaced by its kind in angle brackets; overlapping
    ones become one.  All other columns and rows stay, repeated ones too; NULL and empty texts are as before."""
    def replace(texts: list[str | None]) -> tuple[range, list]:
        return range(len(texts)), [[masked(t) if t else t for t in texts]]

    others = [c for c in docs.columns if c != "text"]
    return map_texts(docs, replace, "text string", keep=others).select(*cols(docs.columns))


def masked(text: str) -> str:
    plain = detect(text)
    out, at = [], 0
    for kind, start, end in sorted(plain + detect_disguised(text, plain), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: doc_id, how many plain identifiers of each kind, the SHA-256 of
    the plain spans, and all spans, disguised ones included, as ``kind:start:end``."""
    found = find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    plain = F.filter("found", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
