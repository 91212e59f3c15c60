"""Personal data in plain sight and in disguise.  All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from lakeforge.llm.personal_data import LOOKALIKES, detect, detect_disguised, find_personal_data, mask, masked


@pytest.mark.parametrize("text, whole", [
    ("write to petr\u043ev.ivan@example.org today", "petr\u043ev.ivan@example.org"),  # a Cyrillic letter
    ("write to john [dot] doe@example.com today", "john [dot] doe@example.com"),
    ("write to ann@example [dot] co.uk or bob@example.org", "ann@example [dot] co.uk"),
])
def test_partly_disguised_identifiers_are_found_whole(text, whole):
    plain = detect(text)
    assert ("email", text.index(whole), text.index(whole) + len(whole)) in detect_disguised(text, plain)
    assert masked(text) == text.replace(whole, "<email>").replace("bob@example.org", "<email>")


def test_plain_identifiers_are_reported_once():
    text = "bob@example.org, 10.0.0.1 and, \u0430s ever, +44 20 7946 0958"
    assert len(detect(text)) == 3 and detect_disguised(text, detect(text)) == []


@pytest.mark.parametrize("text, kind", [
    ("host 192.168.one.7 is down", "ip"),
    ("card 4111 1111 1111 111 one", "card"),
    ("ask ann [  at  ] example.org", "email"),
    ("ask ann (\t at ) example.org", "email"),
])
def test_a_single_disguise_is_enough(text, kind):
    assert [k for k, _, _ in detect_disguised(text, detect(text))] == [kind]


def test_letters_that_only_ignoring_case_makes_equal():
    """Of all characters, those that a case-insensitive pattern takes for an ASCII letter are rewritten first."""
    alike = [chr(c) for c in range(128, 0x110000) if re.match("[a-z]", chr(c), re.IGNORECASE)]
    assert set(alike) <= set(LOOKALIKES)
    for text in ["f\u0131ve", "\u017fix", "s\u0130x one", *alike]:
        assert masked(text) == text


def test_spans_of_a_table(spark):
    big = (1 << 60) + 1
    rows = [(big, "bob@example.org"), (None, "10.0.0.1"), (big + 1, None), (3, ""), (3, ""), (4, "x" * 300_000 + " bob@example.org")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, found int")
    found = {(r.doc_id, len(r.found)) for r in find_personal_data(docs).collect()}
    assert found == {(big, 1), (None, 1), (big + 1, 0), (3, 0), (4, 1)}
    cleaned = mask(docs)
    assert cleaned.columns == docs.columns and cleaned.where("doc_id = 3").count() == 2
    assert {(r.doc_id, r.found, (r.text or "")[-7:]) for r in cleaned.collect()} == {
        (big, 7, "<email>"), (None, 7, "<ip>"), (big + 1, 7, ""), (3, 7, ""), (4, 7, "<email>")}
    assert find_personal_data(docs.limit(0)).count() == 0 and mask(docs.limit(0)).count() == 0


def brute_plain(text):
    """Plain identifiers by the four patterns as they are defined, leftmost first."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c.isdigit()]
        twice = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(twice) % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 8 <= sum(c.isdigit() for c in m.group()) <= 15]


def test_plain_identifiers_equal_the_patterns():
    chance = random.Random(6)
    parts = ["a", "B.c", "@", ".", "x-1", "10", ".0", ".255", ".256", "4111 1111 1111 1111", "-", " ", "+44", "(0)", "7", "20 7946", "%", "é"]
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 14)))
        assert detect(text) == brute_plain(text), text


def test_long_white_space_takes_no_longer():
    assert masked("one" + " " * 200_000 + "ann [at] example.org") == "one" + " " * 200_000 + "<email>"
