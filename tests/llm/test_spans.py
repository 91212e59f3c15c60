"""Personal data and licence notices.  All addresses, numbers and texts are made up for the tests."""

from __future__ import annotations

import pytest

from lakeforge.llm.licenses import find_notices
from lakeforge.llm.personal_data import detect, find_personal_data, mask


@pytest.mark.parametrize("text, expected", [
    ("write to ann.lee@example.org.", [("email", "ann.lee@example.org")]),
    ("a@b@c.de", [("email", "b@c.de")]),
    ("host 10.0.0.255, not 10.0.0.256 or 1.2.3", [("ip", "10.0.0.255")]),
    ("card 4111 1111-1111 1111 ok, 4111 1111 1111 1112 not", [("card", "4111 1111-1111 1111")]),
    ("call +49 (30) 1234-567 now", [("phone", "+49 (30) 1234-567")]),
    ("+1 23", []),
    ("", []),
])
def test_plain_identifiers(text, expected):
    assert [(kind, text[a:b]) for kind, a, b in detect(text)] == expected


def test_disguised_identifiers_map_back_to_the_text(spark):
    texts = ["mail 𝔘 ann [at] example [dot] org today", "аnn@example.org", "plus four nine three zero one two three four five six", None, "",
             "we met at home. Nothing here", "x " * 300_000 + "ann@example.org"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    found = {r.doc_id: r.found for r in find_personal_data(docs).collect()}
    assert [texts[0][s.start:s.end] for s in found[0]] == ["ann [at] example [dot] org"]
    assert found[0][0].disguised
    assert {texts[1][s.start:s.end] for s in found[1]} <= {"nn@example.org", "аnn@example.org"} and found[1]
    assert [s.kind for s in found[2]] in (["phone"], [])
    assert found[3] == found[4] == found[5] == []
    assert [(s.start, s.end) for s in found[6]] == [(600_000, 600_015)]


def test_masked_texts_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, "from 10.1.2.3 by ann@example.org", 5), (1, None, None), (None, "", 0)], "doc_id long, text string, start int")
    out = mask(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, "from <ip> by <email>", 5), (1, None, None), (None, "", 0)], key=str)


def test_notices_are_found_where_they_stand(spark):
    filler = " ".join(f"w{i}" for i in range(100))
    rows = [(1, f"{filler} Released under the MIT License. {filler}"), (2, filler), (3, None), (4, ""), (5, "MIT License"),
            (6, "Permission is hereby granted, free of charge, to any person obtaining one copy of this software"),
            (7, "Licensed under the Apache License, Version 2.0 " * 3000), (None, "released UNDER the mit license")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = {(r.doc_id, r.license): (r.contained, r.position) for r in find_notices(docs, percent=50).collect()}
    assert found[1, "MIT"] == (1.0, 100)
    assert found[7, "Apache-2.0"] == (1.0, 0)
    assert found[None, "MIT"] == (1.0, 0)
    assert 0.5 <= found[6, "MIT"][0] < 1  # one word differs
    assert {key for key, _ in found} == {1, 6, 7, None}
    assert find_notices(docs.limit(0)).count() == 0
    assert find_notices(docs, {}).count() == 0
