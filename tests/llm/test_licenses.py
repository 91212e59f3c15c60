"""Licence notices in made-up documents."""

from __future__ import annotations

from lakeforge.llm.licenses import find_notices

HEADER = "You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation"


def test_the_closest_licence_at_each_place(spark):
    texts = {
        "This tool is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This tool is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        HEADER + "; either version 2 of the License, or any later version.": {"GPL-2.0"},
        HEADER + "; either version 3 of the License, or any later version.": {"GPL-3.0"},
        HEADER + ".": {"GPL"},
        "Code is licensed under the GNU General Public License, version 2. Plugins are licensed under the GNU General Public License, version 3.":
            {"GPL-2.0", "GPL-3.0"},
        "Released under the MIT License. Licensed under the Apache License, Version 2.0": {"MIT", "Apache-2.0"},
        "The author has waived all copyright and related or neighboring rights to this work.": {"CC0-1.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "It is made available under the terms of the Eclipse Public License v. 2.0": {"EPL-2.0"},
        "Permission is granted to anyone to use this software for any purpose, including commercial applications": {"Zlib"},
        "Distributed under the Boost Software License, Version 1.0.": {"BSL-1.0"},
        "Nothing is said here about the use of this text": set(),
    }
    found = {i: set() for i in range(len(texts))}
    for r in find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    assert list(found.values()) == list(texts.values())
