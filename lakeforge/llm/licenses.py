"""Find licence notices in documents, exact or slightly changed.

Every text is covered by overlapping windows of three five-word shingles, and so is every notice.  A
window's min-hashes, each a band of its own, retrieve the notices that share one.  Even a notice of a
single shingle shares a third of a window, so ``BANDS`` bands miss it with a chance of (2/3)**BANDS,
about 1 in 85,000.  What is retrieved is verified by the exact share of the notice's shingles that
stand at that place of the text.

All work is DataFrame functions.  The min-hashes are computed and looked up in generated code, and
only windows that match a notice leave the scan.
"""

from __future__ import annotations

import random
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.session import checkpoint_root

SHINGLE, WINDOW, STEP = 5, 3, 2  # words in a shingle, shingles in a window, shingles from one to the next
BANDS = 28
SEEDS = [random.Random(band).getrandbits(63) for band in range(BANDS)]

# Opening sentences of common public licences and the notices that refer to them.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "licensed under the GNU General Public License v2",
                "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "licensed under the GNU General Public License v3",
                "under the terms of the GNU General Public License version 3 as published by the Free Software Foundation",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 3 of the License"],
    "GPL": ["under the terms of the GNU General Public License as published by the Free Software Foundation"],  # names no version
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"],
    "CC-BY-4.0": ["licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to", "CC0 1.0 Universal Public Domain Dedication",
                "Licensed under CC0 1.0", "Released under CC0 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0", "licensed under the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0",
                "made available under the terms of the Eclipse Public License v. 2.0",
                "made available under the terms of the Eclipse Public License v2.0", "licensed under the Eclipse Public License, version 2.0"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications",
             "Released under the zlib License", "Licensed under the zlib License"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Licensed under the Boost Software License, Version 1.0",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"],
}


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty array for NULL."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), F.array().cast("array<string>"))


def windows(words: Column, step: int) -> Column:
    """Array of (start, words) for the windows of a text; the last ones may be short by some shingles."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE, F.lit(step))
    cut = F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice(words, i + 1, SHINGLE + WINDOW - 1).alias("part")))
    return F.when(F.size(words) >= SHINGLE, cut)


def _hashes(part: Column) -> Column:
    """Hashes of the shingles of a window; a short window repeats its first."""
    first, *others = [F.xxhash64(*[F.get(part, F.lit(k + i)) for i in range(SHINGLE)]) for k in range(WINDOW)]
    return F.struct(first.alias("h0"), *[F.when(F.size(part) >= SHINGLE + k, h).otherwise(first).alias(f"h{k}")
                                         for k, h in enumerate(others, 1)])


def _hashed(rows: DataFrame) -> DataFrame:
    """The shingle hashes ``h0``, ``h1``, ... in place of the window ``part``.  They pass through a
    generator, so that a filter on what follows isn't rewritten to hash anew for every band."""
    return rows.select(*[c for c in rows.columns if c != "part"], F.inline(F.array(_hashes(F.col("part")))))


def _band(number: int) -> Column:
    """A window's min-hash: XOR with a random seed orders the hashes anew."""
    return F.least(*[F.col(f"h{k}").bitwiseXOR(F.lit(SEEDS[number])) for k in range(WINDOW)])


def _bands(rows: DataFrame, *columns: str) -> DataFrame:
    """A row for each band of each window: ``columns``, band, value."""
    return rows.select(*columns, F.posexplode(F.array(*map(_band, range(BANDS)))).alias("band", "value"))


def _distinct_shingles(words: Column) -> Column:
    count = F.size(words) - SHINGLE
    return F.when(count >= 0, F.array_distinct(F.transform(
        F.sequence(F.lit(0), count), lambda i: F.array_join(F.slice(words, i + 1, SHINGLE), " ")))).otherwise(
        F.array().cast("array<string>"))


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, percent: int = 80) -> DataFrame:
    """doc_id, license, contained (share of the notice's shingles) and position (word at which it starts).

    One row for each document and licence, with its best and then first match; documents without a match
    have none.  Where notices of several licences match at one place, the one most contained counts, and of
    those the longest.  NULL, empty and short texts match nothing, nor do notices under five words.  Equal rows
    count as one document, and rows that share an id give the matches of them all.  A NULL id is an id.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    listed = [(name, text) for name, texts in (NOTICES if notices is None else notices).items() for text in texts]
    wanted = (spark.createDataFrame([(i, *pair) for i, pair in enumerate(listed)], "notice int, license string, text string")
              .select("notice", "license", word_list(F.col("text")).alias("words"))
              .select("notice", "license", F.size("words").alias("length"), _distinct_shingles(F.col("words")).alias("shingles"), "words"))
    marks = _bands(_hashed(wanted.select("notice", F.explode(windows(F.col("words"), 1)).alias("w")).select(
        "notice", F.col("w.start").alias("ahead"), "w.part")), "notice", "ahead")
    known = marks.collect()  # as many rows as the notices have words, times the bands
    marks = spark.createDataFrame(known, marks.schema)
    values = [sorted({r.value for r in known if r.band == b}) for b in range(BANDS)]

    texts = docs.select("doc_id", "text")
    split = texts.select("doc_id", word_list(F.col("text")).alias("words"))  # a column: the lambdas below must not split again
    covered = _hashed(split.select("doc_id", F.explode(windows(F.col("words"), STEP)).alias("w")).select("doc_id", "w.*"))
    hit = reduce(Column.__or__, [_band(b).isin(v) for b, v in enumerate(values)]) if known else F.lit(False)
    places = (_bands(covered.where(hit), "doc_id", "start")
              .join(F.broadcast(marks), ["band", "value"])
              .select("doc_id", "notice", (F.col("start") - F.col("ahead")).alias("at")).distinct()
              .join(F.broadcast(wanted.drop("words")), "notice").select(F.col("doc_id").alias("of"), "license", "length", "shingles", "at")
              .groupBy("of").agg(F.collect_set(F.struct("license", "length", "shingles", "at")).alias("places")))

    there = F.col("place.at") - F.ceil(F.col("place.length") / SHINGLE)
    first = F.greatest(F.lit(0), there).cast("int")
    region = F.slice("words", first + 1, (F.col("place.length") + 2 * F.ceil(F.col("place.length") / SHINGLE)).cast("int"))
    found = (texts.join(places, texts["doc_id"].eqNullSafe(places["of"])).select("doc_id", F.xxhash64("text").alias("row"), word_list(F.col("text")).alias("words"), "places")
             .select("doc_id", "row", F.explode(F.transform("places", lambda p: p)).alias("place"), "words"))
    contained = F.size(F.array_intersect("place.shingles", _distinct_shingles(region))) / F.size("place.shingles")
    matches = found.select("doc_id", "row", "place.license", "place.length", "place.at", contained.alias("contained")).where(F.col("contained") * 100 >= percent)
    longest = max((len(text) for _, text in listed), default=0)  # letters: more than any notice has words
    near = F.collect_set(F.struct("license", "length", "at", "contained")).over(
        Window.partitionBy("doc_id", "row").orderBy("at").rangeBetween(-longest, longest))

    def beaten(other: Column) -> Column:
        """Whether another licence's better match covers over half of the shorter of the two."""
        both = F.least(other["at"] + other["length"], F.col("at") + F.col("length")) - F.greatest(other["at"], "at")
        return ((other["license"] != F.col("license")) & (2 * both > F.least(other["length"], "length"))
                & (F.struct(other["contained"], other["length"]) > F.struct("contained", "length")))

    best = (matches.withColumn("near", near).where(~F.exists("near", beaten))
            .select("doc_id", "license", F.greatest(F.lit(0), F.col("at")).alias("position"), "contained").groupBy("doc_id", "license")
            .agg(F.min_by(F.struct("contained", "position"), F.struct(-F.col("contained"), "position")).alias("best")))
    return best.select("doc_id", "license", "best.contained", "best.position")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents: doc_id, license, contained, position."""
    return find_notices(table(spark, root, "documents"))
