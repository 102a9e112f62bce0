"""Finding licence notices in documents by MinHash bands over overlapping windows.

A document's words are cut into overlapping windows, each described by the smallest of
its word shingles' hashes under several permutations. Every such value is a band of
its own: a window that shares one with a part of a licence notice retrieves that
notice. The windows overlap so much that one of them holds any five words in a row,
which are 3 of its 10 shingles, so 20 independent bands miss them with a probability of
0.7 ** 20 < 0.1 %, and these, which are spread evenly, more rarely. The share of the notice's shingles that the document contains then
decides, exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortstat.llm.decontaminate import words_of

SHINGLE = 3
WINDOW, STRIDE = 12, 8
#: Words in a row of a notice that retrieve it; also the shortest notice.
PART = 5
#: Hash functions, and permutations made from each: 20 bands.
HASHES, FLIPS = 5, 4
CONTAINED = 0.8

#: Licences with their usual notices. Of licences in one family (the name up to the first "-"), the one that fits best counts.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "BSD": [
        "Licensed under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
    ],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}


def _shingles(words: Column) -> Column:
    """Hashes of all runs of ``SHINGLE`` words, in order."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    hashed = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
    return F.when(F.size(words) >= SHINGLE, hashed).otherwise(F.array().cast("array<bigint>"))


def _rehashed(shingles: Column) -> Column:
    """The shingles under ``HASHES`` independent hash functions, one array for each."""

    def under(number: int) -> Column:
        return F.transform(shingles, lambda h: F.xxhash64(h, F.lit(number)))

    return F.array(*(under(number) for number in range(HASHES)))


def _bands(hashed: Column, width: int, stride: int) -> Column:
    """The MinHash values of every window of ``width`` words, from the arrays of ``_rehashed``.

    Each hash function gives ``FLIPS`` permutations, which flip some bits of its values. Their
    leading bits differ, so each looks for its smallest value in another part of the range.
    """

    def flip(number: int) -> int:
        rest = int.from_bytes(hashlib.sha256(f"band {number}".encode()).digest()[:8], "big") >> 2
        return rest + ((number % FLIPS) << 62) - (1 << 63)

    def smallest(window: Column, flipped: int) -> Column:
        return F.array_min(F.transform(window, lambda h: h.bitwiseXOR(F.lit(flipped))))

    def values(number: int) -> Column:
        own = F.get(hashed, F.lit(number))

        def window(start: Column) -> Column:  # slice() would copy the whole array for every window
            return F.transform(F.sequence(start, start + (width - SHINGLE)), lambda i: F.get(own, i))

        flips = [flip(number * FLIPS + i) for i in range(FLIPS)]
        return F.flatten(F.transform(F.transform(starts, window), lambda w: F.array(*(smallest(w, f) for f in flips))))

    size = F.size(F.get(hashed, F.lit(0)))
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(stride))
    return F.when(size > 0, F.concat(*(values(number) for number in range(HASHES)))).otherwise(F.array().cast("array<bigint>"))


def notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """The notices as rows: license, notice, family, and their shingles and bands."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, texts in notices.items() for text in texts]
    table = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", words_of(F.col("notice")))
    table = table.withColumn("shingles", _shingles(F.col("words"))).withColumn("hashed", _rehashed(F.col("shingles")))
    table = table.withColumn("bands", _bands(F.col("hashed"), PART, 1))
    return table.select("license", "notice", F.substring_index("license", "-", 1).alias("family"), F.array_distinct("shingles").alias("asked"), "bands")


def scan_licenses(documents: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per document and licence family found: doc_id, license, notice, containment.

    ``containment`` is the share of the notice's shingles in the whole text, 0.8 or more.
    Of several notices of one family, the best contained counts, then the longest.
    Null texts and texts of fewer than three words have no licence. Repeated rows with
    one doc_id give one result. Notices are part of the program, so the table that is
    broadcast does not grow with the corpus.
    """
    asked = notice_table(documents.sparkSession, notices)
    bands = asked.select("license", "notice", "family", "asked", F.explode_outer(F.array_distinct("bands")).alias("band"))
    cut = documents.select("doc_id", words_of(F.col("text")).alias("words")).select("doc_id", _shingles(F.col("words")).alias("shingles"))
    cut = cut.select("doc_id", "shingles", _rehashed(F.col("shingles")).alias("hashed"))
    cut = cut.select("doc_id", "shingles", F.array_distinct(_bands(F.col("hashed"), WINDOW, STRIDE)).alias("bands"))
    # A plain explode would make Spark filter empty arrays first, computing the bands twice.
    found = cut.select("doc_id", "shingles", F.explode_outer("bands").alias("band")).join(F.broadcast(bands), "band")
    contained = F.size(F.array_intersect("asked", "shingles")) / F.size("asked")
    fit = F.struct(contained.alias("containment"), F.size("asked").alias("size"), "license", "notice")
    return (
        found.select("doc_id", "family", fit.alias("fit"))
        .where(F.col("fit.containment") >= CONTAINED)
        .groupBy("doc_id", "family")
        .agg(F.max("fit").alias("fit"))
        .select("doc_id", "fit.license", "fit.notice", "fit.containment")
    )
