"""License notices in texts, found by MinHash over overlapping windows and verified by shingle containment.

Everything runs as column functions.  Notices are grouped by length.  For each group a document is cut into
overlapping windows just long enough for its notices, so that a window around a notice is at least 0.4 similar
to it; windows and notices that agree in any of several MinHash values are then compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public license notices by SPDX identifier, as they are commonly put into files.
NOTICES = (
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
    # tags for programs to read, up to the main number of the version
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3"),
    ("BSL-1.0", "SPDX-License-Identifier: BSL-1"),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1"),
    ("EPL-2.0", "SPDX-License-Identifier: EPL-2"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2"),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"),
)
#: MinHash values per window.  A window that is 0.4 similar agrees in none of them with chance 0.6^12, or 0.2 %.
BANDS = 12
SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """Lower-case words, which are runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles(words: Column, size: int) -> Column:
    """Hash of every run of `size` words; of fewer words, none."""
    places = F.sequence(F.lit(1), F.size(words) - (size - 1))
    return F.when(F.size(words) >= size, F.transform(places, lambda at: F.xxhash64(F.slice(words, at, size)))).otherwise(F.array().cast("array<bigint>"))


def guard_words(notices: tuple[tuple[str, str], ...], containment: float) -> set[str]:
    """Words, long and few, one of which is in every text that holds enough of any notice.

    Each notice has fewer shingles without such a word than a match needs, so a text without any matches none.
    """
    chosen: set[str] = set()
    for _, text in notices:
        own = plain_words(text)
        size = min(SHINGLE_WORDS, len(own))
        held = [set(own[k : k + size]) for k in range(len(own) - size + 1)]
        while (free := [shingle for shingle in held if not chosen & shingle]) and len(free) >= containment * len(held):
            chosen.add(max(set().union(*free), key=lambda word: (len(word), word)))
    return chosen


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def window_groups(notices: tuple[tuple[str, str], ...]) -> dict[tuple[int, int], list[tuple[str, str]]]:
    """Notices by (words in a shingle, most shingles); the latter is a power of two."""
    groups = defaultdict(list)
    for name, text in notices:
        length = len(plain_words(text))
        size = min(SHINGLE_WORDS, length)
        if size:
            groups[size, 1 << (length - size).bit_length()].append((name, text))
    return dict(groups)


def once(rows: DataFrame, name: str, **columns: Column) -> DataFrame:
    """doc_id and one struct of columns, computed once for each row.

    The optimizer copies a column's expression into each of its later uses, but not past an explode.
    """
    parts = F.struct(*(column.alias(own) for own, column in columns.items()))
    return rows.select("doc_id", F.explode(F.array(parts)).alias(name))


def minima(values: Column) -> Column:
    """The smallest value of each of several arrays."""
    return F.transform(values, lambda one: F.array_min(one))


def bands_for(most: int) -> int:
    """MinHash values needed for notices of up to `most` shingles; windows of one shingle are equal or not."""
    return BANDS if most > 1 else 1


def reordered(shingles: Column, bands: int) -> Column:
    """For each band the shingles as the hashes by which it orders them."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda band: F.transform(shingles, lambda one: F.xxhash64(one, band)))


def windows(shingles: Column, hashes: Column, group: str, most: int) -> Column:
    """Overlapping windows in which notices of up to `most` shingles lie whole, each with its group's name and MinHash values."""
    step = max(1, most // 8)
    length = most + step - 1
    starts = F.when(F.size(shingles) > 0, F.sequence(F.lit(1), F.size(shingles), F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts,
        lambda start: F.struct(
            F.lit(group).alias("group"),
            start.alias("start"),
            F.slice(shingles, start, length).alias("shingles"),
            minima(F.transform(F.slice(hashes, 1, bands_for(most)), lambda band: F.slice(band, start, length))).alias("minima"),
        ),
    )


def find_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = 0.8) -> DataFrame:
    """doc_id, license, containment and first_word (from 0) of each kind of notice in each document.

    A notice is there if a window of the text holds at least `containment` of its five-word shingles; notices of
    fewer words are one shingle.  Of several places the one that holds most counts, and the first of those.  Where
    notices of different licenses overlap, as versions of one text do, the one that the text holds more of stands.
    Documents without a notice have no row; null and empty texts have none.  Rows that repeat a doc_id count as
    one document.  Columns besides doc_id and text are not read.
    """
    groups = window_groups(notices)
    sizes = sorted({size for size, _ in groups})
    guards = "|".join(sorted(guard_words(notices, containment)))
    possible = documents.select("doc_id", "text").where(F.lower("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{guards})(?![\p{{L}}\p{{N}}])"))
    possible = possible.checkpoint()  # few documents pass, and each shingle length reads them again
    known = documents.sparkSession.createDataFrame(
        [(f"{size} {most}", name, text) for (size, most), some in groups.items() for name, text in some], "doc_id string, license string, text string"
    )

    def prepared(rows: DataFrame, size: int) -> DataFrame:
        bands = max(bands_for(most) for own, most in groups if own == size)
        split = once(rows, "own", words=words(F.col("text")))
        cut = once(split, "own", shingles=shingles(F.col("own.words"), size))
        return once(cut, "own", shingles=F.col("own.shingles"), hashes=reordered(F.col("own.shingles"), bands))

    found = []
    for size in sizes:
        own_groups = [most for own, most in groups if own == size]
        placed = prepared(possible, size).select(
            "doc_id", F.inline(F.concat(*(windows(F.col("own.shingles"), F.col("own.hashes"), f"{size} {most}", most) for most in own_groups)))
        )
        keyed = placed.select("doc_id", "group", "start", "shingles", F.explode("minima").alias("minimum"))
        mine = known.where(F.col("doc_id").startswith(f"{size} ")).select(F.struct("doc_id", "license").alias("doc_id"), "text")
        templates = prepared(mine, size).select("doc_id.license", F.col("doc_id.doc_id").alias("group"), F.col("own.shingles").alias("notice"), F.explode(minima(F.col("own.hashes"))).alias("minimum"))
        shared = F.array_intersect("shingles", "notice")
        places = F.transform(shared, lambda one: F.array_position("shingles", one))
        first = F.col("start") + F.array_min(places) - 2
        found.append(
            keyed.join(F.broadcast(templates), ["group", "minimum"]).select(
                "doc_id",
                "license",
                (F.size(shared) / F.size(F.array_distinct("notice"))).alias("containment"),
                first.alias("first_word"),
                (F.col("start") + F.get(F.array_sort(places), F.floor(F.size(places) / 2).cast("int")) - 2).alias("middle"),
                (F.col("start") + F.array_max(places) - 2).alias("last"),
            )
        )
    every = reduce(DataFrame.union, found).where(F.col("containment") >= containment)
    order = F.struct("containment", (-F.col("first_word")).alias("nearness"), "first_word", "middle", "last", "license")
    best = every.groupBy("doc_id", "license").agg(F.max(order).alias("best"))
    # one row for each kind of notice, so these lists stay short
    places = best.groupBy("doc_id").agg(F.collect_list("best").alias("places"))

    def beaten(one: Column, other: Column) -> Column:
        return one["middle"].between(other["first_word"], other["last"]) & (other["containment"] > one["containment"])

    kept = F.filter("places", lambda one: ~F.exists("places", lambda other: beaten(one, other)))
    return places.select("doc_id", F.inline(kept)).select("doc_id", "license", "containment", "first_word")
