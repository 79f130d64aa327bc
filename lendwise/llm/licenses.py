"""Licence notices in documents.

Texts are cut into overlapping windows twice as long as a notice, so that every
notice lies in one window as a whole. MinHash values of the windows retrieve
templates; the number of bands follows from the lowest similarity of a window
that holds a notice and the collision probability asked for. A match must then
contain enough of the template's shingles. Where several templates match the same
place, as those of two versions of a licence do, the closest one counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GNU = [
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Notices by licence, as authors put them in their texts: short forms, standard headers, and the titles of the full texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in _COMMONS),
    *((f"CC-{short}-4.0", f"Creative Commons {long} 4.0 International License") for short, long in _COMMONS.items()),
    *((name, f"This work is licensed under the {title}, version {version}.") for name, title, version, _ in _GNU),
    *((name, f"{title} as published by the Free Software Foundation, either version {version}") for name, title, version, _ in _GNU),
    *((name, f"{title} as published by the Free Software Foundation, version {version} of the License") for name, title, version, _ in _GNU),
    *((name, f"{title} version {version} as published by the Free Software Foundation") for name, title, version, _ in _GNU),
    *((name, f"{title} Version {version}, {date}") for name, title, version, date in _GNU),
]


def word_shingles(text: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words (letters and digits, without case), in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    joined = words
    for step in range(1, size):
        joined = F.zip_with(F.slice(joined, 1, F.greatest(F.size(words) - step, F.lit(0))), F.slice(words, step + 1, F.greatest(F.size(words) - step, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.transform(joined, lambda s: F.xxhash64(s))


def _bands(shingles: Column, bands: int) -> Column:
    """One minimum per band, tagged with the band."""
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, b)))))


def find_notices(docs: DataFrame, notices: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3, containment: float = 0.8, collision: float = 0.999) -> DataFrame:
    """Licence notices per document: ``doc_id``, ``license``, ``containment`` and ``word``, the first word of the window.

    ``notices`` has ``license`` and ``text``; its size must be that of a list of
    licences, since every task reads it. A notice counts if at least
    ``containment`` of its ``size``-word shingles are in one window and no other
    notice matches the same place better. Each licence is reported once per document, at its best match. Null and empty texts have none; notices shorter than one shingle are not searched.
    """
    known = notices.select("license", F.array_distinct(word_shingles("text", size)).alias("template")).where(F.size("template") > 0)
    # Notices of about the same length share a window length: each is over half the longest of its class.
    known = known.withColumn("class", F.ceil(F.log2(F.size("template"))).cast("int"))
    classes = [r[0] for r in known.select("class").distinct().collect()]
    vocabulary = [r[0] for r in known.select(F.explode("template")).distinct().collect()]
    # A window has at most four times the shingles of a template in it.
    lowest = containment / (5 - containment)
    bands = math.ceil(math.log(1 - collision) / math.log(1 - lowest))
    shingles = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("copy"), word_shingles(text, size).alias("shingles"))
    # A text without any shingle of a template cannot contain one.
    overlaps = lambda column: F.arrays_overlap(column, F.array(*map(F.lit, vocabulary))) if vocabulary else F.lit(False)
    some = shingles.where(overlaps("shingles"))
    lengths = F.explode(F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<int>"))
    stride = F.expr("shiftleft(1, class)")
    windows = some.withColumn("class", lengths).withColumn("stride", stride).select("doc", "copy", "class", "stride", "shingles", F.explode(F.sequence(F.lit(0), F.size("shingles") - 1, F.col("stride"))).alias("word"))
    windows = windows.select("doc", "copy", "class", "word", F.slice("shingles", F.col("word") + 1, 2 * F.col("stride")).alias("window")).where(overlaps("window"))
    hit = windows.select("doc", "copy", "class", "word", "window", F.explode(_bands(F.col("window"), bands)).alias("band"))
    index = known.select("license", "template", "class", F.explode(_bands(F.col("template"), bands)).alias("band"))
    share = F.size(F.array_intersect("template", "window")) / F.size("template")
    matches = hit.join(index, ["class", "band"]).withColumn("containment", share).where(F.col("containment") >= containment)
    # Most shingles of a match agree on where the template begins.
    begins = F.sort_array(F.array_compact(F.transform("template", lambda s, i: F.when(F.array_contains("window", s), F.array_position("window", s) - 1 - i))))
    start = F.col("word") + F.element_at(begins, (F.size(begins) / 2).cast("int") + 1)
    matches = matches.select("doc", "copy", "license", "word", "containment", start.alias("start"), (start + F.round(F.col("containment") * F.size("template")) - 1).alias("end")).distinct()
    along = Window.partitionBy("doc", "copy").orderBy("start", "end", "license", "word", "containment")
    apart = F.coalesce(F.col("start") > F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    places = matches.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    matches = places.withColumn("closest", F.max("containment").over(Window.partitionBy("doc", "copy", "place"))).where(F.col("containment") == F.col("closest"))
    best = matches.groupBy("doc", "license").agg(F.max(F.struct("containment", (-F.col("word")).alias("word"))).alias("m"))
    return best.select(F.col("doc").alias(doc_id), "license", "m.containment", (-F.col("m.word")).alias("word"))
