"""Licence notices and texts inside documents.

Texts are compared by five-word shingles over lower-case letters and digits.
Overlapping windows of the text are looked up by MinHash bands: one band for
each of BANDS hash functions, holding the smallest value in the window. A
template is indexed by the bands of all its windows, so an unchanged window of
it is found with certainty, and one whose shingles agree by half with a chance
of 15 in 16. The share of the template's shingles in the text then decides.
Notices too short for windows are indexed by single shingles. Many notices differ
in a version or one word only, so of the templates that match the same stretch of
a text, the one with the largest share counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.sources.tables import load

SHINGLE = 5
WINDOW = 8  # shingles
STEP = 4  # shingles from one window of a text to the next
BANDS = [0, 0x2F6B7A1C54D3E98B, 0x5DC1E3A9074FB265, 0x719E0D5B8C26FA43]  # differences between the hash functions
LEAST_SHARE = 0.75
MOST_TEMPLATES = 10_000  # the list is sent to every executor

# Common notices and the openings of common licence texts: (licence, text).
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-1.1", "This product includes software developed by the Apache Software Foundation (http://www.apache.org/)."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GFDL-1.2", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSD-2-Clause", "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
]
_CC_TERMS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _code, _name in _CC_TERMS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _notices = [f"Licensed under CC {_code} {_version}.", f"under a Creative Commons {_name} {_version}", f"creativecommons.org/licenses/{_code.lower()}/{_version}"]
        TEMPLATES += [t for t in ((f"CC-{_code}-{_version}", n) for n in _notices) if t not in TEMPLATES]


def _settled(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often later steps use them."""
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def _shingles(width: int) -> Column:
    """Hashes of all runs of ``width`` words; none if there are fewer words."""
    starts = F.when(F.size("words") >= width, F.sequence(F.lit(1), F.size("words") - (width - 1))).otherwise(F.expr("array()").cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, width)))


def _bands(step: int) -> Column:
    """Band values of the windows of ``shingles`` that begin every ``step`` shingles."""
    last = F.size("shingles") - WINDOW + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.expr("array()").cast("array<int>"))

    def window(i: Column) -> Column:
        values = F.slice("shingles", i, WINDOW)
        return F.array(*(F.xxhash64(F.lit(n), F.array_min(F.transform(values, lambda h: h.bitwiseXOR(F.lit(b))))) for n, b in enumerate(BANDS)))

    return F.flatten(F.transform(starts, window))


def _with_shingles(rows: DataFrame, width: int) -> DataFrame:
    words = F.filter(F.split(F.lower("text"), "[^a-z0-9]+"), lambda w: w != "")
    return _settled(_settled(rows, words=words).drop("text"), shingles=_shingles(width)).drop("words")


def _index(spark: SparkSession, templates: list[tuple[str, str]], width: int) -> DataFrame:
    """(template, license, parts, key) for the templates whose shingles have ``width`` words."""
    rows = spark.createDataFrame([(n, *t) for n, t in enumerate(templates)], "template int, license string, text string")
    n_words = F.size(F.filter(F.split(F.lower("text"), "[^a-z0-9]+"), lambda w: w != ""))
    rows = _with_shingles(rows.where(F.least(n_words, F.lit(SHINGLE)) == width), width)
    keys = F.when(F.size("shingles") >= 2 * WINDOW, _bands(1)).otherwise(F.col("shingles"))
    return rows.select("template", "license", F.array_distinct("shingles").alias("parts"), F.explode(F.array_distinct(keys)).alias("key"))


def _best_of_each_stretch(matches: DataFrame) -> DataFrame:
    """Matches of a text that overlap no better one; the best has the largest share, then the fewest foreign words, then the most shingles."""
    match = F.struct((-F.col("share")).alias("missing"), "foreign", (-F.col("n")).alias("shorter"), "template", "first", "end", "license", "share")
    found = matches.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(match)).alias("found"))

    def add(taken: Column, m: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (t["first"] < m["end"]) & (m["first"] < t["end"]))
        return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(m)))

    return found.select("doc_id", F.inline(F.aggregate("found", F.slice("found", 1, 0), add)))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """(doc_id, license, template, share) for each template of which a text has at least LEAST_SHARE of the shingles.

    Where several templates match overlapping stretches, the best match counts.
    ``template`` is the number in the list. The shingles must lie within a
    stretch one and a half times as long as the template. Templates of fewer
    than five words must occur whole. Null and empty texts have no matches, and
    templates without words match nothing. Repeated rows give repeated matches.
    An empty table gives no rows.
    """
    if len(templates) > MOST_TEMPLATES:
        raise ValueError(f"{len(templates)} templates; at most {MOST_TEMPLATES} can be sent to every executor")
    spark = docs.sparkSession
    sizes = spark.createDataFrame([(t,) for _, t in templates], "text string").select(
        F.least(F.size(F.filter(F.split(F.lower("text"), "[^a-z0-9]+"), lambda w: w != "")), F.lit(SHINGLE)).alias("width")
    )
    found = None
    for width in sorted(r.width for r in sizes.where("width > 0").distinct().collect()):
        index = _index(spark, templates, width)
        wanted = F.array(*(F.lit(r.key) for r in index.select("key").distinct().collect()))
        texts = _with_shingles(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), width)
        keys = F.concat("shingles", _bands(STEP)) if width == SHINGLE else F.col("shingles")
        hits = texts.select("doc_id", "text_hash", "shingles", F.explode(F.array_intersect(keys, wanted)).alias("key"))
        pairs = hits.join(F.broadcast(index), "key")
        n = F.size("parts")
        starts = F.filter(F.transform("shingles", lambda h, i: F.when(F.array_contains("parts", h), i + 1)), lambda i: i.isNotNull())
        reach = F.ceil(n * 1.5).cast("int")

        def match(i: Column) -> Column:
            stretch = F.slice("shingles", i, reach)
            common = F.array_intersect(stretch, "parts")
            length = F.coalesce(F.array_max(F.transform(common, lambda h: F.array_position(stretch, h))), F.lit(0))
            return F.struct((F.size(common) / n).alias("share"), (length - n).alias("foreign"), i.alias("first"), (i + length + (width - 1)).alias("end"))

        matches = pairs.select("doc_id", "text_hash", "license", "template", n.alias("n"), F.inline(F.transform(starts, match)))
        matches = matches.where(F.col("share") >= LEAST_SHARE)
        found = matches if found is None else found.unionByName(matches)
    if found is None:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0).alias("template"), F.lit(0.0).alias("share")).limit(0)
    return _best_of_each_stretch(found).groupBy("doc_id", "license", "template").agg(F.max("share").alias("share"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of TEMPLATES in the texts of the documents table."""
    return find_licenses(load(spark, tables_dir, "documents"), TEMPLATES)
