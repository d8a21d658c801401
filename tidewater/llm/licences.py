"""Find licence notices and licence texts in documents, with DataFrame functions only.

Lines, paragraphs and template-sized parts of them are normalised to lower-case words and compared with
licence templates by the Dice coefficient of their distinct word bigrams: twice the shared bigrams over the sum
of both counts.  Only text that shares one of a template's rarer bigrams is compared with it.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

LEAST_DICE = 0.8

#: Common notices by SPDX identifier, and the full text of some short licences.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Licensed under the MIT License. See LICENSE in the project root for license information."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    # Clauses and headings that only one of the longer licences has.
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    *((f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License.")
      for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"))
      for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"))),
]


def _normal_words(text: str) -> list[str]:
    return [w for w in re.split(r"[^a-z0-9]+", text.lower()) if w]


def _bigrams(words: Column) -> Column:
    """64-bit hashes of the distinct pairs of neighbouring words; a single word has none.

    Spark finds distinct and shared numbers by hashing, but compares texts one by one.
    """
    n = F.size(words)
    pairs = F.zip_with(F.slice(words, 1, n - 1), F.slice(words, 2, n - 1), lambda a, b: F.xxhash64(a, b))
    return F.when(n < 2, F.array().cast("array<long>")).otherwise(F.array_distinct(pairs))


def _once(rows: DataFrame, name: str, value: Column, explode: Callable[[Column], Column] = lambda x: F.explode(F.array(x))) -> DataFrame:
    """Add a column that later filters and columns use without working it out again."""
    return rows.select("*", explode(value).alias(name))


def _template_table(spark: SparkSession, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """Bigrams to look for, each with its template and its place in it.

    A match shares at least ``least / (2 - least)`` of a template's bigrams, so any set of one more than may be
    missing holds one of them; the longest bigrams are the rarest.
    """
    rows = {}
    for licence, text in templates:
        words = _normal_words(text)
        pairs = list(zip(words, words[1:]))
        distinct = sorted(set(pairs), key=lambda pair: (-len(pair[0] + pair[1]), pair))
        for a, b in distinct[: len(distinct) - math.ceil(len(distinct) * least / (2 - least) - 1e-9) + 1]:
            rows[licence, tuple(words), a, b] = {"licence": licence, "template": words, "a": a, "b": b, "place": pairs.index((a, b))}
    schema = "array<struct<licence:string,template:array<string>,a:string,b:string,place:int>>"
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(list(rows.values()))), schema)))
    return table.select("licence", "place", F.size("template").alias("length"), _bigrams(F.col("template")).alias("wanted"), F.xxhash64("a", "b").alias("gram"))


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """Passages of documents that match a licence template: doc_id, licence, dice, passage.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A passage is a line, a paragraph or a part of
    one that is as long as the template, normalised.  Of overlapping passages in a line or paragraph only the
    best match counts (the longer, then the first by name among equals).  Null and empty texts match nothing,
    and repeated rows give no further matches.  The paragraph that both BSD licences share is reported as the
    three-clause one if the document also has that licence's own clause.
    """
    known = _template_table(docs.sparkSession, templates, least)
    keys = sorted(r.gram for r in known.select("gram").distinct().collect())
    if not keys:
        return docs.select("doc_id", F.lit("").alias("licence"), F.lit(0.0).alias("dice"), F.lit("").alias("passage")).where("false")
    keys = F.from_json(F.lit(json.dumps(keys)), "array<long>")

    clean = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " ")
    paragraphs = F.transform(F.split(clean, r"\n ?\n"), lambda x: F.replace(x, F.lit("\n"), F.lit(" ")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array_distinct(F.concat(F.split(clean, "\n"), paragraphs)).alias("units"))
    units = rows.select("row", "doc_id", F.posexplode("units").alias("unit", "line"))
    units = _once(units, "words", F.split(F.trim("line"), " +")).where(F.size("words") > 1).drop("line")
    n = F.size("words")
    pairs = F.zip_with(F.slice("words", 1, n - 1), F.slice("words", 2, n - 1), lambda a, b: F.xxhash64(a, b))
    units = _once(units, "pairs", pairs)
    units = _once(units, "shared", F.array_intersect("pairs", keys)).where(F.size("shared") > 0)

    hits = F.filter(F.transform("pairs", lambda g, i: F.struct(g.alias("gram"), i.alias("at"))), lambda x: F.array_contains("shared", x["gram"]))
    hits = units.select("row", "doc_id", "unit", "words", F.explode(hits).alias("hit")).select("*", "hit.gram", "hit.at").join(F.broadcast(known), "gram")
    # Each hit asks for the part that it aligns with the template, and for the whole line or paragraph.
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    part = F.struct(start.alias("start"), F.least(start + F.col("length"), n).alias("stop"))
    whole = F.struct(F.lit(0).alias("start"), n.alias("stop"))
    ask = F.when(n <= 2 * F.col("length") / least, F.array_distinct(F.array(part, whole))).otherwise(F.array(part))
    asked = _once(hits, "span", ask, F.explode).select("*", "span.*")
    asked = _once(asked, "passage", F.slice("words", F.col("start") + 1, F.col("stop") - F.col("start")))
    asked = _once(asked, "grams", _bigrams(F.col("passage")))
    asked = _once(asked, "dice", 2 * F.size(F.array_intersect("grams", "wanted")) / (F.size("grams") + F.size("wanted"))).where(F.col("dice") >= least)

    match = F.struct((-F.col("dice")).alias("distance"), (-F.size("wanted")).alias("shorter"), "licence", "start", "stop", F.array_join("passage", " ").alias("passage"))
    found = asked.groupBy("row", "doc_id", "unit").agg(F.sort_array(F.collect_set(match)).alias("found"))
    apart = lambda kept, x: ~F.exists(kept, lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"]))
    best = F.aggregate("found", F.slice("found", 1, 1), lambda kept, x: F.when(apart(kept, x), F.concat(kept, F.array(x))).otherwise(kept))
    best = found.select("row", "doc_id", F.explode(best).alias("best")).select("row", "doc_id", "best.*")
    own = best.groupBy("row", "doc_id").agg(F.collect_list(F.struct("licence", (-F.col("distance")).alias("dice"), "passage")).alias("all"))
    own = own.select("doc_id", F.explode("all").alias("one"), F.exists("all", lambda x: x["licence"] == "BSD-3-Clause").alias("three"))
    licence = F.when(F.col("three") & (F.col("one.licence") == "BSD-2-Clause") & F.col("one.passage").startswith("redistribution"), "BSD-3-Clause").otherwise(F.col("one.licence"))
    return own.select("doc_id", licence.alias("licence"), "one.dice", "one.passage").distinct()


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice or text found in the documents, and how closely it matches."""
    return find_licences(read_table(spark, root, "documents"))
