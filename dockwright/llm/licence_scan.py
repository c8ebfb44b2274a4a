"""Licence notices in documents, by word-bigram overlap with known templates.

Each line, and each paragraph of several lines, is compared with the templates
of about its size by the Dice coefficient of their sets of word pairs: twice the
common pairs over the sum of both counts.  A coefficient of ``t`` is out of reach
when one set is more than ``(2 - t) / t`` times the other, so a template is only
joined to units whose number of pairs lies in its range.  Everything is built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.75

#: Notices by which texts and source files commonly state their licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " (at your option) any later version.",
    ),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"
        " (at your option) any later version.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def _pairs(text: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words, case and punctuation aside."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.array_distinct(F.array_compact(pairs))


def find_licences(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Rows ``(id, licence, score, places)``: the licences that a document states.

    ``score`` is the best coefficient and ``places`` the number of lines or
    paragraphs for which the licence is the best match (of equal scores the
    first name).  Null and empty texts state none.  Rows with the same id are
    one document, as are all rows without an id.  Further columns are ignored.
    ``templates`` is a list of ``(licence, notice)``; notices of one word match
    nothing.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(TEMPLATES if templates is None else templates)],
        "template int, licence string, notice string",
    ).select("template", "licence", _pairs(F.col("notice")).alias("template_pairs"))
    n = F.size("template_pairs")
    reach = (2 - similarity) / similarity
    sizes = known.where(n > 0).select(
        "template", F.explode(F.sequence(F.ceil(n / reach).cast("int"), F.floor(n * reach).cast("int"))).alias("size")
    )

    text = F.col(text_col).cast("string")
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: p.contains("\n"))
    units = docs.select(F.col(id_col).alias("id"), F.posexplode(F.concat(F.split(text, "\n"), paragraphs)).alias("at", "unit"))
    units = units.select("id", "at", _pairs(F.col("unit")).alias("pairs")).withColumn("size", F.size("pairs"))
    # The templates are a list of the caller's, so both tables are small.
    near = units.join(F.broadcast(sizes), "size").join(F.broadcast(known), "template")
    common = F.size(F.array_intersect("pairs", "template_pairs"))
    scored = near.withColumn("score", 2 * common / (F.col("size") + F.size("template_pairs")))
    matches = scored.where(F.col("score") >= similarity)
    best = matches.groupBy("id", "at").agg(F.min(F.struct((-F.col("score")).alias("rank"), "licence")).alias("best"))
    found = best.groupBy("id", F.col("best.licence").alias("licence"))
    return found.agg((-F.min("best.rank")).alias("score"), F.count("*").alias("places")).withColumnRenamed("id", id_col)
