"""Licences of files: TF-IDF cosine of their headers to templates, then inheritance from the nearest directory.

A file's own header decides.  A file without one takes the licence of the licence file (LICENSE, COPYING and the like) in the
nearest directory above it.  Where files have no names, a licence file is known by its text, which is a licence and nothing else.  The folder ``license_texts`` holds whole licences, named by their SPDX identifiers.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import read_documents, whole_text
from termweave.session import materialize

#: How each licence is usually named in a header or at the top of its text.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT). Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License."),
    ("MPL-2.0", "This source code form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
#: The GNU licences share their notices, but for name and version.
GNU = [
    ("GPL", "program", "General", ("1.0", "2.0", "3.0")), ("LGPL", "library", "Library General", ("2.0",)),
    ("LGPL", "library", "Lesser General", ("2.1", "3.0")), ("AGPL", "program", "Affero General", ("3.0",)),
]
GNU_NOTICES = [
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License version {version} as published by the Free Software Foundation.",
    "This {work} is licensed under the GNU {name} Public License, version {version}.",
]
TEMPLATES += [
    (f"{short}-{version}", notice.format(work=work, name=name, version=version.removesuffix(".0")))
    for short, work, name, versions in GNU for version in versions for notice in GNU_NOTICES
]
TEMPLATES += [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]
#: Words without which a sentence is no licence header.
CUE = "(?i)licen[cs]|permission|redistribution|public domain"
LEAST = 0.7
#: Similarity of a whole text to a template from which on the text is a licence, not just a text with a header.
WHOLE = 0.95
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
WORD = "[^a-z0-9]+"
#: Comments: runs of lines that start with a comment sign, and a block at the top of the text.
COMMENT_LINES = r"(?m:^[\x20\t]*(?://|#|--|;|%|/?\*|<!--)[^\n]*+\n?)++"
TOP_COMMENT = r"""\A\s*(?:/\*(?s:.*?)\*/|\"{3}(?s:.*?)\"{3}|<!--(?s:.*?)-->)"""
#: An SPDX line names its licence, or an expression of several, outright.
SPDX = r"SPDX-License-Identifier:[\x20\t]*([(]*[A-Za-z0-9][A-Za-z0-9.+:-]*[)]*(?:[\x20\t]+(?:AND|OR|WITH)[\x20\t]+[(]*[A-Za-z0-9][A-Za-z0-9.+:-]*[)]*)*)"


def words(text):
    return F.filter(F.split(F.lower(text), WORD), lambda w: w != "")


def possible_headers(text):
    """The whole text, then its lines, sentences, paragraphs and comments with their wrapped lines joined, so far as they speak of a licence."""
    parts = F.concat(
        F.array(F.col(text)), F.split(text, r"\n|(?<=[.!?])\s+"), F.split(text, r"\n[^\p{L}\p{N}\n]*+(?=\n)"), F.regexp_extract_all(text, F.lit(COMMENT_LINES), F.lit(0)),
        F.array(F.regexp_extract(text, TOP_COMMENT, 0)),
    )
    return F.array_distinct(F.filter(parts, lambda s: s.rlike(CUE)))


def scan_licenses(files: DataFrame, named_files: bool = True) -> DataFrame:
    """The licence of every file in ``files`` (path, text; doc_id and other columns are passed over).

    Returns per row: doc_id, path, license, similarity and source: ``header`` where the file's own text names it, ``inherited`` where a
    licence file above does, else null.  Every line, sentence, paragraph and comment of every text is a possible header, and so is the
    whole text.  Words are weighted by how few texts hold them, repeated ones by the logarithm of their number; words outside
    the templates weigh as if no other text held them.  Ties go to the first licence by name.  An SPDX line decides before
    all others, without its "only" or "or later".  Null and empty texts have no header; rows without path inherit nothing; repeated rows each get a result.

    With ``named_files`` off the last part of a path says nothing about the file, and those files whose whole text is a licence count as licence files.
    """
    spark = files.sparkSession
    frequency = (F.log(F.count(F.lit(1))) + 1).alias("tf")
    templates = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(TEMPLATES)], "template int, license string, text string")
    sets = templates.select("template", "license", F.explode(words("text")).alias("word")).groupBy("template", "license", "word").agg(frequency)
    vocabulary = sorted({w for (_, t) in TEMPLATES for w in re.findall("[a-z0-9]+", t.lower())})

    held = F.array_intersect(F.split(F.lower("text"), WORD), F.split(F.lit(" ".join(vocabulary)), " "))
    spdx = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(?:-only|-or-later|\+)(?![A-Za-z0-9.-])", "")
    rows = materialize(
        files.select("doc_id", "path", whole_text().alias("text"))
        .select("doc_id", "path", held.alias("held"), F.when(F.col("text").rlike(CUE), possible_headers("text")).alias("headers"), F.nullif(spdx, F.lit("")).alias("spdx"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    total = rows.count()
    weigh = lambda n: F.log((F.lit(total) + 1) / (n + 1)) + 1
    counts = rows.select(F.explode("held").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # at most one row per template word
    weights = sets.select("word").distinct().join(counts, "word", "left").select("word", weigh(F.coalesce("n", F.lit(0))).alias("weight"))
    weighted = sets.join(F.broadcast(weights), "word").withColumn("w", F.col("tf") * F.col("weight"))
    lengths = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("template_length"))

    header = rows.select("row", F.posexplode("headers").alias("place", "header"))
    tokens = header.select("row", "place", F.explode(words("header")).alias("word")).groupBy("row", "place", "word").agg(frequency)
    tokens = tokens.join(F.broadcast(weights), "word", "left").withColumn("v", F.col("tf") * F.coalesce("weight", weigh(F.lit(0))))
    norms = tokens.groupBy("row", "place").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    dots = tokens.join(F.broadcast(weighted.select("word", "template", "license", "w")), "word").groupBy("row", "place", "template", "license").agg(F.sum(F.col("v") * F.col("w")).alias("dot"))
    close = (
        dots.join(norms, ["row", "place"]).join(F.broadcast(lengths), "template")
        .withColumn("similarity", F.round(F.col("dot") / (F.col("length") * F.col("template_length")), 9)).where(F.col("similarity") >= LEAST)
    )
    # place 0 is the whole text
    whole = F.coalesce(F.max(F.when(F.col("place") == 0, F.col("similarity"))) >= WHOLE, F.lit(False))
    own = close.groupBy("row").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best"), whole.alias("whole"))
    named = materialize(
        rows.select("row", "doc_id", "path", "spdx").join(own, "row", "left").select(
            "row", "doc_id", "path", "whole", F.coalesce("spdx", "best.license").alias("license"),
            F.when(F.col("spdx").isNotNull(), 1.0).otherwise(-F.col("best.s")).alias("similarity"),
        )
    )
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    governing = (
        named.where((F.col("path").rlike(LICENSE_FILE) if named_files else F.col("whole")) & F.col("license").isNotNull())
        .groupBy(folder.alias("folder")).agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best"))
    )
    parts = F.split(folder, "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(parts, 1, i), "/").alias("folder"))))
    inherited = (
        named.where("license is null and path is not null").select("row", above.alias("a")).select("row", "a.*")
        .join(governing, "folder").groupBy("row").agg(F.max(F.struct("depth", "best")).alias("nearest"))
    )
    return named.join(inherited, "row", "left").select(
        "doc_id", "path", F.coalesce("license", "nearest.best.license").alias("license"),
        F.coalesce("similarity", -F.col("nearest.best.s")).alias("similarity"),
        F.when(F.col("license").isNotNull(), "header").when(F.col("nearest").isNotNull(), "inherited").alias("source"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents, filed by source and language; one that is a licence as a whole covers those filed with it."""
    path = F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string"))
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", path.alias("path"), "text"), named_files=False)
