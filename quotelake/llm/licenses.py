"""Licences of files, from notices in the files and licence files beside them.

Every line, sentence and paragraph that mentions a licence is compared with templates
of common licences by the cosine of sparse TF-IDF vectors.  An SPDX tag names its licence
itself.  A file's own notices
decide; a file without one inherits the licence of the nearest folder above it
that holds a licence file (or one found for a ``README``).

The templates are few and fixed, so their vectors travel to every task as a
short table of weighted terms; all work is joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import free_names

MIN_COSINE = 0.5
# Files whose licence holds for everything in their folder.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|readme)([._-].*)?$"
# Words of which a passage must hold one to be compared.
MENTION = r"(?i)licen[cs]|copyright|permission|warrant|redistribut|public domain|all rights|creative commons"
TAG = r"SPDX-License-Identifier:\s*([A-Za-z0-9.+-]*[A-Za-z0-9+])"
# Holders say this beside any licence, so it counts only where nothing else is named.
RESERVED = "Proprietary"

# The usual notices of common licences, by their SPDX identifiers.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "GNU General Public License Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, "
        "or (at your option) any later version",
    ],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": [
        "GNU Affero General Public License Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version",
    ],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    RESERVED: ["All rights reserved"],
}


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def template_weights(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """``template``, ``licence``, ``term``, ``weight`` (of unit vectors) and ``idf``."""
    rows = [(f"{name}/{i}", name, text) for name, texts in templates.items() for i, text in enumerate(texts)]
    terms = spark.createDataFrame(rows, "template string, licence string, text string").select(
        "template", "licence", F.explode(_terms(F.col("text"))).alias("term")
    )
    counts = terms.groupBy("template", "licence", "term").agg(F.count(F.lit(1)).alias("n"))
    idf = counts.groupBy("term").agg((F.log(F.lit(len(rows) + 1.0) / F.count(F.lit(1))) + 0.1).alias("idf"))
    weighted = counts.join(idf, "term").withColumn("w", F.col("n") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, "template").select("template", "licence", "term", (F.col("w") / F.col("norm")).alias("weight"), "idf")


def notices(files: DataFrame, templates: dict[str, list[str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path``, ``licence``, ``cosine``: the licence that a file's own text names best.

    Whole texts are searched.  Passages are counted once however many files hold
    them, so a notice that stands in every file is compared only once.
    """
    spark = files.sparkSession
    weights = template_weights(spark, templates or TEMPLATES)
    # Headers run over several lines, so whole paragraphs count beside lines.
    mentioning = files.select("path", "text").filter(F.col("text").rlike(MENTION))
    parts = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n[^\w\n]*\n")))
    lines = mentioning.select("path", F.explode(parts).alias("line")).filter(F.col("line").rlike(MENTION))
    # A notice may stand among other text on its line: each sentence counts too.
    passages = lines.select(
        "path", F.explode(F.array_distinct(F.concat(F.array("line"), F.split("line", r"(?<=[.;:])\s+(?=[A-Z])")))).alias("passage")
    ).filter(F.col("passage").rlike(MENTION))
    # A tag is no passage to compare: its words are the same for every licence.
    passages = passages.select("path", F.lower("passage").alias("text")).filter(~F.contains("text", F.lit("spdx-license-identifier")))
    # From here on a short digest stands for the text, which may be long.
    passages = passages.withColumn("passage", F.md5("text"))
    distinct = passages.groupBy("passage").agg(F.first("text").alias("text"))
    terms = distinct.select("passage", F.explode(_terms(F.col("text"))).alias("term"))
    counts = terms.groupBy("passage", "term").agg(F.count(F.lit(1)).alias("n"))
    known = weights.select("term", "idf").distinct()
    rare = F.log(F.lit(float(sum(map(len, (templates or TEMPLATES).values())) + 1))) + 0.1
    weighted = counts.join(known, "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", rare))
    norms = weighted.groupBy("passage").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    cosines = (
        weighted.join(weights.select("template", "licence", "term", "weight"), "term")
        .groupBy("passage", "template", "licence")
        .agg(F.sum(F.col("w") * F.col("weight")).alias("dot"))
        .join(norms, "passage")
        .withColumn("cosine", F.least(F.lit(1.0), F.col("dot") / F.col("norm")))
        .filter(F.col("cosine") >= min_cosine)
    )
    best = cosines.groupBy("passage").agg(F.max(F.struct("cosine", "licence")).alias("best"))
    tagged = lines.select(
        "path", F.lit(1.0).alias("cosine"), F.regexp_replace(F.regexp_extract("line", TAG, 1), "-(only|or-later)$", "").alias("licence")
    ).filter("licence <> ''")
    compared = passages.select("path", "passage").join(best, "passage").select("path", "best.cosine", "best.licence")
    ranked = F.struct((F.col("licence") != RESERVED).alias("names_one"), F.col("cosine"), F.col("licence"))
    return (
        compared.unionByName(tagged)
        .groupBy("path")
        .agg(F.max(ranked).alias("best"))
        .select("path", F.col("best.licence").alias("licence"), F.col("best.cosine").alias("cosine"))
    )


def scan_licences(files: DataFrame, templates: dict[str, list[str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``files`` (``path``, ``text`` and more) with ``licence``, ``cosine`` and ``licence_from``.

    ``licence_from`` is the path that names the licence: the file itself or the
    licence file of the nearest folder above.  Files without either, without a
    text or without a path get nulls.  If a folder holds several licence files,
    the closest match wins.  Existing columns of these names are replaced.
    """
    folder, depth, own, up = free_names(files, "folder", "depth", "own", "up")
    found = notices(files.select("path", "text"), templates, min_cosine)
    parent = F.regexp_replace("path", "(^|/)[^/]*$", "")
    granted = (
        found.filter(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENCE_FILE))
        .groupBy(parent.alias("folder"))
        .agg(F.max(F.struct("cosine", "licence", "path")).alias("grant"))
    )
    # Each folder that holds files is joined with the folders above it, itself first.
    folders = files.filter("path is not null").select(parent.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("up")))
    inherited = (
        folders.select("folder", F.explode(above).alias("x"))
        .select("folder", "x.depth", F.col("x.up").alias("up"))
        .join(granted.withColumnRenamed("folder", "up"), "up")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "grant")).alias("nearest"))
        .select(F.col("folder").alias(folder), F.col("nearest.grant").alias(up))
    )
    columns = [F.col(f"`{c}`") for c in files.columns if c not in ("licence", "cosine", "licence_from")]
    named = found.select(F.col("path").alias(depth), F.struct("cosine", "licence", "path").alias(own))
    source = F.coalesce(own, up)
    return (
        files.withColumn(folder, parent)
        .join(named, F.col("path") == F.col(depth), "left")
        .join(inherited, folder, "left")
        .select(*columns, source["licence"].alias("licence"), source["cosine"].alias("cosine"), source["path"].alias("licence_from"))
    )
