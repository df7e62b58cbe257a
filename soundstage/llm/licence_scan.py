"""Licences of files: notices found by TF-IDF cosine with templates, and inheritance from directories.

A passage is a comment block, a paragraph or a line that speaks of licensing, or
the whole of a licence file. The longest kind that is like a template decides, as
single lines of a header can be alike in several licences. Passages and templates become sparse vectors of words weighted by
how rare a word is among all passages of the corpus, and by
the logarithm of how often it occurs. A passage states the licence whose template it is most like, if the
cosine is high enough. A file without a notice of its own takes the licence of
the nearest directory above it that has a licence file.

Everything is DataFrame operations. Each different passage is compared once,
however many files repeat it.
"""

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from soundstage.session import materialize

# Reported for a licence file with terms of its own.
UNKNOWN = "unknown"

COSINE = 0.6
#: A line speaks of licensing if it has one of these.
SPEAKS = r"(?i)licen[cs]|creative commons|permission is hereby|redistribut|free software|public domain"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
#: Comment blocks: lines that begin with a comment mark, and texts between marks.
COMMENTS = r"(?m)(?:^[ \t]*+(?:#|//|--|;|%|\*|dnl ).*+\n?+)++|(?s:/\*.*?\*/)|(?s:<!--.*?-->)|(?s:\"\"\".*?\"\"\")"
#: Between paragraphs: lines that are blank or hold a comment mark only.
BETWEEN = r"\n[ \t#/*;%-]*+(?=\n)"
WORD = r"[a-z0-9]+(?:[.+-][a-z0-9]+)*"

#: Standard notices by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
]

#: The header that the GNU licences give for source files, by licence: name of the work, licence and version.
GNU_HEADER = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version.",
    "This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have "
    "received a copy of the GNU {1} along with this {0}",
)
GNU_LICENCES = [
    ("GPL-1.0", "program", "General Public License", "1"), ("GPL-2.0", "program", "General Public License", "2"),
    ("GPL-3.0", "program", "General Public License", "3"), ("LGPL-2.0", "library", "Library General Public License", "2"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"), ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
]


def standard_templates(spark: SparkSession) -> DataFrame:
    """(licence, notice) of the built-in notices, headers and full licence texts."""
    first, second = GNU_HEADER
    headers = [(licence, text.format(*names)) for licence, *names in GNU_LICENCES for text in (first, f"{first} {second}")]
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
             for file in package_files("soundstage.llm").joinpath("licence_texts").iterdir() if file.name.endswith(".txt")]
    return spark.createDataFrame(TEMPLATES + headers + sorted(texts), "licence string, notice string")


def _term_counts(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, term, tf) of the words of each text; tf grows with the logarithm, so common words don't make long texts alike."""
    words = F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    return texts.select(key, words.alias("term")).groupBy(key, "term").agg((F.log(F.count(F.lit(1))) + 1).alias("tf"))


def match_passages(passages: DataFrame, templates: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(passage_id, licence, cosine) of the passages like a template; ``passages`` has passage_id, passage, times."""
    terms = materialize(_term_counts(passages, "passage_id", "passage"), "passage-terms")
    total = passages.agg(F.sum("times")).first()[0] or 0
    spread = terms.join(passages.select("passage_id", "times"), "passage_id").groupBy("term").agg(F.sum("times").alias("df"))
    rarity = materialize(
        spread.select("term", (F.log((F.lit(total) + 1.0) / (F.col("df") + 1.0)) + 1.0).alias("idf")), "term-rarity"
    )
    weights = terms.join(rarity, "term").select("passage_id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    unseen = F.log(F.lit(total) + 1.0) + 1.0
    named = templates.withColumn("template_id", F.xxhash64("licence", "notice"))
    of_templates = _term_counts(named, "template_id", "notice").join(rarity, "term", "left").select(
        "template_id", "term", (F.col("tf") * F.coalesce("idf", unseen)).alias("template_w")
    )
    length = F.sqrt(F.sum(F.col("w") * F.col("w")))
    passage_length = weights.groupBy("passage_id").agg(length.alias("length"))
    template_length = named.select("template_id", "licence").join(
        of_templates.groupBy("template_id").agg(F.sqrt(F.sum(F.col("template_w") ** 2)).alias("template_length")), "template_id"
    )
    # The templates are a short list given by the caller.
    dots = weights.join(F.broadcast(of_templates), "term").groupBy("passage_id", "template_id").agg(
        F.sum(F.col("w") * F.col("template_w")).alias("dot")
    )
    like = dots.join(F.broadcast(template_length), "template_id").join(passage_length, "passage_id").withColumn(
        "cosine", F.col("dot") / F.col("length") / F.col("template_length")
    ).where(F.col("cosine") >= cosine)
    best = F.max(F.struct("cosine", "licence")).alias("best")
    return like.groupBy("passage_id").agg(best).select("passage_id", "best.licence", "best.cosine")


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, templates: DataFrame = None, cosine: float = COSINE, id_col: str = "doc_id",
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per file: doc_id, path, licence, cosine, origin, licence_dir.

    ``origin`` is 'notice' for a licence stated in the file, 'directory' for one
    taken from ``licence_dir``, and null, with a null licence, for none. Of several
    notices a whole file counts before a comment block, that before a paragraph and
    that before a line, then the one most like its template; ties go to the later licence
    name. The licence of a licence file that is like no template is 'unknown', also for
    the files below it. Null and empty texts state nothing; a null path is a file in the
    topmost directory. Rows that repeat an id share their result. ``templates``
    (licence, notice) is a short list, by default the standard notices. Other
    columns are not read.
    """
    templates = standard_templates(files.sparkSession) if templates is None else templates
    path = F.coalesce(F.col(path_col), F.lit(""))

    def speaking(texts, extent):
        return F.transform(F.filter(texts, lambda t: t.rlike(SPEAKS)), lambda t: F.struct(F.lit(extent).alias("extent"), t.alias("passage")))

    parts = F.concat(
        speaking(F.split(text_col, "\n"), 0), speaking(F.split(text_col, BETWEEN), 1),
        speaking(F.regexp_extract_all(text_col, F.lit(COMMENTS), F.lit(0)), 2),
    )
    whole = F.array(F.struct(F.lit(3).alias("extent"), F.col(text_col).alias("passage")))
    found = files.select(
        F.col(id_col).alias("doc_id"), path.alias("path"),
        F.when(path.rlike(LICENCE_FILE), F.concat(whole, parts)).when(F.col(text_col).rlike(SPEAKS), parts)
        .alias("passages"),
    )
    found = materialize(found.withColumn("dir", _parent(F.col("path"))), "licence-passages")
    stated = found.select("doc_id", "path", "dir", F.inline("passages")).withColumn(
        "passage_id", F.xxhash64("passage")
    )
    different = materialize(
        stated.groupBy("passage_id").agg(F.first("passage").alias("passage"), F.count(F.lit(1)).alias("times")), "passages"
    )
    known = materialize(match_passages(different, templates, cosine), "known-passages")
    # A licence file that no template is like states an unknown licence; any known one in the file goes before it.
    unknown = F.when(F.col("path").rlike(LICENCE_FILE) & F.col("passage").rlike(r"\S"), F.struct(
        F.lit(-1).alias("extent"), F.lit(None).cast("double").alias("cosine"), F.lit(UNKNOWN).alias("licence")
    ))
    best = F.max(F.when(F.col("licence").isNotNull(), F.struct("extent", "cosine", "licence")).otherwise(unknown))
    own = materialize(
        stated.join(known, "passage_id", "left").groupBy("doc_id", "path", "dir").agg(best.alias("own")).where("own IS NOT NULL"),
        "stated-licences",
    )

    # Every directory looks for licence files in itself and in each directory above it.
    licence_dirs = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(F.col("dir").alias("above")).agg(
        F.max("own").alias("given")
    )
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = found.select("dir").distinct().select("dir", F.inline(above)).join(licence_dirs, "above").groupBy("dir").agg(
        F.max_by(F.struct("above", "given"), "depth").alias("nearest")
    )
    inherited = nearest.select(F.col("dir").alias("of_dir"), "nearest")
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("path") == F.col("own_path"))
    joined = found.select("doc_id", "path", "dir").join(inherited, F.col("dir") == F.col("of_dir"), "left").join(
        own.select(F.col("doc_id").alias("own_id"), F.col("path").alias("own_path"), "own"), same, "left"
    )
    return joined.select(
        "doc_id", "path", F.coalesce("own.licence", "nearest.given.licence").alias("licence"),
        F.coalesce("own.cosine", "nearest.given.cosine").alias("cosine"),
        F.when(F.col("own").isNotNull(), "notice").when(F.col("nearest").isNotNull(), "directory").alias("origin"),
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("licence_dir"),
    )
