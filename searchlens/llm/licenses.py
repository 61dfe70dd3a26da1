"""Licence scan: texts and notices matched to templates, then inherited down the folders.

Texts meet templates by the cosine of sparse TF-IDF vectors.  Licence files are compared as
a whole with the full licence texts, and so are comment blocks, joined over their lines,
which are also compared with the usual file headers; their terms are runs of three words.
Every line that speaks of a licence is compared with short notices, word by word; it decides
where no whole text does.  A file without a notice of its own takes the licence of the nearest
folder above it that holds a licence file.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.common import cut

#: Short notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This program is licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license, 3-clause",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal",
}
_GNU = (r"(?i)gnu {0}general public license,? version {1}(?:\.0)?(?![.]?\d)"
        r"|gnu {0}general public license[^.]{{0,90}}version {1}(?:\.0)?(?![.]?\d)"
        r"|version {1}(?:\.0)? of the gnu {0}general public license as published")
_GNU_TITLE = r"(?i)gnu {0}general public license,? version {1}(?![.]?\d)"
_GNU_HEADER = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General "
               "Public License as published by the Free Software Foundation; either version {1} of the License, or (at your "
               "option) any later version.")
#: Full texts: identifier, words that tell it from its relatives, and the file with its text.  Relatives
#: that share nearly all of their text also share the file.
FULL_TEXTS = [
    ("Apache-2.0", r"(?i)apache license,? version 2\.0", "Apache-2.0"),
    ("MIT", r"(?i)the above copyright notice and this permission notice", "MIT"),
    ("GPL-2.0", _GNU_TITLE.format("", 2), "GPL-2.0"),
    ("GPL-3.0", _GNU_TITLE.format("", 3), "GPL-3.0"),
    ("LGPL-3.0", _GNU_TITLE.format("lesser ", 3), "LGPL-3.0"),
    ("AGPL-3.0", _GNU_TITLE.format("affero ", 3), "GPL-3.0"),
    ("BSD-2-Clause", r"(?i)^(?!.*(?:advertising materials|endorse or promote)).*redistributions in binary form", "BSD-2-Clause"),
    ("BSD-3-Clause", r"(?i)^(?!.*advertising materials).*endorse or promote", "BSD-3-Clause"),
    ("MPL-2.0", r"(?i)mozilla public license,? version 2\.0", "MPL-2.0"),
    ("CC-BY-4.0", r"(?i)(?<!-)\battribution 4\.0 international", "CC-BY-SA-4.0"),
    ("CC-BY-SA-4.0", r"(?i)\battribution-sharealike 4\.0 international", "CC-BY-SA-4.0"),
    ("CC-BY-NC-4.0", r"(?i)\battribution-noncommercial 4\.0 international", "CC-BY-SA-4.0"),
    ("CC0-1.0", r"(?i)cc0 1\.0 universal", "CC0-1.0"),
]
#: Usual file headers, in the same form but with the text itself.
HEADERS = [
    *((f"{short}GPL-{n}.0", _GNU.format(name.lower(), n), _GNU_HEADER.format(name, n))
      for short, name, n in [("", "", 2), ("", "", 3), ("L", "Lesser ", 3), ("A", "Affero ", 3)]),
    ("Apache-2.0", r"(?i)apache license,? version 2\.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you '
     "may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", r"(?i)mozilla public license,? v(?:\.|ersion) 2\.0", "This Source Code Form is subject to the terms of the "
     "Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
]
#: Comments between marks, and runs of lines that begin with one.
COMMENTS = (r"""(?s)/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|(?m:(?:^[ \t]*+(?://|#|--|;|%)[^\n]*+\n?)++)""")
MARKS = r"""(?m)^[ \t]*+(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--|\"{3})?+[ \t]*+|[ \t]*(?:\*+/|-->|\"{3})?[ \t\r]*$"""
NOTICE = r"(?i)licen[cs]e|copyright|public domain|spdx"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([-._].*)?$"
#: Notices less similar than this to every template are of no known licence.
LEAST_COSINE = 0.6


def _terms(text: Column) -> Column:
    """Terms of a notice: words with digits, dots and hyphens inside, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), 0)


def _triples(text: Column) -> Column:
    """Hashes of the distinct runs of three words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), 0)
    runs = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"),
                        F.slice(words, 3, F.greatest(F.size(words), F.lit(1))).alias("c"))
    return F.array_distinct(F.transform(runs, lambda x: F.xxhash64(x["a"], x["b"], x["c"])))


def _squares(terms: Column) -> Column:
    """Sum of the squared weights of ``terms``, of which ``shared`` lists those that several templates hold."""
    return F.size(terms) * F.col("alone") + F.aggregate(
        "shared", F.lit(0.0), lambda total, x: total + x["less"] * F.size(F.array_intersect(terms, x["terms"])))


def whole_templates(spark: SparkSession) -> DataFrame:
    """The word triples of all full texts and headers, with what is needed to weigh a text's triples.

    A triple weighs by how few templates hold it, ``ln(templates / holders) + 1``, so wording
    that licences have in common counts less than what sets them apart.  One that no
    template holds weighs as much as one that a single template does (``alone``, squared).
    """
    folder = package_files("searchlens.llm").joinpath("license_texts")
    texts = [folder.joinpath(f"{name}.txt").read_text("utf-8") for _, _, name in FULL_TEXTS] + [x[2] for x in HEADERS]
    names = [x[0] for x in [*FULL_TEXTS, *HEADERS]]
    rows = [(i, *row) for i, row in enumerate(zip(names, texts))]
    known = cut(spark.createDataFrame(rows, "number int, license string, template string").select(
        "number", "license", _triples(F.col("template")).alias("known")))
    square = lambda holders: F.pow(F.log(F.lit(float(len(rows))) / holders) + 1, 2)
    alone = square(F.lit(1.0))
    holders = known.select(F.explode("known").alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    shared = (holders.where("holders > 1").groupBy("holders").agg(F.collect_list("term").alias("terms"))
              .agg(F.sort_array(F.collect_list(F.struct((square(F.col("holders")) - alone).alias("less"), "terms")))).first()[0])
    weights = spark.createDataFrame([(i, shared) for i, *_ in rows], "number int, shared array<struct<less:double,terms:array<long>>>")
    return cut(known.join(weights, "number").withColumn("alone", alone).withColumn("known_squares", _squares(F.col("known"))))


def match_whole_texts(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Licences of licence files and comment blocks taken as a whole: ``doc_id, path, license, similarity``.

    Only texts with the words that tell a licence from its relatives are compared
    with it, by the cosine of the TF-IDF vectors of their word triples.  A triple that
    repeats in a text counts once.
    """
    one_line = lambda text: F.regexp_replace(text, r"\s+", " ")
    blocks = F.transform(F.regexp_extract_all("text", F.lit(COMMENTS), 0), lambda x: F.regexp_replace(x, MARKS, ""))
    parts = F.flatten(F.transform(blocks, lambda x: F.concat(F.array(x), F.split(x, r"\n\s*\n"))))
    is_licence = F.coalesce(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENCE_FILE), F.lit(False))
    texts = files.where(F.col("text").rlike(NOTICE)).select("doc_id", "path", F.explode(F.array_distinct(F.concat(
        F.when(is_licence, F.array("text")).otherwise(F.array().cast("array<string>")), parts))).alias("part"))
    fitting = F.array_compact(F.array(*(F.when(F.col("part").rlike(pattern), F.lit(i))
                                        for i, (_, pattern, _) in enumerate([*FULL_TEXTS, *HEADERS]))))
    candidates = (texts.where(F.col("part").rlike(NOTICE)).withColumn("part", one_line("part"))
                  .select("doc_id", "path", "part", fitting.alias("fitting")).where(F.size("fitting") > 0)
                  .select("doc_id", "path", _triples(F.col("part")).alias("found"), "fitting")
                  .select("doc_id", "path", "found", F.explode("fitting").alias("number")))
    cosine = _squares(F.array_intersect("found", "known")) / F.sqrt(_squares(F.col("found")) * F.col("known_squares"))
    return candidates.join(F.broadcast(whole_templates(files.sparkSession)), "number").select(
        "doc_id", "path", "license", F.round(cosine, 9).alias("similarity")).where(F.col("similarity") >= least)


def match_notices(notices: DataFrame, templates: dict[str, str], least: float = LEAST_COSINE) -> DataFrame:
    """The best template of each distinct ``notice``: ``notice, license, similarity``.

    A term weighs by how few of the distinct notices and templates hold it.  Equal
    similarities go to the identifier that sorts first.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(name, text) for name, text in templates.items()], "license string, notice string")
    counted = lambda df, *keys: (df.select(*keys, F.explode(_terms(F.col("notice"))).alias("term"))
                                 .groupBy(*keys, "term").agg(F.count("*").alias("tf")))
    distinct = cut(notices.select("notice").distinct())
    of_notice, of_template = counted(distinct, "notice"), counted(known, "license")
    n_texts = distinct.count() + len(templates)
    holders = (of_notice.select("term").union(of_template.select("term")).groupBy("term").agg(F.count("*").alias("df")))
    weighed = lambda df: df.join(holders, "term").withColumn(
        "weight", F.col("tf") * (F.log((F.lit(n_texts) + 1.0) / (F.col("df") + 1.0)) + 1.0))
    notice_terms, template_terms = cut(weighed(of_notice)), cut(weighed(of_template))
    length = lambda df, key, name: df.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias(name))
    products = (notice_terms.select("notice", "term", "weight").join(
        template_terms.select("license", "term", F.col("weight").alias("other")), "term")
        .groupBy("notice", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("product")))
    similar = (products.join(length(notice_terms, "notice", "length"), "notice")
               .join(length(template_terms, "license", "other_length"), "license")
               .withColumn("similarity", F.round(F.col("product") / (F.col("length") * F.col("other_length")), 9))
               .where(F.col("similarity") >= least))
    return similar.groupBy("notice").agg(F.min(F.struct(-F.col("similarity"), "license")).alias("best")).select(
        "notice", "best.license", (-F.col("best.col1")).alias("similarity"))


def scan_licenses(files: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, path, license, similarity, found_in`` for every row of ``files``.

    ``files`` has ``doc_id``, ``path`` (folders separated by ``/``) and ``text``.
    ``found_in`` is the file's own path, or the folder whose licence file it
    inherits from, or null without any.  Whole texts and headers go before single
    lines, then the most similar wins, then the identifier that sorts first, in a
    file and among the licence files of a folder.  ``templates`` are the notices
    that single lines are compared with.
    Null or empty texts have no notice; a null path has no folder to inherit from.
    Rows that repeat id and path are one file, with the notices of all.
    """
    templates = TEMPLATES if templates is None else templates
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(NOTICE))
    found = cut(files.select("doc_id", "path", F.when(F.col("text").rlike(NOTICE), F.array_distinct(lines)).alias("lines")))
    notices = found.select("doc_id", "path", F.explode("lines").alias("notice"))
    same = lambda a, b: a.doc_id.eqNullSafe(b.doc_id) & a.path.eqNullSafe(b.path)
    best = F.min(F.struct("by_line", (-F.col("similarity")).alias("distance"), "license")).alias("best")
    by_line = notices.join(match_notices(notices, templates), "notice").select(
        "doc_id", "path", "license", "similarity", F.lit(True).alias("by_line"))
    whole = match_whole_texts(files).withColumn("by_line", F.lit(False))
    own = cut(whole.unionByName(by_line).groupBy("doc_id", "path").agg(best))

    name, folder = F.regexp_extract("path", "([^/]*)$", 1), F.regexp_replace("path", "/?[^/]*$", "")
    folders = (own.where(name.rlike(LICENCE_FILE)).select(folder.alias("folder"), "best.*")
               .groupBy("folder").agg(F.min(F.struct("by_line", "distance", "license")).alias("best")))
    # Folders are far fewer than files: find each one's nearest licence first, then join the files.
    used = found.where(F.col("path").isNotNull()).select(folder.alias("of")).distinct()
    steps = F.split("of", "/")
    above = used.select("of", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(
        F.slice(steps, 1, n), "/"))).alias("folder")).distinct()
    nearest = above.join(folders, "folder").groupBy("of").agg(F.max(F.struct(
        F.length("folder").alias("depth"), "folder", "best")).alias("near")).select("of", "near.folder", "near.best")

    paths = found.select("doc_id", "path").distinct()
    judged = paths.join(own, same(paths, own), "left").select(paths.doc_id, paths.path, F.col("best").alias("own"))
    return judged.join(nearest, folder == F.col("of"), "left").select(
        "doc_id", "path", F.coalesce("own.license", "best.license").alias("license"),
        (-F.coalesce("own.distance", "best.distance")).alias("similarity"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("folder")).alias("found_in"))
