"""License scan: notices found by sparse TF-IDF cosine, inherited down directories.

Files are compared with titles, notices, standard headers and telling passages of known licenses:
line by line, and in windows as long as the notice, which line breaks and text around it don't
disturb. One above SIMILAR gives the file that license, and so does an SPDX tag. A file counts as its
directory's license file if its first line is a notice or its name says so. A file without a license
takes that of the nearest directory above it that has one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.storage import stored

# Titles, notices, standard headers and telling passages by SPDX license name.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License",
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": (
        "Released under the MIT License",
        "MIT License",
        "The MIT License (MIT)",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted under the BSD 3-Clause License",
        "BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License Version 3, 29 June 2007",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        "under the terms of the GNU General Public License version 3 as published by the Free Software Foundation",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2",
        "GNU General Public License Version 2, June 1991",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    "MPL-2.0": (
        "This work is subject to the terms of the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0 Creative Commons Attribution",
        "Creative Commons Attribution 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": (
        "Released into the public domain under CC0 1.0",
        "Creative Commons Legal Code CC0 1.0 Universal",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. This software is provided by the copyright holders and contributors",
    ),
    "LGPL-2.1": (
        "GNU Lesser General Public License Version 2.1, February 1999",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
    ),
    "AGPL-3.0": (
        "GNU Affero General Public License Version 3, 19 November 2007",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
}
SIMILAR = 0.75
#: Shorter notices, such as titles, must fill a line: inside a sentence they may only mention the license.
WINDOW_WORDS = 5
SPDX_TAG = r"SPDX-License-Identifier:\s*(\(?[\w.+-]+\)?(?:\s+(?:AND|OR|WITH)\s+\(?[\w.+-]+\)?)*)"
LICENSE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)([.-][^/]*)?$"
LINE_BREAK = r"(?:<[^>]*>|[\r\n])+"
WORD_BREAK = r"[^\p{L}\p{N}.-]+|[.](?!\p{N})"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), WORD_BREAK), lambda w: w != "")


def _weights(held: DataFrame, notices: DataFrame) -> DataFrame:
    """``word, idf`` of the notices' words, from the share of texts that hold them."""
    total = held.agg(F.count("*").alias("total"))
    counts = held.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    return (notices.select("word").distinct().join(counts, "word", "left").join(F.broadcast(total))
            .select("word", (F.log((F.col("total") + 1) / (F.coalesce("texts", F.lit(0)) + 1)) + 0.1).alias("idf"), F.log(F.col("total") + 1).alias("rare")))


def _can_match(vectors: list[Row], vocabulary: Column) -> Callable[[Column], Column]:
    """Whether some words can reach SIMILAR to a notice: no cosine is above the root of the summed
    squares of the weights that the notice gives to the words it shares. So this loses no match.
    Words without a telling one can't reach it, which is quick to see and settles most cases."""
    squares: dict[int, list] = {}
    for r in vectors:
        squares.setdefault(r.notice, []).extend((F.lit(r.word), F.lit(r.w ** 2)))
    maps = F.array(*(F.create_map(*s) for s in squares.values()))
    telling = F.array(*(F.lit(w) for w in sorted({r.word for r in vectors if r.telling})))

    def reached(shared: Column) -> Column:
        total = lambda m: F.aggregate(shared, F.lit(0.0), lambda sum, w: sum + F.coalesce(F.try_element_at(m, w), F.lit(0.0)))
        return F.exists(maps, lambda m: total(m) >= SIMILAR**2 - 1e-9)

    # As the only element of an array, the shared words are worked out once and not for each notice.
    return lambda words: F.arrays_overlap(words, telling) & F.exists(F.array(F.array_intersect(words, vocabulary)), reached)


def _windows(texts: DataFrame, anchors: list[Row], can_match: Callable[[Column], Column]) -> DataFrame:
    """``text_key, line, start, words`` of each window where a notice would lie if a telling word were its own.

    ``texts`` has the words of each line, ``anchors`` each telling word's place and its notice's length."""
    places = {}
    for word, place, length in anchors:
        places.setdefault(word, []).append(F.struct(F.lit(place).alias("place"), F.lit(length).alias("length")))
    if not places:
        return texts.select("text_key", F.lit(0).alias("line"), F.lit(0).cast("long").alias("start"), F.flatten("lines").alias("words")).limit(0)
    known = F.create_map(*(x for word, found in places.items() for x in (F.lit(word), F.array(*found))))
    flat = (texts.select("text_key", F.flatten("lines").alias("all"), F.flatten(F.transform("lines", lambda x, i: F.array_repeat(i, F.size(x)))).alias("of"))
            .where(F.arrays_overlap("all", F.map_keys(known))))
    hits = F.filter(F.transform("all", lambda w, i: F.struct(i.alias("at"), F.try_element_at(known, w).alias("found"))), lambda h: h["found"].isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.transform(h["found"], lambda p: F.struct(
        F.greatest(h["at"] - p["place"], F.lit(0)).alias("start"), p["length"].alias("length"))))))
    windows = F.transform(starts, lambda s: F.struct(
        F.get("of", s["start"]).alias("line"), (s["start"].cast("long") * 1000 + s["length"]).alias("start"), F.slice("all", s["start"] + 1, s["length"]).alias("words")))
    return flat.select("text_key", F.inline(F.filter(windows, lambda w: can_match(w["words"]))))


def matched_lines(files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """``text_key, line, start, license, cosine`` of each line, window and tag that names a license.

    ``text_key`` is ``xxhash64(text)``; ``start`` is -1 for whole lines and tells windows and tags of a line apart."""
    spark = files.sparkSession
    rows = [(i, *row) for i, row in enumerate((name, text) for name, texts in notices.items() for text in texts)]
    terms = stored(spark.createDataFrame(rows, "notice int, license string, text string").withColumn("words", _words(F.col("text")))
                   .select("notice", "license", F.size("words").alias("length"), F.posexplode("words").alias("place", "word")), "notice-terms")
    vocabulary = F.array(*(F.lit(r.word) for r in terms.select("word").distinct().orderBy("word").collect()))  # the notices' words
    texts = files.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    all_words = F.split(F.lower(F.regexp_replace("text", LINE_BREAK, "\n")), WORD_BREAK)
    held = stored(texts.select("text_key", F.array_intersect(all_words, vocabulary).alias("words")).dropDuplicates(["text_key"]), "held-notice-words")
    weights = stored(_weights(held, terms), "notice-weights")
    vectors = terms.select("notice", "license", "word").distinct().join(weights, "word").withColumn("w", F.col("idf"))
    vectors = vectors.withColumn("w", F.col("w") / F.sqrt(F.sum(F.col("w")**2).over(Window.partitionBy("notice"))))
    # Without its weightier words a text stays below SIMILAR to a notice, so it must hold one of them.
    light = F.sum(F.col("w")**2).over(Window.partitionBy("notice").orderBy("w", "word"))
    vectors = stored(vectors.withColumn("telling", light >= SIMILAR**2 - 1e-9).select("notice", "license", "word", "w", "telling"), "notice-vectors")
    telling = terms.join(vectors.where("telling").select("notice", "word"), ["notice", "word"]).select("word", "place", "length").distinct().collect()
    can_match = _can_match(vectors.select("notice", "word", "w", "telling").collect(), vocabulary)
    # Most texts hold too few of any notice's words and aren't looked at again.
    likely = texts.join(stored(held.where(can_match(F.col("words"))).select("text_key"), "likely-texts"), "text_key", "left_semi")
    contents = F.filter(F.split("text", LINE_BREAK), lambda x: F.trim(x) != "")
    likely = stored(likely.dropDuplicates(["text_key"]).select("text_key", F.transform(contents, _words).alias("lines")), "likely-lines")
    lines = likely.select("text_key", F.posexplode("lines").alias("line", "words"))
    whole = lines.where(can_match(F.col("words"))).select("text_key", "line", F.lit(-1).cast("long").alias("start"), "words")
    windows = _windows(likely, [r for r in telling if r.length >= WINDOW_WORDS], can_match)
    place = ["text_key", "line", "start"]
    held = whole.union(windows).distinct().select(*place, F.explode(F.array_distinct("words")).alias("word"))
    rare = weights.agg(F.max("rare").alias("most"))
    own = stored(held.join(F.broadcast(weights.select("word", "idf")), "word", "left").join(F.broadcast(rare))
                 .select(*place, "word", F.coalesce("idf", "most").alias("v")), "held-words")
    size = own.groupBy(place).agg(F.sqrt(F.sum(F.col("v")**2)).alias("size"))
    dots = own.join(F.broadcast(vectors), "word").groupBy(*place, "notice", "license").agg(F.sum(F.col("v") * F.col("w")).alias("dot"))
    found = (dots.join(size, place).withColumn("cosine", F.round(F.col("dot") / F.col("size"), 9)).where(F.col("cosine") >= SIMILAR)
             .groupBy(place).agg(F.max(F.struct("cosine", "license")).alias("best")).select(*place, "best.license", "best.cosine"))
    tagged = files.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        F.xxhash64("text").alias("text_key"), F.posexplode(F.filter(F.split("text", LINE_BREAK), lambda x: F.trim(x) != "")).alias("line", "content"))
    name = F.regexp_replace(F.regexp_extract("content", SPDX_TAG, 1), r"-only\b|-or-later\b|\+", "")
    tags = tagged.select("text_key", "line", F.lit(-2).cast("long").alias("start"), name.alias("license"), F.lit(1.0).alias("cosine"))
    return found.union(tags.where("license != ''").distinct())


def scan_licenses(files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """``files`` (with ``path`` and ``text``) and columns ``license``, ``license_from`` and ``license_score``.

    ``license_from`` is ``file``, the path of the directory that it is inherited from, or null
    without a license. A file's best match counts, ties by the first line. Of a directory's license
    files the commonest license counts, ties by name. Null texts and paths can still inherit or be
    scanned, and repeated rows stay. Existing columns of these names are replaced."""
    keyed = files.drop("license", "license_from", "license_score").withColumns({
        "_text_key": F.xxhash64("text"), "_directory": F.regexp_replace("path", r"/?[^/]*$", "")})
    matched = matched_lines(files, notices)
    own = stored(matched.groupBy(F.col("text_key").alias("_text_key")).agg(
        F.max_by(F.struct("license", "cosine"), F.struct("cosine", -F.col("line"))).alias("_own"), F.min(F.when(F.col("start") == -1, F.col("line"))).alias("_line")), "own-licenses")
    narrow = keyed.select("_text_key", "_directory", F.col("path").rlike(LICENSE_FILE).alias("_named")).where("_directory is not null")
    holders = (narrow.join(own, "_text_key").where("_line = 0 or _named").groupBy("_directory", "_own.license").agg(F.count("*").alias("n"))
               .groupBy("_directory").agg(F.min_by("license", F.struct(-F.col("n"), "license")).alias("license")))
    holders = stored(holders.withColumnRenamed("_directory", "above"), "directory-licenses")
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (narrow.groupBy("_directory").agg(F.lit(1)).select("_directory", F.explode(above).alias("above")).join(holders, "above")
                 .groupBy("_directory").agg(F.max_by(F.struct("license", "above"), F.length("above")).alias("_inherited")))
    inherited = stored(inherited, "inherited-licenses")
    return (keyed.join(own.drop("_line"), "_text_key", "left").join(inherited, "_directory", "left")
            .withColumns({"license": F.coalesce("_own.license", "_inherited.license"), "license_score": F.col("_own.cosine"),
                          "license_from": F.when(F.col("_own").isNotNull(), "file").otherwise(F.col("_inherited.above"))})
            .drop("_text_key", "_directory", "_own", "_inherited"))


def text_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license of each page and document. A page's address without scheme and query is its path;
    a document has none and so inherits nothing."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        F.lit("pages").alias("kind"), F.col("page_id").alias("id"), F.regexp_replace("url", r"^[a-z]+://|/?[?#].*$|/$", "").alias("path"), F.col("html").alias("text"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.lit("documents").alias("kind"), F.col("doc_id").alias("id"), F.lit(None).cast("string").alias("path"), "text")
    return scan_licenses(pages.unionByName(docs)).select("kind", "id", "path", "license", "license_from", "license_score")
