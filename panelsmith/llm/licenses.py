"""Licence notices and full licence texts, by the Dice coefficient of word pairs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm.tables import TERM, table

#: Licence and a notice that grants it.
TEMPLATES = (
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
#: The terms of each licence in full, named by the licence.
TEMPLATES += tuple((p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt")))
#: Dice coefficient from which a passage is a notice.
ALIKE = 0.8


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _pairs(words: Column) -> Column:
    """A number for each pair of neighbouring words."""
    many = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, many), F.slice(words, 2, many), lambda a, b: F.xxhash64(a, b))


def _apart(passages: Column) -> Column:
    """The best of ``passages`` that don't overlap, taken from the best down."""
    ranked = F.reverse(F.array_sort(passages))
    return F.aggregate(ranked, F.slice(ranked, 1, 0), lambda taken, p: F.when(
        F.exists(taken, lambda t: (t["begin"] < p["begin"] + p["n"]) & (p["begin"] < t["begin"] + t["n"])), taken
    ).otherwise(F.concat(taken, F.array(p))))


def notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, alike: float = ALIKE) -> DataFrame:
    """One row per document and licence: doc_id, license, n_lines, line, dice.

    Every line, and every passage of as many words as a template wherever its lines
    break, is compared to the templates without case and punctuation.  With n and t
    distinct word pairs the coefficient is at most 2·min(n, t)/(n + t), so a line meets
    only templates of about its own size.  Of passages that overlap the best counts.
    ``n_lines`` is the number of the licence's passages, ``line`` the number of the line
    where the first begins and ``dice`` their best coefficient.  NULL and empty texts
    hold no notice; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    least, most = alike / (2 - alike), (2 - alike) / alike
    known = spark.createDataFrame(templates, "license string, notice string").withColumn("own", _pairs(_words(F.col("notice"))))
    known = known.select("license", F.array_distinct("own").alias("wanted"), F.size("own").alias("span")).collect()
    # A passage has at least the share ``least`` of its template's pairs, so one of any
    # larger rest is in it.  The rest is taken from the template's end.
    rest = {pair for r in known for pair in r["wanted"][int(len(r["wanted"]) * least - 1e-9) :]}
    rest = F.broadcast(spark.createDataFrame([(sorted(rest),)], "rest array<long>"))
    known = F.broadcast(spark.createDataFrame(known, "license string, wanted array<long>, span int"))

    text = F.coalesce("text", F.lit(""))
    likely = docs.select("doc_id", text.alias("text")).join(rest, F.arrays_overlap(_pairs(_words(F.col("text"))), "rest")).drop("rest")
    lines = likely.withColumn("lines", F.transform(F.split("text", "[\r\n]+"), _words)).drop("text")
    lines = lines.withColumn("pairs", _pairs(F.flatten("lines"))).withColumn(
        "line_of", F.flatten(F.transform("lines", lambda words, i: F.transform(words, lambda _: i)))
    )
    t = F.size("wanted")
    both = lines.join(known, F.size(F.array_intersect("pairs", "wanted")) >= least * t - 1e-9)

    # The best passage of a template's size begins with one of its pairs.
    def passage(begin: Column, n: Column) -> Column:
        return F.struct(begin.cast("int").alias("begin"), n.cast("int").alias("n"))

    places = F.sequence(F.lit(0), F.size("pairs") - 1)
    inside = F.filter(places, lambda i: F.array_contains("wanted", F.get("pairs", i)))
    heads = F.filter(places, lambda i: (i == 0) | (F.get("line_of", i) != F.get("line_of", i - 1)))
    whole = F.transform(heads, lambda i: passage(i, F.size(F.get("lines", F.get("line_of", i))) - 1))
    whole = F.filter(whole, lambda p: p["n"].between(F.floor(t * least), F.ceil(t * most) * 2))
    passages = F.array_distinct(F.concat(F.transform(inside, lambda i: passage(i, F.col("span"))), whole))

    def dice(p: Column) -> Column:
        own = F.array_distinct(F.slice("pairs", p["begin"] + 1, p["n"]))
        return 2 * F.size(F.array_intersect(own, "wanted")) / (F.size(own) + t)

    scored = F.transform(passages, lambda p: F.struct(
        dice(p).alias("dice"), F.col("license"), p["n"].alias("n"), (-p["begin"]).alias("early"), p["begin"].alias("begin"),
        F.get("line_of", p["begin"]).alias("line"),
    ))
    found = both.select("doc_id", "span", F.explode(scored).alias("p")).filter(F.col("p.dice") >= alike)
    # Passages that begin close together are one notice, shifted by some words.
    place = F.floor(2 * F.col("p.begin") / F.col("span"))
    found = found.groupBy("doc_id", "span", "p.license", place.alias("place")).agg(F.max("p").alias("p"))
    found = found.groupBy("doc_id").agg(F.collect_list("p").alias("all")).select("doc_id", F.inline(_apart(F.col("all"))))
    return found.groupBy("doc_id", "license").agg(
        F.count("*").alias("n_lines"), F.min("line").alias("line"), F.max("dice").alias("dice")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents say they are under or hold in full."""
    return notices(table(spark, data_dir, "documents"))
