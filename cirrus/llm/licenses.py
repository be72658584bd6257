"""Licence notices in texts: Dice similarity of word bigrams to licence templates.

Each line of a text, the text as a whole, and its windows of each template's length, across line
ends, are normalised to sets of word bigrams and compared with the templates whose set size allows
the required similarity. Windows are compared only in texts that hold enough of a template's
bigrams. All of it is one column expression: nothing is shuffled.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.fingerprints import once

# Short notices by SPDX licence identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("ISC", "Licensed under the ISC License."),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

# Full licence texts, in files named by identifier.
TEXTS = [(x.stem, x.read_text(encoding="utf-8")) for x in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]

STEPS = 64
"""Windows of a long template begin at every known bigram, or 1/STEPS of its length apart."""


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), lambda w, i: F.concat_ws(" ", words[i], w))


def _bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words; a single word stands for itself."""
    return F.when(F.size(words) == 1, words).otherwise(F.array_distinct(_pairs(words)))


def _line_of(text: Column, word: Column) -> Column:
    """The line, from 0, of a word counted from 1."""
    start = F.struct(word.cast("int").alias("left"), F.lit(0).alias("line"))

    def passed(at: Column, line: Column) -> Column:
        size = F.size(_words(line))
        inside = F.struct(F.lit(0).alias("left"), at["line"].alias("line"))
        return F.when(at["left"] > size, F.struct((at["left"] - size).alias("left"), (at["line"] + 1).alias("line"))).otherwise(inside)

    return F.aggregate(F.split(text, "\n"), start, passed)["line"]


def with_licenses(
    docs: DataFrame, text_column: str = "text", templates: list[tuple[str, str]] = NOTICES + TEXTS, least: float = 0.8
) -> DataFrame:
    """`docs` with `notices`, the licence notices of each text in order, and `licenses`, their ids.

    A notice has the `license` of its most similar template, the `similarity` (Dice coefficient
    of the bigram sets, at least `least`) and its `line`, from 0; -1 is the whole text of several
    lines. A licence found in neither is looked for in windows of words; its notice is the best
    one, with the line where it begins. Of equally similar templates the later licence id counts. Null and empty texts have no
    notices. `templates` is a short list, part of the expression. These columns replace input
    columns of their names.
    """
    known = docs.sparkSession.createDataFrame(templates, "license string, text string")
    sets = known.select("license", _words(F.col("text")).alias("words")).select("license", F.size("words").alias("n_words"), _bigrams(F.col("words")).alias("set")).collect()
    literals = F.array(*[
        F.struct(
            F.lit(x["license"]).alias("license"),
            F.lit(len(x["set"])).alias("size"),
            F.lit(max(1, x["n_words"] - 1)).alias("length"),
            F.split(F.lit("\n".join(x["set"])), "\n").alias("set"),
        )
        for x in sets
    ])
    every = sorted({pair for x in sets for pair in x["set"]})
    ratio = least / (2 - least)

    def compared(bigrams: Column) -> Column:
        size = F.size(bigrams)
        fitting = F.filter(literals, lambda t: (t["size"] >= size * ratio) & (t["size"] * ratio <= size))
        return F.array_max(
            F.transform(
                fitting,
                lambda t: F.struct(
                    (2.0 * F.size(F.array_intersect(bigrams, t["set"])) / (size + t["size"])).alias("similarity"),
                    t["license"].alias("license"),
                ),
            )
        )

    def best(text: Column) -> Column:
        return once(_words(text), lambda words: F.when(F.size(words) > 0, once(_bigrams(words), compared)))

    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))

    def notice(line: Column, at: Column) -> Column:
        return once(best(line), lambda x: F.struct(x["license"].alias("license"), x["similarity"].alias("similarity"), at.cast("int").alias("line")))

    def windows(pairs: Column) -> Column:
        """The best window of each template; of overlapping ones, that with most bigrams of its template."""

        def best_window(t: Column, at: Column) -> Column:
            def likeness(i: Column) -> Column:
                def rated(own: Column) -> Column:
                    common = F.size(F.array_intersect(own, t["set"]))
                    return F.struct((2.0 * common / (F.size(own) + t["size"])).alias("similarity"), (-i).alias("start"), common.alias("common"))

                return once(F.array_distinct(F.slice(pairs, i, t["length"])), rated)

            step = F.greatest(F.floor(t["length"] / STEPS), F.lit(1))
            return once(
                F.array_max(F.transform(F.filter(at, lambda _, k: k % step == 0), likeness)),
                lambda x: F.struct(
                    F.struct(x["common"], x["similarity"], t["license"]).alias("rank"),
                    t["license"].alias("license"),
                    x["similarity"].alias("similarity"),
                    (-x["start"]).alias("start"),
                    (t["length"] - x["start"]).alias("end"),
                ),
            )

        def among(at: Column) -> Column:
            def fitting(known: Column) -> Column:
                return F.filter(
                    literals,
                    lambda t: (t["size"] * ratio <= F.size(known)) & (F.size(F.array_intersect(known, t["set"])) >= t["size"] * ratio),
                )

            chosen = once(F.array_distinct(F.transform(at, lambda i: pairs[i - 1])), fitting)
            return F.filter(F.transform(chosen, lambda t: best_window(t, at)), lambda x: x["similarity"] >= least)

        def apart(found: Column) -> Column:
            return F.filter(
                found,
                lambda x: ~F.exists(found, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]) & (y["rank"] > x["rank"])),
            )

        places = F.filter(F.transform(pairs, lambda p, i: F.when(p.isin(every), i + 1)), lambda i: i.isNotNull())
        return once(once(places, among), apart)

    def with_windows(found: Column) -> Column:
        new = F.filter(once(once(_words(text), _pairs), windows), lambda x: ~F.exists(found, lambda y: y["license"] == x["license"]))
        placed = F.transform(
            new,
            lambda x: F.struct(x["license"].alias("license"), x["similarity"].alias("similarity"), _line_of(text, x["start"]).alias("line")),
        )
        return F.concat(found, placed)

    lines = F.transform(F.split(text, "\n"), notice)
    whole = F.when(F.contains(text, F.lit("\n")), F.array(notice(text, F.lit(-1)))).otherwise(F.slice(lines, 1, 0))
    return docs.withColumn("notices", once(F.filter(F.concat(lines, whole), lambda x: x["similarity"] >= least), with_windows)).withColumn(
        "licenses", F.array_sort(F.array_distinct(F.col("notices.license")))
    )
