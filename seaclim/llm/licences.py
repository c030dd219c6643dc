"""Licence notices and licence texts found anywhere in documents.

Documents and licence templates are read as lower-case words, and their sets of
neighbouring word pairs are compared by the Dice coefficient. A passage may begin and
end at any word. Widening one by a pair that the template has too never lowers its
coefficient, so only passages from the start of one run of such pairs to the end of
another are compared. A coefficient of t needs t / (2 - t) of the template's pairs, so
one of any few more than the rest must occur: a document without any of these anchors
is passed over. Where passages overlap, the one that has most pairs of its template counts.
If it is equally like templates of different licences, as "licensed under the terms of the"
is, it states none.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaclim.llm.contamination import shingles
from seaclim.llm.tables import read

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
BSD_3 = BSD_2 + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED
OF THE POSSIBILITY OF SUCH DAMAGE."""
#: The GNU licences: identifier, name, and versions with the date in the heading of its text.
GNU = [
    ("GPL", "GNU General Public License", [("2", "June 1991"), ("3", "29 June 2007")]),
    ("LGPL", "GNU Lesser General Public License", [("2.1", "February 1999"), ("3", "29 June 2007")]),
    ("AGPL", "GNU Affero General Public License", [("3", "19 November 2007")]),
]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _names() -> list[tuple[str, str]]:
    """Licence identifiers with the names that notices give them, each ending in what tells it from others."""
    names = [("MIT", "the MIT License"), ("MIT", "MIT"), ("ISC", "the ISC License"), ("Apache-2.0", "Apache 2.0"),
             ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"),
             ("Apache-2.0", "the Apache 2.0 License"), ("BSD", "the BSD License"),
             ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("MPL-2.0", "the Mozilla Public License 2.0"),
             ("MPL-2.0", "MPL 2.0"), ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "CC0"), ("Unlicense", "the Unlicense")]
    for n in "23":
        names += [(f"BSD-{n}-Clause", f"the BSD {n}-Clause License"), (f"BSD-{n}-Clause", f"the {n}-Clause BSD License")]
    for short, name, versions in GNU:
        names += [(short, f"the {name}"), (short, f"the {short}")]
        for version, _ in versions:
            own = f"{short}-{version if '.' in version else version + '.0'}"
            for stated in (f"the {name}, version {version}", f"the {name} v{version}", f"the {short}v{version}",
                           f"{short}v{version}", f"the {short} version {version}", own):
                names += [(own, stated), (f"{own}-or-later", f"{stated} or later"),
                          (f"{own}-or-later", f"{stated} or any later version")]
    for short, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names += [(f"CC-{short}-{version}", f"CC {short} {version}"),
                      (f"CC-{short}-{version}", f"a Creative Commons {name} {version}")]
        names.append((f"CC-{short}-4.0", f"a Creative Commons {name} 4.0 International License"))
    return names


def _gnu_texts() -> list[tuple[str, str]]:
    """The headings of the GNU licence texts, and the notice that their authors ask for."""
    out = []
    for short, name, versions in GNU:
        for version, date in versions:
            own = f"{short}-{version if '.' in version else version + '.0'}"
            out += [(own, f"""{name} Version {version}, {date} Copyright (C) {date[-4:]} Free Software Foundation, Inc.
Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."""),
                    (f"{own}-or-later", f"""This program is free software: you can redistribute it and/or modify it under the terms
of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.""")]
    return out


#: Licence identifiers with the texts and notices that announce them. Long texts are known by their headings.
TEMPLATES = [
    ("MIT", MIT), ("ISC", ISC), ("BSD-2-Clause", BSD_2 + BSD_END), ("BSD-3-Clause", BSD_3 + BSD_END),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
REPRODUCTION, AND DISTRIBUTION"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *_gnu_texts(),
    *((licence, f"{verb} {name}") for licence, name in _names()
      for verb in ("Licensed under", "Released under", "Distributed under", "Licensed under the terms of")),
]
WORD = r"[\p{L}\p{N}]"
OTHER = r"[^\p{L}\p{N}]"


def words(text: str) -> Column:
    """The lower-case words of a text column, with punctuation as white space and one spelling of "license"."""
    plain = F.lower(F.btrim(F.regexp_replace(text, f"{OTHER}+", " ")))
    return F.split(F.replace(plain, F.lit("licence"), F.lit("license")), " ")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def template_table(spark: SparkSession, templates: list[tuple[str, str]], share: float) -> DataFrame:
    """Templates as ``licence, known, anchors, length``: distinct pairs, those of which one must occur, number of pairs."""
    numbered = [(i, *x) for i, x in enumerate(templates)]
    table = (spark.createDataFrame(numbered, "template_id int, licence string, template string")
             .select("template_id", "licence", words("template").alias("w")).withColumn("s", shingles("w", 2)))
    sizes = F.transform("w", lambda x, i: F.length(x) + F.length(F.get("w", i + 1)))
    pairs = (table.select("template_id", "licence", F.size("s").alias("length"), F.explode(F.arrays_zip(F.col("s").alias("h"), sizes.alias("n"))).alias("x"))
             .select("template_id", "licence", "length", "x.*").filter("h is not null").distinct()
             .withColumn("templates", F.count("*").over(Window.partitionBy("h"))))
    # Pairs of few templates and of long words are rare in other texts.
    rare = F.transform(F.sort_array(F.collect_list(F.struct("templates", -F.col("n"), "h"))), lambda x: x["h"])
    enough = F.size("known") - F.ceil(F.size("known") * share - 1e-9).cast("int") + 1
    return (pairs.groupBy("template_id", "licence", "length").agg(rare.alias("known"))
            .select("licence", "known", F.slice("known", F.lit(1), enough).alias("anchors"), "length"))


def passages_like(s: Column, t: Column, similarity: float) -> Column:
    """Passages of the word pairs ``s`` that are similar to template ``t``: ``common, dice, first, last, licence``."""
    factor = (2 - similarity) / similarity

    def compared(first: Column, last: Column) -> Column:
        def scored(own: Column) -> Column:
            common = F.size(F.array_intersect(own, t["known"]))
            dice = common * 2 / (F.size(F.array_distinct(own)) + F.size(t["known"]))
            return F.struct(common.alias("common"), F.when(F.arrays_overlap(own, t["anchors"]), dice).alias("dice"),
                            first.alias("first"), last.alias("last"), t["licence"].alias("licence"))
        return let(F.slice(s, first + 1, last - first + 1), scored)

    def between(hits: Column) -> Column:
        starts = F.filter(hits, lambda x, i: F.coalesce(F.get(hits, i - 1) != x - 1, F.lit(True)))
        ends = F.filter(hits, lambda x, i: F.coalesce(F.get(hits, i + 1) != x + 1, F.lit(True)))
        longest = F.floor(t["length"] * factor).cast("int")
        # A run and the gap behind it take two pairs at least, which bounds the runs in a passage.
        return let(ends, lambda ends: F.flatten(F.transform(starts, lambda first, i: F.transform(
            F.filter(F.slice(ends, i + 1, F.floor(longest / 2).cast("int") + 1), lambda last: last - first < longest),
            lambda last: compared(first, last)))))

    hits = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: F.array_contains(t["known"], F.get(s, i)))
    return F.filter(let(hits, between), lambda x: x["dice"] >= similarity)


def licence_passages(docs: DataFrame, templates: list[tuple[str, str]] | None = None, similarity: float = 0.8,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each document states, as ``doc_id, licence, dice, passage``.

    One row per document and licence with the passage most like one of its templates (of equals the last in
    binary order). A passage counts from a Dice coefficient of ``similarity``, and for one licence only; if
    several are equally like it, for none. Texts
    that are NULL, empty or without two words state nothing; repeated rows count once; other columns are ignored.
    """
    share = similarity / (2 - similarity)
    table = template_table(docs.sparkSession, templates or TEMPLATES, share)
    anchors = table.select(F.explode("anchors").alias("h")).agg(F.collect_set("h")).scalar()
    # One row with all templates, for the documents that hold an anchor.
    known = table.agg(F.collect_list(F.struct("licence", "known", "anchors", "length")).alias("templates"),
                      F.array_distinct(F.flatten(F.collect_list("known"))).alias("pairs"))
    s = F.col("s")

    def marked(found: Column) -> Column:
        """Passages with ``several``: whether they are like other licences too, which then lie beside them in order."""
        def same(x: Column, y: Column) -> Column:
            return F.coalesce(*(F.when(x[c] != y[c], False) for c in ("common", "dice", "first", "last")), y["common"].isNotNull())
        return F.transform(found, lambda x, i: x.withField("several", same(x, F.get(found, i - 1)) | same(x, F.get(found, i + 1))))

    def apart(found: Column) -> Column:
        """Of overlapping passages the one with most pairs in common, then the most similar."""
        return F.aggregate(found, F.slice(found, 1, 0), lambda kept, x: F.when(
            F.exists(kept, lambda y: (y["first"] <= x["last"]) & (x["first"] <= y["last"])), kept)
            .otherwise(F.concat(kept, F.array(x))))

    likely = let(F.array_intersect(s, F.col("pairs")), lambda own: F.filter("templates", lambda t: F.arrays_overlap(own, t["anchors"]) & (
        F.size(F.array_intersect(own, t["known"])) >= F.size(t["known"]) * share - 1e-9)))
    ordered = F.sort_array(F.array_distinct(F.flatten(F.transform(likely, lambda t: passages_like(s, t, similarity)))), asc=False)
    found = F.filter(let(let(ordered, marked), apart), lambda x: ~x["several"])
    # The condition sits inside explode(): as a filter, Spark would compute the pairs anew for each use.
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), words(text_col).alias("w"))
            .select("doc_id", "text", shingles("w", 2).alias("s"))
            .select("doc_id", "text", F.explode(F.when(F.arrays_overlap(s, anchors), F.array(s))).alias("s"))
            .crossJoin(F.broadcast(known)).select("doc_id", "text", F.explode(found).alias("x")))
    written = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"{WORD}+{OTHER}*"), F.lit(0)), F.col("x.first") + 1,
                                   F.col("x.last") - F.col("x.first") + 2), "")
    return (rows.select("doc_id", "x.licence", "x.dice", F.regexp_replace(written, rf"\s{OTHER}*$", "").alias("passage"))
            .groupBy("doc_id", "licence").agg(F.max(F.struct("dice", "passage")).alias("best"))
            .select("doc_id", "licence", "best.*"))


def corpus_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in the documents."""
    return licence_passages(read(spark, root, "documents"))
