"""Licence scan: canonical digests of whole texts and notices, looked up among known licences.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and spelling. With those made alike, equal texts have equal digests, so
the scan is one hash join against a table of known digests. Whole texts, lines and paragraphs
are looked up. A licence lies within a longer text if all its paragraphs do.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlens.plans import guarded_broadcast

# Spellings taken as equal, as whole words after case and punctuation are gone: found, kept.
SPELLINGS = [
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("copyright holder", "copyright owner"), ("copyright holders", "copyright owners"), ("merchantibility", "merchantability"),
    ("version 2 0", "2 0"), ("v2 0", "2 0"), ("version 3", "3 0"), ("version 3 0", "3 0"), ("v3", "3 0"), ("v3 0", "3 0"), ("version 4 0", "4 0"), ("version 2", "2 0"), ("v2", "2 0"),
    ("creative commons attribution", "cc by"), ("noncommercial", "nc"), ("international", ""), ("http", "https"),
    ("neither the name of(?: [^ ]+){1,15}? nor the names of its contributors", "neither the name of the copyright owner nor the names of its contributors"),
    ("51 franklin street fifth floor boston ma 02110 1301 usa", ""), ("59 temple place suite 330 boston ma 02111 1307 usa", ""),
]

# Licences that notices name: identifier, names in use.
NAMES = [
    ("Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"]),
    ("MIT", ["MIT License", "MIT"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "BSD-2-Clause"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "BSD-3-Clause"]),
    ("ISC", ["ISC License", "ISC"]),
    ("MPL-2.0", ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"]),
    ("GPL-2.0", ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"]),
    ("GPL-3.0", ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"]),
    ("LGPL-2.1", ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL-2.1"]),
    ("LGPL-3.0", ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"]),
    ("AGPL-3.0", ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"]),
    ("CC-BY-4.0", ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"]),
    ("CC-BY-SA-4.0", ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"]),
    ("CC-BY-NC-4.0", ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"]),
]

# Ways a notice names its licence.
NOTICES = [
    "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "Distributed under the {}",
    "This work is licensed under {}", "This work is licensed under the {}", "This work is licensed under a {}",
    "This project is licensed under the {}", "This software is released under the {}", "This file is licensed under the {}", "SPDX-License-Identifier: {}",
]

_APACHE_HEADER = (
    "{} the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    " http://www.apache.org/licenses/LICENSE-2.0",
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
)
_FOUNDATION = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work "
    "for additional information regarding copyright ownership. The ASF licenses this file to you under"
)
_GNU_HEADER = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{}"
_GNU_VERSIONS = [", either version {} of the License, or (at your option) any later version.", ", version {} of the License.", ", version {}."]
_GNU_NAMES = [
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
]
# Paragraphs that licences ask to be put at the start of a file: identifier, text.
HEADERS = [("Apache-2.0", "".join(_APACHE_HEADER[:n]).format(start)) for start in ("Licensed under", _FOUNDATION) for n in (1, 2, 3)] + [
    (licence, _GNU_HEADER.format(what, name, form.format(version)))
    for licence, name, version in _GNU_NAMES for form in _GNU_VERSIONS for what in ("program", "library", "software", "file")
]

# The notice that a text is not free to use: identifier, text.
RESERVED = ("All-rights-reserved", "All rights reserved.")

_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n"
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n"
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
    "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.\n"
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. "
    "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"], "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License", "BSD License"],
}
_TERMS_END = "END OF TERMS AND CONDITIONS"


def _stored_texts() -> list[tuple[str, str]]:
    """Identifier and text of every file in `licence_texts`, named by the identifier and, for a second wording, one more word."""
    files = sorted((file for file in (resources.files(__package__) / "licence_texts").iterdir() if file.name.endswith(".txt")), key=lambda file: file.name)
    return [(re.sub(r"(\.[a-z]+)?\.txt$", "", file.name), file.read_text(encoding="utf-8")) for file in files]


def _forms(licence: str, text: str) -> list[tuple[str, str]]:
    """The ways a text is copied: with or without a title, numbers before short conditions, and advice after the terms."""
    bodies = [text, text[: text.index(_TERMS_END)], text[: text.index(_TERMS_END)] + _TERMS_END] if _TERMS_END in text else [text]
    if licence.startswith("BSD"):
        bodies.append(re.sub(r"(?m)^\s*\d\. ", "", text))
    return [(licence, title + body) for body in bodies for title in ["", *(f"{name}\n" for name in _TITLES.get(licence, []))]]


# Whole licence texts: identifier, text. Copyright lines may be absent. The AGPL and Creative Commons texts are not among them.
TEXTS = [form for licence, text in [("MIT", _GRANT), ("ISC", _ISC), *_stored_texts()] for form in _forms(licence, text)]

# Licences that have all paragraphs of another one: the other, the longer.
CONTAINING = {"BSD-2-Clause": "BSD-3-Clause"}
_BLANK_LINES = r"\n(?:[^\p{L}\p{N}\n]*\n)+"  # also lines of comment marks only


def _paragraphs() -> list[tuple[str, int, str]]:
    """Identifier, number of the text and paragraph, for all paragraphs of whole licence terms."""
    texts = [("MIT", _GRANT.replace("\n", "\n\n")), ("ISC", _ISC.replace("\n", "\n\n")), *_stored_texts()]
    return [(licence, number, part) for number, (licence, text) in enumerate(texts) for part in re.split(r"\n\s*\n", text.split(_TERMS_END)[0])]


# Lines that say who holds the rights, up to a closing "all rights reserved": a mark, a year or its placeholder, or a name follows the word. Sentences that happen to break before "copyright" stay.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n(©]*(?:©|(?i:\(c\))[ \t]*(?i:copyright)|(?i:\(c\))[^\n]*\b(?:19|20)\d\d|(?i:copyright)[ \t:,]*(?:©|(?i:\(c\))|[<\[{(]?(?:\d{4}|(?i:yyyy|year)))"
    r"|Copyright[ \t]+(?:(?:by|the)[ \t]+)*(?!Licen[sc]e|Holder|Owner|Notice|Law|Act|Treaty)\p{Lu})[^\n]*?((?i:all rights reserved)[^\p{L}\n]*)?$"
)
# These words add nothing to a licence beside them; on their own they are a notice.
_RESERVED_BESIDE = r"(?<=[^ ])(?: all rights reserved)+(?= )|^(?: all rights reserved)++(?= [^ ])"
# Texts without any of the spellings, nearly all, need no replacement.
_ANY_SPELLING = f" (?:all rights reserved|{'|'.join(found for found, _ in SPELLINGS)}) "


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces: copyright lines dropped, punctuation gone, spellings made alike."""
    kept = F.regexp_replace(text, _COPYRIGHT_LINE, " $1")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))

    def alike(words: Column) -> Column:
        spelt = reduce(lambda done, pair: F.regexp_replace(done, f" {pair[0]}(?= )", f" {pair[1]}" if pair[1] else ""), SPELLINGS, words)
        return F.trim(F.when(F.rlike(words, F.lit(_ANY_SPELLING)), F.regexp_replace(spelt, _RESERVED_BESIDE, "")).otherwise(words))

    return F.transform(F.array(plain), alike)[0]  # in an array, the words are worked out once for all uses


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """digest and license of every known text and notice, some thousand rows. `texts` adds (identifier, text) pairs to scan for.

    `terms` is null for notices, -1 for whole licence texts, and for the paragraphs of one its number; `parts` is how many paragraphs it has, or 1.
    """
    notices = [(licence, form.format(name), None) for licence, names in NAMES for name in names for form in NOTICES]
    notices += [(*notice, None) for notice in [*HEADERS, RESERVED, *(texts or [])]]
    listed = spark.createDataFrame([*notices, *[(*text, -1) for text in TEXTS]], "license string, text string, terms int")
    alone = listed.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license", "terms").groupBy("digest").agg(F.min("license").alias("license"), F.min("terms").alias("terms"))
    words = spark.createDataFrame(_paragraphs(), "license string, terms int, text string").select("license", "terms", canonical(F.col("text")).alias("words")).where("words <> ''")
    parts = words.select(F.sha2("words", 256).alias("digest"), "license", "terms").distinct()
    return alone.withColumn("parts", F.lit(1).cast("long")).unionByName(parts.withColumn("parts", F.count(F.lit(1)).over(Window.partitionBy("terms"))))


def _identifiers(line: Column) -> Column:
    """A line as it is, or for an SPDX expression one such line for each licence in it."""
    named = F.regexp_replace(line, r"^.*?SPDX-License-Identifier:", "")
    plain = F.regexp_replace(named, r"-or-later\b|-only\b|\+|[()]|\s+WITH\s+\S+", " ")
    each = F.transform(F.split(plain, r"\s(?:OR|AND)\s"), lambda name: F.concat(F.lit("SPDX-License-Identifier: "), name))
    return F.when(F.contains(line, F.lit("SPDX-License-Identifier:")), each).otherwise(F.array(line))


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: `whole_text`, `notices` and `contained`.

    `whole_text` is the licence that the entire text is. `notices` are the licences that entire lines or
    paragraphs of it name, SPDX expressions and the usual file headers among them. `contained` are those whose whole terms
    lie within the text or are all of it. Lines that reserve all rights count as notices of `All-rights-reserved`.
    `whole_text` is null and the others empty where nothing is known, as for null
    and empty texts. Rows that share an id are one document. Every text, line
    and paragraph is looked up, whatever words it holds. `known` comes from `known_licences` and is broadcast only if it is small.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def units(texts: Column, whole: bool) -> Column:
        return F.transform(texts, lambda text: F.struct(F.lit(whole).alias("whole"), text.alias("unit")))

    lines = F.flatten(F.transform(F.split("text", r"\r?\n"), _identifiers))
    paragraphs = F.split(F.replace("text", F.lit("\r"), F.lit("")), _BLANK_LINES)
    longer = F.when(F.size(paragraphs) > 1, F.filter(paragraphs, lambda part: F.contains(part, F.lit("\n")))).otherwise(F.array().cast("array<string>"))
    each = F.explode(F.concat(units(F.array("text"), True), units(lines, False), units(longer, False)))
    digest = F.coalesce(F.sha2(canonical(F.col("unit")), 256), F.lit(""))  # never null, or the join would work it out a second time to test that
    found = rows.select("doc_id", each.alias("u")).select("doc_id", "u.*").select("doc_id", "whole", digest.alias("digest")).join(guarded_broadcast(known), "digest")
    complete = found.groupBy("doc_id", "license", "terms", "parts").agg(F.max("whole").alias("whole"), F.min("whole").alias("only_whole"), F.count_distinct("digest").alias("n")).where("n >= parts")
    notice, licence = F.col("terms").isNull(), F.col("license")
    result = (
        rows.select("doc_id").withColumns({name: F.lit(None).cast(kind) for name, kind in (("license", "string"), ("terms", "int"), ("whole", "boolean"), ("only_whole", "boolean"))})
        .unionByName(complete.select("doc_id", "license", "terms", "whole", "only_whole"))
        .groupBy("doc_id")
        .agg(
            F.min(F.when((notice | (F.col("terms") < 0)) & F.col("whole"), licence)).alias("whole_text"), F.sort_array(F.collect_set(F.when(notice & ~F.col("only_whole"), licence))).alias("notices"),
            F.collect_set(F.when(~notice, licence)).alias("terms"),
        )
    )
    parts_of_others = F.array_compact(F.array(*[F.when(F.array_contains("terms", longer_one), part) for part, longer_one in CONTAINING.items()]))
    return result.select("doc_id", "whole_text", "notices", F.sort_array(F.array_except("terms", parts_of_others)).alias("contained"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document is, contains, or names in a notice."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_licences(spark))
