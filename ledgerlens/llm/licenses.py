"""Licence texts and notices, found by the digest of their canonical form.

Canonical form follows the usual matching guidelines: case, punctuation and white
space do not count, copyright lines are left out, and equivalent spellings are
written one way.  The digests of whole texts, and of single lines for the short
notices, are joined to the digests of the known ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents
from ledgerlens.llm.license_digests import WHOLE_TEXTS

#: Spellings that count as the same, each with the form used here.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "sub licence": "sublicense", "non commercial": "noncommercial", "copyright holder": "copyright owner",
    "copyright holders": "copyright owners", "favour": "favor", "merchantibility": "merchantability",
    "organisation": "organization", "per cent": "percent", "https": "http", "v2 0": "version 2 0", "v3": "version 3",
}
_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
          "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
          "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
          "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
          "DEALINGS IN THE SOFTWARE.")
#: Known licence texts and notices: (SPDX identifier, text).
KNOWN = [
    ("MIT", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software "
            'and associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:\n\nThe above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software.\n\n" + _AS_IS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n"
            'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
            "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
            "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA "
            "OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
            "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without empty and copyright lines."""
    owner = r"^\W*((copyright|\(c\)|©)\s*(\(c\)|©)?\s*[0-9]{4}|all rights reserved\W*$)"
    lines = F.filter(F.split(F.lower(text), r"\R"), lambda x: ~x.rlike(owner))
    plain = F.transform(lines, lambda x: F.trim(F.regexp_replace(x, r"[^\p{L}\p{N}]+", " ")))

    def usual(line: Column) -> Column:
        for other, ours in EQUIVALENT.items():
            line = F.regexp_replace(line, rf"\b{other}\b", ours)
        return line

    other = rf"\b({'|'.join(EQUIVALENT)})\b"
    return F.filter(F.transform(plain, lambda x: F.when(x.rlike(other), usual(x)).otherwise(x)), lambda x: x != "")


def _digests(text: Column) -> tuple[Column, Column]:
    """The canonical lines of a text, and the digest of them all."""
    lines = canonical_lines(text)
    return lines, F.sha2(F.array_join(lines, " "), 256)


def known_licenses(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, license) of the known texts; those of ``known`` alone if it is given."""
    rows = spark.createDataFrame(known or KNOWN, "license string, text string")
    digests = rows.select(_digests(F.col("text"))[1].alias("digest"), "license")
    if not known:
        whole = [(digest, name) for name, texts in WHOLE_TEXTS.items() for digest in texts]
        digests = digests.union(spark.createDataFrame(whole, "digest string, license string"))
    return digests.distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, text_license, line_licenses) for every row of ``docs``.

    ``text_license`` names the licence that the whole text is, if any, and
    ``line_licenses`` those of which a line is a notice, sorted.  ``known`` is a
    small table of (digest, license), sent to every task.  A null text and one
    without letters or digits have a null digest and no licences; copies of a
    row each get their own result.
    """
    lines, digest = _digests(F.col("text"))
    rows = docs.select(F.col("doc_id"), lines.alias("lines")).withColumn(
        "digest", F.when(F.size("lines") > 0, F.sha2(F.array_join("lines", " "), 256)))
    known = known.groupBy("digest").agg(F.min("license").alias("license"))
    found = (rows.select("doc_id", "digest", F.explode(F.array_distinct("lines")).alias("line"))
             .select("doc_id", F.col("digest").alias("of"), F.sha2("line", 256).alias("digest"))
             .join(F.broadcast(known), "digest").groupBy("doc_id", "of")
             .agg(F.sort_array(F.collect_set("license")).alias("line_licenses")))
    whole = rows.select("doc_id", "digest").join(F.broadcast(known), "digest", "left")
    same = whole["doc_id"].eqNullSafe(found["doc_id"]) & (whole["digest"] == found["of"])
    return whole.join(found, same, "left").select(
        whole["doc_id"], "digest", F.col("license").alias("text_license"),
        F.coalesce("line_licenses", F.array().cast("array<string>")).alias("line_licenses"))


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of which each document is the text or carries a notice."""
    return scan_licenses(documents(spark, folder), known_licenses(spark))
