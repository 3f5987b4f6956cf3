"""Find licence notices in documents with Spark SQL functions only.

Texts are cut into overlapping windows of word shingles, as long as the notices looked for. Windows
and notices that share a min-hash are candidates. Those stay that, with a little text on both sides,
hold enough of a notice's shingles, so it doesn't matter where in its window a copy begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from testpulse.llm.tables import stored

_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: ")
_MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. ")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
_BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. ")
_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
    "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
    "permissions and limitations under the License.")
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.")
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
    "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
    "commercial or non-commercial, and by any means.")


def _gnu(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.")


# One-line notices, file headers and licence texts, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("Apache-2.0", "Released under the Apache License 2.0"),
    ("Apache-2.0", _APACHE),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _gnu("General", "2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0"),
    ("GPL-3.0", _gnu("General", "3")),
    ("LGPL-2.1", _gnu("Lesser General", "2.1")),
    ("LGPL-3.0", _gnu("Lesser General", "3")),
    ("AGPL-3.0", _gnu("Affero General", "3")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Distributed under the MIT License"),
    ("MIT", _MIT + _MIT_CONDITION + _WARRANTY),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", _BSD + _BSD_THIRD),
    ("ISC", _ISC),
    ("MPL-2.0", _MPL),
    ("Unlicense", _UNLICENSE),
]


def notices(spark: SparkSession) -> DataFrame:
    """The usual notices as ``(license, notice)``."""
    return spark.createDataFrame(NOTICES, "license string, notice string")


def _shingles(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words, in order; empty for shorter texts."""
    found = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Within an array of one, the word hashes have a name, so they are computed once and not per shingle.
    named = F.array(F.transform(found, lambda w: F.xxhash64(w)))
    return F.transform(named, lambda hashes: F.when(F.size(hashes) >= words, F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(hashes) - words + 1)),
        lambda i: F.xxhash64(F.slice(hashes, i, words)))).otherwise(F.array().cast("array<bigint>")))[0]


def _bands(window: Column, bands: int) -> Column:
    """Per band, the shingle with the smallest hash; each band hashes in its own way."""
    return F.array(*[F.struct(F.lit(b).alias("band"), F.array_min(F.transform(
        window, lambda x: F.struct(F.xxhash64(x, F.lit(b)).alias("hash"), x.alias("low"))))["low"].alias("low")) for b in range(bands)])


def _explanations(listed: DataFrame, containment: float) -> DataFrame:
    """``(id, others)``: the notices of other licences that hold so much of a notice that they look like it."""
    other = listed.select(F.col("id").alias("other"), F.col("license").alias("other_license"), F.col("notice").alias("other_notice"), F.col("width").alias("other_width"))
    share = F.size(F.array_intersect("notice", "other_notice")) / F.size(F.array_distinct("notice"))
    pairs = listed.join(other, F.arrays_overlap("notice", "other_notice") & (F.col("license") != F.col("other_license"))).withColumn("share", share)
    return pairs.where(F.col("share") >= containment).groupBy("id").agg(
        F.collect_list(F.struct("other", "share", (F.col("other_width") > F.col("width")).alias("longer"))).alias("others"))


def find_licenses(docs: DataFrame, templates: DataFrame, words: int = 5, containment: float = 0.8, bands: int = 6) -> DataFrame:
    """``(doc_id, license, containment)`` for each notice of ``templates(license, notice)`` in a document.

    At least ``containment`` of the notice's shingles must lie within one window and a quarter of its length on both sides. A window as long as
    the notice and within half its length of it has a Jaccard similarity of 0.4 or more, so six bands
    miss at most one in twenty, and the copy's other windows are tried as well. Notices shorter than
    ``words`` words, null and empty texts match nothing. Repeated rows give one result. Texts may have any length,
    no documents give no rows, and other columns are ignored.

    Notices can hold most of another licence's notice, or differ from it in a version only. One whose matches
    are all explained by such a notice, which fits the document better, is not reported.
    """
    listed = stored(templates.select("license", _shingles(F.col("notice"), words).alias("notice")).where("size(notice) > 0").withColumn(
        "width", F.size("notice")).withColumn("id", F.xxhash64("license", "notice")).dropDuplicates(["id"]), "notices")
    widths = sorted(r[0] for r in listed.select("width").distinct().collect())
    keys = listed.select("id", "license", "notice", "width", F.inline(_bands(F.col("notice"), bands)))
    # A window can only share a min-hash that it holds, so all others are dropped before any is hashed.
    marks = F.array(*[F.lit(r[0]) for r in keys.select("low").distinct().collect()]).cast("array<bigint>")
    # As the output of explode, the shingles are computed once, not again in each place that uses them.
    texts = docs.select("doc_id", F.explode(F.array(_shingles(F.col("text"), words))).alias("grams")).where(
        F.arrays_overlap("grams", marks))

    def windows(width: int) -> Column:
        step = max(1, width // 4)
        return F.transform(F.sequence(F.lit(1), F.size("grams"), F.lit(step)), lambda i: F.struct(
            F.lit(width).alias("width"), F.slice("grams", i, width).alias("window"),
            F.slice("grams", F.greatest(F.lit(1), i - step), F.lit(width + step) + F.least(F.lit(step), i - 1)).alias("stretch")))

    cut = texts.select("doc_id", F.explode(F.filter(F.concat(*map(windows, widths)) if widths else F.array().cast(
        "array<struct<width:int,window:array<bigint>,stretch:array<bigint>>>"), lambda w: F.arrays_overlap(w["window"], marks))).alias("w")).select("doc_id", "w.*")
    hits = cut.select("doc_id", "width", "stretch", F.inline(_bands(F.col("window"), bands))).join(keys, ["width", "band", "low"])
    share = F.size(F.array_intersect("notice", "stretch")) / F.size(F.array_distinct("notice"))
    found = hits.select("doc_id", "id", "license", share.alias("containment")).where(F.col("containment") >= containment).groupBy(
        "doc_id", "id", "license").agg(F.max("containment").alias("containment"))
    # A document has at most one row per notice here, so all of them fit in a list.
    beside = F.collect_list(F.struct("id", "containment")).over(Window.partitionBy("doc_id"))

    def explained(notice: Column) -> Column:
        def fuller(other: Column) -> Column:
            return (other["id"] == notice["other"]) & (
                (other["containment"] > F.col("containment")) | ((other["containment"] == F.col("containment")) & notice["longer"]))

        return (F.col("containment") <= notice["share"]) & F.exists("beside", fuller)

    return found.withColumn("beside", beside).join(_explanations(listed, containment), "id", "left").where(
        ~F.coalesce(F.exists("others", explained), F.lit(False))).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))
