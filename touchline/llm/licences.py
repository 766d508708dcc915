"""Find the licence of every file: stated in its text, or inherited from the nearest directory above."""

from __future__ import annotations

import pkgutil
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import run_dir, shared_dir

MIN_COSINE = 0.8

# The customary short notices of common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MIT", "The MIT License (MIT)"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the "
    "Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the "
    "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
    "PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} along with this program. If not, see "
    "<https://www.gnu.org/licenses/>."
)
# The standard headers of source files.
HEADERS = [
    ("GPL-2.0", _GNU_HEADER.format("General Public License", 2)),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", 3)),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", 3)),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
     'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
     "See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
     "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
FULL_TEXTS = ["Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]
SPDX = r"SPDX-License-Identifier:\s*([\w.+-]+(?:\s+(?:OR|AND|WITH)\s+[\w.+-]+)*)"
# Comment lines, and empty ones between them, that a source file starts with.
COMMENTS = r"^(?:[ \t]*(?:#|//|/\*|\*|--|;|%|<!--)[^\n]*(?:\n|$)|[ \t]*\n)++"
# Every notice and every statement like it has one of these.
CUES = r"(?i)licen[cs]e|copyright"
SENTENCES = r"\n|(?<=[.!?])\s+(?=\p{Lu})"


def long_forms() -> list[tuple[str, str]]:
    """Standard headers and full licence texts."""
    full = {x: pkgutil.get_data("touchline.llm", f"licence_texts/{x}.txt").decode() for x in FULL_TEXTS}
    full["BSD-2-Clause"] = re.sub(r"(?s)3\. Neither.*?permission\.", "", full["BSD-3-Clause"])
    # The Affero licence has the same terms but for its name and one section.
    full["AGPL-3.0"] = re.sub(r"(?i)(GNU\s+)(General)", r"\1Affero \2", full["GPL-3.0"])
    return HEADERS + list(full.items())


def key_of(text: Column | str) -> Column:
    """Stands for a text, which may be long, in joins and groups."""
    return F.unhex(F.md5(F.col(text) if isinstance(text, str) else text))


def _counts(texts: DataFrame) -> DataFrame:
    """Term counts of a table (text): (key, term, n)."""
    terms = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    # The key is made before the terms are spread over rows, so each text is hashed once.
    return texts.select(key_of("text").alias("key"), terms.alias("terms")).select("key", F.explode("terms").alias("term")).groupBy("key", "term").agg(F.count("*").alias("n"))


def match_notices(statements: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = MIN_COSINE) -> DataFrame:
    """The licence whose notice is most like each distinct statement, by TF-IDF cosine: (key, licence, cosine).

    ``statements`` has a column text; term weights come from all of them.  Ties
    go to the first licence by name.  The notices are few and stated in code, so they
    are looked up in memory; only term counts are shuffled.
    """
    spark, out = statements.sparkSession, run_dir(statements.sparkSession, "licences")
    forms = spark.createDataFrame(notices, "licence string, text string")
    _counts(statements.select("text").union(forms.select("text")).distinct()).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    total = counts.select(F.count_distinct("key")).first()[0]
    idf = counts.groupBy("term").agg((F.log((1 + F.lit(total)) / (1 + F.count("*"))) + 1).alias("idf"))
    counts.join(idf, "term").select("key", "term", (F.col("n") * F.col("idf")).alias("w")).write.parquet(f"{out}/vectors")
    vectors = spark.read.parquet(f"{out}/vectors")
    norms = vectors.groupBy("key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    keyed = F.broadcast(forms.select("licence", key_of("text").alias("key")))
    known = vectors.join(keyed, "key").join(norms, "key").select("licence", F.col("key").alias("notice"), "term", (F.col("w") / F.col("norm")).alias("v"))
    alike = vectors.join(F.broadcast(known), "term").groupBy("key", "licence", "notice").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    cosine = F.round(F.col("dot") / F.col("norm"), 9)
    best = alike.join(norms, "key").groupBy("key").agg(F.min(F.struct((-cosine).alias("off"), "licence")).alias("b"))
    return best.select("key", F.col("b.licence").alias("licence"), (-F.col("b.off")).alias("cosine")).where(F.col("cosine") >= threshold)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence of every file: id, path, licence, origin and cosine.

    An SPDX line names the licence itself.  Else the comments that a file starts
    with, or its whole text where it has none, are compared with the standard
    headers and full licence texts, and then each sentence or line that speaks
    of a licence with the short notices; the most similar one counts (origin
    ``stated``).  Files without one
    take that of the nearest directory above which has a licence file, named like
    ``LICENSE`` or ``COPYING`` (``inherited``); if a directory has several, the
    licence that most of them state counts.  All else is null, as for files with neither text nor
    path.  Repeated rows each get the same answer.
    """
    shared_dir(docs.sparkSession)
    text = F.col(text_col)
    said = F.filter(F.split(F.when(text.rlike(CUES), text), SENTENCES), lambda s: s.rlike(CUES))
    comments = F.regexp_extract(text, COMMENTS, 0)
    block = F.when(comments.rlike(CUES), comments).otherwise(text)
    files = docs.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), said.alias("said"), F.when(text.rlike(CUES), block).alias("block")).checkpoint()
    parent = F.coalesce(F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1), F.lit(""))
    stated = files.select("id", "path", F.explode("said").alias("text"))
    spdx = F.regexp_extract("text", SPDX, 1)
    named_ids = stated.where(spdx != "").select("id", "path", F.lit(0).alias("rank"), F.regexp_replace(spdx, r"-only\b|-or-later\b|\+", "").alias("licence"), F.lit(1.0).alias("cosine"))
    found = [named_ids]
    blocks = files.where("block is not null").select("id", "path", F.col("block").alias("text"))
    for rank, (texts, forms) in enumerate([(blocks, long_forms()), (stated.where(spdx == ""), NOTICES)], 1):
        matched = match_notices(texts.select("text").distinct(), forms)
        found.append(texts.select("id", "path", key_of("text").alias("key")).join(matched, "key").select("id", "path", F.lit(rank).alias("rank"), "licence", "cosine"))
    best = reduce(DataFrame.union, found).groupBy("id", "path").agg(F.min(F.struct("rank", (-F.col("cosine")).alias("off"), "licence")).alias("b"))
    own = best.select("id", "path", "b.licence", (-F.col("b.off")).alias("cosine"))
    named = own.where(F.col("path").rlike(r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"))
    votes = named.groupBy(parent.alias("above"), F.col("licence").alias("given")).agg(F.count("*").alias("n"))
    given = votes.groupBy("above").agg(F.min(F.struct((-F.col("n")).alias("n"), "given"))["given"].alias("given"))
    steps = F.split("parent", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    inherited = (
        files.select(parent.alias("parent")).distinct().select("parent", F.explode(above).alias("above"))
        .join(given, "above").groupBy("parent").agg(F.max_by("given", F.length("above")).alias("given"))
    )
    a, b = files.withColumn("parent", parent).alias("a"), own.alias("b")
    found = a.join(b, F.col("a.id").eqNullSafe(F.col("b.id")) & F.col("a.path").eqNullSafe(F.col("b.path")), "left").select("a.id", "a.path", "a.parent", "licence", "cosine")
    return found.join(inherited, "parent", "left").select(
        F.col("id").alias(id_col), F.col("path").alias(path_col), F.coalesce("licence", "given").alias("licence"),
        F.when(F.col("licence").isNotNull(), "stated").when(F.col("given").isNotNull(), "inherited").alias("origin"), "cosine",
    )
