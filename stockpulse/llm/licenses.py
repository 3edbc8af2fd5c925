"""Licence of every file in a source tree.

A file's own statement comes first: an SPDX identifier, or else text close to a licence
template by the cosine of their TF-IDF vectors. Passages that run over several lines are
compared before their single lines, since licences of one family share many lines. A file
without a statement inherits from the licence file in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = [("GPL-1.0", "program", "General", "1", "February 1989"), ("LGPL-2.0", "library", "Library General", "2", "June 1991"),
        ("GPL-2.0", "program", "General", "2", "June 1991"), ("GPL-3.0", "program", "General", "3", "29 June 2007"),
        ("LGPL-2.1", "library", "Lesser General", "2.1", "February 1999"),
        ("LGPL-3.0", "library", "Lesser General", "3", "29 June 2007"),
        ("AGPL-3.0", "program", "Affero General", "3", "19 November 2007")]
_CC = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
       ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission. ")
_BSD_END = ("This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
            "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
            "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for "
            "any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not "
            "limited to, procurement of substitute goods or services; loss of use, data, or profits; or business "
            "interruption) however caused and on any theory of liability, whether in contract, strict liability, or "
            "tort (including negligence or otherwise) arising in any way out of the use of this software, even if "
            "advised of the possibility of such damage.")

#: Usual notices, several for a licence where they differ in wording.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. The Software is provided \"as is\", without warranty of any kind, "
            "express or implied, including but not limited to the warranties of merchantability, fitness for a "
            "particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for "
            "any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, "
            "out of or in connection with the Software or the use or other dealings in the Software."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            "The software is provided \"as is\" and the author disclaims all warranties with regard to this software "
            "including all implied warranties of merchantability and fitness. In no event shall the author be liable for "
            "any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of "
            "use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of "
            "or in connection with the use or performance of this software."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met."),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_END),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
] + [(name, text) for name, work, kind, version, day in _GNU for text in (
    f"This work is licensed under the GNU {kind} Public License, version {version}.",
    f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
    f"Public License as published by the Free Software Foundation, version {version}.",
    f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
    f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
    f"your option) any later version. This {work} is distributed in the hope that it will be useful, but without any "
    "warranty; without even the implied warranty of merchantability or fitness for a particular purpose. See the GNU "
    f"{kind} Public License for more details. You should have received a copy of the GNU {kind} Public License along "
    f"with this {work}.",
    f"GNU {kind} Public License Version {version}, {day}")
] + [(f"CC-{short}-{version}", text) for version in ("4.0", "3.0", "2.5", "2.0") for short, long in _CC for text in (
    f"Licensed under CC {short} {version}.",
    f"This work is licensed under a Creative Commons {long} {version} International License.")]
#: Least cosine for a statement to count.
MIN_COSINE = 0.6
#: Names of files that hold for their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"

#: Words from which on a licence file is known by its title, the first two lines.
_LONG_LICENSE = 500
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*((?!NONE|NOASSERTION)[\w.+:()-]+(?: (?:AND|OR|WITH) [\w.+:()-]+)*)")
_TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)?")


def _terms(text: str | None) -> list[str]:
    return _TERM.findall((text or "").lower())


class TemplateIndex:
    """Sparse template vectors, listed by term."""

    def __init__(self, templates: list[tuple[str, str]], files_with: dict[str, int], files: int):
        self.idf = {term: math.log((files + 1) / (1 + files_with.get(term, 0))) + 0.01
                    for _, text in templates for term in _terms(text)}
        #: Weight of a term that no template has; such terms only lengthen a vector.
        self.other = math.log(files + 1) + 0.01
        self.names = [name for name, _ in templates]
        self.lists: dict[str, list[tuple[int, float]]] = {}
        for number, (_, text) in enumerate(templates):
            vector = {term: count * self.idf[term] for term, count in Counter(_terms(text)).items()}
            size = math.sqrt(sum(w * w for w in vector.values()))
            for term, weight in vector.items():
                self.lists.setdefault(term, []).append((number, weight / size))

    def closest(self, terms: list[str]) -> tuple[float, str | None]:
        """Highest cosine and the licence of that template."""
        found = [term for term in terms if term in self.lists]
        # With under a third of a text's terms in any template no cosine gets near.
        if 3 * len(found) < len(terms) or not found:
            return 0.0, None
        counts = Counter(terms)
        size = math.sqrt(sum((n * self.idf.get(term, self.other)) ** 2 for term, n in counts.items()))
        products = Counter()
        for term in set(found):
            weight = counts[term] * self.idf[term] / size
            for number, other in self.lists[term]:
                products[number] += weight * other
        number, cosine = max(products.items(), key=lambda item: (item[1], -item[0]))
        return cosine, self.names[number]

    def _passages(self, lines: list[list[str]]) -> list[list[list[str]]]:
        """Lines in a row that mostly have words of templates; lines without words don't part them."""
        passages, open_ = [], False
        for terms in filter(None, lines):
            known = 2 * sum(term in self.lists for term in terms) >= len(terms)
            if known and open_:
                passages[-1].append(terms)
            else:
                passages.append([terms])
            open_ = known
        return passages

    def stated(self, text: str | None, is_license: bool, min_cosine: float) -> tuple[float, str | None]:
        """Cosine and licence of what a file states; an SPDX identifier counts as 1."""
        text = text or ""
        declared = _SPDX.search(text)
        if declared:
            return 1.0, declared[1]
        lines = [_terms(line) for line in text.split("\n")]
        if is_license:
            whole = [term for terms in lines for term in terms]
            title = [term for terms in list(filter(None, lines))[:2] for term in terms]
            found = self.closest(title if len(whole) >= _LONG_LICENSE else whole)
            if found[0] >= min_cosine:
                return found
        best = (0.0, None)
        for passage in self._passages(lines):
            found = self.closest([term for terms in passage for term in terms])
            if found[0] < min_cosine and len(passage) > 1:
                found = max(map(self.closest, passage), key=lambda r: r[0])
            best = max(best, found, key=lambda r: r[0])
        return best if best[0] >= min_cosine else (0.0, None)


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path``, ``license``, ``cosine``, ``origin`` for each row of ``files`` (``path``, ``text``).

    ``origin`` is "own" for a statement in the file, the path of the directory a licence
    was inherited from, or NULL (as is ``license``) if there is none. Of several
    statements the closest to a template counts, in a directory with several licence
    files the closest of those. A NULL or empty text states nothing but can inherit; a
    NULL path can't. Repeated rows get equal results.
    """
    templates = templates or TEMPLATES
    vocabulary = sorted({term for _, text in templates for term in _terms(text)})
    wanted = set(vocabulary)
    listed = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(wanted.intersection(_terms(t)))),
                          "array<string>")
    seen = files.select(F.explode(listed("text")).alias("term")).groupBy("term").count()
    index = TemplateIndex(templates, {r["term"]: r["count"] for r in seen.collect()}, files.count())

    def best(texts: pd.Series, whole: pd.Series) -> pd.DataFrame:
        rows = []
        for text, is_license in zip(texts, whole):
            cosine, name = index.stated(text, is_license, min_cosine)
            rows.append((name, cosine) if name else (None, None))
        return pd.DataFrame(rows, columns=["license", "cosine"])

    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    stated = files.select("path", directory.alias("directory"), is_license.alias("is_license"),
                          F.pandas_udf(best, "license string, cosine double")("text", is_license).alias("own"))
    licensed = (stated.where("is_license and own.license is not null").groupBy("directory")
                .agg(F.max_by("own", F.struct("own.cosine", "own.license")).alias("inherited"))
                .withColumnRenamed("directory", "above"))
    # Every directory is looked up once, with all directories above it and the root "".
    parts = F.split("directory", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n:
                     F.array_join(F.slice(parts, F.lit(1), n), "/")))
    nearest = (stated.select("directory").dropna().distinct()
               .withColumn("above", F.explode(F.array_distinct(above))).join(licensed, "above")
               .groupBy("directory").agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("up")))
    joined = stated.join(nearest, "directory", "left")
    own = F.col("own.license").isNotNull()
    return joined.select(
        "path", F.coalesce("own.license", "up.inherited.license").alias("license"),
        F.coalesce("own.cosine", "up.inherited.cosine").alias("cosine"),
        F.when(own, "own").otherwise(F.col("up.above")).alias("origin"))
