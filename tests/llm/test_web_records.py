"""URL lists, revisits, licences. All records are made up for the tests."""

from __future__ import annotations

from stockpulse.llm.licenses import scan_licenses
from stockpulse.llm.revisits import canonical_url, resolve_revisits
from stockpulse.llm.url_lists import filter_captures


def test_captures_meet_the_entries_of_their_day(spark):
    entries = spark.sql("""select * from values
        ('spam', 'Bad.example', timestamp '2025-02-01', true), ('spam', 'bad.example', timestamp '2025-03-01', false),
        ('spam', 'bad.example', timestamp '2025-04-01', true), ('adult', 'www.bad.example', timestamp '2025-01-01', true),
        ('spam', 'bad.example', timestamp '2025-04-01', true), (null, 'x', null, true)
        as t(list, domain, changed_at, listed)""")
    rows = [("http://WWW.bad.example:80/a", "2025-02-15", ["adult", "spam"]), ("http://bad.example/", "2025-01-31", []),
            ("http://bad.example/", "2025-02-01", ["spam"]), ("http://bad.example/", "2025-03-01", []),
            ("https://u@x.bad.example./?q", "2026-01-01", ["spam"]), ("http://notbad.example/", "2025-02-15", []),
            ("no url", "2025-02-15", []), (None, "2025-02-15", []), ("http://bad.example/", None, [])]
    captures = spark.createDataFrame([(u, t, w) for u, t, w in rows + rows[:1]], "url string, t string, lists array<string>") \
        .selectExpr("url", "cast(t as timestamp) as fetched_at", "lists")
    found = filter_captures(captures, entries).collect()
    assert len(found) == len(rows) + 1 and all(r.lists == r.row.lists for r in found)


def test_canonical_urls(spark):
    same = ["http://www.A.example:80/p?b=2&a=1#top", "https://a.example/p?a=1&b=2", "//a.example/p?a=1&b=2"]
    df = spark.createDataFrame([(u,) for u in same + [None, "text"]], "u string")
    assert [r.c for r in df.select(canonical_url("u").alias("c")).collect()] == ["a.example/p?a=1&b=2"] * 3 + [None] * 2


def test_revisits_take_the_latest_earlier_response(spark):
    def record(i, at, kind, etag, *headers, url="http://a.example/"):
        return (i, url, at, kind, etag, None, [{"name": n, "value": v} for n, v in headers])

    rows = [record(1, "2025-01-01", "response", "e1", ("Date", "1"), ("Server", "s")),
            record(2, "2025-06-01", "response", "e2", ("Date", "2"), ("Server", "s")),
            record(3, "2025-03-01", "revisit", "e1", ("date", "3"), ("Server", "new")),
            record(4, "2025-06-01", "revisit", "e1"), record(5, "2025-06-02", "revisit", "e1"),
            record(6, "2024-01-01", "revisit", "e1"), record(7, None, "revisit", "e1"),
            record(8, "2025-07-01", "revisit", None), record(9, "2025-07-01", "revisit", "e1", url=None),
            record(10, "2025-07-01", "revisit", "W/e2")]
    table = spark.createDataFrame(rows, "record_id bigint, url string, t string, kind string, etag string, "
                                  "last_modified string, headers array<struct<name: string, value: string>>") \
        .selectExpr("*", "cast(t as timestamp) as captured_at")
    found = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        3: ("resolved", 1), 4: ("resolved", 1), 5: ("validators differ", None), 6: ("no earlier response", None),
        7: ("no earlier response", None), 8: ("validators differ", None), 9: ("no earlier response", None),
        10: ("resolved", 2)}
    assert {(h.name, h.value) for h in found[3].headers} == {("Server", "s"), ("date", "3")}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under CC BY-NC 4.0."),
             ("a/x.txt", "plain words here"), ("a/b/c/y.txt", None), ("z.txt", ""), (None, "text"),
             ("a/b/own.txt", "first line\nLicensed under the Apache License, Version 2.0.\nmore"), ("z.txt", "")]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == len(files)
    assert {r.path: (r.license, r.origin) for r in found} == {
        "LICENSE": ("MIT", "own"), "a/b/COPYING": ("CC-BY-NC-4.0", "own"), "a/x.txt": ("MIT", ""),
        "a/b/c/y.txt": ("CC-BY-NC-4.0", "a/b"), "z.txt": ("MIT", ""), None: (None, None),
        "a/b/own.txt": ("Apache-2.0", "own")}


def test_licences_of_one_family_are_told_apart(spark):
    gpl = """/* example.c
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main(void) { return 0; }"""
    bsd = """Copyright (c) 2020, Example Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
    names = """
* Neither the name of the author nor the names of its contributors may be used to
  endorse or promote products derived from this software without specific prior
  written permission.
"""
    isc = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    expected = {
        "LICENSE": ("Released under the MIT License.", "MIT"), "gpl2.c": (gpl, "GPL-2.0"),
        "gpl3.c": (gpl.replace("version 2", "version 3"), "GPL-3.0"),
        "lgpl.c": (gpl.replace("program", "library").replace("GNU", "GNU Lesser").replace("version 2", "version 2.1"), "LGPL-2.1"),
        "agpl.c": (gpl.replace("GNU", "GNU Affero").replace("version 2", "version 3"), "AGPL-3.0"),
        "two/LICENSE": (bsd % "", "BSD-2-Clause"), "two.txt": (bsd % "", "BSD-2-Clause"),
        "three/LICENSE": (bsd % names, "BSD-3-Clause"), "isc.txt": (isc, "ISC"),
        "by.md": ("text\n\nThis page is licensed under CC BY 4.0.", "CC-BY-4.0"),
        "spdx.py": ("# SPDX-License-Identifier: Apache-2.0\nx = 1", "Apache-2.0"),
        "either.c": ("/* SPDX-License-Identifier: MIT OR GPL-2.0-only */", "MIT OR GPL-2.0-only"),
        "none.c": ("/* SPDX-License-Identifier: NONE */", "MIT")}
    table = spark.createDataFrame([(path, text) for path, (text, _) in expected.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(table).collect()} == {p: name for p, (_, name) in expected.items()}
