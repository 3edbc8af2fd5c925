"""Phrase counts and scores against a plain count over all phrases. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from stockpulse.llm import collocations as C


def plain(rows, least, most):
    f, n, longer = Counter(), Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    for (lang, p), a in frequent.items():
        if len(p) == 3:
            for part in (p[:2], p[1:]):
                longer[lang, part] = max(longer[lang, part], a)
    found = []
    for (lang, p), a in frequent.items():
        if len(p) == 3 or 2 * longer[lang, p] < a:
            score, k = min((1_000_000 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            found.append((lang, -score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return rows


def made_up_rows():
    random.seed(5)
    words = ["New", "york", "über", "a", "b", "c", "é", "x.", "y,z", "#", " ", "Q\tq", "w\nv", "\x0b"]
    texts = [" ".join(random.choices(words, range(len(words), 0, -1), k=random.randint(0, 60))) for _ in range(300)]
    odd = [("de", None), ("de", ""), (None, "a a a a a a a a a a a a"), (None, "  . , "), ("fr", "une fois"), ("x\n+ y", "m n " * 11)]
    return [(random.choice(["en", "de"]), t) for t in texts] + odd + [("en", "same text again") for _ in range(12)]


def table(spark, rows):
    return spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int")


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    for most in (2000, 7):
        found = C.collocations(table(spark, rows), most=most).collect()
        assert sorted(map(tuple, found)) == sorted(plain(rows, 10, most))
        assert found


def test_long_text_is_counted_across_portions(monkeypatch):
    import pyarrow as pa
    text = " ".join(random.Random(1).choices(["aa", "bb", "cc.", "dd"], k=5000))

    def count():
        total = Counter()
        for batch in C._window_counter(4)(iter([pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})])):
            for row in batch.to_pylist():
                counts = memoryview(row["n"]).cast("q")
                total.update(dict(zip(zip(*[row[w].split("\n") for w in C._WORDS]), counts)))
        return total

    whole = count()
    monkeypatch.setattr(C, "_MOST_BYTES", 50)
    monkeypatch.setattr(C, "_MOST_WINDOWS", 100)
    assert count() == whole and whole.total() == 5000


def test_empty_table_has_no_phrases(spark):
    assert C.collocations(table(spark, [])).collect() == []
