"""Quality rules and toxicity. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from stockpulse.llm import quality, toxicity


def plain_measures(text):
    words = (text or "").encode().split()
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_repetition_counts_equal_plain_python(documents):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "a a a a", "é ü x y ## <b>", "x\ny\nx\n\nx \n", "one two"] + [
        "\n".join(" ".join(draw.choice("ab cd é fgh $ij".split()) for _ in range(draw.randint(0, 9)))
                  for _ in range(draw.randint(1, 30))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(3, "a a a a"), (None, "no id")]
    found = documents(rows).select("doc_id", "text", quality.repetition_measures().alias("m")).collect()
    assert len(found) == len(rows)
    for r in found:
        m = r.m
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain_measures(r.text)


def test_rules_keep_prose_and_reject_repetition(documents):
    prose = " ".join(f"word{i}" for i in range(300))
    looped = " ".join(["the same eight words over and over again"] * 20 + [f"w{i}" for i in range(400)])
    found = documents([(1, prose), (2, looped), (3, "short"), (4, None)]).select(
        "doc_id", quality.passes_rules(quality.repetition_measures()).alias("ok")).collect()
    assert {r.doc_id: r.ok for r in found} == {1: True, 2: False, 3: False, 4: False}


def test_toxicity_learns_insults_and_leaves_clean_texts(spark):
    draw = random.Random(2)
    common = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]

    def text(toxic):
        words = [draw.choice(common) for _ in range(draw.randint(40, 400))]
        for _ in range(len(words) // 40 if toxic else 0):
            words[draw.randrange(len(words))] = draw.choice(["blockhead", "nitwit", "dunce"])
        return " ".join(words)

    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]
    table = spark.createDataFrame(rows + [(9000, None, 1), (9001, "x", None)], "doc_id int, text string, toxic int")
    model = toxicity.train_toxicity(table, table.where("doc_id % 5 <> 0"))
    held = table.where("doc_id % 5 = 0 and doc_id < 9000").select("toxic", toxicity.toxicity_score(model).alias("s"))
    wrong = held.where((F.col("s") >= 0.5).cast("int") != F.col("toxic")).count()
    assert wrong <= 0.02 * held.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !!",)], "text string")
    assert all(0 <= r.s < 0.5 for r in odd.select(toxicity.toxicity_score(model).alias("s")).collect())


def test_memory_for_word_pairs_does_not_grow_with_the_batch(monkeypatch):
    monkeypatch.setattr(toxicity, "PORTION_BYTES", 20_000)
    texts = [" ".join(a + b for b in "abcdefghij") * 20 for a in "klmnopqrst"]
    expected = {(n % 2, word, before) for n, text in enumerate(texts)
                for words in [toxicity._words(text)] for before, word in zip(["", *words], words)}

    def peak(times):
        batch = pa.RecordBatch.from_pydict({"text": texts * times, "toxic": [0, 1] * 5 * times})
        found = set()
        tracemalloc.start()
        for part in toxicity._word_pairs(iter([batch])):
            found.update(zip(*part.to_pydict().values()))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found == expected
        return most

    peak(1)
    assert peak(100) < 2 * peak(10)


def test_toxicity_without_labels_finds_nothing(spark):
    none = spark.createDataFrame([], "doc_id int, text string, toxic int")
    model = toxicity.train_toxicity(none, none)
    assert model.score("anything") < 0.5


def test_ordinary_words_speak_against_toxicity(spark):
    # Made up: each kind of text has a word of its own among shared ones.
    draw = random.Random(4)
    shared = [a + b for a in "abcdefgh" for b in "klmnop"]
    rows = [(i, " ".join(draw.choice([*shared, *["nitwit" if i % 2 else "gladly"] * 5]) for _ in range(60)), i % 2)
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train_toxicity(table, table)
    assert model.weights["nitwit"] > 0 > model.weights["gladly"]
    assert model.score("ak gladly") < model.score("ak bl") < model.score("ak nitwit")


def _many_insulting_texts(spark):
    """Made-up texts with labels, 6,400 of them insulting. The 400 whose ids have the greatest
    hashes use an insult of their own."""
    ids = [r.id for r in spark.range(6400).orderBy(F.xxhash64("id")).collect()]
    words = ["".join(pair) for pair in itertools.product("bdfgk", "aeiou")]
    insulting = [(doc_id, f"{words[n % 25]} {'grunk' if n < 6000 else 'zorb'} {words[n // 25 % 25]}", 1)
                 for n, doc_id in enumerate(ids)]
    ordinary = [(10_000 + n, f"{words[n % 25]} {words[n // 25 % 25]} and {words[n % 7]}", 0) for n in range(600)]
    return spark.createDataFrame(insulting + ordinary, "doc_id long, text string, toxic int")


def test_toxicity_learns_from_every_label(spark):
    table = _many_insulting_texts(spark)
    assert {"grunk", "zorb"} <= set(toxicity.train_toxicity(table, table).weights)


def test_corpus_filter_learns_from_every_label(spark, tmp_path):
    table = _many_insulting_texts(spark)
    table.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, table, str(tmp_path))
    assert kept.where("text like '%zorb%'").count() == 0 and kept.where("toxic = 0").count() == 600
