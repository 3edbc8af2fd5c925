"""Near duplicates, repeated passages and fingerprints. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockpulse.llm import fingerprints, near_duplicates, substrings
from stockpulse.llm.components import connected_components


def edited_copies(seed, groups=12, copies=9):
    """Texts in groups of near copies, in which some words are replaced."""
    draw = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randint(1, 160))]
        for _ in range(copies):
            words = [f"x{draw.randrange(10**6)}" if draw.random() < draw.choice([0, .01, .03]) else w for w in base]
            rows.append(" ".join(words))
    return [(i * 3, text) for i, text in enumerate(rows)]


def plain_groups(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("block", [1024, 4])
def test_groups_equal_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = edited_copies(3) + [(1000, None), (1001, ""), (1002, "One two"), (1003, "one TWO"), (1004, " \n")]
    found = near_duplicates.near_duplicate_groups(documents(rows), 3, 85, 38).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == plain_groups(rows, 3, 85)


def test_rows_without_id_or_repeated(documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    found = near_duplicates.near_duplicate_groups(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates.near_duplicate_groups(documents(rows).limit(0)).count() == 0


def test_different_texts_under_one_id_all_stay(spark, documents):
    text = "a b c d e f"
    rows = [(1, "g h i j k l"), (1, text), (1, text), (2, text), (2, "m n o p q r"), (3, None), (None, text), (None, text)]
    found = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == [
        (0, text), (0, text), (1, text), (1, "g h i j k l"), (2, "m n o p q r"), (3, "")]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {(r.node, r.component) for r in found} == (
        {(i, 100) for i in range(100, 161)} | {(i, 7) for i in range(7, 60)})


@pytest.mark.parametrize("length", [1, 5, 12, 35])
def test_removed_passages_equal_brute_force(documents, length):
    draw = random.Random(length)
    shared = [[f"s{draw.randrange(900)}" for _ in range(draw.randint(length, 3 * length))] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, " \n"), (None, "alone " * 2)]
    for i in range(3, 40):
        words = [f"u{draw.randrange(10**6)}" for _ in range(draw.randint(0, 90))]
        for passage in draw.sample(shared, draw.randint(0, 2)):
            at = draw.randint(0, len(words))
            cut = draw.randint(0, len(passage) // 2)
            words[at:at] = passage[cut:]
        rows.append((i, " ".join(words)))
    rows.append(rows[-1])
    texts = [(text or "").split() for _, text in rows]
    starts = [tuple(w[i:i + length]) for w in texts for i in range(len(w) - length + 1)]
    repeated = {w for w in starts if starts.count(w) > 1}
    wanted = []
    for (i, _), words in zip(rows, texts):
        gone = {j for s in range(len(words) - length + 1) if tuple(words[s:s + length]) in repeated
                for j in range(s, s + length)}
        wanted.append((i or -1, len(words), len(gone), [w for j, w in enumerate(words) if j not in gone]))
    found = substrings.remove_repeated_passages(documents(rows), length).select("row.doc_id", "cleaned.*")
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, (r.text or "").split()) for r in found.collect()) \
        == sorted(wanted)


def test_covers_hold_every_distance():
    for period, residues in substrings.COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_fingerprints_ignore_order_and_follow_edits(spark):
    lines = [f"paragraph {i}" for i in range(40)]
    table = spark.createDataFrame([("\n".join(lines), "\n".join(lines[::-1]), "\n".join(lines[:30]),
                                    "\n".join(lines[30:]), "other\ntext", None)], "a string, b string, "
                                  "most string, rest string, other string, none string")
    s = table.select(*[fingerprints.paragraph_sum(c).alias(c) for c in table.columns])
    r = s.select(fingerprints.fingerprint("a").alias("whole"), fingerprints.fingerprint("b").alias("turned"),
                 fingerprints.fingerprint(fingerprints.with_paragraphs("most", "rest")).alias("joined"),
                 fingerprints.fingerprint(fingerprints.without_paragraphs("a", "rest")).alias("less"),
                 fingerprints.fingerprint("most").alias("part"), fingerprints.fingerprint("none").alias("empty"),
                 fingerprints.likeness("a", "b").alias("same"), fingerprints.likeness("a", "most").alias("near"),
                 fingerprints.likeness("a", "other").alias("far")).first()
    assert r.whole == r.turned == r.joined and r.less == r.part != r.whole and r.empty.startswith("1-")
    assert r.same == 1.0 and r.near > 0.7 and r.far < 0.4


def test_fingerprints_find_edits_inside_long_lines(spark):
    def words(a, b):
        return [f"w{i * 7919 % 10007}" for i in range(a, b)]

    cjk = [chr(0x4E00 + i * 7919 % 10007) for i in range(600)]
    texts = [(" ".join(words(0, 300)), " ".join(["new"] + words(0, 150) + words(900, 1050)), " ".join(words(2000, 2300))),
             ("der " * 300, "der " * 150 + " ".join(words(0, 20)), " ".join(words(0, 300))),
             ("".join(cjk[:300]), "".join(cjk[1:150] + cjk[450:]), "".join(cjk[300:]))]
    sums = spark.createDataFrame(texts, "a string, edited string, other string").select(
        *[fingerprints.paragraph_sum(c).alias(c) for c in ("a", "edited", "other")])
    for r in sums.select(fingerprints.likeness("a", "edited").alias("near"),
                         fingerprints.likeness("a", "other").alias("far")).collect():
        assert r.near > 0.3 > r.far


def test_fingerprints_of_very_long_texts_add_up(spark):
    table = spark.range(1).select(F.repeat(F.lit("one\ntwo\n"), 10_000).alias("half"))
    sums = table.select(fingerprints.paragraph_sum(F.concat("half", F.lit("\n"), "half")).alias("whole"),
                        fingerprints.paragraph_sum("half").alias("half"))
    r = sums.select("whole", fingerprints.with_paragraphs("half", "half").alias("added")).first()
    assert r.whole == r.added and r.whole[0] == 40_002


def test_fingerprints_see_the_order_inside_a_paragraph(spark):
    texts = ["w1 w2 w0 w4 w5 w3", "w4 w5 w3 w1 w2 w0", "w1 w2 w0\nw4 w5 w3", "w4 w5 w3\nw1 w2 w0", "w1 w2 w0 w4 w5 w3"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in table.select(fingerprints.fingerprint(fingerprints.paragraph_sum("text"))).collect()]
    assert len(set(found[:3])) == 3 and found[2] == found[3] and found[0] == found[4]
