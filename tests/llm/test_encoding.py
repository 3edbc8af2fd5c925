"""Packing and piece encoding. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from stockpulse.llm import packing, pieces

ODD = [None, "", " ", "  two  spaces ", "a\n \nb\t c  \n\n  d", "don't stop, 12!! ok.", "你好 世界 é 𝔸", "x" * 5000,
       "<|endoftext|> a", "word. word, word%% (word)"]


def test_sequences_are_whole_documents_in_powers_of_two(documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = list(enumerate(ODD)) + [(2, " "), (None, "no id")]
    found = packing.pack_documents(documents(rows), longest=64).collect()
    assert len({r.sequence_id for r in found}) == len(found) and {r.offset for r in found} == {0}
    assert all(r.length in (1, 2, 4, 8, 16, 32, 64) and len(r.tokens) == 4 * r.length for r in found)
    for i, text in enumerate(ODD):
        if i == 2:
            continue
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert packing.pack_documents(documents([]), longest=64).count() == 0


def test_buckets_hold_one_length(documents, spark, scratch):
    packing.write_buckets(packing.pack_documents(documents([(1, "a b c d e f g")]), longest=4), f"{scratch}/b")
    assert spark.read.parquet(f"{scratch}/b").where("bucket <> length").count() == 0


def test_longest_must_be_a_power_of_two(documents):
    with pytest.raises(ValueError):
        packing.pack_documents(documents([]), longest=100)


def test_pieces_come_back_as_the_text(documents):
    ids = documents(list(enumerate(ODD))).select("text", pieces.encode_pieces("text").alias("ids"))
    for r in ids.select("text", "ids", pieces.decode_pieces("ids").alias("back")).collect():
        assert r.back == (r.text or "") and bool(r.ids) == bool(r.text)


def test_encoding_has_the_best_score():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder = pieces.PieceCoder(path)
    scores = {coder.bytes_of[number]: score for _, (_, score, number) in coder.automaton.items()}
    draw = random.Random(4)
    for _ in range(60):
        text = " " + "".join(draw.choice("thecaninrs你") for _ in range(draw.randint(1, 12)))
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                own = scores.get(text[start:end].encode(), coder.unknown if end - start == 1 else -np.inf)
                best[end] = max(best[end], best[start] + own)
        found = sum(scores.get(coder.bytes_of[i], 0.0) for i in coder.encode(text[1:]).tolist())
        assert found == pytest.approx(best[-1])


def test_words_encoded_together_are_encoded_as_alone():
    coder = pieces.PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(5)
    words = [pieces.SPACE + "".join(draw.choices(["the", "an", "r", "ing", "é", "П", "\n", "\0", "7"], k=draw.randint(0, 9)))
             for _ in range(3000)]
    words = [words[place] for place in coder.table.taken(words)]
    together = [np.frombuffer(ids, np.int32).tolist() for ids in coder.table.best(words)]
    assert len(words) > 1000 and together == list(map(coder.best, words))


def test_a_batch_is_encoded_once_for_its_ids_and_its_decoding(monkeypatch):
    coder = pieces.PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded, encode_all = [], coder.encode_all
    monkeypatch.setattr(coder, "encode_all", lambda texts: encode_all(encoded.append(text) or text for text in texts))
    batch = pa.array(["before", *ODD, "after"])
    for texts in (batch[1:-1], batch[2:], batch[:0]):
        ids, again = coder.encode_column(texts), coder.encode_column(texts)
        expected = [text or "" for text in texts.to_pylist()]
        assert ids.to_pylist() == again.to_pylist() == [coder.best(pieces.SPACE + text.replace(" ", pieces.SPACE))
                                                        if text else [] for text in expected]
        assert coder.decode_column(again).to_pylist() == expected == encoded
        assert coder.decode_column(ids[1:]).to_pylist() == expected[1:] and coder.latest is None
        encoded.clear()
    assert coder.decode_column(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == ["", ""]


def test_words_encode_like_whole_texts():
    encoder = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = [" ", "  ", "\n", "\n", "\t", "\x85", "a", "The", "Don't", "'s", "é", "²", "23", "_", ".", ",,", "|",
             "<|endoftext|>", "Привет", "漢字", "́", "😀", "Ω"]
    draw = random.Random(8)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)


def test_texts_encoded_together_learn_a_word_once(monkeypatch):
    monkeypatch.setattr(packing, "MAX_REMEMBERED", 5)
    encoder = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    merged, merge = [], encoder.merge
    encoder.merge = lambda part: merged.append(part) or merge(part)
    words = [a + b for a in "bdfgk" for b in ("arn", "olt", "ёж", "ims")]
    texts = [" ".join(["So", *words[k:], *words[:k]]) + mark for k in range(20) for mark in (".", "", ",   ", "\0 a", "\n")]
    whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in [*texts, ""]]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all([*texts, ""])] == whole
    assert len(merged) == len(set(merged)) == len(words)


def test_nearly_as_few_pieces_as_merging_gives():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, coder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCoder(path)
    text = " ".join(re.sub(r"[^a-z ]", "", (packing.__doc__ + pieces.__doc__).lower().replace("\n", " ")).split())
    assert len(coder.encode(text)) <= 1.02 * len(model.encode(text))
