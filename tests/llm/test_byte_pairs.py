"""Byte-pair encoding against the tokenizers library and against plain merging; all texts are made up for the tests."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from scoreline.llm import byte_pairs

TEXTS = ["", None, " ", "\n\n  word", "It's   we'll\tgo　on\x1c\x85", "Ünïcödé 数据 данные ١٢٣ 🙂🙂", "a<|endoftext|>b<|endoftext|>",
         "<|endoftext", "x" * 5000, "ab" * 3000 + " 1234567890" * 200, "\x00\x7f﻿", "end  \n "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_those_of_the_library(spark, path):
    rng = random.Random(5)
    letters = [" ", "  ", "\n", "'s", "'", "the", "ing", "é", "字", "7", "-", "🙂", " ", "A"]
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(300)]
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, tokens string")
    words, library = byte_pairs.read_vocabulary(path), Tokenizer.from_file(path)
    got = byte_pairs.decode(byte_pairs.encode(frame, words), words)
    assert got.columns == ["doc_id", "text", "tokens", "decoded"]
    for row in got.collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False) == (row.text or "")
    assert byte_pairs.encode(frame.limit(0), words).count() == 0


def test_merging_takes_the_leftmost_of_the_lowest_rank():
    rng = random.Random(2)
    for _ in range(400):
        # Tokens 0 to 3 are letters; every pair of smaller tokens may have a rank.
        pairs, merged = {}, []
        for token in range(4, 12):
            pair = rng.randrange(token), rng.randrange(token)
            if pair not in pairs:
                pairs[pair] = len(merged)
                merged.append(token)
        tokens = [rng.randrange(4) for _ in range(rng.randrange(20))]
        plain = list(tokens)
        while found := [(pairs[p], k) for k, p in enumerate(zip(plain, plain[1:])) if p in pairs]:
            rank, k = min(found)
            plain[k:k + 2] = [merged[rank]]
        assert byte_pairs.merge_pairs(tokens, pairs, merged) == plain
        if tokens:
            together = byte_pairs.merge_side_by_side([tokens, [0], tokens], byte_pairs.PairTable(pairs, merged), 32)
            assert together == [np.array(t, "<u4").tobytes() for t in (plain, [0], plain)]


def test_other_kinds_of_vocabulary_are_refused(path, tmp_path):
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    data["normalizer"] = {"type": "Lowercase"}
    (tmp_path / "other.json").write_text(json.dumps(data), encoding="utf-8")
    with pytest.raises(ValueError):
        byte_pairs.read_vocabulary(str(tmp_path / "other.json"))


def test_cut_tokens_decode_to_replacement_characters(spark, path):
    words = byte_pairs.read_vocabulary(path)
    tokens = np.array([words.single["é".encode()[0]]], "<u4").tobytes()
    frame = spark.createDataFrame([(tokens,), (None,)], "tokens binary")
    assert [r.decoded for r in byte_pairs.decode(frame, words).collect()] == ["�", ""]
