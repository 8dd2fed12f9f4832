"""Packing against the plain tokenizer, on made-up texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyframe.llm import packing


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def reference(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_agrees_with_the_tokenizer(tokenizer_json, reference):
    rng, encode = random.Random(3), packing.encoder(tokenizer_json)
    parts = [" ", "  ", "\n", "\t", "a", "Bc", "é", "'s", "'ll", "1", "!", "中", "　", " ", "<|endoftext|>", "😀", "\x1c"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(15))) for _ in range(3000)]
    for text in [*texts, "", " " * 5000 + "x", "x" * 50_000, "\n \n" * 2000]:
        assert encode(text).tolist() == reference(text)


def test_encoder_refuses_other_tokenizers():
    with pytest.raises(ValueError):
        packing.encoder('{"pre_tokenizer": {"type": "Metaspace"}, "model": {"vocab": {}, "merges": []}}')


@pytest.mark.parametrize("window,most_open", [(16, 1), (16, 4), (1024, 32)])
def test_every_token_is_in_one_place(spark, tokenizer_json, reference, window, most_open):
    rng = random.Random(window + most_open)
    texts = {i: " ".join(f"word{rng.randrange(50)}" for _ in range(rng.choice([1, 3, 7, 40]))) for i in range(200)}
    texts |= {200: None, 201: "", 202: " ", 203: "x y " * 5000, 204: "same text", 205: "same text"}
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], "doc_id long, text string, length string")
    rows = packing.pack_documents(docs.repartition(5), tokenizer_json, window, most_open).collect()
    found, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], np.uint32).tobytes()) and r["length"] == len(r["ids"]) > 0
        found[r["id"]].append((r["start"], r["ids"], r["doc_tokens"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        want, got = [*reference(text), 0], []
        for start, ids, total in sorted(found[i]):
            assert start == len(got) and total == len(want)
            got += ids
        assert got == want
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= window
    # Only what the five tasks left over is not full.
    assert sum(sum(n for _, n in p) < window for p in windows.values()) <= 5


def test_a_piece_goes_where_it_fits_best():
    windows = packing.Windows(10, 3, 0)
    for row, length in enumerate([4, 7, 6]):
        windows.add(row, 0, length)
    assert [(room, number) for room, number, _ in windows.open] == [(3, 1)]
    assert [(number, offset, row) for number, offset, row, _, _ in windows.full] == [(0, 0, 0), (0, 4, 2)]


def test_no_documents(spark, tokenizer_json):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, tokenizer_json).collect() == []
