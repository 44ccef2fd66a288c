"""Encoding and decoding against the ``tokenizers`` library, on texts made up here."""

from __future__ import annotations

import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from bracketry.llm.byte_pairs import BytePairs, byte_bpe_file, byte_pairs_report, decode, encode
from bracketry.llm.recent import Recent

ODD = [None, None, "", " ", "\n\n", "x" * 5000, "ab" * 3000, " " * 999, "it's they'll 's ''s I'M",
       "a  b \t c\n\nd  ", "<|endoftext|>", "so  <|endoftext|><|endoftext|> on", "<|endof", "text|>",
       "Ünïcode über straße 東京 \U0001f600", "\x00\x1c\x85  end", "new letters ᲉꟋ 12",
       "1234567890 3.14 ½²", "same text", "same text"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(byte_bpe_file())


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None, str]]:
    rng = random.Random(7)
    parts = ["'s", "'re", "'", " ", "  ", "\n", "the", " The", "aaa", "abab", "12", "!?", "é", "日本",
             "<|endoftext|>", "-", "==", "\xa0", "ing"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(600)]
    few = ["".join(rng.choices("aeinrst", k=rng.randint(1, 50))) for _ in range(600)]
    return [*((k, text, "x") for k, text in enumerate(ODD + mixed + few)), (None, "no id", "x")]


def test_ids_and_texts_equal_the_library(spark, library, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = encode(docs)
    assert encoded.columns == ["doc_id", "ids"]
    want = sorted((-1 if k is None else k, library.encode(t or "", add_special_tokens=False).ids)
                  for k, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in encoded.collect()) == want
    texts = {k: t or "" for k, t, _ in rows}
    assert {r.doc_id: r.text for r in decode(encoded).collect()} == texts


def test_any_ids_decode_as_in_the_library(spark, library):
    rng = random.Random(3)
    lists = [[rng.randrange(50257) for _ in range(20)] for _ in range(200)] + [[], [50256], [220]]
    rows = [(k, "kept", ids) for k, ids in enumerate(lists)]
    rows += [(900, "kept", None), (901, "kept", [64, None, -5, 99999, 65])]
    found = decode(spark.createDataFrame(rows, "doc_id int, text_of string, ids array<int>"))
    assert found.columns == ["doc_id", "text_of", "text"]
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts.pop(900) is None and texts.pop(901) == "ab"
    assert texts == {k: library.decode(ids, skip_special_tokens=False)
                     for k, ids in enumerate(lists)}


def test_border_rule_matches_pairwise_merging():
    """For every pair of some tokens: merging their joined bytes step by step keeps the border just
    when the rule says so."""
    pairs = BytePairs(byte_bpe_file())
    with open(byte_bpe_file(), encoding="utf-8") as file:
        count = len(json.load(file)["model"]["merges"])
    data = pairs.data.tobytes()
    token = [data[a:b] for a, b in zip(pairs.starts, pairs.starts[1:])]
    one = {t: n for n, t in enumerate(token) if len(t) == 1}

    def merged(word: bytes) -> list[int]:
        ids = [one[word[k:k + 1]] for k in range(len(word))]
        while True:
            turns = [pairs.merges.get(pair, count) for pair in zip(ids, ids[1:])]
            if min(turns, default=count) == count:
                return ids
            at = turns.index(min(turns))
            ids[at:at + 2] = [pairs.turn.index(turns[at])]

    rng = random.Random(1)
    for _ in range(300):
        a, b = rng.randrange(256, 3000), rng.randrange(3000)
        assert pairs.compatible((a, b)) == (merged(token[a] + token[b]) == [a, b])


def test_report_has_digests_of_whole_texts(spark, library):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r.text or "" for r in
            spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = byte_pairs_report(spark, folder).collect()
    assert len(found) == len(docs)
    for row in found:
        ids = library.encode(docs[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(none)).collect() == []


def test_memory_keeps_what_is_asked_for():
    made = []
    recent = Recent(lambda key: made.append(key) or -key, 3)
    for key in (1, 2, 3, 1, 4, 1, 5, 6, 1, 7, 8, 9, 1):
        assert recent[key] == -key
        assert len(recent) <= 3 and len(recent.older) <= 3
    assert made == [1, 2, 3, 4, 5, 6, 7, 8, 9]
