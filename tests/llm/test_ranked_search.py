"""Ranked search against a plain scorer, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from bracketry.llm import ranked_search
from bracketry.llm.ranked_search import TOP, search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def plain(docs: list[tuple], queries: list[tuple]) -> list[tuple]:
    counts = [(k, Counter(terms(text))) for k, text, *_ in docs]
    counts = [(k, c) for k, c in counts if c]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in queries:
        scored = []
        for k, c in counts:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0 and k is not None:
                scored.append((-score, k))
        if item is not None:
            found += [(item, rank, k, -score)
                      for rank, (score, k) in enumerate(sorted(scored)[:TOP], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(11)
    stock = ["".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(stock[int(300 * rng.random() ** 3)] for _ in range(n))

    rows = [(k, prose(rng.randint(1, 120)), "x") for k in range(400)]
    rows += [(500 + k, rows[7][1], "x") for k in range(30)]  # more equal scores than places
    rows += [(600, None, "x"), (601, "", "x"), (602, "?! --", "x"), (603, prose(20000), "x"),
             (604, "Straße,STRASSE straße", "x"), (None, prose(50), "x"), (3, rows[3][1], "x")]
    return rows


@pytest.fixture(scope="module")
def queries(docs) -> list[tuple]:
    rng = random.Random(12)
    texts = [" ".join(rng.choices(docs[rng.randrange(400)][1].split(), k=rng.randint(1, 30)))
             for _ in range(40)]
    return [*enumerate(texts), (50, docs[7][1]), (51, None), (52, "..."), (53, "unheardof"),
            (54, "straße strasse"), (55, "word " * 3), (None, texts[0]), (1, texts[2])]


@pytest.mark.parametrize("step, short", [(4096, 16), (32, 2), (64, 10 ** 9)])
def test_best_documents_match_a_plain_scorer(spark, docs, queries, monkeypatch, step, short):
    monkeypatch.setattr(ranked_search, "STEP", step)
    monkeypatch.setattr(ranked_search, "SHORT", short)
    found = search(spark.createDataFrame(docs, "doc_id long, text string, term string"),
                   spark.createDataFrame(queries, "item_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == plain(docs, queries)


def test_many_queries_are_answered_in_blocks(spark, docs, queries, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 200)
    found = search(spark.createDataFrame(docs, "doc_id long, text string, n string"),
                   spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain(docs, queries)


def test_nothing_to_find(spark, docs, queries):
    some = spark.createDataFrame(docs, "doc_id long, text string, x string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert search(some.limit(0), asked).collect() == []
    assert search(some, asked.limit(0)).collect() == []
