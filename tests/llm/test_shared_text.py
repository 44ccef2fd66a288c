"""Repeated passages and leaked questions against plain comparisons, on texts made up here."""

from __future__ import annotations

import random
import re

import pytest

from bracketry.llm.benchmark_leaks import benchmark_leaks
from bracketry.llm.near_duplicates import keep_one_of_each
from bracketry.llm.repeated_passages import LEAST_WORDS, remove_repeats, repeated_passages

SCHEMA = "doc_id long, text string, gaps string, row string, _gaps string, _doc string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abdeginorstu", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(5)
    found: dict[int, str] = {}

    def add(*parts: list[str]) -> None:
        found[len(found)] = " ".join(w for part in parts for w in part)

    for _ in range(60):  # 23 words shared with one document, 23 overlapping ones with another
        a = prose(rng, 29)
        add(prose(rng, 9), a, prose(rng, 9))
        add(prose(rng, 9), a[:23], prose(rng, 9))
        add(prose(rng, 9), a[6:], prose(rng, 9))
    for _ in range(60):  # two short pieces side by side, each from another document
        a, b = prose(rng, 20), prose(rng, 20)
        add(prose(rng, 9), a, b, prose(rng, 9))
        add(prose(rng, 9), a, prose(rng, 9))
        add(prose(rng, 9), b, prose(rng, 9))
    for k in range(60):  # real repeats, some of them in several documents
        a = prose(rng, rng.randint(26, 120))
        for _ in range(2 + k % 3):
            add(prose(rng, rng.randint(0, 40)), a, prose(rng, rng.randint(0, 40)))
    return found


def test_only_real_repeats_are_reported_and_none_over_50_words_missed(spark, texts):
    docs = spark.createDataFrame([(k, t, *["x"] * 4) for k, t in texts.items()], SCHEMA)
    words = {k: t.split() for k, t in texts.items()}
    owners: dict[tuple, set[int]] = {}
    for k, w in words.items():
        for i in range(len(w) - LEAST_WORDS + 1):
            owners.setdefault(tuple(w[i:i + LEAST_WORDS]), set()).add(k)
    shared = {k: [len(owners[tuple(w[i:i + LEAST_WORDS])]) > 1
                  for i in range(len(w) - LEAST_WORDS + 1)] for k, w in words.items()}
    reported = {k: set() for k in texts}
    for r in repeated_passages(docs).collect():
        span = range(r.start_word, r.end_word)
        assert " ".join(words[r.doc_id][r.start_word:r.end_word]) == texts[r.doc_id].encode()[
            r.start_byte:r.end_byte].decode()
        real = {i + j for i, hit in enumerate(shared[r.doc_id]) if hit for j in range(LEAST_WORDS)}
        assert real.issuperset(span)
        reported[r.doc_id].update(span)
    for k, hits in shared.items():
        if re.search("1" * (51 - LEAST_WORDS), "".join("01"[hit] for hit in hits)):
            assert reported[k]


def test_cutting_keeps_columns_of_any_name(spark, texts):
    docs = spark.createDataFrame([(k, t, *["x"] * 4) for k, t in texts.items()], SCHEMA)
    left = remove_repeats(docs)
    assert left.columns == docs.columns
    for r in left.collect():
        assert tuple(r)[2:] == ("x",) * 4 and len(r.text) <= len(texts[r.doc_id])


def test_a_row_that_repeats_id_and_text_stays_once(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, "four five"), (3, None), (3, None)]
    left = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "one two three"), (2, "four five"),
                                                           (3, None)]


QUESTION = ("Add {0} apples to the basket of Anna and then take away exactly {1} apples before you "
            "count what is left for {2}")


@pytest.mark.parametrize("values, leaked", [
    ((12, 30, "Bob"), True), ((15, 99, "Eve"), True), ((7, 7, "Bob"), False),
    ((30, 12, "Bob"), True)])
def test_slots_map_one_to_one(spark, values, leaked):
    items = spark.createDataFrame([(1, QUESTION.format(12, 30, "Bob"))], "item_id long, text string")
    text = f"Some words before. {QUESTION.format(*values)} and some words after it."
    docs = spark.createDataFrame([(5, text), (6, None), (7, "")], "doc_id long, text string")
    assert [r.doc_id for r in benchmark_leaks(docs, items).collect()] == [5] * leaked


def test_the_same_number_stands_for_one_number_only(spark):
    question = QUESTION.format(12, 12, "Bob")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([(1, QUESTION.format(15, 99, "Bob")), (2, QUESTION.format(
        15, 15, "Bob"))], "doc_id long, text string")
    assert [r.doc_id for r in benchmark_leaks(docs, items).collect()] == [2]


def test_questions_are_found_among_common_phrases(spark):
    """Every question starts alike, and half of all documents hold that start."""
    rng = random.Random(8)
    start = "read the following text with care and then choose the best answer to this question".split()
    questions = {k: [*start, *prose(rng, rng.randint(0, 40))] for k in range(40)}
    docs, want = {}, set()
    for k in range(400):
        own = prose(rng, 60)
        if k % 2:
            own[20:20] = start
        if k % 10 == 3:
            own[30:30] = questions[k // 10]
            want.add((k, k // 10))
        docs[k] = own
    windows = {k: {tuple(w[i:i + 8]) for i in range(len(w) - 7)} for k, w in
               [*questions.items()]}
    for k, own in docs.items():
        have = {tuple(own[i:i + 8]) for i in range(len(own) - 7)}
        for q, needed in windows.items():
            if len(have & needed) >= max(len(needed) / 2, min(8, len(needed))):
                want.add((k, q))
    found = benchmark_leaks(
        spark.createDataFrame([(k, " ".join(w)) for k, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in questions.items()],
                              "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
