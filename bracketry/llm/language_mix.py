"""Which languages a text mixes, by expectation-maximisation over its words.

Every language has trigram counts from labelled texts. A word's likelihood in a language is that of
its byte trigrams; the share of each language in a text is fitted to its words. Languages leave the
mixture as long as that costs less likelihood than their penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm.context_tree import hash_fold
from bracketry.llm.words import LOWER_BYTES, SPACE_BYTES, Block, blocks

#: Trigrams share so many counters, so the model has one fixed size for each language.
COUNTERS = 1 << 16
SMOOTHING = 0.5
STEPS = 6
#: Log-likelihood that a language must add, for each time the number of words doubles.
PENALTY = 1.5
UNKNOWN = "und"
#: A text whose main language has a smaller share is not in one language.
LEAST_SHARE = 0.5


def trigrams(block: Block) -> np.ndarray:
    """The counter of the trigram around every byte; white space and text edges are a blank."""
    data = np.where(SPACE_BYTES[block.data], 0x20, LOWER_BYTES[block.data]).astype(np.uint32)
    before, after = np.full((2, len(data)), 0x20, np.uint32)
    before[1:], after[:-1] = data[:-1], data[1:]
    inner = block.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    before[inner], after[inner - 1] = 0x20, 0x20
    return (((before << 16 | data << 8 | after) * np.uint32(2654435769)) >> 16).astype(np.int32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for block in blocks(batch["text"]):
            codes = trigrams(block)
            inside = ~SPACE_BYTES[block.data]
            owner = np.repeat(np.arange(len(block)), np.diff(block.offsets))
            own = langs[block.first:block.first + len(block)]
            for lang in set(own):
                mine = inside & (own == lang)[owner]
                found = np.bincount(codes[mine], minlength=COUNTERS)
                totals[lang] = totals.get(lang, 0) + found
    for lang, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "counter": at,
                                          "n": counts[at]})


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def mixture(block: Block, model: np.ndarray) -> np.ndarray:
    """The share of each language (a column of ``model``) in each text of the block."""
    texts, n_langs = len(block), model.shape[0]
    share = np.full((texts, n_langs), 1 / max(n_langs, 1))
    starts, ends = block.spans
    if not len(starts) or not n_langs:
        return share
    codes, inside = trigrams(block), ~SPACE_BYTES[block.data]
    logs = np.stack([np.add.reduceat(np.where(inside, row[codes], np.float32(0)), starts)
                     for row in model], axis=1)
    chance = np.exp(logs - logs.max(axis=1, keepdims=True))
    counts = np.diff(block.word_offsets)
    some = np.flatnonzero(counts)
    counts, first = counts[some], block.word_offsets[some]

    def fit(share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(steps):
            joint = chance * np.repeat(share, counts, axis=0)
            total = np.maximum(joint.sum(axis=1, keepdims=True), 1e-30)
            share = np.add.reduceat(joint / total, first) / counts[:, None]
        return share, np.add.reduceat(np.log(total[:, 0]), first)

    best, likelihood = fit(share[some], STEPS)
    open_ = np.ones(len(some), bool)
    for _ in range(n_langs - 1):
        weakest = np.where(best > 0, best, 2).argmin(axis=1)
        tried = best.copy()
        tried[np.arange(len(some)), weakest] = 0
        single = (best > 0).sum(axis=1) < 2
        tried /= np.maximum(tried.sum(axis=1, keepdims=True), 1e-30)
        fewer, less = fit(tried, 2)
        open_ &= ~single & (likelihood - less < PENALTY * np.log2(counts + 1))
        if not open_.any():
            break
        best[open_], likelihood[open_] = fewer[open_], less[open_]
    share[some] = best
    return share


def language_mix(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The main language of every text, learned from the labelled texts not ``held_out``.

    Returns (doc_id, held_out, lang_pred, score, languages): score is the main language's share of
    the text and languages all that the text mixes, largest first. Texts that are null or have no
    letter are ``und`` with score 0, as are all if nothing is labelled. Ties go to the language
    that sorts first; repeated rows are judged each."""
    held = F.coalesce(held_out, F.lit(True))
    labelled = docs.where(~held & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .mapInArrow(_count, "lang string, counter long, n long")
              .groupBy("lang", "counter").agg(F.sum("n").alias("n")))
    table = counts.toPandas()  # COUNTERS rows a language at most
    langs = sorted(table["lang"].unique())
    model = np.zeros((len(langs), COUNTERS))
    model[np.searchsorted(langs, table["lang"]), table["counter"]] = table["n"]
    model = np.log((model + SMOOTHING) / (model.sum(axis=1, keepdims=True)
                                          + SMOOTHING * COUNTERS)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                share = mixture(block, shared.value)
                order = np.argsort(-share, axis=1, kind="stable")
                low = block.data | 0x20
                letters = np.concatenate([[0], np.cumsum((low >= 97) & (low <= 122))])[
                    block.offsets]
                names, scores, mixed = [], [], []
                for i in range(len(block)):
                    known = langs and (letters[i + 1] > letters[i] or _has_letter(block.text(i)))
                    names.append(langs[order[i, 0]] if known else UNKNOWN)
                    scores.append(float(share[i, order[i, 0]]) if known else 0.0)
                    mixed.append([langs[k] for k in order[i] if share[i, k] > 0] if known else [])
                part = slice(block.first, len(block))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(part.start, part.stop),
                    "held_out": batch["held_out"].slice(part.start, part.stop),
                    "lang_pred": pa.array(names, pa.string()),
                    "score": np.clip(scores, 0, 1),
                    "languages": pa.array(mixed, pa.list_(pa.string()))})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), held.alias("held_out"),
                       F.col(text_col).alias("text")).mapInArrow(
        judge, "doc_id long, held_out boolean, lang_pred string, score double, "
               "languages array<string>")


def in_one_language(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a language with LEAST_SHARE of it or more."""
    gone = language_mix(docs, held_out, id_col, text_col, lang_col).where(
        (F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SHARE)).select(
            F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def language_mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of the documents table; one fold in five is held out from training."""
    return language_mix(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        hash_fold("doc_id", 5) == 0)
