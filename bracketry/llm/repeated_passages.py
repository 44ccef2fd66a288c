"""Passages that several documents share, found by content-defined chunks.

A gear rolling hash over the last 16 bytes of a word decides whether a chunk ends there, so the
cuts depend on the nearby text alone and an insertion shifts none beyond it. From every cut, the
chunks up to the first cut at least ``LEAST_WORDS`` on are compared by digest across all documents, so
every match is a repeated passage by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bracketry.llm.words import LOWER_CODES, SPACE_BYTES, Block, blocks, span_hashes

#: One word in so many ends a chunk, on average.
CHUNK_WORDS = 4
#: Words under one digest at least, and so in a repeated passage. The words before its first and after
#: its last cut are not seen as repeated, some eight on average.
LEAST_WORDS = 25

#: White space counts as a blank, whatever its kind.
_GEAR = np.where(SPACE_BYTES, LOWER_CODES[0x20], LOWER_CODES) >> np.uint64(48)

#: Two numbers below 2 ** 32 travel as one, which halves what a place takes in a shuffle.
_LOW = (1 << 32) - 1


def gear(data: np.ndarray) -> np.ndarray:
    """The gear hash of the 16 bytes up to each position: bit k depends on the last k + 1."""
    h = _GEAR.astype(np.uint16)[data]
    for k in (1, 2, 4, 8):
        h[k:] += h[:-k] << np.uint16(k)
    return h


def chunk_runs(block: Block) -> tuple[np.ndarray, ...]:
    """For each cut with enough words after it: its text, the digest of the chunks from there, and
    their first and end byte, first and end word."""
    starts, ends = block.spans
    if not len(starts):
        return (np.empty(0, np.int64),) * 6
    cut = np.zeros(len(starts) + 1, bool)
    cut[1:] = gear(block.data)[ends - 1] < 65536 // CHUNK_WORDS
    cut[block.word_offsets] = True
    cuts = np.flatnonzero(cut)
    owner = np.searchsorted(block.word_offsets, cuts, "right") - 1
    last = np.searchsorted(cuts, block.word_offsets[owner[:-1] + 1])
    to = np.searchsorted(cuts, cuts[:-1] + LEAST_WORDS)
    at = np.flatnonzero(to <= last)
    to = to[at]
    a, b = cuts[at], cuts[to]
    text = owner[at]
    digest = span_hashes(block.word_hashes(), a, b).view(np.int64)
    base = block.offsets[text]
    return text, digest, starts[a] - base, ends[b - 1] - base, a - block.word_offsets[text], \
        b - block.word_offsets[text]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            text, digest, *_ = chunk_runs(block)
            order = np.lexsort((digest, text))
            text, digest = text[order], digest[order]
            new = np.ones(len(text), bool)
            new[1:] = (digest[1:] != digest[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_pydict({
                "digest": digest[new], "doc_id": batch["doc_id"].take(pa.array(block.first
                                                                             + text[new]))})


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            text, digest, start_byte, end_byte, start_word, end_word = chunk_runs(block)
            yield pa.RecordBatch.from_pydict({
                "digest": digest, "doc_id": batch["doc_id"].take(pa.array(block.first + text)),
                "start": start_byte << 32 | start_word,
                "size": end_byte - start_byte << 32 | end_word - start_word})


def repeated_passages(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Every passage of LEAST_WORDS words or more that also stands in another document.

    Returns (doc_id, first_doc_id, is_repeat, start_byte, end_byte, start_word, end_word), one row
    per stretch of passages that touch or overlap. Each of them stands in another document as a whole.
    first_doc_id is the smallest id that has one of them; is_repeat is false for that document
    itself. Words are compared with A-Z lower-cased, the white space between them is not. Offsets count
    from the start of the text in UTF-8. Null, empty and short texts have no rows, nor do rows with a
    null id; rows that repeat an id count as one document."""
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shared = (texts.mapInArrow(_digests, "digest long, doc_id long").groupBy("digest")
              .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
              .where("last > first_doc_id").drop("last"))
    end = F.col("start") + F.col("size")
    places = (texts.mapInArrow(_places, "digest long, doc_id long, start long, size long")
              .join(shared.hint("merge"), "digest")
              .select("doc_id", "first_doc_id", (F.col("first_doc_id") < F.col("doc_id")).alias(
                  "is_repeat"), *[x.cast("int").alias(f"{edge}_{unit}")
                                  for edge, at in (("start", F.col("start")), ("end", end))
                                  for unit, x in (("byte", F.shiftright(at, 32)),
                                                  ("word", at.bitwiseAND(F.lit(_LOW))))]))
    before = Window.partitionBy("doc_id", "is_repeat").orderBy("start_word", "end_word")
    fresh = F.coalesce(F.col("start_word") > F.max("end_word").over(
        before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (places.withColumn("fresh", fresh.cast("long"))
            .withColumn("passage", F.sum("fresh").over(before.rowsBetween(
                Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "is_repeat", "passage")
            .agg(F.min("first_doc_id").alias("first_doc_id"),
                 *[F.min(c).alias(c) for c in ("start_byte", "start_word")],
                 *[F.max(c).alias(c) for c in ("end_byte", "end_word")])
            .select("doc_id", "first_doc_id", "is_repeat", "start_byte", "end_byte",
                    "start_word", "end_word"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(value, gaps):
        if value is None or gaps is None:
            return value
        data, kept, at = value.encode(), [], 0
        for gap in sorted(gaps, key=lambda g: g["start_byte"]):
            kept.append(data[at:gap["start_byte"]])
            at = max(at, gap["end_byte"])
        return b"".join([*kept, data[at:]]).decode()
    return pd.Series([cut(*x) for x in zip(text, spans)], dtype=object)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length_col: str | None = None) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first that has it.
    Columns stay as they are; ``length_col``, if given, gets the new number of characters.
    Documents of which only white space would stay are left out."""
    gone = repeated_passages(docs, id_col, text_col).where("is_repeat").groupBy("doc_id").agg(
        F.collect_list(F.struct("start_byte", "end_byte")).alias("gaps"))
    # The row travels as one column, so that its names can't clash with others here.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(gone, F.col("row")[id_col] == gone["doc_id"], "left")
    old, gaps = F.col("row")[text_col], F.col("gaps")
    # Only changed texts go through Python; one pass over the join, so texts are shuffled once.
    cut = joined.withColumn("text", F.when(gaps.isNull(), old).otherwise(
        _without(F.when(gaps.isNotNull(), old), gaps)))
    cut = cut.where(gaps.isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {text_col: F.col("text")}
    if length_col:
        new[length_col] = F.when(gaps.isNull(), F.col("row")[length_col]).otherwise(
            F.length("text").cast(docs.schema[length_col].dataType))
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def repeated_passages_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages shared between rows of the documents table."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
