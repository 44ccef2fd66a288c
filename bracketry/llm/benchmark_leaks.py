"""Benchmark questions inside documents, also with other numbers, names and units.

Texts become templates: words with a digit, capitalised words inside a sentence and units after
a number turn into typed slots. Windows of template words are joined by hash, and the values in
the slots must map one to one between question and document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketry.llm.tables import saved
from bracketry.llm.words import (BYTE_CODES, LOWER_CODES, Block, blocks, mix, span_hashes,
                                 window_hashes)

WINDOW = 8
#: Fixed words that a window needs, so that rows of bare numbers or names match nothing. A question
#: shorter than WINDOW that has fewer is compared word by word.
LEAST_FIXED = 4
#: Share of a question's windows that a document must hold.
LEAST_SHARE = 0.5
#: The filter in front of the join has so many bits at any size of the benchmark.
FILTER_BITS = 1 << 22

UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mile miles g mg kg lb lbs oz ton "
         "tons ml l liter liters litre litres gallon gallons s sec second seconds min minute "
         "minutes h hour hours day days week weeks month months year years mph kph % percent "
         "dollar dollars euro euros cent cents usd eur $ degree degrees").split()

NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True
_EDGE = np.zeros(256, bool)
_EDGE[list(b".,;:!?\"'()[]{}")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".:!?\"")] = True


def _unit_hashes() -> np.ndarray:
    block = next(blocks(pa.array([" ".join(UNITS)])))
    return np.sort(block.word_hashes())


def _windows(block: Block, words: np.ndarray, kind: np.ndarray, size: int
             ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashes of all runs of ``size`` words, each run's first word, and from which word on their
    numbers, names and units are slots.

    What stands before a word decides whether it is a name or a unit, and a question's first word
    has nothing before it. So a run that starts with a name or unit also comes with the word itself
    in that place, as it would be at the start of a question."""
    fixed = np.concatenate([[0], np.cumsum(kind == 0)])

    def enough(first: np.ndarray) -> np.ndarray:
        return fixed[first + size] - fixed[first + 1] + (kind[first] != NUMBER) >= LEAST_FIXED

    if size < WINDOW:
        hashes, first = window_hashes(words, block.word_offsets, size)
        few = ~enough(first)
        yield hashes[few], first[few], size
    if size >= LEAST_FIXED:
        coded = np.where(kind > 0, BYTE_CODES[kind.astype(np.uint8)], words)
        rest, second = window_hashes(coded, block.word_offsets, size - 1)
        inside = ~np.isin(second, block.word_offsets)
        rest, first = rest[inside], second[inside] - 1
        good = fixed[first + size] - fixed[first] >= LEAST_FIXED
        yield mix(rest + coded[first])[good], first[good], 0
        good = enough(first) & ((kind[first] == NAME) | (kind[first] == UNIT))
        yield mix(rest[good] + words[first[good]]), first[good], 1


def templates(batches: Iterator[pa.RecordBatch], bits: np.ndarray | None = None,
              short: Iterable[int] = ()) -> Iterator[pa.RecordBatch]:
    """Windows of each text as (id, window, place, values, size): its template hash, its first
    word's place, the hashes of its words (null for those that fill no slot), and how many it has.

    With ``bits``, which leaves out windows that no question can have, texts are documents and also
    have windows of the sizes in ``short``. Without, they are questions, and one of fewer than
    WINDOW words is a single window."""
    units = _unit_hashes()
    for batch in batches:
        for block in blocks(batch["text"]):
            starts, ends = block.spans
            if not len(starts):
                continue
            sentence = np.ones(len(starts), bool)
            sentence[1:] = _STOP[block.data[ends[:-1] - 1]]
            sentence[block.word_offsets[:-1][np.diff(block.word_offsets) > 0]] = True
            for _ in range(2):
                starts = starts + (_EDGE[block.data[starts]] & (ends - starts > 1))
                ends = ends - (_EDGE[block.data[ends - 1]] & (ends - starts > 1))
            words = span_hashes(LOWER_CODES[block.data], starts, ends)
            digits = np.concatenate([[0], np.cumsum(_DIGIT[block.data])])
            kind = np.zeros(len(words), np.uint64)
            kind[_CAPITAL[block.data[starts]] & ~sentence] = NAME
            kind[digits[ends] > digits[starts]] = NUMBER
            owner = block.text_of_word
            after = np.flatnonzero((kind[:-1] == NUMBER) & (owner[1:] == owner[:-1])) + 1
            at = np.searchsorted(units, words[after]).clip(max=len(units) - 1)
            kind[after[units[at] == words[after]]] = UNIT
            lengths = np.diff(block.word_offsets)
            sizes = short if bits is not None else np.unique(lengths[(lengths > 0)
                                                                     & (lengths < WINDOW)])
            for size in (WINDOW, *sizes):
                for hashes, first, since in _windows(block, words, kind, int(size)):
                    if bits is not None:
                        at = hashes & np.uint64(FILTER_BITS - 1)
                        bit = (at & np.uint64(7)).astype(np.uint8)
                        good = bits[at >> np.uint64(3)] >> bit & 1 > 0
                    else:
                        good = np.minimum(lengths[owner[first]], WINDOW) == size
                    hashes, first = hashes[good], first[good]
                    text = owner[first]
                    inside = first[:, None] + np.arange(size)
                    fixed = (kind[inside] == 0) | (np.arange(size) < since)
                    values = pa.array(mix(words[inside] + kind[inside]).view(np.int64).ravel(),
                                      mask=fixed.ravel())
                    yield pa.RecordBatch.from_pydict({
                        "id": batch["id"].take(pa.array(block.first + text)),
                        "window": hashes.view(np.int64),
                        "place": first - block.word_offsets[text],
                        "values": pa.ListArray.from_arrays(
                            pa.array(np.arange(len(first) + 1) * size, pa.int32()), values),
                        "size": np.full(len(first), size, np.int64)})


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark question, as (doc_id, item_id, n_windows, item_windows).

    n_windows of the question's item_windows stand in the document, half of them at least, and
    eight at least or all it has. They count only where all slot values on the same alignment fit
    together: one value of the question stands for one value of the document, and the other way round.
    A question of fewer than WINDOW words is one window, so it must stand there as a whole; if it
    has fewer than LEAST_FIXED fixed words, its numbers and names must be the same too. Null and
    empty texts and null ids match nothing; rows that repeat an id count as one text."""
    schema = "id long, window long, place long, values array<long>, size long"
    items = saved(benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).mapInArrow(
            templates, schema).select(
        F.col("id").alias("item_id"), "window", F.col("place").alias("item_place"),
        F.col("values").alias("item_values"), "size").distinct(), "leaks-items")
    # The filter's size is fixed; with a larger benchmark it lets more windows through to the join.
    held = items.select(F.pmod("window", F.lit(FILTER_BITS)).cast("int").alias("bit"),
                        "size").distinct().toPandas()
    flags = np.zeros(FILTER_BITS, np.uint8)
    flags[held["bit"].to_numpy(np.int64)] = 1
    bits = np.packbits(flags, bitorder="little")
    short = sorted(set(held["size"].tolist()) - {WINDOW})

    found = saved(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
            lambda x: templates(x, bits, short), schema).select(
        F.col("id").alias("doc_id"), "window", "place", "values"), "leaks-windows")
    counts = items.groupBy("item_id").agg(F.countDistinct("item_place").alias("item_windows"))
    counts = counts.withColumn("needed", F.greatest(
        F.ceil(F.col("item_windows") * LEAST_SHARE), F.least("item_windows", F.lit(8))))

    # Of a question's n windows, a document that has k holds one of the n - k + 1 rarest.
    common = found.groupBy("window").agg(F.count("*").alias("seen"))
    rarest = Window.partitionBy("item_id").orderBy("seen", "item_place")
    first = (items.join(common, "window", "left").groupBy("item_id", "item_place")
             .agg(F.coalesce(F.sum("seen"), F.lit(0)).alias("seen")).join(counts, "item_id")
             .withColumn("order", F.row_number().over(rarest))
             .where(F.col("order") <= F.col("item_windows") - F.col("needed") + 1)
             .join(items, ["item_id", "item_place"]).select("item_id", "window").distinct())
    pairs = found.select("doc_id", "window").distinct().join(first, "window").select(
        "doc_id", "item_id").distinct()

    line = ["doc_id", "item_id", "shift"]
    aligned = saved(pairs.join(items.drop("size"), "item_id").join(found, ["doc_id", "window"])
                    .withColumn("shift", F.col("place") - F.col("item_place")), "leaks-aligned")
    slots = aligned.select(*line, F.inline(F.arrays_zip("item_values", "values"))).where(
        "item_values is not null and values is not null").distinct()
    clash = slots.groupBy(*line, "item_values").count().where("count > 1").select(*line).union(
        slots.groupBy(*line, "values").count().where("count > 1").select(*line)).distinct()
    return (aligned.join(clash, line, "left_anti").groupBy("doc_id", "item_id")
            .agg(F.countDistinct("item_place").alias("n_windows")).join(counts, "item_id")
            .where(F.col("n_windows") >= F.col("needed"))
            .select("doc_id", "item_id", "n_windows", "item_windows"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question."""
    leaks = benchmark_leaks(docs, benchmark, id_col, text_col).select(
        F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["_leak"], "left_anti")


def benchmark_leaks_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark questions found in the documents table."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
