"""Pack tokenised documents into sequences of fixed length by length patterns.

Only the histogram of lengths decides the packing. Lengths fall into classes, and non-negative least
squares fits how often each pattern of two to four classes that fill a sequence should occur. Each
pattern is used so often, rounded, as long as documents of these classes fill sequences to the last
token, and best fit places the rest. Documents then find their places by length and rank, in
parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketry.llm.tables import saved
from bracketry.llm.word_tokens import word_bpe
from bracketry.llm.words import blocks

SEQUENCE = 2048
END_ID = 0
#: Lengths below a whole sequence fall into so many classes.
CLASSES = 64
#: The shortest classes stay out of the patterns, to fill up what best fit leaves open.
FILLERS = 4
#: Documents that a pattern has at most.
PARTS = 4


def length_patterns(classes: np.ndarray) -> np.ndarray:
    """All choices of two to PARTS of the ``classes`` whose middle lengths fill a sequence, as rows of
    rising class numbers, with -1 for no document."""
    rows = []
    for parts in range(2, PARTS + 1):
        some = [*combinations_with_replacement(classes.tolist(), parts - 1)]
        heads = np.array(some, int).reshape(len(some), parts - 1)
        last = CLASSES - (parts + 1) // 2 - heads.sum(axis=1)
        good = np.isin(last, classes) & (last >= heads.max(axis=1, initial=0))
        found = np.column_stack([heads, last])[good]
        rows.append(np.pad(found, ((0, 0), (PARTS - parts, 0)), constant_values=-1))
    return np.concatenate(rows)


def least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The non-negative x for which ``matrix @ x`` comes closest to ``target``.

    Lets columns in one at a time, the steepest first, and lets go of those that would turn
    negative. So no more columns are used than ``matrix`` has rows."""
    x = np.zeros(matrix.shape[1])
    used = np.zeros(len(x), bool)
    for _ in range(10 * len(target)):
        slope = np.where(used, 0, matrix.T @ (target - matrix @ x))
        if slope.max(initial=0) <= 1e-9 * max(1, target.sum()):
            break
        used[slope.argmax()] = True
        while True:
            best = np.zeros(len(x))
            best[used] = np.linalg.lstsq(matrix[:, used], target, rcond=None)[0]
            low = used & (best <= 0)
            if not low.any():
                break
            step = (x[low] / (x[low] - best[low]).clip(1e-300)).min()
            x += step * (best - x)
            used &= x > 1e-12 * max(1, target.sum())
            x[~used] = 0
        x = best
    return x


def filling(left: np.ndarray, edges: np.ndarray, pattern: list[int]) -> list[int]:
    """Lengths of a pattern's classes, but for the last one any length, that fill a sequence exactly;
    common ones first, none if there are no such lengths."""
    *heads, second, _ = pattern
    size = len(left) - 1
    options = []
    for k in heads:
        found = edges[k] + np.argsort(-left[edges[k]:edges[k + 1]], kind="stable")
        options.append(found[left[found] > 0].tolist())
    for lengths in zip(*options) if heads else [()]:
        free = size - sum(lengths)
        b = np.arange(edges[second], min(edges[second + 1], free))
        pairs = np.minimum(left[b], left[free - b])
        if len(b) and pairs.max() > 0:
            found = [*lengths, int(b[pairs.argmax()]), int(free - b[pairs.argmax()])]
            if all(left[x] >= found.count(x) for x in found):
                return found
    return []


def plan(counts: np.ndarray) -> np.ndarray:
    """Where the documents of each length go: rows (length, first rank, sequence, offset), sorted.
    A row holds for the ranks up to the next row of its length, each in a sequence of its own.
    ``counts[n]`` documents have length n; the last one is the sequence length."""
    size = len(counts) - 1
    left = counts.astype(np.int64).copy()
    rank = np.zeros(size + 1, np.int64)
    rows: list[tuple[int, int, int, int]] = []
    sequences = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        rows.append((length, int(rank[length]), sequence, offset))
        rank[length] += n
        left[length] -= n

    edges = -(-np.arange(CLASSES + 1) * size // CLASSES)  # where each class of lengths begins
    in_class = np.bincount(np.arange(size) * CLASSES // size, left[:size], CLASSES)
    in_class[:FILLERS] = 0
    patterns = length_patterns(np.flatnonzero(in_class))
    uses = (patterns[:, :, None] == np.arange(CLASSES)).sum(axis=1).T
    times = np.rint(least_squares(uses.astype(float), in_class)).astype(np.int64)
    for pattern, wanted in zip(patterns[times > 0].tolist(), times[times > 0].tolist()):
        lengths = filling(left, edges, [k for k in pattern if k >= 0])
        while wanted > 0 and lengths:
            n = int(min(wanted, *(left[x] // lengths.count(x) for x in lengths)))
            offset = 0
            for length in lengths:
                put(length, n, sequences, offset)
                offset += length
            sequences += n
            wanted -= n
            lengths = filling(left, edges, [k for k in pattern if k >= 0])

    # Best fit for the rest, longest first: sequences with equal room are kept as ranges.
    room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        fits = length
        while left[length]:
            while fits <= size and not room[fits]:
                fits += 1
            if fits > size:
                n = -(-int(left[length]) // (size // length))
                room[size].append((sequences, n))
                sequences += n
                fits = size
            start, n = room[fits].pop()
            m = min(n, int(left[length]))
            put(length, m, start, size - fits)
            if m < n:
                room[fits].append((start + m, n - m))
            room[fits - length].append((start, m))
            if fits - length >= length:
                fits = fits - length
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str) -> DataFrame:
    """Tokenise and cut: (doc_id, piece, start, length, ids_crc32), with the task that made the
    piece and the piece's rank among those of equal length in it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_bpe(tokenizer_path)
        seen = np.zeros(SEQUENCE + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, sizes = tokens.encode(block)
                ends = np.concatenate([[0], np.cumsum(sizes)])[block.word_offsets]
                ids = np.insert(ids, ends[1:], END_ID).astype("<u4")
                ends = ends + np.arange(len(ends))
                n = -(-np.diff(ends) // SEQUENCE)
                owner = np.repeat(np.arange(len(block)), n)
                piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = piece * SEQUENCE
                length = np.minimum(np.diff(ends)[owner] - start, SEQUENCE)
                data, at = memoryview(ids.tobytes()), 4 * (ends[owner] + start)
                sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at + 4 * length)]
                order = np.argsort(length, kind="stable")
                run = length[order]
                rank = np.empty(len(run), np.int64)
                rank[order] = np.arange(len(run)) - np.searchsorted(run, run) + seen[run]
                seen += np.bincount(run, minlength=SEQUENCE + 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(block.first + owner)),
                    "piece": piece.astype(np.int32), "start": start, "length": length,
                    "ids_crc32": pa.array(sums, pa.int64()),
                    "task": np.full(len(run), task), "rank": rank})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, "
                                 "ids_crc32 long, task long, rank long")


def pack(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Give every document its place in sequences of at most SEQUENCE tokens.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset) per piece. A document is
    its word-BPE ids and END_ID; a null, empty or blank text is END_ID alone. Only documents longer
    than a sequence are cut, and only at its length. Repeated rows are packed each. The tokenizer
    file defaults to word_bpe_49k.json in the folder TOKENIZER_DIR and must exist on executors."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"],
                                                    "word_bpe_49k.json")
    cut = saved(pieces(docs, tokenizer_path, id_col, text_col), "packing-pieces")
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    starts = by_task.select("length", "task", before.alias("before"))

    counts = np.zeros(SEQUENCE + 1, np.int64)
    for row in cut.groupBy("length").count().collect():  # a row per length at most
        counts[row["length"]] = row["count"]
    places = docs.sparkSession.sparkContext.broadcast(plan(counts))  # bounded by the patterns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy() + batch["before"].to_numpy()
            row = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(table[row, 2] + rank - table[row, 1]),
                 pa.array(table[row, 3])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return (cut.join(starts, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "rank", "before")
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long"))


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequences packed from the documents table."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
