"""Near-duplicate documents by HyperMinHash, confirmed on their full sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm.hyperminhash import REGISTERS, registers, similarity
from bracketry.llm.tables import components, group_links, saved, spread
from bracketry.llm.words import Block, blocks, window_hashes

SHINGLE_WORDS = 5
#: Least Jaccard similarity of two linked documents, in percent.
PERCENT = 75
#: Two documents become candidates if they agree in all registers of a band. At the least
#: similarity, a pair misses all 32 bands of 4 registers about 5 times in a million.
BAND = 4
#: The estimate of 128 registers strays by 0.04 at the least similarity; pairs below this one
#: are not compared in full.
LEAST_ESTIMATE = 0.55


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted by text, and where each text's begin. A
    text with fewer words than a shingle has its whole sequence as the only one."""
    words = block.word_hashes()
    hashes, first = window_hashes(words, block.word_offsets, SHINGLE_WORDS)
    owner = block.text_of_word[first]
    counts = np.diff(block.word_offsets)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = [window_hashes(words[a:a + n], np.array([0, n]), n)[0][0]
                 for a, n in zip(block.word_offsets[short], counts[short])]
        hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(block) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            hashes, offsets = shingles(block)
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(block)), sizes)
            rows = registers(hashes, owner, len(block))
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(hashes, out=sums[0, 1:])
            np.cumsum(hashes * (hashes >> np.uint64(32) | np.uint64(1)), out=sums[1, 1:])
            sums = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(block.first, len(block)), "n_shingles": sizes,
                "set_a": sums[0], "set_b": sums[1],
                "registers": pa.array([r.tobytes() for r in rows], pa.binary())})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            hashes, offsets = shingles(block)
            yield pa.RecordBatch.from_pydict({
                "group_key": batch["component"].slice(block.first, len(block)),
                "id": batch["id"].slice(block.first, len(block)),
                "payload": pa.array([hashes[a:b].tobytes() for a, b in
                                     zip(offsets, offsets[1:])], pa.binary())})


def link_by_registers(payloads: list[bytes]) -> np.ndarray:
    """Connect members whose estimated similarity reaches LEAST_ESTIMATE."""
    rows = np.frombuffer(b"".join(payloads), np.uint16).reshape(len(payloads), REGISTERS)
    return spread(len(rows), lambda i, rest: similarity(rows[i], rows[rest]) >= LEAST_ESTIMATE)


def link_by_sets(payloads: list[bytes]) -> np.ndarray:
    """Connect members whose full shingle sets are similar enough."""
    sizes = np.array([len(p) // 8 for p in payloads])
    flat = np.unique(np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True)[1]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(flat) + 1, bool)
    state = {"rest": np.arange(len(sizes)), "flat": flat, "starts": offsets[:-1]}

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < len(state["rest"]):
            n = sizes[rest]
            starts = np.cumsum(n) - n
            at = np.repeat(offsets[rest] - starts, n) + np.arange(n.sum())
            state.update(rest=rest, flat=flat[at], starts=starts)
        own = flat[offsets[i]:offsets[i + 1]]
        mark[own] = True
        shared = np.add.reduceat(mark[state["flat"]], state["starts"], dtype=np.int64)
        mark[own] = False
        shared = shared[np.searchsorted(state["rest"], rest)]
        return 100 * shared >= PERCENT * (sizes[i] + sizes[rest] - shared)

    return spread(len(sizes), near)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Connected groups of documents that share at least 75% of their distinct 5-word shingles.

    Words are runs of bytes other than white space, with A-Z lower-cased. Returns (doc_id,
    n_shingles, component_id, kept) for every row: component_id is the smallest id reachable over
    links, and the document with that id is kept. Null and wordless texts have no shingles and
    stand alone; repeated rows with words form one group. A null id comes back with its group's
    component (null if it has none) and is not kept.

    Documents with equal sets are one member from the start. The others become candidates by
    bands of HyperMinHash registers; the estimated similarity joins candidates into clusters, and
    only inside a cluster are full sets compared."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, registers binary"),
        "near-signatures")
    same = ["set_a", "set_b", "n_shingles"]
    classes = saved(signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"),
        F.first("registers").alias("payload")), "near-classes")

    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("payload", 2 * BAND * k + 1, 2 * BAND))
                      for k in range(REGISTERS // BAND)])
    banded = classes.where("id is not null").select("id", F.explode(bands).alias("group_key"))
    shared = banded.groupBy("group_key").agg(F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(shared.select("group_key"), "group_key").join(
        classes.select("id", "payload"), "id").select("group_key", "id", "payload")
    clusters = components(group_links(candidates, link_by_registers), "near-clusters")

    # The ids grow with the corpus, so they are joined by a shuffle at every size.
    members = texts.join(clusters.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id").select(
        F.col("doc_id").alias("id"), "component", "text")
    sets = saved(members.mapInArrow(_sets, "group_key long, id long, payload binary"), "near-sets")
    linked = components(group_links(sets, link_by_sets), "near-links")

    groups = (classes.join(linked, "id", "left")
              .withColumn("component", F.coalesce("component", "id"))
              .where("copies > 1 or component != id").select(*same, "component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that repeat a document with a smaller id, or another row
    with the same id and text."""
    gone = near_duplicates(docs, id_col, text_col).where("not kept").select(
        F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti").dropDuplicates(
        [id_col, text_col])


def near_duplicates_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
