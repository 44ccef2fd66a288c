"""Steps that the text operators share: saved tables, rows by group, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.session import run_folder

#: A group above this size is compared in tiles, so that no task has to hold all of it.
TILE_BYTES = 32 << 20


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back. Later steps start from
    the files, so that a lost executor costs them nothing that came before."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches that arrive sorted by the long column ``key`` into one table per value."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[0][key][0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges, edges[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def group_links(members: DataFrame, link: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Links inside groups as (a, b), for rows (group_key long, id long, payload binary).

    ``link`` gets the payloads of some members and returns for each the position of a member it
    is connected with (its own if none), so a group gives at most one link per member and tile.
    A group of more than TILE_BYTES is dealt into tiles and every two tiles meet in one task."""
    sizes = (members.groupBy("group_key")
             .agg(F.count("*").alias("n"), F.sum(F.length("payload") + 64).alias("size"))
             .where("n > 1"))
    tiles = F.ceil(F.col("size") / F.lit(TILE_BYTES)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    dealt = (members.join(sizes, "group_key").withColumn("tiles", tiles).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select(F.xxhash64("group_key", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("task_key"), "id", "payload"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_group(batches, "task_key"):
            ids = rows["id"].to_numpy()
            to = ids[link(rows["payload"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"a": ids[ids != to], "b": to[ids != to]})

    return (dealt.repartition("task_key").sortWithinPartitions("task_key", "id")
            .mapInArrow(connect, "a long, b long").distinct())


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Connect n members breadth first: ``near(i, rest)`` says which of ``rest`` are linked to
    i. Returns the first member of each one's component. Members that are connected already
    are not compared again, so a group of near copies takes few comparisons."""
    root = np.arange(n)
    rest = np.arange(n)
    while len(rest):
        start, rest = rest[0], rest[1:]
        queue = [start]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            root[rest[hit]] = start
            queue.extend(rest[hit].tolist())
            rest = rest[~hit]
    return root


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of undirected links (a, b), as (id, component) with the smallest id
    of each component; ids without a link to another one are absent.

    Alternates two steps until nothing changes: every node hands its larger, then its smaller
    neighbours to its smallest one. The number of rounds grows with the logarithm of the
    longest path; each round is saved."""
    def hand_on(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        handed = edges.join(least, "a").where("b > a" if larger else "b != m")
        out = handed.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            out = out.union(least.select("a", F.col("m").alias("b")))
        return out.where("a != b").distinct()

    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), job)
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
        mark = state
        edges = saved(hand_on(hand_on(edges, True), False), job)
