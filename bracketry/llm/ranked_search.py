"""The best-matching documents for many queries at once, ranked by weighted terms.

One pass over the texts notes which terms of the queries each document has. Scoring then takes a
run of documents at a time: short posting lists are summed term by term, and the sums join the
long lists as one more list with a known upper bound. Documents that can't reach a query's best
ones by these bounds are skipped without a look into the long lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketry.llm.tables import no_rows, saved
from bracketry.llm.words import BYTE_CODES, Block, blocks, span_hashes

TOP = 10
#: Queries are answered in blocks of about so many distinct terms per query in total, each with a
#: pass over the documents of its own, so that what goes to every task has a bound.
BLOCK_TERMS = 1_000_000
#: Documents that are scored together.
STEP = 4096
#: A posting list is short if it has at most one in so many of these documents.
SHORT = 16

#: Letters, digits and all bytes beyond ASCII make up terms; A-Z count as a-z.
TERM_BYTES = np.array([ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else
                       b if b >= 0x80 else 0x20 for b in range(256)], np.uint8)

POSTINGS = "doc_id long, n long, terms array<int>, times array<int>"


def terms_of(block: Block) -> tuple[np.ndarray, Block]:
    """The hash of every term in order, and the block that tells which text it stands in."""
    plain = replace(block, data=TERM_BYTES[block.data])
    return span_hashes(BYTE_CODES[plain.data], *plain.spans).view(np.int64), plain


def counted(owner: np.ndarray, term: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Distinct pairs of text and term number (below ``most``), and how often each occurs."""
    pairs, times = np.unique(owner * most + term, return_counts=True)
    return pairs // most, pairs % most, times


def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            hashes, plain = terms_of(block)
            distinct, term = np.unique(hashes, return_inverse=True)
            owner, term, times = counted(plain.text_of_word, term, max(len(distinct), 1))
            rows = pa.array(block.first + owner)
            yield pa.RecordBatch.from_pydict({
                "query": batch["query"].take(rows), "item_id": batch["item_id"].take(rows),
                "term": distinct[term], "times": times})


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms and which ones of the sorted ``vocabulary`` it has."""
    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                hashes, plain = terms_of(block)
                term = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
                known = vocabulary[term] == hashes
                owner, term, times = counted(plain.text_of_word[known], term[known],
                                             len(vocabulary))
                offsets = pa.array(np.searchsorted(owner, np.arange(len(block) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(block)),
                     pa.array(np.diff(plain.word_offsets)),
                     *[pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32)))
                       for x in (term, times)]], names=["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(note, POSTINGS)


@dataclass
class Best:
    """A query's terms and their weights, and its best documents so far."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    ids: np.ndarray

    def least(self) -> int:
        """The score that a document needs to get among the best."""
        return int(self.scores[-1]) if len(self.scores) == TOP else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:TOP]
        self.scores, self.ids = scores[order], ids[order]


@dataclass
class Lists:
    """Posting lists of some documents: list t is places[starts[t]:starts[t + 1]], ascending, with
    what one unit of the term's weight adds to each document's score."""

    ids: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    gains: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, n_terms: int, documents: int, length: int) -> Lists:
        sizes = np.diff(batch["terms"].offsets.to_numpy())
        term = batch["terms"].flatten().to_numpy()
        times = batch["times"].flatten().to_numpy().astype(np.int64)
        place = np.repeat(np.arange(len(batch)), sizes)
        m = 100 - 75 + 75 * batch["n"].to_numpy() * documents // length
        gains = 1_000_000_000 * times // (1000 * times + 8 * m[place])
        order = np.argsort(term, kind="stable")
        starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        most = np.zeros(n_terms, np.int64)
        np.maximum.at(most, term, gains)
        return cls(batch["doc_id"].to_numpy(), starts, place[order], gains[order], most)

    def score(self, query: Best) -> None:
        """Offer the query all documents that can be among its best."""
        sizes = self.starts[query.terms + 1] - self.starts[query.terms]
        short = sizes * SHORT <= len(self.ids)
        sums = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(query.terms[short & (sizes > 0)], query.weights[short & (sizes > 0)]):
            at = slice(self.starts[term], self.starts[term + 1])
            sums[self.places[at]] += weight * self.gains[at]

        least = query.least()
        if len(sums) > TOP:
            least = max(least, int(np.partition(sums, -TOP)[-TOP]))
        terms, weights = query.terms[~short], query.weights[~short]
        bounds = weights * self.most[terms]
        order = np.argsort(-bounds)
        terms, weights = terms[order], weights[order]
        # What this long list and all with lower bounds can add at most.
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)

        open_ = sums + rest[0] >= least
        open_ &= sums > 0
        for term in terms[rest[:-1] >= least]:  # a document without any of these can't get there
            open_[self.places[self.starts[term]:self.starts[term + 1]]] = True
        found = np.flatnonzero(open_)
        scores = sums[found]
        for term, weight, left in zip(terms, weights, rest[:-1]):
            near = scores + left >= least
            found, scores = found[near], scores[near]
            if not len(found):
                return
            places = self.places[self.starts[term]:self.starts[term + 1]]
            at = np.searchsorted(places, found).clip(max=len(places) - 1)
            hit = places[at] == found
            scores[hit] += weight * self.gains[self.starts[term] + at[hit]]
        good = scores >= least
        if good.any():
            query.offer(scores[good], self.ids[found[good]])


def best_documents(noted: DataFrame, asked: pd.DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each task's best documents of every query, as (query, item_id, doc_id, score)."""
    total = noted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    documents, length = total[0], total[1] or 0
    held = np.zeros(len(vocabulary), np.int64)
    for row in noted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]  # a row per term of the queries at most
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                       for n in held.tolist()], np.int64)
    term = np.searchsorted(vocabulary, asked["term"].to_numpy())
    asked = asked.assign(place=term, weight=weight[term] * asked["times"])
    asked = asked[(asked["weight"] > 0) & (held[term] > 0)]
    queries = {number: (rows["item_id"].iloc[0], rows["place"].to_numpy(),
                        rows["weight"].to_numpy()) for number, rows in asked.groupby("query")}
    sent = noted.sparkSession.sparkContext.broadcast(queries)  # BLOCK_TERMS terms or so

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = {number: Best(*query, none, none) for number, query in sent.value.items()}
        for batch in batches:
            for at in range(0, len(batch), STEP):
                lists = Lists.of(batch.slice(at, STEP), len(vocabulary), documents, length)
                for query in best.values():
                    lists.score(query)
        for number, query in best.items():
            n = len(query.ids)
            yield pa.RecordBatch.from_pydict({
                "query": np.full(n, number), "item_id": np.full(n, query.item_id),
                "doc_id": query.ids, "score": query.scores})

    return noted.where("doc_id is not null and size(terms) > 0").mapInArrow(
        rank, "query long, item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The TOP documents with the highest scores for every row of ``queries``, as (item_id, rank,
    doc_id, score).

    A document's score adds up over the query's terms, repeats included: rare terms weigh more, and
    a term counts for more the more often it occurs and the shorter the document is. All is done in
    whole numbers. Equal scores rank by ascending id; documents without a term of the query
    are not ranked. Texts without terms, null ones included, have no results and don't count for
    the statistics. Documents with a null id count there but are not ranked; rows that repeat an id
    are ranked each, and so are queries. Queries with a null id return nothing."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = saved(queries.where(F.col(item_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("query"),
        F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")
    ).mapInArrow(query_terms, "query long, item_id long, term long, times long"), "search-queries")
    n_blocks = math.ceil(asked.count() / BLOCK_TERMS)
    found = no_rows(docs.sparkSession, "query long, item_id long, doc_id long, score long")
    for k in range(n_blocks):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == k).toPandas()
        if len(block):
            vocabulary = np.unique(block["term"].to_numpy())
            noted = saved(postings(texts, vocabulary), "search-postings")
            found = found.union(best_documents(noted, block, vocabulary))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_search_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark question best."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                  spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
