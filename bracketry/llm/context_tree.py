"""Context-tree weighting over bytes: a language model that mixes all context depths.

Every byte is eight binary decisions. A context is the last bytes of the same text, up to DEPTH of
them, the latest first, so at the start of a word it is the end of the word before. Each context
node keeps a Krichevsky-Trofimov estimate per decision and weighs it against its longer contexts by
how well both explain the training text. Words of the training text also have a share of the
probability by their frequency. Within a text the estimate goes on learning: words it has used
become likelier again. The rate of that, and the share of the contexts, are mixed over.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm.tables import by_group, saved
from bracketry.llm.words import LOWER_BYTES, SPACE_BYTES, Block, blocks

DEPTH = 4
#: Bytes of text under one block of documents.
GATHERED_BYTES = 32 << 20
WORD_END, TEXT_END = 0x20, 0x0A
#: How many words of its own a text needs until they weigh as much as the training texts do.
OWN_WEIGHTS = (300.0, 1000.0, 3000.0, 10_000.0, 100_000.0)
#: How much of a word's chance comes from its bytes in their contexts, whether it is known or not.
CONTEXT_SHARES = (0.05, 0.5)


def token_stream(block: Block) -> Block:
    """The same texts as words in lower case, each closed by WORD_END, and one TEXT_END."""
    starts, ends = block.spans
    sizes = ends - starts
    closed = np.concatenate([[0], np.cumsum(sizes + 1)])
    offsets = closed[block.word_offsets] + np.arange(len(block) + 1)
    data = np.full(offsets[-1], WORD_END, np.uint8)
    data[offsets[1:] - 1] = TEXT_END
    shift = np.arange(len(sizes)) + block.text_of_word
    data[np.arange(sizes.sum()) + np.repeat(shift, sizes)] = LOWER_BYTES[
        block.data[~SPACE_BYTES[block.data]]]
    return Block(block.first, data, offsets)


def grams(stream: Block) -> np.ndarray:
    """Each byte under its context, as one number: the latest byte of the context is the highest
    digit and the byte itself the lowest. Bytes before a text count as 0."""
    place = np.arange(len(stream.data)) - np.repeat(stream.offsets[:-1], np.diff(stream.offsets))
    out = stream.data.astype(np.int64)
    for k in range(1, DEPTH + 1):
        out[k:] |= np.where(place[k:] >= k, stream.data[:-k], 0).astype(np.int64) << 8 * (
            DEPTH + 1 - k)
    return out


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and the number of each item's value among them."""
    found = pa.array(values).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def _words(stream: Block) -> tuple[np.ndarray, np.ndarray]:
    """As ``_numbered``, for all tokens in order; the text's end has the key 0."""
    last = stream.data[(stream.data == WORD_END) | (stream.data == TEXT_END)] == TEXT_END
    keys = np.zeros(len(last), np.int64)
    keys[~last] = stream.word_hashes().view(np.int64)
    return _numbered(keys)


_CODEC = pa.Codec("zstd", compression_level=9)


class _Gathered:
    """Some documents, and how often the training texts among them have each word and gram."""

    def __init__(self):
        self.size, self.ids, self.held, self.streams = 0, [], [], []
        self.counts = {"words": [], "grams": []}

    def add(self, block: Block, ids: pa.Array, held: np.ndarray) -> None:
        stream = token_stream(block)
        sizes = {"words": np.diff(block.word_offsets) + 1, "grams": np.diff(stream.offsets)}
        numbered = {"words": _words(stream), "grams": _numbered(grams(stream))}
        for name, (keys, number) in numbered.items():
            trained = np.bincount(number[np.repeat(~held, sizes[name])], minlength=len(keys))
            self.counts[name].append((keys, trained))
        self.size += len(stream.data)
        self.ids.append(ids)
        self.held.append(held)
        self.streams.append((_CODEC.compress(stream.data.tobytes(), asbytes=True), stream.offsets))

    def row(self, number: int) -> pa.RecordBatch:
        row = {"block": [number], "texts": [pickle.dumps({
            "ids": [x.to_pylist() for x in self.ids], "held": self.held, "streams": self.streams})]}
        for name, counts in self.counts.items():
            keys, at = np.unique(np.concatenate([k for k, _ in counts]), return_inverse=True)
            trained = np.bincount(at, np.concatenate([n for _, n in counts]), len(keys))
            row |= {name: [keys], f"{name[:-1]}_counts": [trained.astype(np.int64)]}
        return pa.RecordBatch.from_pydict(row)

#: ``texts`` is what scoring needs of a block's documents, packed by the task that read them.
_BLOCK = ("block long, texts binary, words array<long>, word_counts array<long>, "
          "grams array<long>, gram_counts array<long>")


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, gathered = TaskContext.get().partitionId() << 24, _Gathered()
    for batch in batches:
        held = batch["held"].to_numpy(zero_copy_only=False)
        for block in blocks(batch["text"]):
            part = slice(block.first, block.first + len(block))
            gathered.add(block, batch["doc_id"].slice(block.first, len(block)), held[part])
            if gathered.size >= GATHERED_BYTES:
                yield gathered.row(number)
                number, gathered = number + 1, _Gathered()
    if gathered.ids:
        yield gathered.row(number)


def _log_gamma(x: Column) -> Column:
    """Stirling's series, moved up by eight for small arguments."""
    up = x + 8
    low = F.log(x * (x + 1) * (x + 2) * (x + 3)) + F.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (up - 0.5) * F.log(up) - up + 0.5 * math.log(2 * math.pi) + 1 / (12 * up) \
        - 1 / (360 * up * up * up) - low


def adaptive(spelled: np.ndarray, known: np.ndarray, word: np.ndarray,
             owner: np.ndarray, texts: int) -> np.ndarray:
    """log10 probability of each text. Token i is word[i] of text owner[i]; its chance is a mixture
    of e ** spelled[i], e ** known[i] and how often the text had that word before."""
    order = np.lexsort((word, owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(word[order]) != 0) | (np.diff(owner[order]) != 0)
    at = np.arange(len(order))
    before = np.empty(len(order))
    before[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    place = at - np.searchsorted(owner, owner)
    again = np.flatnonzero(before)
    found = []
    for share in CONTEXT_SHARES:
        chance = np.logaddexp(spelled + math.log(share), known + math.log(1 - share))
        for weight in OWN_WEIGHTS:
            each = chance + math.log(weight)
            each[again] = np.log(np.exp(each[again]) + before[again])
            found.append(np.bincount(owner, each - np.log(weight + place), texts))
    return (np.logaddexp.reduce(found) - math.log(len(found))) / math.log(10)


def _estimate(zeros: Column, ones: Column) -> Column:
    """Log probability that the Krichevsky-Trofimov estimator gives to such a sequence."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
            - math.log(math.pi))


def _decisions(counted: DataFrame) -> DataFrame:
    """One row per gram and bit: the context, the bits of the byte before it, and the bit."""
    return counted.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(7)))).select(
        "*", F.shiftright("gram", 8).alias("context"),
        F.expr("shiftright((gram & 255) | 256, 8 - k)").alias("node"),
        F.expr("shiftright(gram, 7 - k) & 1").alias("bit"))


def weigh(counted: DataFrame) -> DataFrame:
    """log10 probability of each gram's byte in its context, for rows (gram, n) with each gram's
    count in the training text (0 for those it lacks)."""
    zeros, ones = F.col("zeros"), F.col("ones")
    level = _decisions(counted).groupBy("context", "node").agg(
        F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"),
        F.sum(F.col("n") * F.col("bit")).alias("ones"))
    level = saved(level.withColumn("log_p", _estimate(zeros, ones))
                  .withColumn("weight", F.lit(1.0)), "context-tree")
    levels = [level]
    for _ in range(DEPTH):
        up = level.groupBy(F.shiftright("context", 8).alias("context"), "node").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"),
            F.sum("log_p").alias("longer"))
        own = _estimate(zeros, ones)
        top = F.greatest("own", "longer")
        both = top + F.log(F.exp(F.col("own") - top) + F.exp(F.col("longer") - top))
        level = saved(up.withColumn("own", own).withColumn("log_p", both - math.log(2))
                      .withColumn("weight", F.exp(F.col("own") - both))
                      .select("context", "node", "zeros", "ones", "log_p", "weight"),
                      "context-tree")
        levels.append(level)

    # From the root down: what the contexts so far say, and the weight left for longer ones.
    one = (ones + 0.5) / (zeros + ones + 1.0)
    mixed = levels.pop().select("context", "node", (F.col("weight") * one).alias("p"),
                                (1 - F.col("weight")).alias("left"))
    while levels:
        above = mixed.select(F.col("context").alias("shorter"), "node", "p", "left")
        mixed = levels.pop().withColumn("shorter", F.shiftright("context", 8)).join(
            above, ["shorter", "node"]).select(
                "context", "node", (F.col("p") + F.col("left") * F.col("weight") * one).alias("p"),
                (F.col("left") * (1 - F.col("weight"))).alias("left"))
    chance = F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p"))
    return _decisions(counted).join(mixed, ["context", "node"]).groupBy("gram").agg(
        F.sum(F.log10(chance)).alias("value"))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a context tree trained on those not ``held_out``.

    A text is its words, A-Z lower-cased, and one end; white space only separates words. Returns
    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte): n_known
    tokens occur in training, base_score is the add-one unigram model's and bits_per_byte the
    code length by ``score``. A null or empty text is its end alone; a null ``held_out`` counts as
    true. Repeated rows are scored and learned from each.

    Documents are gathered in blocks that list each distinct word and gram once, so the joins
    with the corpus-wide counts grow with the blocks' vocabularies and not with all text."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(True)).alias("held"))
    gathered = saved(rows.mapInArrow(_gather, _BLOCK), "language-model-blocks")

    def counts(keys: str, numbers: str, name: str) -> DataFrame:
        return gathered.select(F.explode(F.arrays_zip(keys, numbers)).alias("x")).groupBy(
            F.col(f"x.{keys}").alias(name)).agg(F.sum(f"x.{numbers}").alias("n"))

    words = saved(counts("words", "word_counts", "key"), "language-model-words")
    total, known, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1),
        F.count_if(F.col("n") == 2)).first()
    # What a seen word gives up, by how many words were seen once and twice.
    discount = once / (once + 2 * twice) if once and twice else 0.5
    chances = weigh(saved(counts("grams", "gram_counts", "gram"), "language-model-grams"))

    def looked_up(keys: str, table: DataFrame, sign: int) -> DataFrame:
        """Values by block and place; places of grams are negative."""
        places = gathered.select("block", F.posexplode(keys).alias("place", "key"))
        return places.join(table, "key").select(
            "block", (sign * (F.col("place") + 1)).cast("int").alias("place"), "value")

    values = looked_up("words", words.select("key", F.col("n").cast("double").alias("value")), 1) \
        .union(looked_up("grams", chances.withColumnRenamed("gram", "key"), -1)) \
        .withColumn("texts", F.lit(b""))
    texts = gathered.select("block", F.lit(0).alias("place"), F.lit(0.0).alias("value"),
                            "texts")
    base = math.log10(total + known + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "block"):
            place, value = table["place"].to_numpy(), table["value"].to_numpy()
            text = pickle.loads(table["texts"][int(np.flatnonzero(place == 0)[0])].as_py())
            n = np.empty(place.max())
            n[place[place > 0] - 1] = value[place > 0]
            chance = np.empty(-place.min())
            chance[-place[place < 0] - 1] = value[place < 0]
            streams = [Block(0, np.frombuffer(pa.decompress(data, int(offsets[-1]), "zstd"),
                                              np.uint8), offsets)
                       for data, offsets in text["streams"]]
            word_keys = np.unique(np.concatenate([_words(x)[0] for x in streams]))
            gram_keys = np.unique(np.concatenate([_numbered(grams(x))[0] for x in streams]))
            for stream, ids, held in zip(streams, text["ids"], text["held"]):
                keys, number = _numbered(grams(stream))
                closed = (stream.data == WORD_END) | (stream.data == TEXT_END)
                starts = np.concatenate([[0], np.flatnonzero(closed)[:-1] + 1])
                spelled = np.add.reduceat(chance[np.searchsorted(gram_keys, keys)][number],
                                          starts) * math.log(10)
                keys, word = _words(stream)
                seen = n[np.searchsorted(word_keys, keys)][word]
                owner = np.searchsorted(stream.offsets, starts, "right") - 1
                known_chance = spelled
                if total:
                    own = np.maximum(seen - discount, 0) / total
                    known_chance = np.logaddexp(
                        np.log(own, where=own > 0, out=np.full(len(own), -np.inf)),
                        spelled + math.log(discount * known / total))
                score = adaptive(spelled, known_chance, word, owner, len(ids))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, pa.int64()), "held_out": held,
                    "n_tokens": np.bincount(owner, minlength=len(ids)),
                    "n_known": np.bincount(owner[seen > 0], minlength=len(ids)),
                    "train_tokens": np.full(len(ids), total, np.int64),
                    "base_score": np.bincount(owner, np.log10(seen + 1) - base, len(ids)),
                    "score": score,
                    "bits_per_byte": -score / math.log10(2) / np.diff(stream.offsets)})

    return values.union(texts).repartition("block").sortWithinPartitions("block").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double, bits_per_byte double")


def hash_fold(id_col: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def text_scores_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the documents table; one fold in seven is held out from training."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                       hash_fold("doc_id", 7) == 2)
