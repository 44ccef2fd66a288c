"""Byte-pair encoding of whole texts in linear time, and back.

A word is encoded front to back: it takes the longest token that starts here, found by an
Aho-Corasick automaton, as long as byte-pair merging would leave the border to the token before
alone. Where no token fits, the last one gives way to a shorter one. The result is the one that
merging pair by pair gives.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import pre_tokenizers

from bracketry.llm.recent import Recent
from bracketry.llm.words import Block, blocks

#: Words and token pairs that a task remembers, each for as long as they keep coming.
WORDS, PAIRS = 200_000, 200_000

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)

#: Splits the few texts that have characters newer than this Python's tables.
LIBRARY = pre_tokenizers.ByteLevel(add_prefix_space=False)


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point; UNKNOWN where this Python's Unicode tables have none."""
    category = np.array([*map(unicodedata.category, map(chr, range(0x110000)))])
    found = np.full(len(category), OTHER, np.uint8)
    for kind, first in ((LETTER, "L"), (NUMBER, "N")):
        found[category.astype("U1") == first] = kind
    found[category == "Cn"] = UNKNOWN
    found[[c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]] = SPACE
    return found


class BytePairs:
    """A byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        # The file spells bytes as characters: the printable ones of Latin-1 as themselves, the
        # others from U+0100 on.
        shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
        hidden = sorted({*range(256)} - {*shown})
        spelled = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ids = {bytes(map(spelled.get, token)): n for token, n in found["model"]["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.find_added = re.compile("|".join(map(re.escape, self.added)) or r"(?!)").finditer

        tokens = {n: token for token, n in ids.items()}
        tokens |= {n: text.encode() for text, n in self.added.items()}
        count = max(tokens) + 1
        self.size = [len(tokens.get(n, b"")) for n in range(count)]
        self.data = np.frombuffer(b"".join(tokens.get(n, b"") for n in range(count)), np.uint8)
        # Where each token's bytes start; the last one stands for ids that the file lacks.
        self.starts = np.concatenate([[0], np.cumsum(self.size), [sum(self.size)]])

        self.automaton = ahocorasick.Automaton()
        self.shorter = [-1] * count
        for token, n in ids.items():
            self.automaton.add_word(token.decode("latin-1"), n)
            self.shorter[n] = next((ids[token[:k]] for k in range(len(token) - 1, 0, -1)
                                    if token[:k] in ids), -1)
        self.automaton.make_automaton()

        self.turn = [-1] * count
        self.parts = [(-1, -1)] * count
        self.merges = {}
        for turn, merge in enumerate(found["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = tuple(ids[bytes(map(spelled.get, part))] for part in (left, right))
            made = ids[bytes(map(spelled.get, left + right))]
            self.merges[pair], self.turn[made], self.parts[made] = turn, turn, pair
        self.pairs = Recent(self.compatible, PAIRS)
        self.words = Recent(self.packed, WORDS)
        self.kinds = character_kinds()

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Goes back through the merges that made the two, latest first. At each step the pieces that
        touch the border would have merged if their turn came before the merge just undone. Of
        merges with the same turn, the leftmost comes first."""
        left, right = pair
        before = len(self.merges)
        while self.merges.get((left, right), before) >= before:
            if self.turn[left] > self.turn[right]:
                before = self.turn[left]
                left = self.parts[left][1]
            elif self.turn[right] >= 0:
                before = self.turn[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def encode_word(self, word: bytes) -> list[int]:
        text = word.decode("latin-1")
        ids: list[int] = []
        at, moved = 0, False
        closed = set()  # places from which no tokens lead to the end
        longest = self.automaton.iter_long(text)
        token = next(longest)[1]
        while True:
            end = at + self.size[token]
            if end not in closed and (not ids or self.pairs[ids[-1], token]):
                ids.append(token)
                at = end
                if at == len(text):
                    return ids
                if moved:
                    longest, moved = self.automaton.iter_long(text, at), False
                token = next(longest)[1]
                continue
            moved = True
            if self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                closed.add(at)
                token = ids.pop()
                at -= self.size[token]

    def packed(self, word: str) -> bytes:
        known = self.added.get(word)
        ids = self.encode_word(word.encode()) if known is None else [known]
        return array("i", ids).tobytes()

    def split(self, text: str, fresh: np.ndarray) -> np.ndarray:
        """Where words start in texts laid end to end; those in ``fresh`` start a text.

        A word is a run of letters, of numbers, of other characters, or of white space. It takes
        one blank before it along, and English endings such as 's stand alone."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = self.kinds[codes]
        added = [m.span() for m in self.find_added(text)]
        added = [(a, b) for a, b in added if not ((fresh > a) & (fresh < b)).any()]
        edge = np.zeros(len(codes) + 3, bool)
        edge[fresh] = True
        edge[[x for span in added for x in span]] = True
        edge[len(codes)] = True

        start = edge.copy()
        start[1:len(codes)] |= kind[1:] != kind[:-1]
        ahead = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:len(codes)])
        start[ahead] = True
        start[ahead[codes[ahead] == 0x20] + 1] = False
        quotes = np.flatnonzero((codes == ord("'")) & start[:len(codes)])
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            hit = quotes[quotes + len(ending) < len(codes)]
            for k, letter in enumerate(ending, 1):
                hit = hit[(codes[hit + k] == ord(letter)) & ~edge[hit + k]]
            start[hit + 1] = False
            start[hit + len(ending) + 1] = True

        edges = np.flatnonzero(edge)
        strange = np.flatnonzero(kind == UNKNOWN)
        for k in np.unique(np.searchsorted(edges, strange, "right")).tolist():
            a, b = edges[k - 1], edges[k]
            start[a:b] = False
            start[[a + x for _, (x, _) in LIBRARY.pre_tokenize_str(text[a:b])]] = True
        for a, b in added:
            start[a + 1:b] = False
        return np.flatnonzero(start[:len(codes) + 1])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and where each text's ids begin."""
        text = block.data.tobytes().decode()
        characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        fresh = characters[block.offsets]
        starts = self.split(text, fresh)
        places = starts.tolist()
        found = [self.words[text[a:b]] for a, b in zip(places, places[1:])]
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        return (np.frombuffer(b"".join(found), np.int32),
                ends[np.searchsorted(starts, fresh)] // 4)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids. Bytes that are not UTF-8 become U+FFFD, unknown ids nothing."""
        ids = np.where((ids >= 0) & (ids < len(self.size)), ids, len(self.size))
        starts, sizes = self.starts[ids], self.starts[np.minimum(ids + 1, len(self.size))]
        sizes = sizes - starts
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.data[at].tobytes().decode(errors="replace")


def byte_bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """The token ids of every text, as (doc_id, ids array<int>), one row per row of ``docs``.

    Ids equal those of the ``tokenizers`` library without added start or end tokens; a special
    token's own string in a text becomes that token. Null and empty texts have no ids. The file
    defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR and must exist on executors."""
    path = tokenizer_path or byte_bpe_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(path)
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, offsets = pairs.encode(block)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(block)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))],
                    names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
                       ).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str | None = None, ids_col: str = "ids",
           text_col: str = "text") -> DataFrame:
    """``encoded`` with the ids replaced by their text; all other columns stay.

    Each token's bytes come from one table by offset. Null ids stay null. Ids that the file lacks
    and null ones inside a list are left out."""
    path = tokenizer_path or byte_bpe_file()
    at = encoded.columns.index(ids_col)
    schema = StructType([StructField(text_col, StringType()) if k == at else field
                         for k, field in enumerate(encoded.schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(path)
        for batch in batches:
            texts = [None if row.values is None else
                     pairs.decode(row.values.fill_null(-1).to_numpy()) for row in batch[at]]
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return encoded.mapInArrow(run, schema)


def byte_pairs_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode(encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                 F.sha2(listed, 256).alias("ids_sha256"), "ids")).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
