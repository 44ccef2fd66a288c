"""Quality rules on how a public vocabulary cuts a text into tokens.

Ordinary prose takes few tokens for its characters, hardly any of the vocabulary's single-byte
fallbacks, and a varied choice of tokens. Each script has its own accepted band.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm.text_statistics import (SYMBOL, duplicate_lines, per_text, repeated_words,
                                           word_chars)
from bracketry.llm.word_tokens import WordTokens
from bracketry.llm.words import Block, blocks

#: By script: least and most characters per token, largest share of fallback bytes, and least
#: entropy of the tokens as a share of what so many different tokens could have. The vocabulary
#: has whole syllables and words of Latin and Cyrillic, and of the others single letters or bytes.
#: The entropy of letters stays the same however long a text is, so its share falls with the length.
BANDS = {
    "latin": (1.4, 8.0, 0.10, 0.68), "latin with marks": (0.9, 8.0, 0.20, 0.68), "greek": (0.6, 4.0, 0.10, 0.40),
    "cyrillic": (1.2, 8.0, 0.10, 0.60), "armenian": (0.6, 4.0, 0.35, 0.40),
    "hebrew": (0.6, 4.0, 0.10, 0.38), "arabic": (0.7, 4.0, 0.15, 0.40),
    "devanagari": (0.5, 4.0, 0.30, 0.40), "bengali": (0.5, 4.0, 0.40, 0.40),
    "tamil": (0.6, 4.0, 0.30, 0.40), "thai": (0.6, 4.0, 0.15, 0.40),
    "georgian": (0.6, 4.0, 0.15, 0.38), "ethiopic": (0.25, 4.0, 0.95, 0.38),
    "hangul": (0.4, 4.0, 0.60, 0.45), "kana": (0.45, 4.0, 0.40, 0.45),
    "han": (0.45, 4.0, 0.40, 0.45), "other": (0.25, 8.0, 0.95, 0.38)}
#: First and last characters of each script; other characters of one or two bytes count as latin.
#: Vietnamese, Yoruba and others put marks on letters for which the vocabulary has bytes only.
SCRIPTS = {
    "latin": [], "latin with marks": [(0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)], "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)], "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10C0, 0x10FF)], "ethiopic": [(0x1200, 0x137F)], "hangul": [(0xAC00, 0xD7A3)],
    "kana": [(0x3040, 0x30FF)], "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)], "other": []}
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def _script_table() -> np.ndarray:
    """The number of a character's script by its first two bytes."""
    names = list(SCRIPTS)
    table = np.zeros(1 << 16, np.uint8)
    table[0xE000:] = names.index("other")
    for name, spans in SCRIPTS.items():
        for first, last in spans:
            for code in range(first, last + 1):
                table[int.from_bytes(chr(code).encode()[:2])] = names.index(name)
    return table


_SCRIPT_OF = _script_table()
#: Least share of such letters in a text that counts as latin with marks.
LEAST_MARKED = 0.05


def scripts(block: Block, chars: np.ndarray) -> np.ndarray:
    """The number of the script that most characters in each text's words have, for texts with
    ``chars`` of them."""
    at = np.flatnonzero(block.data >= 0xC0)
    after = block.data[np.minimum(at + 1, len(block.data) - 1)]
    found = _SCRIPT_OF[block.data[at].astype(np.int64) << 8 | after]
    owner = np.searchsorted(block.offsets, at, "right") - 1
    counts = np.bincount(owner * len(SCRIPTS) + found, minlength=len(block) * len(SCRIPTS))
    counts = counts.reshape(len(block), len(SCRIPTS))
    counts[:, 0] += chars - counts.sum(1)
    latin = counts[:, 0] + counts[:, 1]
    marked = counts[:, 1] > LEAST_MARKED * latin
    counts[:, 0], counts[:, 1] = np.where(marked, 0, latin), np.where(marked, latin, 0)
    return counts.argmax(1)


def piece_bpe(path: str) -> tuple[WordTokens, np.ndarray]:
    """A ``sentencepiece`` model by words, and which of its ids are fallback bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    fallback = np.array([model.is_byte(i) or model.is_unknown(i)
                         for i in range(model.get_piece_size())])
    return WordTokens(lambda words: model.encode([w.decode(errors="replace") for w in words],
                                                 num_threads=1), lower=False), fallback


_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens",
            "n_fallback")
_SCHEMA = ("doc_id long, " + ", ".join(f"{c} long" for c in _COLUMNS)
           + ", entropy double, script string")


def token_fertility(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text", bands: dict = BANDS) -> DataFrame:
    """Rule verdicts on every text.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, chars_per_token,
    fallback_share, token_entropy, base_failed, kept). Fewer than 10 words, or more than 20% of
    them in repeated 5-word windows, fail at once; other texts are kept inside the ``bands`` of
    the script that most of their characters in words have, or those of ``other`` if ``bands`` lacks
    it. Null, empty and blank texts have no words and fail. The model file defaults to
    piece_bpe_32k.model in the folder TOKENIZER_DIR and must exist on executors."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, fallback = piece_bpe(path)
        names = pa.array(list(SCRIPTS))
        for batch in batches:
            for block in blocks(batch["text"]):
                n = len(block)
                ids, sizes = tokens.encode(block)
                owner = np.repeat(block.text_of_word, sizes)
                total = np.bincount(owner, minlength=n)
                pairs, times = np.unique(owner * len(fallback) + ids, return_counts=True)
                text = pairs // len(fallback)
                share = times / total[text]
                most = np.log2(np.maximum(total, 2))
                chars = word_chars(block)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(block.first, n),
                    "n_words": np.diff(block.word_offsets), "word_chars": chars,
                    "n_symbols": per_text(block, SYMBOL[block.data]),
                    "n_dup_lines": duplicate_lines(block)[1],
                    "n_repeat_words": repeated_words(block, block.word_hashes(lower=False)),
                    "n_tokens": total,
                    "n_fallback": np.bincount(owner[fallback[ids]], minlength=n),
                    "entropy": np.bincount(text, -share * np.log2(share), n)
                    / np.minimum(most, np.log2(len(fallback)) * 0.6),
                    "script": names.take(pa.array(scripts(block, chars)))})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chars = F.coalesce(F.try_divide("word_chars", "n_tokens"), F.lit(0.0))
    share = F.coalesce(F.try_divide("n_fallback", "n_tokens"), F.lit(0.0))

    def inside(band: tuple) -> Column:
        least, most, fallbacks, entropy = band
        return (F.col("chars_per_token").between(least, most)
                & (F.col("fallback_share") <= fallbacks) & (F.col("token_entropy") >= entropy))

    measured = texts.mapInArrow(measure, _SCHEMA).withColumns({
        "chars_per_token": chars, "fallback_share": share, "token_entropy": F.col("entropy"),
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))})
    good = inside(bands["other"])
    for script in bands.keys() - {"other"}:
        good = F.when(F.col("script") == script, inside(bands[script])).otherwise(good)
    return measured.select("doc_id", *_COLUMNS[:5], "chars_per_token", "fallback_share",
                           "token_entropy", "base_failed",
                           (~F.col("base_failed") & good).alias("kept"))


def token_fertility_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule verdicts on the documents table."""
    return token_fertility(spark.read.parquet(f"{sf_dir}/documents.parquet"))
