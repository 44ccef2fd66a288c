"""Token ids of whole texts, with each distinct word encoded once for as long as it keeps coming.

Fits tokenizers whose ids for a word do not depend on the words around it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import chain

import numpy as np

from bracketry.llm.words import Block

#: Beyond so many known words, those that the text at hand lacks are forgotten.
REMEMBERED = 300_000
#: Words whose encodings lie in memory together.
AT_ONCE = 1024


class WordTokens:
    def __init__(self, encode: Callable[[list[bytes]], list], lower: bool):
        """``encode`` gives the ids of each of some words; ``lower``: A-Z mean the same as a-z."""
        self._encode, self._lower = encode, lower
        self._rows: dict[int, int] = {}
        self._ids, self._starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words, end to end, and how many each has."""
        sizes = self._starts[rows + 1] - self._starts[rows]
        base = self._starts[rows] - (np.cumsum(sizes) - sizes)
        return self._ids[np.repeat(base, sizes) + np.arange(sizes.sum())], sizes

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block in order, and how many each word has."""
        starts, ends = block.spans
        distinct, first, words = np.unique(block.word_hashes(self._lower), return_index=True,
                                           return_inverse=True)
        keys = distinct.tolist()
        if len(self._rows) > REMEMBERED:
            kept = [key for key in keys if key in self._rows]
            self._ids, sizes = self._take(np.array([self._rows[key] for key in kept], np.int64))
            self._starts = np.concatenate([[0], np.cumsum(sizes)])
            self._rows = dict(zip(kept, range(len(kept))))
        new = [k for k, key in enumerate(keys) if key not in self._rows]
        if new:
            data = block.data.tobytes()
            at = first[new]
            found = self._encode([data[a:b] for a, b in zip(starts[at].tolist(),
                                                            ends[at].tolist())])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self._rows.update(zip((keys[k] for k in new),
                                  range(len(self._starts) - 1, len(self._starts) - 1 + len(new))))
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.int32,
                                                               sizes.sum())])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
        return self._take(np.fromiter((self._rows[k] for k in keys), np.int64, len(keys))[words])


def word_bpe(path: str) -> WordTokens:
    """A ``tokenizers`` file of lower-cased words whose last token ends in ``</w>``."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model
    # The file's own rule for splitting a word, as it reads on Latin-1.
    latin = [chr(k) for k in range(256)]
    letters, numbers = ("".join(filter(test, latin)) for test in (str.isalpha, str.isnumeric))
    rules = json.loads(tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
    rule = next(r["pattern"]["Regex"] for r in rules if r["type"] == "Split")
    split = re.compile(rule.replace(r"\p{L}", letters).replace(r"\p{N}", numbers)).findall
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    spelled = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in latin[128:]}

    def parts(text: str) -> list[str]:
        if text.isascii():
            return [text] if text.isalpha() else split(text)
        return [part.translate(spelled) for part in split(text)]

    def encode(words: list[bytes]) -> list:
        texts = [w.decode(errors="replace") for w in words]
        # Printable Latin-1 is in normal form already, so its parts go straight to the merges.
        out = [[t.id for part in parts(text.lower()) for t in model.tokenize(part)]
               if text.isprintable() and (text.isascii() or max(text) < "\u0100") else None
               for text in texts]
        other = [i for i, ids in enumerate(out) if ids is None]
        for k in range(0, len(other), AT_ONCE):
            some = other[k:k + AT_ONCE]
            for i, found in zip(some, tokenizer.encode_batch_fast([texts[i] for i in some],
                                                                  add_special_tokens=False)):
                out[i] = found.ids
        return out

    return WordTokens(encode, lower=True)
