"""Counts over whole texts, vectorised by block."""

from __future__ import annotations

import numpy as np

from bracketry.llm.words import BYTE_CODES, SPACE_BYTES, Block, span_hashes, window_hashes

SYMBOLS = b"#*$%&|<>"
#: Words in a window that counts as repeated when a text has it twice.
REPEAT_WORDS = 5


def _of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


UPPER, LOWER, DIGIT = (_of(bytes(range(a, b + 1))) for a, b in ((65, 90), (97, 122), (48, 57)))
SYMBOL, STOP, PUNCTUATION = _of(SYMBOLS), _of(b".!?"), _of(b".,;:!?'\"()-")


def per_text(block: Block, mask: np.ndarray) -> np.ndarray:
    """How many bytes of each text are in ``mask``."""
    return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[block.offsets])


def repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal one came before it in its text, and whether its text has
    it more than once."""
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    same = np.zeros(len(h) + 1, bool)
    same[1:-1] = (h[1:] == h[:-1]) & (o[1:] == o[:-1])
    later, any_ = np.empty((2, len(h)), bool)
    later[order], any_[order] = same[:-1], same[:-1] | same[1:]
    return later, any_


def word_chars(block: Block) -> np.ndarray:
    """Characters in words: every byte but white space and those that continue a character."""
    return per_text(block, ~SPACE_BYTES[block.data] & (block.data & 0xC0 != 0x80))


def duplicate_lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier line of their text."""
    cut = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], cut + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    ends = ends - (block.data[ends - 1] == 0x0A)
    words = np.concatenate([[0], np.cumsum(~SPACE_BYTES[block.data])])
    full = words[ends] > words[starts]
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(block.offsets, starts, "right") - 1
    later, _ = repeats(span_hashes(BYTE_CODES[block.data], starts, ends), owner)
    return np.bincount(owner, minlength=len(block)), np.bincount(owner[later],
                                                                 minlength=len(block))


def repeated_words(block: Block, words: np.ndarray) -> np.ndarray:
    """Words inside windows of REPEAT_WORDS that their text has twice or more."""
    hashes, first = window_hashes(words, block.word_offsets, REPEAT_WORDS)
    first = first[repeats(hashes, block.text_of_word[first])[1]]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + REPEAT_WORDS, -1)
    return np.bincount(block.text_of_word[np.cumsum(edge)[:-1] > 0], minlength=len(block))
