"""HyperMinHash registers: a set's compressed minimum hashes, comparable between sets.

Every element falls into one of ``REGISTERS`` buckets by its hash. A bucket keeps its smallest
remaining hash, stored as the number of leading zeros and the ``MANTISSA`` bits that follow the
first one. Two sets agree in a register with a probability close to their Jaccard similarity.
A bucket that no element reached borrows from another one, chosen by an order of its own, which
keeps that probability for sets smaller than the number of registers.
"""

from __future__ import annotations

import numpy as np

from bracketry.llm.words import mix

REGISTERS = 128
MANTISSA = 10
REST_BITS = 40

_ORDER = np.argsort(mix(np.arange(1, REGISTERS ** 2 + 1, dtype=np.uint64))
                    .reshape(REGISTERS, REGISTERS), axis=1).astype(np.uint8)


def compress(rest: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of numbers below 2 ** REST_BITS, in 16 bits."""
    rest = rest.astype(np.int64)
    length = np.frexp(rest.astype(np.float64))[1]
    shift = length - 1 - MANTISSA
    mantissa = np.where(shift >= 0, rest >> np.maximum(shift, 0), rest << np.maximum(-shift, 0))
    return ((REST_BITS - length) << MANTISSA | mantissa & (1 << MANTISSA) - 1).astype(np.uint16)


def registers(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """The registers of ``n`` sets, given 64-bit element hashes and the set each belongs to.

    Returns an (n, REGISTERS) array; the row of an empty set is all zero."""
    bucket = owners.astype(np.uint64) * np.uint64(REGISTERS) + (hashes & np.uint64(REGISTERS - 1))
    keys = np.sort(bucket << np.uint64(REST_BITS) | hashes >> np.uint64(64 - REST_BITS))
    bucket = (keys >> np.uint64(REST_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    out = np.zeros(n * REGISTERS, np.uint16)
    filled = np.zeros(n * REGISTERS, bool)
    out[bucket[first]] = compress(keys[first] & np.uint64((1 << REST_BITS) - 1))
    filled[bucket[first]] = True
    own = filled.reshape(n, REGISTERS).copy()
    values = out.reshape(n, REGISTERS)
    row, column = np.nonzero(~own & own.any(axis=1)[:, None])
    for step in range(REGISTERS):
        if not len(row):
            break
        source = _ORDER[column, step]
        hit = own[row, source]
        values[row[hit], column[hit]] = values[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    return values


#: Chance that two different minima share leading zeros and mantissa: about ln 2 / 2 per
#: mantissa step, as long as the hashes don't run out of bits.
COLLISION = 0.35 / (1 << MANTISSA)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of register rows, corrected for chance agreement."""
    agree = (a == b).mean(axis=-1)
    return np.clip((agree - COLLISION) / (1 - COLLISION), 0, 1)
