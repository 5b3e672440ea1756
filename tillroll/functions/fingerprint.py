"""64-bit FarmHash Fingerprint64 of UTF-8 text, as a vectorised Spark column.

The stable train/test split buckets customers by this fingerprint so that the
assignment of an id never depends on the run, the other rows or the engine. Spark
has no built-in for it, so the hash runs in an Arrow-batched pandas UDF: values of
equal length lie in one byte matrix, and NumPy's 64-bit arithmetic, which wraps as
the hash wants it, works on all of them at once.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# FarmHash's three 64-bit multiplication constants.
_K0 = np.uint64(0xC3A5C85C97CB3127)
_K1 = np.uint64(0xB492B66FBE98F273)
_K2 = np.uint64(0x9AE16A3B2F90404F)


def _u(value: int) -> np.uint64:
    return np.uint64(value)


class _Rows:
    """Byte strings of one length ``n``, one a row."""

    def __init__(self, values: list[bytes]) -> None:
        self.n = len(values[0])
        self.bytes = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), self.n)

    def word(self, at: int, width: int = 8) -> np.ndarray:
        """Little-endian integers of ``width`` bytes that begin at ``at``, counted from the end if negative."""
        at = at % self.n
        return np.ascontiguousarray(self.bytes[:, at : at + width]).view(f"<u{width}")[:, 0].astype(np.uint64)


def _rot(v: np.ndarray, shift: int) -> np.ndarray:
    return v >> _u(shift) | v << _u(64 - shift)


def _fold(v: np.ndarray) -> np.ndarray:
    return v ^ v >> _u(47)


def _join(u: np.ndarray, v: np.ndarray, mul: np.ndarray | np.uint64) -> np.ndarray:
    a = _fold((u ^ v) * mul)
    return _fold((v ^ a) * mul) * mul


def _short(s: _Rows) -> np.ndarray:
    """Up to 16 bytes."""
    mul = np.full(len(s.bytes), _K2) + _u(2 * s.n)
    if s.n >= 8:
        a, b = s.word(0) + _K2, s.word(-8)
        return _join(_rot(b, 37) * mul + a, (_rot(a, 25) + b) * mul, mul)
    if s.n >= 4:
        return _join(_u(s.n) + (s.word(0, 4) << _u(3)), s.word(-4, 4), mul)
    first, middle, last = (s.word(at, 1) for at in (0, s.n >> 1, s.n - 1))
    return _fold((first + (middle << _u(8))) * _K2 ^ (_u(s.n) + (last << _u(2))) * _K0) * _K2


def _ends(s: _Rows, first: np.uint64) -> tuple[np.ndarray, ...]:
    """The first and last 16 bytes mixed: the part that lengths of 17 to 64 have in common."""
    mul = np.full(len(s.bytes), _K2) + _u(2 * s.n)
    a, b, c, d = s.word(0) * first, s.word(8), s.word(-8) * mul, s.word(-16) * _K2
    return mul, a, _rot(a + b, 43) + _rot(c, 30) + d, a + _rot(b + _K2, 18) + c


def _medium(s: _Rows) -> np.ndarray:
    """17 to 64 bytes."""
    if s.n <= 32:
        mul, _, y, z = _ends(s, _K1)
        return _join(y, z, mul)
    mul, a, y, z = _ends(s, _K2)
    z = _join(y, z, mul)
    e, f = s.word(16) * mul, s.word(24)
    g, h = (y + s.word(-32)) * mul, (z + s.word(-24)) * mul
    return _join(_rot(e + f, 43) + _rot(g, 30) + h, e + _rot(f + a, 18) + g, mul)


def _weak(s: _Rows, at: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32 bytes mixed into two seeds."""
    a = a + s.word(at)
    b = _rot(b + a + s.word(at + 24), 21)
    total = a + s.word(at + 8) + s.word(at + 16)
    return total + s.word(at + 24), b + _rot(total, 44) + a


def _long(s: _Rows) -> np.ndarray:
    """More than 64 bytes: whole blocks of 64, then the last 64 once more."""
    zero = np.zeros(len(s.bytes), np.uint64)
    y = (zero + _u(81)) * _K1 + _u(113)
    x, z = (zero + _u(81)) * _K2 + s.word(0), _fold(y * _K2 + _u(113)) * _K2
    v, w = (zero, zero), (zero, zero)

    def block(at, x, y, z, v, w, mul, times):
        x = _rot(x + y + v[0] + s.word(at + 8), 37) * mul
        y = _rot(y + v[1] + s.word(at + 48), 42) * mul
        x, y = x ^ w[1] * times, y + v[0] * times + s.word(at + 40)
        z = _rot(z + w[0], 33) * mul
        v = _weak(s, at, v[1] * mul, x + w[0])
        w = _weak(s, at + 32, z + w[1], y + s.word(at + 16))
        return z, y, x, v, w

    tail = (s.n - 1) % 64
    for at in range(0, s.n - 1 - tail, 64):
        x, y, z, v, w = block(at, x, y, z, v, w, _K1, _u(1))
    mul = _K1 + ((z & _u(255)) << _u(1))
    w = (w[0] + _u(tail), w[1])
    v = (v[0] + w[0], v[1])
    w = (w[0] + v[0], w[1])
    x, y, z, v, w = block(s.n - 64, x, y, z, v, w, mul, _u(9))
    return _join(_join(v[0], w[0], mul) + _fold(y) * _K0 + z, _join(v[1], w[1], mul) + x, mul)


def fingerprints(texts: Sequence[str]) -> np.ndarray:
    """FarmHash Fingerprint64 of the UTF-8 bytes of each text, as signed 64-bit integers."""
    values = [text.encode("utf-8") for text in texts]
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    out = np.full(len(values), _K2)  # the fingerprint of the empty text
    for length in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == length)
        rows = _Rows([values[i] for i in same])
        out[same] = _short(rows) if length <= 16 else _medium(rows) if length <= 64 else _long(rows)
    return out.view(np.int64)


def fingerprint64(text: str) -> int:
    """The fingerprint of one text."""
    return int(fingerprints([text])[0])


@pandas_udf(LongType())
def _fingerprint_batch(values: pd.Series) -> pd.Series:
    """Distinct texts are hashed once; a nullable integer array keeps all 64 bits beside nulls."""
    codes, texts = pd.factorize(values)
    hashes = np.append(fingerprints(texts), 0)[codes]
    return pd.Series(pd.arrays.IntegerArray(hashes, codes < 0), index=values.index)


def fingerprint64_col(col: Column) -> Column:
    """Column of FarmHash Fingerprint64 values of a string column; NULL stays NULL."""
    return _fingerprint_batch(col.cast("string"))


def fingerprint_bucket(col: Column, buckets: int = 100) -> Column:
    """``|fingerprint mod buckets|`` with the remainder taking the sign of the hash."""
    return F.abs(fingerprint64_col(col) % F.lit(buckets))
