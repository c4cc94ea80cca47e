"""The open table format's ``bucket[N]`` partition transform for long values, as a Spark expression.

bucket(v) = (murmur3_x86_32(8-byte little-endian v, seed 0) & 0x7FFFFFFF) % N.

Spark's own ``hash()`` is the same Murmur3 but with seed 42, so it cannot be reused. The
hash is spelled out with 64-bit integer arithmetic: every 32-bit product is split into
16-bit halves so that nothing overflows under ANSI mode. Most steps use their input twice, so
each input is bound to a lambda variable; written out, the expression would double at every step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Murmur3 x86_32 constants.
_C1 = 0xCC9E2D51
_C2 = 0x1B873593
_M = 0xE6546B64
_F1 = 0x85EBCA6B
_F2 = 0xC2B2AE35
_MASK32 = 0xFFFFFFFF


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _u32(c: Column) -> Column:
    return c.bitwiseAND(F.lit(_MASK32))


def _mul32(a: Column, const: int) -> Column:
    """(a * const) mod 2^32 for 0 <= a < 2^32 without 64-bit overflow."""
    lo, hi = const & 0xFFFF, const >> 16
    return _bind(a, lambda x: _u32(x * F.lit(lo) + F.shiftleft((x * F.lit(hi)).bitwiseAND(F.lit(0xFFFF)), 16)))


def _rotl(a: Column, r: int) -> Column:
    return _bind(a, lambda x: _u32(F.shiftleft(x, r).bitwiseOR(F.shiftright(x, 32 - r))))


def _fold(a: Column, r: int) -> Column:
    return _bind(a, lambda x: x.bitwiseXOR(F.shiftright(x, r)))


def _mix_k(k: Column) -> Column:
    return _mul32(_rotl(_mul32(k, _C1), 15), _C2)


def _mix_h(h: Column, k: Column) -> Column:
    h = _rotl(h.bitwiseXOR(k), 13)
    return _u32(_mul32(h, 5) + F.lit(_M))


def murmur3_long(v: Column) -> Column:
    """Unsigned 32-bit Murmur3 (seed 0) of a long's 8-byte little-endian form, as a bigint."""
    v = v.cast("bigint")
    low = _u32(v)
    high = _u32(F.shiftright(v, 32))
    h = _mix_h(F.lit(0).cast("bigint"), _mix_k(low))
    h = _mix_h(h, _mix_k(high))
    h = _mul32(_fold(h.bitwiseXOR(F.lit(8)), 16), _F1)
    return _fold(_mul32(_fold(h, 13), _F2), 16)


def bucket_long(v: Column, num_buckets: int) -> Column:
    """Bucket number in 0..num_buckets-1; NULL for a NULL value."""
    return (murmur3_long(v).bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(num_buckets)).cast("int")
