"""Space-filling curve keys as column expressions (Z-order and Hilbert).

The Z-order key is built from Spark's bit functions.  A Hilbert key depends on
all higher bits at every step, which Spark could only fold over row by row, so
it is computed for whole batches of rows at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def zorder_key(gx: Column, gy: Column, bits: int) -> Column:
    """Interleave ``bits`` bits of two non-negative integers, first one most significant.

    Bit i of ``gx`` goes to position 2i+1 of the key, bit i of ``gy`` to 2i.
    """
    x = gx.cast("long")
    y = gy.cast("long")
    key = F.lit(0).cast("long")
    for i in range(bits):
        key = (key
               .bitwiseOR(F.shiftleft(F.shiftright(x, i).bitwiseAND(F.lit(1)), 2 * i + 1))
               .bitwiseOR(F.shiftleft(F.shiftright(y, i).bitwiseAND(F.lit(1)), 2 * i)))
    return key


def zorder_decode(key: Column, bits: int) -> tuple[Column, Column]:
    """Inverse of ``zorder_key``: the two integers of a key of ``2 * bits`` bits."""
    k = key.cast("long")
    gx = F.lit(0).cast("long")
    gy = F.lit(0).cast("long")
    for i in range(bits):
        gx = gx.bitwiseOR(F.shiftleft(F.shiftright(k, 2 * i + 1).bitwiseAND(F.lit(1)), i))
        gy = gy.bitwiseOR(F.shiftleft(F.shiftright(k, 2 * i).bitwiseAND(F.lit(1)), i))
    return gx, gy


def hilbert_key(gx: Column, gy: Column, order: int) -> Column:
    """Position of the cell (gx, gy) along a Hilbert curve over a 2^order grid."""
    if order < 1 or order > 31:
        raise ValueError("order must be within 1..31")
    side = (1 << order) - 1

    def keys(xs: pa.Array, ys: pa.Array) -> pa.Array:
        missing = xs.is_null().to_numpy(zero_copy_only=False) | ys.is_null().to_numpy(zero_copy_only=False)
        x, y = (v.fill_null(0).to_numpy(zero_copy_only=False) for v in (xs, ys))
        d = np.zeros(len(x), dtype=np.int64)
        for i in range(order - 1, -1, -1):
            rx, ry = (x >> i) & 1, (y >> i) & 1
            d += ((3 * rx) ^ ry) << (2 * i)
            turn = side * (rx & (1 - ry))       # mirrors both coordinates
            x, y = np.where(ry == 0, y ^ turn, x), np.where(ry == 0, x ^ turn, y)
        return pa.array(d, mask=missing)

    return F.arrow_udf(keys, "long")(gx.cast("long"), gy.cast("long"))
